"""Find and redact personal data, with DataFrame expressions alone.

Strict patterns with checks (address parts, Luhn, digit counts) give the base spans. Loose patterns
propose further, overlapping candidates. Boosted trees, which see a candidate's format and context
but not the checks, learn from the base spans what such data looks like; candidates above a
calibrated threshold are added, such as a card number with a mistyped digit. The trees become one
SQL expression, so that documents are scanned once and never shuffled.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
#: Share of the added candidates that have to be personal data, by the held-out documents.
PRECISION = 0.9
TREES, DEPTH = 10, 3

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: A run of the characters that numbers are written with; every match of the patterns below lies in one.
_NUMBERS = r"[ ().+-]*+[0-9][0-9 ().+-]*+"
_STRICT = {
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {"ip": r"[0-9]{1,5}(?:\.[0-9]{1,5}){3}", "card": r"[0-9](?:[ .-]?[0-9]){11,18}", "phone": r"[+(]?[0-9][0-9 ().-]{6,20}[0-9]"}
_LOOSE_EMAIL = r"[^\s@]{1,64}@[^\s@]{1,255}"
_SPAN = "array<struct<start:int,kind:int,end:int>>"


class Model(NamedTuple):
    """Trees as text of SQL over the array ``x`` of a candidate's features, and the threshold; no trees add nothing."""

    sql: str | None
    threshold: float


def _found(text: Column, pattern: str) -> Column:
    """All matches of a pattern, from left to right: their start in characters and their text."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,text:string>>").alias("found"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.char_length(x["gap"])
        return F.struct((start + F.char_length(x["hit"])).alias("at"),
                        F.concat(s["found"], F.array(F.struct(start.alias("start"), x["hit"].alias("text")))).alias("found"))

    return F.aggregate(steps, none, step, lambda s: s["found"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    count = F.char_length(_digits(text))
    return count.between(12, 19) & F.call_function("luhn_check", _digits(text)) if kind == "card" else count.between(9, 15)


def _spans(hits: Column, kind: str, at: Column | int = 0) -> Column:
    return F.transform(hits, lambda h: F.struct((h["start"] + at).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                (h["start"] + at + F.char_length(h["text"])).alias("end")))


def _with_base(docs: DataFrame, text_column: str) -> DataFrame:
    """The columns _text, _numbers (number runs) and _base (valid spans by start, then kind)."""
    none = F.array().cast("array<struct<start:int,text:string>>")
    runs = docs.withColumn("_text", F.coalesce(F.col(text_column), F.lit(""))) \
        .withColumn("_numbers", F.when(F.col("_text").rlike("[0-9]"), _found(F.col("_text"), _NUMBERS)).otherwise(none)) \
        .withColumn("_emails", F.when(F.contains("_text", F.lit("@")), _found(F.col("_text"), _EMAIL)).otherwise(none))

    def valid(kind: str) -> Column:
        return F.flatten(F.transform("_numbers", lambda r: _spans(
            F.filter(_found(r["text"], _STRICT[kind]), lambda h: _valid(kind, h["text"])), kind, r["start"])))

    return runs.withColumn("_base", F.array_sort(F.concat(_spans(F.col("_emails"), "email"), *map(valid, _STRICT)).cast(_SPAN))).drop("_emails")


def _with_candidates(based: DataFrame) -> DataFrame:
    """The column _candidates: loose matches with the features that the trees see."""
    none = F.array().cast(_SPAN)

    def loose(kind: str) -> Column:
        return F.flatten(F.transform("_numbers", lambda r: _spans(_found(r["text"], _LOOSE[kind]), kind, r["start"])))

    emails = F.when(F.contains("_text", F.lit("@")), _spans(_found(F.col("_text"), _LOOSE_EMAIL), "email")).otherwise(none)

    def features(c: Column) -> Column:
        own = F.substring(F.col("_text"), c["start"] + 1, c["end"] - c["start"])
        before = F.when(c["start"] > 0, F.substring(F.col("_text"), F.greatest(c["start"] - 11, F.lit(1)), F.least(c["start"], F.lit(12)))).otherwise("")
        after = F.substring(F.col("_text"), c["end"] + 1, F.lit(4))

        def count(pattern: str) -> Column:
            return F.char_length(own) - F.char_length(F.regexp_replace(own, pattern, ""))

        return F.array(*(x.cast("double") for x in (
            c["kind"], F.char_length(own), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count("[ -]"), count("[()]"), own.startswith("+").cast("int"),
            count(r"[^A-Za-z0-9.@_%+() -]"), before.rlike("[0-9A-Za-z+.]$").cast("int"), before.rlike(r"[0-9]").cast("int"),
            before.rlike(r"[=:#$/]\s*\S?$").cast("int"), after.rlike("^[0-9A-Za-z]").cast("int"), after.rlike(r"^[ .-]?[0-9]").cast("int"))))

    return based.withColumn("_loose", F.array_distinct(F.concat(emails, *map(loose, _LOOSE)).cast(_SPAN))) \
        .withColumn("_candidates", F.transform("_loose", lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"), features(c).alias("x")))) \
        .drop("_loose", "_numbers")


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Learn from all documents what base spans look like.

    A fifth of the documents sets the threshold, the others fit the trees. Documents with under 20
    examples of either sort for the trees give a model that adds nothing.
    """
    texts = docs.select((F.pmod(F.xxhash64(docs[id_column]), F.lit(5)) == 0).alias("held_out"), docs[text_column].alias("text"))
    # An outer explode doesn't test for candidates first, which would look for them twice.
    found = _with_candidates(_with_base(texts, "text")).select("held_out", "_base", F.explode_outer("_candidates").alias("c")).select(
        "held_out", F.exists("_base", lambda b: (b["start"] == F.col("c.start")) & (b["kind"] == F.col("c.kind")) & (b["end"] == F.col("c.end"))).cast("double").alias("label"),
        F.col("c.x").alias("x"))
    # Equal examples become one with their number as its weight, which teaches the same.
    rows = found.where("x is not null").groupBy("held_out", "label", "x").agg(F.count("*").alias("n")).checkpoint()
    known = {r.label: r for r in rows.where("not held_out").groupBy("label").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    if min(known[y].n if y in known else 0 for y in (0, 1)) < 20:
        return Model(None, 1.0)
    train = rows.where("not held_out").select("label", "n", array_to_vector("x").alias("features"))
    # Bounds of the trees come from the square of maxBins rows, so this many bins take in every row.
    bins = max(32, isqrt(sum(r.kinds for r in known.values())) + 1)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, maxBins=bins, weightCol="n").fit(train)
    sql = _as_sql(trees.toDebugString)
    steps = rows.where("held_out").select(F.round(F.expr(sql), 2).alias("score"), "label", "n").groupBy("score").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("hits"))
    threshold, n, hits = 1.0, 0, 0
    for r in steps.orderBy(F.desc("score")).collect():
        n, hits = n + r.n, hits + r.hits
        if hits >= PRECISION * n:
            threshold = r.score
    return Model(sql, max(0.5, threshold))


def _as_sql(text: str) -> str:
    """The probability that boosted trees give, read from their printed form."""
    lines = [line.strip() for line in text.splitlines()[1:]]

    def node() -> str:
        line = lines.pop(0)
        if line.startswith("Predict:"):
            return f"{float(line[8:])!r}D"
        _, feature, _, bound = line[line.index("(") + 1:-1].split()
        low = node()
        lines.pop(0)
        return f"IF(x[{feature}] <= {float(bound)!r}D, {low}, {node()})"

    terms = []
    while lines:
        weight = float(lines.pop(0).rpartition("weight ")[2].rstrip("):"))
        terms.append(f"{weight!r}D * {node()}")
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def find_personal_data(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents with two more columns of spans (start, kind, end), by start, then kind.

    ``base_spans`` are the valid matches of the strict patterns; ``spans`` has them all and the
    candidates that the model adds where no base span lies. Positions count characters, ends are
    exclusive, ``kind`` is a place in KINDS. A null text has no spans. Columns of these names are
    replaced.
    """
    based = _with_base(docs.drop("base_spans", "spans"), text_column)
    if model.sql is None:
        return based.withColumns({"base_spans": F.col("_base"), "spans": F.col("_base")}).drop("_text", "_numbers", "_base")
    scored = _with_candidates(based).withColumn("_scored", F.expr(
        f"transform(_candidates, c -> named_struct('score', {model.sql.replace('x[', 'c.x[')}, 'start', c.start, 'kind', c.kind, 'end', c.end))"))

    def overlaps(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    able = F.filter("_scored", lambda c: (c["score"] >= model.threshold) & ~F.exists("_base", lambda b: overlaps(b, c)))
    best = F.filter("_able", lambda c: ~F.exists("_able", lambda o: overlaps(o, c) & (
        F.struct(o["score"], o["end"] - o["start"], -o["start"], -o["kind"]) > F.struct(c["score"], c["end"] - c["start"], -c["start"], -c["kind"]))))
    added = F.transform(best, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return scored.withColumn("_able", able) \
        .withColumns({"base_spans": F.col("_base"), "spans": F.array_sort(F.concat("_base", added.cast(_SPAN)))}) \
        .drop("_text", "_base", "_candidates", "_scored", "_able")


def redact(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents, with their own columns, with each span replaced by its kind in brackets.

    Where spans overlap, the first one's kind stands for all.
    """
    plain, text_name = docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), f"c{docs.columns.index(text_column)}"
    text = F.col(text_name)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(s: Column, x: Column) -> Column:
        ahead = x["start"] >= s["at"]
        gap = F.when(ahead, F.concat(F.substring(text, s["at"] + 1, x["start"] - s["at"]), names[x["kind"]])).otherwise("")
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["out"], gap).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    found = find_personal_data(plain, model, text_name)
    return found.withColumn(text_name, F.when(F.size("spans") > 0, clean).otherwise(text)).select(*plain.columns).toDF(*docs.columns)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
