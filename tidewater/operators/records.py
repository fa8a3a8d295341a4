"""Record conversion: lines, JSON text, maps and typed rows.

Parsers return a :class:`Parsed` pair of DataFrames: the good rows and the
rejected ones with a ``problem`` column, so a job can quarantine bad input
instead of failing. ``strict=True`` makes the first bad record fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import one_json_object, split_fields


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class Field:
    """One declared field of a delimited line.

    ``kind`` is a Spark type name (string, int, bigint, double, timestamp,
    date, ...). ``fmt`` is the datetime pattern for timestamp and date
    fields. ``empty_is_null`` lets an empty field stand for null instead of
    making the line bad.
    """

    name: str
    kind: str = "string"
    fmt: str | None = None
    empty_is_null: bool = False


def _empty(raw: Column, f: Field) -> Column:
    return F.trim(raw) == "" if f.empty_is_null else F.lit(False)


def _typed(raw: Column, f: Field) -> Column:
    """The value of one raw field text, null if it does not parse."""
    if f.kind == "string":
        return raw
    if f.kind in ("timestamp", "date"):
        if f.fmt:
            fn = F.try_to_timestamp if f.kind == "timestamp" else F.try_to_date
            val = fn(raw, F.lit(f.fmt)) if f.kind == "timestamp" else F.to_date(F.try_to_timestamp(raw, F.lit(f.fmt)))
        else:
            val = raw.try_cast(f.kind)
    else:
        val = F.trim(raw).try_cast(f.kind)
    return F.when(~_empty(raw, f), val)


def _once(**columns: Column) -> Column:
    """Columns that are computed once for each row, however often later steps and filters name them."""
    return F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items()))))


def parse_lines(df: DataFrame, fields: Sequence[Field], value: str = "value",
                sep: str = ",", keep: Sequence[str] = (), strict: bool = False) -> Parsed:
    """The good rows and the rejects of :func:`bind_lines`."""
    return split_bound(bind_lines(df, fields, value, sep, keep), fields, value, keep, strict)


def bind_lines(df: DataFrame, fields: Sequence[Field], value: str = "value", sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Bind delimited lines to a declared schema: one typed row per good line.

    The line splits at every match of ``sep`` with trailing empty fields
    dropped; fields beyond the declared ones are ignored. A line is bad when
    it is null, has fewer fields than declared, or a field does not parse;
    ``problem`` then says so.
    """
    staged = df.select(*keep, F.col(value), _once(_parts=split_fields(F.col(value), sep)))
    raw = [F.get(F.col("_parts"), i) for i in range(len(fields))]
    staged = staged.select(*keep, F.col(value), "_parts", _once(**{f"_{i}": _typed(r, f) for i, (r, f) in enumerate(zip(raw, fields))}))
    bads = [F.when(r.isNotNull() & ~_empty(r, f) & F.col(f"_{i}").isNull(), F.lit(f"bad {f.name}"))
            for i, (r, f) in enumerate(zip(raw, fields)) if f.kind != "string"]
    problem = (F.when(F.col(value).isNull(), F.lit("null line"))
               .when(F.size("_parts") < len(fields), F.lit("too few fields"))
               .otherwise(F.coalesce(*bads, F.lit(None).cast("string"))))
    return staged.select(*keep, F.col(value), *(F.col(f"_{i}").alias(f.name) for i, f in enumerate(fields)), problem.alias("problem"))


def split_bound(bound: DataFrame, fields: Sequence[Field], value: str = "value", keep: Sequence[str] = (), strict: bool = False) -> Parsed:
    """The good rows and the rejects among bound lines, which may have been kept in between."""
    return _split(bound, keep, [f.name for f in fields], value, strict)


def _split(staged: DataFrame, keep: Sequence[str], names: Sequence[str], value: str,
           strict: bool) -> Parsed:
    if strict:
        guard = F.when(F.col("problem").isNotNull(),
                       F.raise_error(F.concat(F.lit("bad record: "), F.col("problem"))))
        rows = staged.where(guard.isNull()).select(*keep, *names)
    else:
        rows = staged.where(F.col("problem").isNull()).select(*keep, *names)
    rejects = staged.where(F.col("problem").isNotNull()).select(*keep, value, "problem")
    return Parsed(rows, rejects)


def parse_json_lines(df: DataFrame, schema: Sequence[tuple[str, str, str]], value: str = "value",
                     keep: Sequence[str] = (), corrupt: str = "corrupt") -> DataFrame:
    """Bind JSON object text to a declared record, keeping a corrupt marker.

    ``schema`` lists ``(json_name, column_name, type)``. Fields are read by
    exact name; a numeral written in quotes counts as the number; missing
    fields and JSON nulls are null; unknown fields are ignored. When the text
    is null, empty or not one well-formed JSON object every field is null and
    ``corrupt`` holds the text (null for null).
    """
    text_schema = T.StructType(
        [T.StructField(j, T.StringType()) for j, _, _ in schema])
    staged = df.select(*keep, F.col(value), one_json_object(F.col(value), text_schema).alias("_j"))
    good = F.col("_j").isNotNull()
    cols = []
    for j, name, kind in schema:
        raw = F.col("_j").getField(j)
        v = raw if kind == "string" else F.trim(raw).try_cast(kind)
        cols.append(F.when(good, v).alias(name))
    return staged.select(*keep, *cols, F.when(~good | good.isNull(), F.col(value)).alias(corrupt))


def lines_to_maps(df: DataFrame, names: Sequence[str] = ("key0", "key1"), value: str = "value",
                  sep: str = ",", keep: Sequence[str] = ()) -> Parsed:
    """One string map per line, naming the first fields by ``names``.

    Lines with fewer fields than names (or null lines) are rejected.
    """
    parts = split_fields(F.col(value), sep)
    m = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                          F.slice(F.col("_parts"), 1, len(names)))
    staged = df.select(*keep, F.col(value), parts.alias("_parts"))
    problem = (F.when(F.col(value).isNull(), F.lit("null line"))
               .when(F.size("_parts") < len(names), F.lit("too few fields")))
    staged = staged.select(*keep, F.col(value), F.when(problem.isNull(), m).alias("m"),
                           problem.alias("problem"))
    return Parsed(staged.where(F.col("problem").isNull()).select(*keep, "m"),
                  staged.where(F.col("problem").isNotNull()).select(*keep, value, "problem"))


def rows_to_maps(df: DataFrame, mapping: dict[str, str], keep: Sequence[str] = (),
                 out: str = "m") -> DataFrame:
    """Pick and rename columns into one string map per row; a null keeps its key."""
    pairs = []
    for key, column in mapping.items():
        pairs += [F.lit(key), F.col(column).cast("string")]
    return df.select(*keep, F.create_map(*pairs).alias(out))


def map_keys_of(df: DataFrame, m: str = "m") -> list[str]:
    """The distinct keys present in any map, sorted (a small driver-side list)."""
    keys = df.select(F.explode(F.map_keys(m)).alias("k")).distinct().orderBy("k")
    return [r.k for r in keys.collect()]


def maps_to_rows(df: DataFrame, keys: Iterable[str], m: str = "m", keep: Sequence[str] = (),
                 types: dict[str, str] | None = None) -> DataFrame:
    """One typed column per map key; a key missing from a row's map gives null."""
    types = types or {}
    cols = [F.try_element_at(F.col(m), F.lit(k)).try_cast(types.get(k, "string")).alias(k)
            for k in keys]
    return df.select(*keep, *cols)


def rows_to_lines(df: DataFrame, columns: Sequence[str] | None = None, sep: str = ",",
                  null_text: str = "null", out: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Join all values in column order with ``sep``; no quoting; null prints as ``null_text``."""
    columns = list(columns or df.columns)
    text = F.array_join(F.array(*[F.col(c).cast("string") for c in columns]), sep, null_text)
    return df.select(*keep, text.alias(out))


def rows_to_json(df: DataFrame, columns: Sequence[str] | None = None, out: str = "value",
                 keep: Sequence[str] = (), options: dict[str, str] | None = None) -> DataFrame:
    """One JSON object per row; null columns are left out."""
    columns = list(columns or df.columns)
    return df.select(*keep, F.to_json(F.struct(*columns), options or {}).alias(out))


def key_lines(df: DataFrame, index: int, sep: str = ",", value: str = "value", keep: Sequence[str] = ()) -> Parsed:
    """Key each line by its 0-based field ``index``; the value is the whole line.

    Lines without that field are rejected, with the ``keep`` columns to find them by.
    """
    parts = split_fields(F.col(value), sep)
    staged = df.select(*keep, F.get(parts, index).alias("key"), F.col(value).alias("value"))
    return Parsed(staged.where(F.col("key").isNotNull()).select("key", "value"),
                  staged.where(F.col("key").isNull()).select(
                      *keep, "value", F.lit("missing key field").alias("problem")))


def key_maps(df: DataFrame, key: str, m: str = "m", keep: Sequence[str] = ()) -> Parsed:
    """Key map records by one entry turned into text; missing or null entries are rejected."""
    k = F.try_element_at(F.col(m), F.lit(key)).cast("string")
    staged = df.select(*keep, k.alias("key"), F.col(m))
    return Parsed(staged.where(F.col("key").isNotNull()),
                  staged.where(F.col("key").isNull()).select(
                      *keep, m, F.lit("missing key entry").alias("problem")))


def map_record(fn: Callable, returns: str) -> Callable[..., Column]:
    """User code that takes one record and gives one, as a function of columns.

    A record is a line, a row (its fields read as ``row["name"]``), a map or a vector. Batches travel as Arrow, and functions
    applied one after the other share a pass through Python. Workers import the modules that ``fn``
    names, as for ``map_records``.
    """
    return F.udf(fn, returns, useArrow=True)


def map_records(df: DataFrame, fn: Callable, schema: T.StructType | str) -> DataFrame:
    """Apply user code to Arrow batches of records on the executors.

    ``fn`` takes and returns a pandas DataFrame (one batch in, one batch
    out); Spark partitions the input, so the work scales with the cluster.
    Prefer Column expressions where they can say the same thing. Workers
    import the modules that ``fn`` names; pass those they lack with
    ``--py-files``.
    """
    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)
