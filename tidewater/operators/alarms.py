"""Rule-driven alarms: active rules, rule matching and alarm raising.

A rule holds identifications (field equals a text) and ordered conditions
``field <comparison> literal``. Conditions split into AND-groups at every
condition whose ``and_or`` is 0 (the first condition's link is ignored),
and a rule holds when all identifications hold and every condition of at
least one group holds, so AND binds tighter than OR.

Matching is one pass over the events: the rules are compiled into a small
table with one row per rule (its identifications and condition groups as
arrays), broadcast after a size check, and joined to the events on one
"anchor" identification (an equi-join on field name and value). The rest of
the rule is checked row by row with higher-order functions, so each
(event, rule) candidate is produced once and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import bounded_broadcast

NUMERIC_FIELDS = ("severity", "metric")
TEXT_FIELDS = ("bid", "reason", "scene", "org_id", "severity", "metric", "event_time")
COMPARISONS = ("=", "!=", "<>", "<", "<=", ">", ">=", "like")
ALARM_TYPE = "A_T_BASE_STATION"


def active_rules(rules: DataFrame, relations: DataFrame, identifications: DataFrame,
                 conditions: DataFrame) -> DataFrame:
    """Enabled rules with at least one relation, identification and condition."""
    related = relations.select(F.col("alarm_rule_id").alias("id")).distinct()
    n_ident = identifications.groupBy("alarm_rule_id").agg(F.count(F.lit(1)).alias("n_identifications"))
    n_cond = conditions.groupBy("alarm_rule_id").agg(F.count(F.lit(1)).alias("n_conditions"))
    on = rules.where(F.col("alarm_rule_status") == 1).join(related, "id", "left_semi")
    return (on.withColumnRenamed("id", "alarm_rule_id")
            .join(n_ident, "alarm_rule_id").join(n_cond, "alarm_rule_id")
            .select("alarm_rule_id", "alarm_rule_name", "alarm_rule_level", "alarm_content_expression",
                    "n_identifications", "n_conditions"))


def rule_programs(active: DataFrame, identifications: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per active rule: anchor identification, all identifications and condition groups."""
    ids = identifications.join(active.select("alarm_rule_id"), "alarm_rule_id", "left_semi")
    ident_arr = (ids.groupBy("alarm_rule_id")
                 .agg(F.sort_array(F.collect_list(F.struct(
                     F.col("id"), F.col("identification_field").alias("field"),
                     F.col("expression").alias("expr")))).alias("idents")))
    w = Window.partitionBy("alarm_rule_id").orderBy("id")
    conds = (conditions.join(active.select("alarm_rule_id"), "alarm_rule_id", "left_semi")
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_start", F.when((F.col("_rn") > 1) & (F.col("and_or") == 0), 1).otherwise(0))
             .withColumn("g", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    cond_struct = F.struct(
        F.col("id"), F.col("condition_field").alias("field"), F.col("comparison").alias("cmp"),
        # A backslash is an ordinary character in a rule's pattern.
        F.when(F.col("comparison") == "like", F.replace("expression", F.lit("\\"), F.lit("\\\\")))
        .otherwise(F.col("expression")).alias("lit"),
        F.col("expression").try_cast("double").alias("num"))
    groups = (conds.groupBy("alarm_rule_id", "g")
              .agg(F.sort_array(F.collect_list(cond_struct)).alias("conds"))
              .groupBy("alarm_rule_id")
              .agg(F.sort_array(F.collect_list(F.struct("g", "conds"))).alias("_gs"))
              .select("alarm_rule_id", F.transform("_gs", lambda x: x["conds"]).alias("groups")))
    return (active.join(ident_arr, "alarm_rule_id").join(groups, "alarm_rule_id")
            .withColumn("anchor_field", F.col("idents")[0]["field"])
            .withColumn("anchor_value", F.col("idents")[0]["expr"]))


def _condition_sql(c: str) -> str:
    num = (f"(CASE {c}.field " + " ".join(
        f"WHEN '{f}' THEN CAST(`{f}` AS DOUBLE)" for f in NUMERIC_FIELDS) + " END)")
    txt = f"try_element_at(_ev, {c}.field)"
    numeric = " ".join(
        f"WHEN '{op}' THEN {num} {'!=' if op == '<>' else op} {c}.num" for op in COMPARISONS if op != "like")
    text = " ".join(
        f"WHEN '{op}' THEN {txt} {'!=' if op == '<>' else op} {c}.lit" for op in COMPARISONS if op != "like")
    numeric_fields = ", ".join(f"'{f}'" for f in NUMERIC_FIELDS)
    return (f"coalesce(CASE WHEN {c}.field IN ({numeric_fields}) THEN "
            f"(CASE {c}.cmp {numeric} WHEN 'like' THEN CAST({num} AS STRING) LIKE {c}.lit END) "
            f"ELSE (CASE {c}.cmp {text} WHEN 'like' THEN {txt} LIKE {c}.lit END) END, false)")


def rule_predicate() -> Column:
    """True when the joined rule program holds for the event on the same row."""
    idents = "forall(idents, i -> coalesce(try_element_at(_ev, i.field) = i.expr, false))"
    groups = f"exists(groups, g -> forall(g, c -> {_condition_sql('c')}))"
    return F.expr(f"{idents} AND {groups}")


def match_rules(events: DataFrame, programs: DataFrame, keep: tuple[str, ...] = ("partition", "msg_offset"),
                text_fields: tuple[str, ...] = TEXT_FIELDS, max_broadcast_rows: int = 200_000) -> DataFrame:
    """One row per matching (event, rule), with the event columns and ``alarm_rule_id``.

    Numbers and times are compared with a rule's texts in their usual written form. Events are
    looked up only by the fields that rules are anchored on.
    """
    present = [f for f in text_fields if f in events.columns]
    ev_map = F.create_map(*[x for f in present for x in (F.lit(f), F.col(f).cast("string"))])
    anchors = {r[0] for r in programs.select("anchor_field").distinct().collect()}
    keyed = [f for f in present if f in anchors] or present[:1]
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("_f"), F.col(f).cast("string").alias("_v")) for f in keyed]))
    cols = list(dict.fromkeys([*keep, *events.columns]))
    staged = events.select(*cols, ev_map.alias("_ev"), pairs.alias("_p"))
    staged = staged.select(*cols, "_ev", F.col("_p._f").alias("_f"), F.col("_p._v").alias("_v"))
    rules = bounded_broadcast(programs.select(
        "alarm_rule_id", "anchor_field", "anchor_value", "idents", "groups"), max_broadcast_rows)
    joined = staged.join(rules, (F.col("_f") == F.col("anchor_field")) & (F.col("_v") == F.col("anchor_value")))
    return joined.where(rule_predicate()).select(*cols, "alarm_rule_id")


def alarm_id(*parts: Column) -> Column:
    """A stable 32-hex id from the given values (the same inputs give the same id)."""
    return F.substring(F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256), 1, 32)


def raise_alarms(matches: DataFrame, active: DataFrame, run_id: Column | str,
                 run_time: Column | None = None, group_keys=("bid", "reason", "scene"),
                 max_broadcast_rows: int = 200_000) -> DataFrame:
    """One alarm per rule and event group, with the group's match count.

    ``run_id`` (a batch or run identifier) enters the alarm id, so the same
    batch processed again yields the same ids.
    """
    run_id = F.lit(run_id) if isinstance(run_id, str) else run_id
    run_time = run_time if run_time is not None else F.current_timestamp()
    counts = matches.groupBy("alarm_rule_id", *group_keys).agg(F.count(F.lit(1)).alias("occur_count"))
    rules = bounded_broadcast(active.select("alarm_rule_id", "alarm_rule_name", "alarm_rule_level",
                                            "alarm_content_expression"), max_broadcast_rows)
    empty = F.lit("")
    return (counts.join(rules, "alarm_rule_id")
            .select(alarm_id(run_id, F.col("alarm_rule_id"), *[F.col(k) for k in group_keys]).alias("id"),
                    "alarm_rule_id", *group_keys, "occur_count",
                    F.col("alarm_rule_name").alias("alarm_title"),
                    F.col("alarm_rule_level").cast("string").alias("alarm_level"),
                    F.col("alarm_content_expression").alias("alarm_content"),
                    F.lit(ALARM_TYPE).alias("alarm_type"),
                    empty.alias("identification_field"), empty.alias("moid"),
                    empty.alias("area_type"), empty.alias("area_id"),
                    run_time.alias("merge_time"), run_time.alias("occur_time"), run_time.alias("create_time")))
