"""Station alarm jobs: rules, matching, raised alarms and event-time views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import alarms as ops
from tidewater.plans.messages import ALARM_TOPIC, MESSAGE_ID, messages, of_topic, parse_station_lines, station_events
from tidewater.plans.tables import table
from tidewater.session import materialize, run_folder
from tidewater.sinks.files import write_parquet

RULE_TABLES = ("alarm_rules", "alarm_rule_relations", "alarm_rule_identifications", "alarm_rule_conditions")


def rule_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: table(spark, tables_dir, t) for t in RULE_TABLES}


def active_rules_of(t: dict[str, DataFrame]) -> DataFrame:
    return ops.active_rules(t["alarm_rules"], t["alarm_rule_relations"],
                            t["alarm_rule_identifications"], t["alarm_rule_conditions"])


def programs_of(t: dict[str, DataFrame], written: bool = False) -> tuple[DataFrame, DataFrame]:
    """The active rules and their programs; ``written`` computes each once, however often they are used."""
    keep = materialize if written else lambda rules: rules
    active = keep(active_rules_of(t))
    return active, keep(ops.rule_programs(active, t["alarm_rule_identifications"], t["alarm_rule_conditions"]))


def alarm_active_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled rules that have a relation, an identification and a condition."""
    return active_rules_of(rule_tables(spark, tables_dir))


def alarm_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (event, active rule) pair whose identifications and conditions hold."""
    _, programs = programs_of(rule_tables(spark, tables_dir))
    ev = station_events(spark, tables_dir)
    return ops.match_rules(ev, programs).select(
        "partition", "msg_offset", "alarm_rule_id", "bid", "reason", "scene")


def alarms_from_messages(msgs: DataFrame, rules: dict[str, DataFrame], run_id: str,
                         run_time=None) -> tuple[DataFrame, DataFrame]:
    """(alarms, quarantined lines) for station.alarm messages and the rule tables."""
    parsed = parse_station_lines(of_topic(msgs, ALARM_TOPIC), keep=MESSAGE_ID)
    events, rejects = (rows.dropDuplicates(list(MESSAGE_ID)) for rows in parsed)
    return alarms_from_events(events, *programs_of(rules), run_id, run_time), rejects


def alarms_from_events(events: DataFrame, active: DataFrame, programs: DataFrame, run_id: str, run_time=None) -> DataFrame:
    """The alarms that the active rules raise for parsed events, each of which comes once."""
    return ops.raise_alarms(ops.match_rules(events, programs, keep=("partition", "msg_offset")), active, run_id, run_time)


def station_alarm_engine(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         alarm_sink=None, rules: dict[str, DataFrame] | None = None,
                         out: str | None = None) -> DataFrame:
    """Match station alarm events against the active rules and raise one alarm per group.

    ``rules`` holds the four rule tables (for example read through
    :func:`tidewater.sources.jdbc.read_jdbc`); by default they are read
    from ``tables_dir``. Unparseable lines are written to
    ``<out>/quarantine`` and alarms appended to ``<out>/alarms`` (a fresh
    run folder by default); ``alarm_sink`` is then called with the alarm
    table when it is not empty (for example
    :func:`tidewater.sinks.jdbc.write_jdbc`).
    """
    run_id = run_id or uuid.uuid4().hex
    out = out or run_folder(spark, "station_alarm_engine")
    alarms, rejects = alarms_from_messages(messages(spark, tables_dir), rules or rule_tables(spark, tables_dir), run_id)
    write_parquet(rejects, f"{out}/quarantine")
    # The alarm table is appended once (nothing when no rule matched), then handed to the sink.
    if not write_parquet(alarms, f"{out}/alarms", materialize=True):
        return alarms
    written = spark.read.parquet(f"{out}/alarms")
    if alarm_sink is not None:
        alarm_sink(written)
    return written


def alarm_rule_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matched, stations and first/last event time for every active rule."""
    t = rule_tables(spark, tables_dir)
    active, programs = programs_of(t)
    ev = station_events(spark, tables_dir)
    hits = (ops.match_rules(ev, programs)
            .groupBy("alarm_rule_id")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("bid").alias("stations"),
                 F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))
    return (active.select("alarm_rule_id", "alarm_rule_name").join(hits, "alarm_rule_id", "left")
            .select("alarm_rule_id", "alarm_rule_name",
                    F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("stations", F.lit(0)).alias("stations"), "first_event", "last_event"))


def logical_regions(nodes: DataFrame) -> DataFrame:
    """One region per logical station id (the lowest node id wins if an id repeats)."""
    return (nodes.where(F.array_contains("labels", "BASE_STATION_LOGIC"))
            .groupBy("sys_moid")
            .agg(F.min_by("attr_region", "node_id").alias("region")))


def alarms_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raised alarms and occurrences per station region and alarm level."""
    alarms, _ = alarms_from_messages(messages(spark, tables_dir), rule_tables(spark, tables_dir), "per-region")
    per_bid = alarms.groupBy("bid", "alarm_level").agg(
        F.count(F.lit(1)).alias("alarms"), F.sum("occur_count").alias("occurrences"))
    regions = logical_regions(table(spark, tables_dir, "station_nodes"))
    return (per_bid.join(regions, per_bid.bid == regions.sys_moid, "left")
            .groupBy("region", "alarm_level")
            .agg(F.sum("alarms").alias("alarms"), F.sum("occurrences").cast("bigint").alias("occurrences")))


def rules_database_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled rules joined to their relation rows (the rule query, over stored tables)."""
    from tidewater.sources.jdbc import RULES_QUERY
    for name in ("alarm_rules", "alarm_rule_relations"):
        table(spark, tables_dir, name).createOrReplaceTempView(name)
    return spark.sql(RULES_QUERY)


def late_alarm_events(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Alarm events that arrived more than ``threshold_seconds`` after they happened."""
    ev = station_events(spark, tables_dir, keep=("partition", "msg_offset", "arrived_at"))
    lateness = F.floor((F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1_000_000))
    return (ev.select("partition", "msg_offset", "bid", "event_time", "arrived_at",
                      lateness.cast("bigint").alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))


def alarm_events_by_window(spark: SparkSession, tables_dir: str, width: str = "15 minutes") -> DataFrame:
    """Events, stations and the largest metric per reason and event-time window."""
    ev = station_events(spark, tables_dir)
    return (ev.groupBy(F.window("event_time", width).alias("w"), "reason")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("bid").alias("bids"),
                 F.max("metric").alias("max_metric"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reason", "events", "bids", "max_metric"))


def sessionize(ev: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 300) -> DataFrame:
    """Assign a session number per ``key``: a row less than the gap after the previous one joins it.

    Two levels keep a hot key from landing in one task: sessions are first
    cut inside (key, time bucket) (five minutes by default), then the
    partial sessions, far fewer than the rows, are stitched across bucket
    edges per key. Returns the partial
    sessions with ``session``, ``start``, ``end``, ``events`` and ``reasons``
    (the distinct ``reason`` values) for the caller to fold.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(ts)
    ev = ev.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    w1 = Window.partitionBy(key, "_bucket").orderBy("_us")
    prev = F.lag("_us").over(w1)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev >= gap), 1).otherwise(0))
    ev = ev.withColumn("_local", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    parts = (ev.groupBy(key, "_bucket", "_local")
             .agg(F.min("_us").alias("start"), F.max("_us").alias("end"),
                  F.count(F.lit(1)).alias("events"), F.collect_set("reason").alias("reasons")))
    w2 = Window.partitionBy(key).orderBy("start")
    prev_end = F.lag("end").over(w2)
    parts = parts.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") - prev_end >= gap), 1).otherwise(0))
    return parts.withColumn("session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))


def alarm_event_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per station, split at quiet gaps of ``gap_seconds``."""
    ev = station_events(spark, tables_dir).select("bid", "event_time", "reason")
    parts = sessionize(ev, "bid", "event_time", gap_seconds)
    return (parts.groupBy("bid", "session")
            .agg(F.min("start").alias("s"), F.max("end").alias("e"), F.sum("events").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"))
            .select("bid", F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros(F.col("e") + F.lit(gap_seconds * 1_000_000)).alias("session_end"),
                    F.col("events").cast("bigint").alias("events"), F.col("reasons").cast("bigint").alias("reasons")))


def asof_latest(events: DataFrame, readings: DataFrame, ev_key: str, ev_ts: str, rd_key: str,
                order_cols: tuple[str, ...], payload: tuple[str, ...], bucket_seconds: int = 300) -> DataFrame:
    """For each event, the reading of the same key with the greatest ``order_cols`` not after the event.

    ``order_cols`` starts with the reading time; later columns break ties.
    Work is split by (key, time bucket): inside a bucket a running maximum
    over events and readings in time order finds the latest reading of that
    bucket; the latest reading of earlier buckets comes from a per-(key,
    bucket) summary, a table of key-buckets rather than rows. A hot key is
    therefore spread over its buckets (five minutes by default). Returns the
    event columns plus a struct ``_best``.
    """
    span = bucket_seconds * 1_000_000
    best = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in payload])
    ev_struct = F.struct(*[F.col(c) for c in events.columns])
    rd = readings.select(F.col(rd_key).alias("_k"), *order_cols, *payload)
    rd = rd.withColumn("_t", F.unix_micros(order_cols[0])).withColumn("_b", F.floor(F.col("_t") / span))
    r_type = rd.select(best.alias("_r")).schema["_r"].dataType
    e_type = events.select(ev_struct.alias("_e")).schema["_e"].dataType
    rd = rd.select("_k", "_b", "_t", F.lit(0).alias("_is_ev"), best.alias("_r"), F.lit(None).cast(e_type).alias("_e"))
    e = events.select(F.col(ev_key).alias("_k"), F.unix_micros(ev_ts).alias("_t"), ev_struct.alias("_e"))
    e = e.select("_k", F.floor(F.col("_t") / span).alias("_b"), "_t", F.lit(1).alias("_is_ev"),
                 F.lit(None).cast(r_type).alias("_r"), "_e")
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_is_ev")
         .rowsBetween(Window.unboundedPreceding, 0))
    local = (rd.unionByName(e).withColumn("_local", F.max("_r").over(w))
             .where(F.col("_is_ev") == 1).select("_k", "_b", "_e", "_local"))
    day = rd.groupBy("_k", "_b").agg(F.max("_r").alias("_day_best"))
    marks = e.select("_k", "_b").distinct().withColumn("_day_best", F.lit(None).cast(r_type))
    wd = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    prior = (day.unionByName(marks).withColumn("_prior", F.max("_day_best").over(wd))
             .groupBy("_k", "_b").agg(F.max("_prior").alias("_prior")))
    return (local.join(prior, ["_k", "_b"], "left")
            .select("_e.*", F.greatest("_local", "_prior").alias("_best")))


def alarm_temperature_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alarm event with its station's latest temperature reading at or before the event."""
    ev = station_events(spark, tables_dir).select("partition", "msg_offset", "bid", "event_time")
    rd = table(spark, tables_dir, "site_readings").where(F.col("kpi") == "temp_c")
    out = asof_latest(ev, rd, "bid", "event_time", "moid", ("d", "loaded_at", "reading_id"), ("value",))
    return out.select(
        "partition", "msg_offset", "bid", "event_time", F.col("_best.reading_id").alias("reading_id"),
        F.col("_best.d").alias("reading_time"), F.col("_best.value").alias("temp_c"))


EVENTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT partition, msg_offset, arrived_at, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM topic_messages WHERE topic = 'station.alarm' AND value IS NOT NULL
)"""

STATION_EVENTS_SQL = f"""
WITH s AS ({EVENTS_SQL}), t AS (
  SELECT partition, msg_offset, arrived_at, f[1] AS bid, f[2] AS reason, f[3] AS scene,
         f[4] AS sev, f[5] AS met, f[6] AS et, f[7] AS org_id, len(f) AS n,
         regexp_replace(value, ',+$', '') = '' AS blank
  FROM s
), u AS (
  SELECT *, TRY_CAST(trim(sev) AS INTEGER) AS sev_n, TRY_CAST(trim(met) AS DOUBLE) AS met_n,
         TRY_STRPTIME(et, '%Y-%m-%d %H:%M:%S') AS event_time
  FROM t WHERE NOT blank AND n >= 7
)
SELECT partition, msg_offset, arrived_at, bid, reason, scene,
       CASE WHEN trim(sev) = '' THEN NULL ELSE sev_n END AS severity,
       CASE WHEN trim(met) = '' THEN NULL ELSE met_n END AS metric,
       event_time, org_id
FROM u
WHERE (trim(sev) = '' OR sev_n IS NOT NULL) AND (trim(met) = '' OR met_n IS NOT NULL)
  AND event_time IS NOT NULL
"""

ACTIVE_RULES_SQL = """
SELECT r.id AS alarm_rule_id, r.alarm_rule_name, r.alarm_rule_level, r.alarm_content_expression,
       (SELECT count(*) FROM alarm_rule_identifications i WHERE i.alarm_rule_id = r.id) AS n_identifications,
       (SELECT count(*) FROM alarm_rule_conditions c WHERE c.alarm_rule_id = r.id) AS n_conditions
FROM alarm_rules r
WHERE r.alarm_rule_status = 1
  AND EXISTS (SELECT 1 FROM alarm_rule_relations x WHERE x.alarm_rule_id = r.id)
  AND EXISTS (SELECT 1 FROM alarm_rule_identifications i WHERE i.alarm_rule_id = r.id)
  AND EXISTS (SELECT 1 FROM alarm_rule_conditions c WHERE c.alarm_rule_id = r.id)
"""

RULE_MATCHES_SQL = f"""
WITH ev AS ({STATION_EVENTS_SQL}),
ar AS ({ACTIVE_RULES_SQL}),
pairs AS (SELECT e.*, a.alarm_rule_id FROM ev e CROSS JOIN ar a),
idok AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (
    SELECT 1 FROM alarm_rule_identifications i
    WHERE i.alarm_rule_id = p.alarm_rule_id AND NOT COALESCE(
      CASE i.identification_field WHEN 'bid' THEN p.bid = i.expression WHEN 'reason' THEN p.reason = i.expression
        WHEN 'scene' THEN p.scene = i.expression WHEN 'org_id' THEN p.org_id = i.expression END, false))
),
c1 AS (SELECT *, row_number() OVER (PARTITION BY alarm_rule_id ORDER BY id) AS rn FROM alarm_rule_conditions),
c2 AS (SELECT *, sum(CASE WHEN rn > 1 AND and_or = 0 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY alarm_rule_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS g FROM c1),
ev_c AS (
  SELECT p.partition, p.msg_offset, p.alarm_rule_id, c.g,
    COALESCE(CASE
      WHEN c.condition_field IN ('severity', 'metric') THEN (
        CASE c.comparison
          WHEN '=' THEN nv = TRY_CAST(c.expression AS DOUBLE) WHEN '!=' THEN nv <> TRY_CAST(c.expression AS DOUBLE)
          WHEN '<>' THEN nv <> TRY_CAST(c.expression AS DOUBLE) WHEN '<' THEN nv < TRY_CAST(c.expression AS DOUBLE)
          WHEN '<=' THEN nv <= TRY_CAST(c.expression AS DOUBLE) WHEN '>' THEN nv > TRY_CAST(c.expression AS DOUBLE)
          WHEN '>=' THEN nv >= TRY_CAST(c.expression AS DOUBLE) END)
      ELSE (
        CASE c.comparison
          WHEN '=' THEN tv = c.expression WHEN '!=' THEN tv <> c.expression WHEN '<>' THEN tv <> c.expression
          WHEN '<' THEN tv < c.expression WHEN '<=' THEN tv <= c.expression WHEN '>' THEN tv > c.expression
          WHEN '>=' THEN tv >= c.expression WHEN 'like' THEN tv LIKE c.expression END)
    END, false) AS ok
  FROM (SELECT p.*, c.* FROM idok p JOIN c2 c USING (alarm_rule_id)) p
  JOIN c2 c ON c.id = p.id,
  LATERAL (SELECT CASE p.condition_field WHEN 'severity' THEN CAST(p.severity AS DOUBLE)
                    WHEN 'metric' THEN p.metric END AS nv,
                  CASE p.condition_field WHEN 'bid' THEN p.bid WHEN 'reason' THEN p.reason
                    WHEN 'scene' THEN p.scene WHEN 'org_id' THEN p.org_id END AS tv)
),
grp AS (SELECT partition, msg_offset, alarm_rule_id, g, bool_and(ok) AS all_ok FROM ev_c GROUP BY ALL),
hit AS (SELECT partition, msg_offset, alarm_rule_id FROM grp GROUP BY ALL HAVING bool_or(all_ok))
SELECT h.partition, h.msg_offset, h.alarm_rule_id, e.bid, e.reason, e.scene, e.event_time
FROM hit h JOIN ev e USING (partition, msg_offset)
"""

ALARM_GROUPS_SQL = f"""
WITH m AS ({RULE_MATCHES_SQL})
SELECT m.alarm_rule_id, bid, reason, scene, count(*) AS occur_count, r.alarm_rule_name AS alarm_title,
       CAST(r.alarm_rule_level AS VARCHAR) AS alarm_level, r.alarm_content_expression AS alarm_content,
       'A_T_BASE_STATION' AS alarm_type, '' AS identification_field, '' AS moid, '' AS area_type, '' AS area_id
FROM m JOIN alarm_rules r ON r.id = m.alarm_rule_id
GROUP BY m.alarm_rule_id, bid, reason, scene, r.alarm_rule_name, r.alarm_rule_level, r.alarm_content_expression
"""

RULE_HIT_SUMMARY_SQL = f"""
WITH m AS ({RULE_MATCHES_SQL}), ar AS ({ACTIVE_RULES_SQL})
SELECT ar.alarm_rule_id, ar.alarm_rule_name, count(m.msg_offset) AS events,
       count(DISTINCT m.bid) AS stations, min(m.event_time) AS first_event, max(m.event_time) AS last_event
FROM ar LEFT JOIN m USING (alarm_rule_id) GROUP BY ar.alarm_rule_id, ar.alarm_rule_name
"""

ALARMS_PER_REGION_SQL = f"""
WITH a AS ({ALARM_GROUPS_SQL}),
n AS (SELECT sys_moid, attr_region AS region FROM (
        SELECT *, row_number() OVER (PARTITION BY sys_moid ORDER BY node_id) AS rn FROM station_nodes
        WHERE list_contains(labels, 'BASE_STATION_LOGIC')) WHERE rn = 1)
SELECT n.region, a.alarm_level, count(*) AS alarms, CAST(sum(occur_count) AS BIGINT) AS occurrences
FROM a LEFT JOIN n ON n.sys_moid = a.bid GROUP BY 1, 2
"""

RULES_FETCH_SQL = """
SELECT r.id, r.aggregate_occur_count, r.alarm_content_expression, r.alarm_rule_level,
       r.alarm_rule_name, r.occur_count
FROM alarm_rules r JOIN alarm_rule_relations rel ON r.id = rel.alarm_rule_id
WHERE r.alarm_rule_status = 1
"""

LATE_EVENTS_SQL = f"""
WITH e AS ({STATION_EVENTS_SQL})
SELECT partition, msg_offset, bid, event_time, arrived_at,
       CAST(floor(epoch_us(arrived_at) / 1e6 - epoch_us(event_time) / 1e6) AS BIGINT) AS lateness_seconds
FROM e WHERE epoch_us(arrived_at) - epoch_us(event_time) > CAST(3600000000 AS BIGINT)
"""

EVENTS_BY_WINDOW_SQL = f"""
WITH e AS ({STATION_EVENTS_SQL})
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end,
       reason, count(*) AS events, count(DISTINCT bid) AS bids, max(metric) AS max_metric
FROM e GROUP BY 1, 2, 3
"""

EVENT_SESSIONS_SQL = f"""
WITH e AS ({STATION_EVENTS_SQL}),
l AS (SELECT bid, event_time, reason,
             lag(event_time) OVER (PARTITION BY bid ORDER BY event_time) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY bid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT bid, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT reason) AS reasons
FROM s GROUP BY bid, sid
"""

TEMPERATURE_ASOF_SQL = f"""
WITH e AS ({STATION_EVENTS_SQL}),
r AS (SELECT * FROM site_readings WHERE kpi = 'temp_c'),
c AS (
  SELECT e.partition, e.msg_offset, e.bid, e.event_time, r.reading_id, r.d, r.value,
         row_number() OVER (PARTITION BY e.partition, e.msg_offset
                            ORDER BY r.d DESC NULLS LAST, r.loaded_at DESC NULLS LAST, r.reading_id DESC NULLS LAST) AS rn
  FROM e LEFT JOIN r ON r.moid = e.bid AND r.d <= e.event_time
)
SELECT partition, msg_offset, bid, event_time, reading_id, d AS reading_time, value AS temp_c FROM c WHERE rn = 1
"""


ALARM_RULE_MATCHES_SQL = f"""
SELECT partition, msg_offset, alarm_rule_id, bid, reason, scene FROM ({RULE_MATCHES_SQL})
"""
