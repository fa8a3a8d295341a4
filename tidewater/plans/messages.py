"""Stream messages: loading, de-duplication and the two payload parsers.

Messages carry ``topic, partition, msg_offset, msg_key, value, arrived_at``.
Delivery is at-least-once, so a message identity is ``(topic, partition,
msg_offset)`` and a redelivered copy is an identical row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.records import Field, Parsed, bind_lines, parse_json_lines, parse_lines, split_bound
from tidewater.plans.tables import table
from tidewater.session import run_folder
from tidewater.sinks.files import write_parquet

MESSAGE_ID = ("topic", "partition", "msg_offset")

FLOW_TOPIC = "net.flow"
ALARM_TOPIC = "station.alarm"
KV_TOPIC = "ops.kv"

# The station alarm line: bid,reason,scene,severity,metric,event_time,org_id
STATION_FIELDS = (
    Field("bid"),
    Field("reason"),
    Field("scene"),
    Field("severity", "int", empty_is_null=True),
    Field("metric", "double", empty_is_null=True),
    Field("event_time", "timestamp", fmt="yyyy-MM-dd HH:mm:ss"),
    Field("org_id"),
)

# The flow record: (JSON name, column name, type)
FLOW_FIELDS = (
    ("sourceAddress", "source_address", "string"),
    ("targetAddress", "target_address", "string"),
    ("sourcePort", "source_port", "int"),
    ("targetPort", "target_port", "int"),
    ("transportProto", "transport_proto", "string"),
    ("applicationProto", "application_proto", "string"),
    ("packageCount", "package_count", "int"),
    ("packageSize", "package_size", "bigint"),
)

FLOW_KEY = ("source_address", "target_address", "source_port", "target_port",
            "transport_proto", "application_proto")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "topic_messages")


def unique_messages(df: DataFrame) -> DataFrame:
    """Each message once: redelivered copies are identical rows with the same identity."""
    return df.dropDuplicates(list(MESSAGE_ID))


def of_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.where(F.col("topic") == F.lit(topic))


def parse_station_lines(df: DataFrame, keep=("partition", "msg_offset"), strict: bool = False) -> Parsed:
    """Typed alarm events from station.alarm lines; bad lines go to ``rejects``."""
    return parse_lines(df, STATION_FIELDS, value="value", sep=",", keep=keep, strict=strict)


def bind_station_lines(df: DataFrame) -> DataFrame:
    """station.alarm messages with their typed fields and what is wrong with them, to be split by :func:`bound_station_lines`."""
    return bind_lines(df, STATION_FIELDS, keep=MESSAGE_ID)


def bound_station_lines(bound: DataFrame, keep=("partition", "msg_offset")) -> Parsed:
    """Alarm events and bad lines among bound messages."""
    return split_bound(bound, STATION_FIELDS, keep=keep)


def parse_flows(df: DataFrame, keep=("partition", "msg_offset")) -> DataFrame:
    """Flow records from net.flow JSON payloads, with a ``corrupt`` marker column."""
    return parse_json_lines(df, FLOW_FIELDS, value="value", keep=keep, corrupt="corrupt")


def once_parsed(rows: DataFrame) -> DataFrame:
    """Parsed rows of one topic, each message once.

    Redelivered copies are identical, so they parse to identical rows; the
    de-duplication therefore runs after parsing and shuffles the narrow
    typed record instead of the raw payload text.
    """
    return rows.dropDuplicates(["partition", "msg_offset"])


def station_events(spark: SparkSession, tables_dir: str, keep=("partition", "msg_offset")) -> DataFrame:
    """Alarm events, each message once, bad lines left out."""
    keep = tuple(dict.fromkeys(("partition", "msg_offset", *keep)))
    msgs = of_topic(messages(spark, tables_dir), ALARM_TOPIC)
    return once_parsed(parse_station_lines(msgs, keep=keep).rows)


def flows(spark: SparkSession, tables_dir: str, keep=("partition", "msg_offset")) -> DataFrame:
    """Well-formed flow records, each message once."""
    keep = tuple(dict.fromkeys(("partition", "msg_offset", *keep)))
    msgs = of_topic(messages(spark, tables_dir), FLOW_TOPIC)
    good = parse_flows(msgs, keep=(*keep, "value")).where(F.col("corrupt").isNull() & F.col("value").isNotNull())
    return once_parsed(good.drop("corrupt", "value"))


def quarantined(parsed: Parsed, out: str) -> DataFrame:
    """Append the rejected records to ``out``/quarantine and go on with the good ones."""
    write_parquet(parsed.rejects, f"{out}/quarantine")
    return parsed.rows


def station_lines_parse(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed alarm event rows from every station.alarm message line, copies included.

    Bad lines are written to ``out``/quarantine with the message they came in.
    """
    msgs = of_topic(messages(spark, tables_dir), ALARM_TOPIC)
    parsed = parse_station_lines(msgs, keep=MESSAGE_ID)
    return quarantined(parsed, out or run_folder(spark, "station_lines_parse")).drop("topic")


def flow_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every net.flow payload bound to the eight-field flow record, with a corrupt marker."""
    return parse_flows(of_topic(messages(spark, tables_dir), FLOW_TOPIC))


def message_redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows, distinct messages and repeats per topic and partition."""
    per_message = (messages(spark, tables_dir)
                   .groupBy("topic", "partition", "msg_offset")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")))
    return (per_message.groupBy("topic", "partition")
            .agg(F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("distinct_messages"),
                 F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
            .select("topic", "partition", "delivered", "distinct_messages",
                    (F.col("delivered") - F.col("distinct_messages")).alias("repeats"),
                    "first_arrival", "last_arrival"))


def messages_parquet_view(spark: SparkSession, tables_dir: str, view: str = "messages") -> DataFrame:
    """Register the stored message table as a view and return the view."""
    from tidewater.sources.files import read_parquet
    read_parquet(spark, f"{tables_dir.rstrip('/')}/topic_messages.parquet", view)
    return spark.table(view)


STATION_LINES_SQL = r"""
WITH s AS (
  SELECT partition, msg_offset, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM topic_messages WHERE topic = 'station.alarm' AND value IS NOT NULL
), t AS (
  SELECT partition, msg_offset, f[1] AS bid, f[2] AS reason, f[3] AS scene,
         f[4] AS sev, f[5] AS met, f[6] AS et, f[7] AS org_id, len(f) AS n,
         regexp_replace(value, ',+$', '') = '' AS blank
  FROM s
), u AS (
  SELECT *, TRY_CAST(trim(sev) AS INTEGER) AS severity, TRY_CAST(trim(met) AS DOUBLE) AS metric,
         TRY_STRPTIME(et, '%Y-%m-%d %H:%M:%S') AS event_time
  FROM t WHERE NOT blank AND n >= 7
)
SELECT partition, msg_offset, bid, reason, scene,
       CASE WHEN trim(sev) = '' THEN NULL ELSE severity END AS severity,
       CASE WHEN trim(met) = '' THEN NULL ELSE metric END AS metric,
       event_time, org_id
FROM u
WHERE (trim(sev) = '' OR severity IS NOT NULL)
  AND (trim(met) = '' OR metric IS NOT NULL)
  AND event_time IS NOT NULL
"""

MESSAGE_REDELIVERY_SQL = """
SELECT topic, partition, count(*) AS delivered,
       count(DISTINCT msg_offset) AS distinct_messages,
       count(*) - count(DISTINCT msg_offset) AS repeats,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM topic_messages GROUP BY topic, partition
"""
