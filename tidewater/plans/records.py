"""Schemaless record jobs over stream payloads, SQL view chains and user record code."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.records import key_lines, lines_to_maps, map_keys_of, map_record, maps_to_rows
from tidewater.operators.sql import sql_view
from tidewater.plans.messages import ALARM_TOPIC, KV_TOPIC, MESSAGE_ID, messages, of_topic, quarantined
from tidewater.session import run_folder


def kv_lines_to_maps(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """ops.kv lines as maps naming their first two fields key0 and key1; other lines go to ``out``/quarantine."""
    msgs = of_topic(messages(spark, tables_dir), KV_TOPIC)
    parsed = lines_to_maps(msgs, ("key0", "key1"), keep=MESSAGE_ID)
    return quarantined(parsed, out or run_folder(spark, "kv_lines_to_maps")).drop("topic")


def maps_to_columns(spark: SparkSession, tables_dir: str, view: str = "kv_records") -> DataFrame:
    """The key0/key1 records with one text column per map key and key1 as a number."""
    maps = kv_lines_to_maps(spark, tables_dir)
    keys = sorted({"key0", "key1", *map_keys_of(maps)})
    out = maps_to_rows(maps, keys, keep=("partition", "msg_offset"))
    whole = F.when(F.trim("key1").rlike(r"^[-+]?\d+$"), F.trim("key1").try_cast("bigint"))
    out = out.withColumn("key1_num", whole)
    out.createOrReplaceTempView(view)
    return spark.table(view)


def alarm_lines_keyed(spark: SparkSession, tables_dir: str, index: int = 6, sep: str = ",",
                      out: str | None = None) -> DataFrame:
    """station.alarm lines keyed by one comma-separated field; lines without it go to ``out``/quarantine."""
    msgs = of_topic(messages(spark, tables_dir), ALARM_TOPIC).where(F.col("value").isNotNull())
    return quarantined(key_lines(msgs, index, sep, keep=MESSAGE_ID), out or run_folder(spark, "alarm_lines_keyed"))


#: Alarm lines as fields, then lines and messages of each hour and tidied reason.
ALARM_REASON_STEPS = {
    "alarm_fields": """
        SELECT partition, msg_offset, arrived_at, split(value, ',') AS f
        FROM messages WHERE topic = 'station.alarm' AND value IS NOT NULL""",
    "alarm_reason_hours": """
        SELECT date_trunc('hour', arrived_at) AS hour, trim(lower(get(f, 1))) AS reason,
               count(*) AS lines, count(DISTINCT partition, msg_offset) AS messages
        FROM alarm_fields GROUP BY 1, 2""",
}


def sql_view_chain(spark: SparkSession, tables_dir: str, steps: Mapping[str, str] = ALARM_REASON_STEPS) -> DataFrame:
    """Run the user's SQL step by step and return the last result.

    ``steps`` maps each new view to its SQL, which may read ``messages`` and all earlier views.
    """
    messages(spark, tables_dir).createOrReplaceTempView("messages")
    for view, sql in steps.items():
        result = sql_view(spark, sql, view)
    return result


def alarm_row(line: str | None) -> dict:
    """User code, line to row: station, tidied reason and number of fields."""
    fields = (line or "").split(",")
    return {"bid": fields[0] or None, "reason": fields[1].strip().lower() if len(fields) > 1 else None, "fields": len(fields)}


def alarm_map(line: str | None) -> dict[str, str]:
    """User code, line to map: what the line says besides station and reason, by its place."""
    return {f"field{i}": text for i, text in enumerate((line or "").split(",")) if i > 1 and text}


def reason_map(row: Mapping) -> dict[str, str]:
    """User code, row to map: the words of an alarm's reason."""
    return {word: row["bid"] or "" for word in (row["reason"] or "").split("_") if word}


def number_vector(entries: dict[str, str]) -> list[float]:
    """User code, map to vector: all entries that are plain numbers, by name."""
    return [float(text) for _, text in sorted(entries.items()) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)]


def user_record_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm lines through user code of all four kinds: line to row, line to map, row to map, map to vector."""
    row = map_record(alarm_row, "bid string, reason string, fields int")
    maps, words, vector = map_record(alarm_map, "map<string, string>"), map_record(reason_map, "map<string, string>"), map_record(number_vector, "array<double>")
    lines = of_topic(messages(spark, tables_dir), ALARM_TOPIC)
    made = lines.select("partition", "msg_offset", row("value").alias("row"), maps("value").alias("entries"))
    return made.select("partition", "msg_offset", "row.*", "entries", words("row").alias("reason_words"), vector("entries").alias("numbers"))


KV_MAPS_SQL = """
WITH s AS (
  SELECT partition, msg_offset, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM topic_messages WHERE topic = 'ops.kv' AND value IS NOT NULL
)
SELECT partition, msg_offset, f[1] AS key0, f[2] AS key1 FROM s
WHERE regexp_replace(value, ',+$', '') <> '' AND len(f) >= 2
"""

MAPS_TO_COLUMNS_SQL = f"""
SELECT partition, msg_offset, key0, key1,
       CASE WHEN regexp_full_match(trim(key1), '[-+]?\\d+') THEN TRY_CAST(trim(key1) AS BIGINT) END AS key1_num
FROM ({KV_MAPS_SQL})
"""

ALARM_LINES_KEYED_SQL = """
WITH s AS (
  SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM topic_messages WHERE topic = 'station.alarm' AND value IS NOT NULL
)
SELECT f[7] AS key, value FROM s WHERE regexp_replace(value, ',+$', '') <> '' AND len(f) >= 7
"""
