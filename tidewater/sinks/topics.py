"""Topic sink: rows as keyless JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, topic: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(topic, value)`` per row: the row as a JSON object, null columns left out, no key."""
    columns = list(columns or df.columns)
    return df.select(F.lit(topic).alias("topic"), F.to_json(F.struct(*columns)).alias("value"))


def send(messages: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Send ``(topic, value)`` rows to the broker (needs the Kafka connector).

    The producer batches sends per partition and does not wait on each
    message.
    """
    (messages.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).options(**options).save())


def write_outbox(messages: DataFrame, path: str, materialize: bool = False) -> bool:
    """File form of a topic send: ``(topic, value)`` rows appended as Parquet under ``topic=<name>``.

    A relay (or a stream reading the folder) forwards them to the broker;
    empty input writes nothing. Set ``materialize`` when the messages are
    expensive to compute.
    """
    from tidewater.sinks.files import write_parquet
    return write_parquet(messages.select("topic", "value"), path, partition_by=("topic",), materialize=materialize)
