"""Micro-batch machinery: running steps per batch, de-duplication and keyed table versions.

``foreachBatch`` delivers each batch at least once: after a crash the last
batch is processed again with the same id. Every sink here is idempotent
per batch id (a batch writes its own folder in overwrite mode, or a table
version named by the batch id), so a replay leaves the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

MESSAGE_ID = ["topic", "partition", "msg_offset"]
_PARTITIONS = "spark.sql.shuffle.partitions"
#: State on the executors' disks instead of their heaps, committed as changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state may outgrow memory.

    Every batch commits each partition of the state, however little is in it, so there are no more
    partitions than cores. A stream keeps the settings it starts with, and one that restarts those of
    its checkpoint; the session gets its own back.
    """
    own = int(spark.conf.get(_PARTITIONS))
    conf = {**STATE_CONF, _PARTITIONS: str(min(own, spark.sparkContext.defaultParallelism))}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        return writer.start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def once_per_message(stream: DataFrame, redelivery_window: str | None = None,
                     event_time: str = "arrived_at") -> DataFrame:
    """Drop redelivered copies of a message across the whole stream.

    Without ``redelivery_window`` every message id seen is kept in the
    query's state (exact for any delay; see :func:`start_stateful`). With it, ids are kept only that long after the
    copy's ``event_time``, which bounds the state.
    """
    if redelivery_window:
        return stream.withWatermark(event_time, redelivery_window).dropDuplicatesWithinWatermark(MESSAGE_ID)
    return stream.dropDuplicates(MESSAGE_ID)


def process_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                    name: str | None = None, available_now: bool = True,
                    interval: str = "300 seconds", skip_empty: bool = True) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every (non-empty) micro-batch.

    The batch is persisted while ``fn`` runs so several sinks share one
    computation. ``available_now`` consumes what is there and stops;
    otherwise a processing-time trigger of ``interval`` runs until stopped.
    """
    own = stream.sparkSession.conf.get(_PARTITIONS)

    def run(batch: DataFrame, batch_id: int) -> None:
        # The batch's own joins and groups are dealt as in the session, not as the stream's state.
        conf = batch.sparkSession.conf
        state = conf.get(_PARTITIONS)
        conf.set(_PARTITIONS, own)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if skip_empty and batch.isEmpty():
                return
            fn(batch, batch_id)
        finally:
            batch.unpersist()
            conf.set(_PARTITIONS, state)

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return start_stateful(stream.sparkSession, w)


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers ``v=<n>`` under ``folder`` that finished writing."""
    jvm, path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``below`` if given), or None."""
    vs = [v for v in committed_versions(spark, folder) if below is None or v < below]
    return spark.read.parquet(f"{folder}/v={vs[-1]}") if vs else None


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write one table version; rewriting the same version replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/v={version}")
