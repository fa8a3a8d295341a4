"""Search-index sink: documents to an index, or as bulk-load files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sinks.files import write_text


def bulk_lines(docs: DataFrame, index: str, id_col: str, doc_col: str = "doc") -> DataFrame:
    """Bulk-load text: an action line naming index and id, then the document line, per row."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).cast("string").alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col(doc_col)).alias("value"))


def write_bulk_files(docs: DataFrame, path: str, index: str, id_col: str, doc_col: str = "doc") -> bool:
    """Write bulk-load files for ``index``; empty input writes nothing."""
    return write_text(bulk_lines(docs, index, id_col, doc_col), path)


def write_index(df: DataFrame, resource: str, **options: str) -> None:
    """Index each row as a document through the search connector (needs its jar)."""
    df.write.format("org.elasticsearch.spark.sql").options(**options).mode("append").save(resource)
