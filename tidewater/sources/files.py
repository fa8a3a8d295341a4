"""File sources: Parquet tables registered as views, and rows numbered by their place in the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Load a Parquet path and, if ``view`` is given, (re)register it under that name."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a job wrote under ``path``, or no rows of that schema if it had nothing to write."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows with a number of their own, from their file and their place in it.

    The number is the same each time the rows are read, so nothing has to be written to keep it.
    ``rows`` have to come straight from Parquet files, at most filtered.
    """
    paths = sorted(r[0] for r in rows.select("_metadata.file_path").distinct().collect())
    files = rows.sparkSession.createDataFrame(list(enumerate(paths)), "_file long, _path string")
    placed = rows.select("*", F.col("_metadata.file_path").alias("_of"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(files), F.col("_of") == F.col("_path")) \
        .select(*(rows[c] for c in rows.columns), (F.shiftleft("_file", 40) + F.col("_place")).alias(name))
