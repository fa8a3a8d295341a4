"""The jobs on text and vector tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm import personal_data, quality
from tidewater.llm.decontamination import find_benchmark
from tidewater.llm.jaccard_join import jaccard_components
from tidewater.llm.near_vectors import near_vectors
from tidewater.llm.packing import pack_documents
from tidewater.llm.ranked_search import ranked_search
from tidewater.llm.repeated_strings import remove_repeated_strings
from tidewater.llm.repeated_windows import remove_repeated_windows
from tidewater.llm.sharding import shard_documents
from tidewater.llm.token_files import read_token_files, write_token_files
from tidewater.llm.tokens import tokenizer_text
from tidewater.session import run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every word that an earlier window of 20 equal words covers; report what is left of each document."""
    cut = remove_repeated_windows(table(spark, tables_dir, "documents"), size=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every byte that lies in a 50-byte string of an earlier document; report what is left of each document."""
    cut = remove_repeated_strings(table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("content", 256).alias("kept_sha256"))


def documents_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 8 equal shards by their id, and again with a ninth shard added."""
    placed = shard_documents(table(spark, tables_dir, "documents"), weights=(1.0,) * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_as_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    path = run_folder(spark, "token_files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_text("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_passages_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the words of each document that lie in a 10-word window of a benchmark item, and the items found."""
    found = find_benchmark(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), size=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_vectors_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is 0.93 or more, and keep the first of each component."""
    return near_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn text quality from four fifths of the labels and score every document."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = quality.score(docs, quality.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer_text("word_bpe_49k.json"), end_id=1, size=4096, spaces="dropped")
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copies_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose 4-word shingles overlap by 85 percent or more."""
    return jaccard_components(table(spark, tables_dir, "documents"), percent=85, size=4)


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data in every document: valid matches by kind, and all spans with those that the model adds."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    counts = [count(number, kind) for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("base_spans")), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"))


def benchmark_searched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best."""
    return ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), top=10)
