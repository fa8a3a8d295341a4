"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it wrote, as Parquet in the shared checkpoint folder, so a
lost executor or a failed stage costs no earlier work. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm import personal_data, quality
from tidewater.llm.decontamination import decontaminate
from tidewater.llm.jaccard_join import jaccard_components, keep_one
from tidewater.llm.packing import pack_documents
from tidewater.llm.tokens import tokenizer_text
from tidewater.session import run_folder
from tidewater.sources.files import numbered

#: Documents that are less likely good than this go.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score(docs, model, name="_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: 0.8 of the five-word shingles or more in common.

    Document ids may repeat or be null, so rows are told apart by their place in the files.
    """
    rows = numbered(docs, "_row")
    return keep_one(rows, jaccard_components(rows, percent=80, size=5, id_column="_row"), "_row", first_by="doc_id").drop("_row")


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), remove="documents")


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and keep the stated length true."""
    clean = personal_data.redact(docs, personal_data.fit(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=1, size=4096, spaces="dropped")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", redacted_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
