"""Prepare a text corpus for training: filter, deduplicate, clean and pack the documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last return documents with their columns unchanged in name, type and order.
``run`` writes every stage as Parquet in the shared scratch folder, so a lost
executor never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.llm.byte_repeats import drop_repeated_bytes
from lottomart.llm.near_duplicates import drop_near_duplicates
from lottomart.llm.packing import packed_texts
from lottomart.llm.secrets import redact_secrets
from lottomart.llm.toxicity import labelled_documents, toxicity_scores
from lottomart.sources.workspace import scratch_path

REJECT_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below REJECT_SCORE by labelled examples of the whole corpus."""
    examples = labelled_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity_scores(docs, examples, keep=docs.columns).where(F.col("score") < REJECT_SCORE).select([F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more; those without words all stay."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the strings of 100 bytes or more that also occur earlier."""
    return drop_repeated_bytes(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all texts with their places in training sequences of several lengths."""
    return packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces with their texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
