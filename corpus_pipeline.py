"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns the documents that stay, with the columns they came
with. The last stage returns the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import chunks, credentials, packing, quality, queries, simhash
from reelstat.session import keep


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
OWN_COLUMNS = ("doc_id", "text", "n_chars")


def passing_columns(stage: Stage) -> Stage:
    """The stage with all other columns passed unchanged, whatever they are called.

    They bear neutral names while the stage works, so none can clash with a
    column that an operator adds.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in OWN_COLUMNS else f"passed_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return run_stage


@passing_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    field = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_verdict(docs, field).where("kept").select(docs.columns)


@passing_columns
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash.one_of_each_group(docs, shingle=3, radius=2).select(docs.columns)


@passing_columns
def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return _measured(chunks.remove_repeats(docs), docs.columns)


@passing_columns
def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a placeholder."""
    found = credentials.with_secrets(docs)
    clean = credentials.redact(F.col("text"), F.col("secrets"))
    return _measured(found.withColumn("text", clean), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay similar documents next to each other in sequences of at most 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their text's new length, and the given columns."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(columns)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("repeated passages", substring_dedup),
    ("secrets", secret_scan),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet``; each one's result is kept for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), "stage").df
    return STAGES[-1][1](spark, docs, sf_dir)
