"""Ready-to-run jobs over a corpus folder, one function of (spark, folder) each.

The folder holds ``documents.parquet`` (doc_id, text and more) and, where named,
``labels.parquet`` and ``conversations.parquet``. Tokenizer files come from the
folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    bpe,
    chat,
    chunks,
    credentials,
    fingerprints,
    hmm,
    packing,
    quality,
    sharding,
    simhash,
    suffixes,
)
from reelstat.llm.expressions import whole

SHARDS = 40


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and its edited form, their likeness, and the text's distinct shingles."""
    found = fingerprints.edited_fingerprints(_documents(spark, folder).select("doc_id", "text"))

    def written(sketch: str) -> Column:
        return F.array_join(F.col(sketch).cast("array<string>"), " ")

    return found.select(
        "doc_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written("sketch").alias("fingerprint"),
        written("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        fingerprints.containment(F.col("sketch"), F.col("edited_sketch")).alias("inside_edited"),
        fingerprints.distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from each participant's point of view."""
    return chat.rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every text's ids and of the text decoded from them."""
    docs = _documents(spark, folder).select("doc_id", "text")
    tokens = bpe.with_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of sequences of at most 1024 tokens."""
    return _pieces(_documents(spark, folder))


def _pieces(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, after a uniform shuffle into 40 shards."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(whole("text")) + 16).cast("bigint").alias("size"),
        F.crc32(whole("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sequence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and word-frequency scores of every text, a seventh of them held out."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = _documents(spark, folder).select("doc_id", "text", (remainder == 2).alias("held_out"))
    return hmm.score(docs, "held_out")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per passage that a document copies from another, or repeats itself."""
    docs = chunks.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", F.explode("repeats").alias("repeat")).select("doc_id", "repeat.*")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every text."""
    docs = credentials.with_secrets(_documents(spark, folder).select("doc_id", "text"))
    linked = credentials.KINDS.index("linked")

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    certain = F.filter("secrets", lambda s: s["kind"] != linked)
    return docs.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(credentials.listed(certain), 256).alias("base_sha256"),
        credentials.listed(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, folder), shingle=3, radius=2)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the plain rules, and the decision, for every document."""
    docs = _documents(spark, folder).select("doc_id", "text")
    field = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.with_verdict(docs, field).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "content_share",
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every text occur earlier in strings of 100, and the digest of the rest."""
    docs = suffixes.remove_repeated_windows(_documents(spark, folder).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.octet_length(whole("text")).cast("bigint").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
