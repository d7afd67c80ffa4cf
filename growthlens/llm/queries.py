"""Ready-to-run corpus jobs over a folder of tables.

Each job takes a session and the folder, reads its tables whole, and
returns one row per document or page with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import (
    bpe,
    conversation_repair,
    decontamination,
    jaccard_join,
    language_model,
    lexical_search,
    line_dedup,
    lz_fingerprint,
    packing,
    sharding,
    suffix_dedup,
    toxicity,
    url_filter,
)

SITE_RULES = (
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), vocabulary)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 shards, and say where a 41st would move it."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), [1.0] * 40)
    return placed.withColumn("law", F.lit("key"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules on its own and its other addresses."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages), SITE_RULES)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels.

    The remaining fifth is held out, so that its labels can judge the scores.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.with_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited text and the next document."""
    return lz_fingerprint.compare_with_successors(_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_documents(
        _table(spark, folder, "documents"), F.coalesce(held_out, F.lit(False)))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with its edit distance."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(documents, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(documents).select(
        "doc_id", "n_removed", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 100 bytes that have occurred before."""
    return suffix_dedup.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of every document lies in training sequences of up to 4,096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_repairs(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Faults and repair of every conversation named in ``known``; one without rows is empty and sound."""
    report = conversation_repair.repair_report(rows)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = known.select(F.col("conv_id").alias("known_id")).distinct()
    return every.join(report, F.col("known_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("known_id").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
