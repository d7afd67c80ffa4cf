"""Document fingerprints from Lempel-Ziv phrases.

A document is cut into the phrases that a Lempel-Ziv compressor would enter
into its dictionary.  Texts that compress well together share phrases.  The
fingerprint keeps the smallest hashes of the phrase set, from which the
overlap of two sets can be estimated without the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.common import mix, record_batch, slices, texts

KEPT = 128
"""Hashes in a fingerprint; texts with fewer phrases are compared exactly."""
WORDS_IN_MEMORY = 500_000
MASK = (1 << 61) - 1


class WordCodes(dict):
    """Remembers a 61-bit number for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_IN_MEMORY:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word) & MASK | 1
        return code


def phrases(text: str, codes: WordCodes) -> set[int]:
    """The dictionary that a Lempel-Ziv parse by words builds, as a set of hashes.

    Reading from left to right, a phrase is the shortest run of words that is
    not yet in the dictionary.  What remains at the end is a known phrase.
    """
    seen: set[int] = set()
    phrase = 0
    for code in map(codes.__getitem__, text.encode().split()):
        phrase = (phrase * 0x9E3779B1 + code) & MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def signature(text: str, codes: WordCodes) -> np.ndarray:
    """The smallest 32-bit hashes of the text's phrases, in order."""
    found = phrases(text, codes)
    hashes = mix(np.fromiter(found, np.uint64, len(found)))
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:KEPT]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)
    if len(a) == KEPT or len(b) == KEPT:
        union = union[:KEPT]  # beyond this, a signature may lack a hash of its text
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean())


def to_text(signature: np.ndarray) -> str:
    """The fingerprint as a short printable text."""
    return base64.b64encode(signature.astype("<u4").tobytes()).decode()


def in_descending_order(documents: DataFrame) -> DataFrame:
    """Sort by descending ``doc_id`` into groups that each end with their successor.

    Returns ``group, extra, doc_id, text``, with every group whole and in order
    within one partition.  The last row of a group, marked ``extra``, repeats
    the first row of the next group, or of the first one at the end.  So each
    document meets the one after it, and no task has to see all of them.  Rows
    with equal ids are ordered by a hash of their text; null ids come last.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = 4 * parts
    cuts = np.unique(np.array(known.approxQuantile(
        "key", [i / groups for i in range(1, groups)], 0.25 / groups), np.float64)).astype(np.int64)

    @F.arrow_udf("int")
    def group_of(key: pa.Array) -> pa.Array:
        return pa.array(-np.searchsorted(cuts, np.asarray(key)), pa.int32())

    rows = known.withColumn("group", group_of("key")).withColumn(
        "tie", F.xxhash64(F.coalesce("text", F.lit(""))))
    heads = known.select("key", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie")).withColumn(
        "group", group_of("key")).groupBy("group").agg(
        F.max(F.struct("key", "tie")).alias("head")).orderBy("group").collect()
    # One row per group: where the first document of each group is needed as well.
    needed = [(heads[i - 1].group, h.head.key, h.head.tie) for i, h in enumerate(heads)]
    extra = rows.drop("group").join(F.broadcast(spark.createDataFrame(
        needed, "group int, key long, tie long")), ["key", "tie"])
    columns = ["group", "extra", "key", "tie", "doc_id", "text"]
    return (rows.withColumn("extra", F.lit(False)).select(*columns)
            .union(extra.withColumn("extra", F.lit(True)).select(*columns))
            .repartition(parts, "group")
            .sortWithinPartitions("group", "extra", F.desc("key"), F.desc("tie"))
            .select("group", "extra", "doc_id", "text"))


def compare_with_successors(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, and measure it against an edit and its successor.

    The successor has the next smaller ``doc_id``; the last document's is the
    first.  The edited text replaces the document's last half (rounded down,
    in code points) by the beginning of its successor.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``, one row per input row.  Null texts count as empty; a single
    document is its own successor.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, last = WordCodes(), None
        for batch in slices(batches):
            out = []
            for group, extra, doc_id, text in zip(
                    *(batch.column(c).to_pylist() for c in ("group", "extra", "doc_id")), texts(batch)):
                if last and last[0] == group and last[1]:
                    continue  # an equal row has served as the successor already
                own = signature(text, codes)
                if last and last[0] == group:
                    _, _, old_id, old, before = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    changed = signature(edited, codes)
                    out.append((old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(),
                                to_text(before), to_text(changed),
                                likeness(before, changed), likeness(before, own)))
                last = (group, extra, doc_id, text, own)
            yield record_batch(schema, [list(c) for c in zip(*out)] if out else [[]] * len(schema))

    return in_descending_order(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
