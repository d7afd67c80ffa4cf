"""Language-model scores from a log-frequency Bloom filter.

Word counts are exact.  Word pairs are kept in a Bloom filter that stores the
logarithm of their count: a pair of level three is entered three times, under
the numbers 1, 2 and 3.  Membership probes in that order give the level back.
The filter grows with the corpus.  A small one goes to every worker; of a large
one, each slice meets the pairs that ask for it.

The corpus is tokenised once, into blocks of documents that list their words
once and refer to them by position.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.common import discard, free_shuffles, mix, record_batch, slices, stored, texts

SLICE_BYTES = 1 << 19
"""The filter consists of slices of this size; a pair's hash selects one."""
AT_ONCE = 1 << 16
"""Pairs that are hashed or looked up together; more would only take more memory."""
BITS_PER_ENTRY = 12
PROBES = 6
MARK = (1 << 32) - 1
"""The bits of a pair's hash that tell pairs of one slice apart.

A slice holds some 350,000 pairs at any size of the corpus, so hardly one in
10,000 absent pairs shares its mark with another, far fewer than the filter finds by chance.
"""
GROWTH = 2.0
"""A level's counts reach up to this many times those of the level before."""
END = b""
"""The token that ends every document.  It also precedes the first word."""

BLOCKS = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
    ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()), ("words", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64()))])
BLOCKS_DDL = ("block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, "
              "codes binary, words array<long>, counts array<long>")


def pack(codes: np.ndarray) -> bytes:
    """Compress word positions; low and high halves apart, as the latter are mostly zero."""
    halves = codes.astype("<u4").view("<u2").reshape(-1, 2).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(halves).tobytes())


def unpack(data: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<u2").reshape(2, -1)
    return np.ascontiguousarray(halves.T).view("<u4").ravel().astype(np.int64)


def tokenised(documents: DataFrame, held_out: Column) -> DataFrame:
    """Documents as blocks of token positions, with each block's training counts by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, most=8 << 20)):
            index: defaultdict[bytes, int] = defaultdict()
            index.default_factory = index.__len__
            index[END]
            parts, lengths = [], []
            for text in texts(batch):
                words = [index[w] for w in text.encode().lower().split()]
                lengths.append(len(words) + 1)
                parts.append(np.array([*words, 0], np.uint32))
            codes = np.concatenate(parts)
            held = np.asarray(batch.column("held_out").to_pylist(), bool)
            counts = np.bincount(codes[~np.repeat(held, lengths)], minlength=len(index))
            words = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index))
            yield record_batch(BLOCKS, [
                [first | number], [batch.column("doc_id").to_pylist()], [held.tolist()],
                [lengths], [pack(codes)], [words.view(np.int64)], [counts]])

    return documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out")).mapInArrow(
        run, BLOCKS_DDL)


def pairs(words: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position before each token, and a hash of the pair."""
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[np.cumsum(lengths) - lengths] = 0
    found = np.empty(len(codes), np.uint64)
    for i in range(0, len(codes), AT_ONCE):
        part = slice(i, i + AT_ONCE)
        found[part] = mix(mix(words[before[part]]) + words[codes[part]])
    return before, found


def count_pairs(blocks: DataFrame) -> DataFrame:
    """How often every word pair occurs in the training documents of each block, as ``pair, n``."""
    schema = pa.schema([("pair", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = np.asarray(batch.column("lengths")[row].values)
                held = np.repeat(np.array(batch.column("held_out")[row].as_py(), bool), lengths)
                words = np.asarray(batch.column("words")[row].values).view(np.uint64)
                _, found = pairs(words, unpack(batch.column("codes")[row].as_py()), lengths)
                pair, n = np.unique(found[~held], return_counts=True)
                for i in range(0, len(pair), 1 << 17):
                    part = slice(i, i + (1 << 17))
                    yield record_batch(schema, [pair[part].view(np.int64), n[part]])

    return blocks.select("lengths", "held_out", "words", "codes").mapInArrow(run, "pair long, n long")


def positions(pair: np.ndarray, level: int) -> np.ndarray:
    """The bits that stand for each pair at a level, as rows of ``PROBES`` positions."""
    steps = np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    start = mix((pair & np.uint64(MARK)) + np.uint64(level * 0x2545F4914F6CDD1D & (1 << 64) - 1))
    return mix(start[:, None] + steps) % np.uint64(8 * SLICE_BYTES)


def levels(n: np.ndarray) -> np.ndarray:
    """1 for a count of one, and one more for each doubling."""
    return np.floor(np.log(n) / np.log(GROWTH) + 1e-9).astype(np.int64) + 1


def fill_slice(table: pa.Table, counts: str = "n") -> bytes:
    """The bits of one slice, from its pairs and their counts; those of a repeated pair add up."""
    bits = np.zeros(8 * SLICE_BYTES, bool)
    marks = np.asarray(table.column("pair")).view(np.uint64) & np.uint64(MARK)
    pair, row = np.unique(marks, return_inverse=True)
    level = levels(np.bincount(row, np.asarray(table.column(counts)), len(pair)))
    for j in range(1, int(level.max(initial=0)) + 1):
        entered = pair[level >= j]
        for i in range(0, len(entered), 1 << 16):
            bits[positions(entered[i:i + (1 << 16)], j).ravel().astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def slice_of(pair: np.ndarray, number: int) -> np.ndarray:
    """Which of ``number`` slices holds each pair; it never falls from one hash to a larger one."""
    return ((pair >> np.uint64(33)) * np.uint64(number) >> np.uint64(31)).astype(np.int64)


def probe(filter_slices: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """The level of each pair; 0 for pairs that were not entered."""
    level = np.zeros(len(pair), np.uint8)
    for i in range(0, len(pair), AT_ONCE):
        alive = np.arange(i, min(i + AT_ONCE, len(pair)))
        while len(alive):
            asked = pair[alive]
            spots = positions(asked, int(level[alive[0]]) + 1).astype(np.int64)
            at = slice_of(asked, len(filter_slices))[:, None]
            found = (filter_slices[at, spots >> 3] >> (spots & 7).astype(np.uint8) & 1).all(axis=1)
            alive = alive[found]
            level[alive] += 1
    return level


FOUND_BY_CHANCE = (1 - np.exp(-PROBES / BITS_PER_ENTRY)) ** PROBES
"""The share of absent pairs that a full filter takes for entered ones."""


def estimates(level: np.ndarray) -> np.ndarray:
    """The lowest count that each level stands for, so that estimates never add up to more than the counts."""
    return np.where(level > 0, GROWTH ** (level.astype(np.float64) - 1), 0.0)


def follow_chance(level: np.ndarray, before: np.ndarray, word: np.ndarray, distinct: int) -> np.ndarray:
    """The probability of a word after another, from their pair's level and their own counts.

    Pairs found by chance take part in the total, so that the probabilities of
    all ``distinct`` words after one add up to 1 at most.
    """
    n = np.minimum(estimates(level), np.minimum(before, word))
    return n / np.maximum(before + FOUND_BY_CHANCE * distinct, 1)


def build_filter(counted: DataFrame) -> tuple[DataFrame, int]:
    """Enter all pairs of ``pair, n``; the slices as ``part, bits``, and their number.

    A pair may be listed several times.  Its hash names the slice, so one
    shuffle adds up the counts and fills the slices.  Their number comes from an
    estimate of the distinct pairs.
    """
    level = (F.floor(F.log2("n") + F.lit(1e-9)) + 1).cast("long")
    pairs, mean = counted.agg(F.approx_count_distinct("pair", 0.02), F.coalesce(F.avg(level), F.lit(0.0))).first()
    number = max(1, int(np.ceil(pairs * mean * BITS_PER_ENTRY / (SLICE_BYTES * 8))))
    part = F.shiftright(F.shiftrightunsigned("pair", 33) * F.lit(number).cast("long"), 31)

    def fill(table: pa.Table) -> pa.Table:
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([fill_slice(table)])})

    marks = counted.select(part.alias("part"), F.col("pair").bitwiseAND(F.lit(MARK)).alias("pair"), "n")
    return stored(marks.groupBy("part").applyInArrow(
        fill, "part long, bits binary"), "language-model-filter"), number


def look_up(blocks: DataFrame, filter_slices: DataFrame, number: int) -> DataFrame:
    """``block, levels``: the levels of each block's distinct pairs, in pieces ordered by slice.

    The marks of pairs travel to their slice, so no worker needs more than one slice at a time.
    """
    asked = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("pairs", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = np.asarray(batch.column("words")[row].values).view(np.uint64)
                unique = np.unique(pairs(words, unpack(batch.column("codes")[row].as_py()),
                                         np.asarray(batch.column("lengths")[row].values))[1])
                part, first = np.unique(slice_of(unique, number), return_index=True)
                for i in range(0, len(part), 1024):
                    edges = [*first[i:i + 1025].tolist(), len(unique)]
                    some = part[i:i + 1024]
                    yield record_batch(asked, [
                        some, np.full(len(some), batch.column("block")[row].as_py()),
                        [unique[a:b].astype("<u4").tobytes() for a, b in zip(edges[:len(some)], edges[1:])]])

    def answer(questions: pa.Table, table: pa.Table) -> pa.Table:
        bits = (np.frombuffer(table.column("bits")[0].as_py(), np.uint8) if table.num_rows
                else np.zeros(SLICE_BYTES, np.uint8))
        # One slice stands alone here, so it holds every pair.
        found = [probe(bits[None], np.frombuffer(x.as_py(), "<u4").astype(np.uint64)).tobytes()
                 for x in questions.column("pairs")]
        return pa.table({"block": questions.column("block"), "part": questions.column("part"),
                         "levels": pa.array(found, pa.binary())})

    questions = blocks.select("block", "lengths", "words", "codes").mapInArrow(
        ask, "part long, block long, pairs binary")
    return (questions.groupBy("part").cogroup(filter_slices.groupBy("part"))
            .applyInArrow(answer, "block long, part long, levels binary")
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "levels"))).alias("found"))
            .select("block", F.col("found.levels").alias("levels")))


def score_documents(documents: DataFrame, held_out: Column, pair_weight: float = 0.1,
                    sent_slices: int = 64) -> DataFrame:
    """Log probabilities of all documents under a model of those not held out.

    ``documents`` needs ``doc_id`` and ``text``.  Words are runs of characters
    between ASCII white space, with A-Z lower-cased; one end token follows.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per input row.  ``base_score`` adds up log10 probabilities
    of single words with half a count added to each; ``score`` mixes in the
    word before with weight ``pair_weight``.  All pairs of the training
    documents take part.  Null texts count as empty and consist of the end
    token.  A filter of up to ``sent_slices`` slices is sent to every worker;
    a larger one stays in the shared folder.  The scores are the same.
    """
    spark = documents.sparkSession
    blocks = stored(tokenised(documents, held_out), "language-model-blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word"))
    counts = stored(entries.where("word.counts > 0").groupBy(F.col("word.words").alias("word"))
                    .agg(F.sum("word.counts").alias("n")), "language-model-words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Each step is written before the next begins, so that only one step's shuffles lie on the disks.
    known = stored(entries.select("block", "at", F.col("word.words").alias("word"))
                   .join(counts, "word").groupBy("block")
                   .agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")), "language-model-known")
    discard(counts)
    filter_slices, number = build_filter(count_pairs(blocks))
    free_shuffles(spark)
    asking = blocks.drop("counts").join(known, "block", "left")
    shared = None
    if number <= sent_slices:
        whole = np.zeros((number, SLICE_BYTES), np.uint8)
        for part in filter_slices.toLocalIterator():
            whole[part.part] = np.frombuffer(part.bits, np.uint8)
        shared = spark.sparkContext.broadcast(whole)
    else:
        asking = asking.join(stored(look_up(blocks, filter_slices, number), "language-model-levels"), "block")
    discard(filter_slices)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
        ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
        ("score", pa.float64())])

    def score(block: pa.Table) -> pa.Table:
        get = lambda name: block.column(name)[0]
        lengths = np.asarray(get("lengths").values)
        starts = np.cumsum(lengths) - lengths
        words = np.asarray(get("words").values).view(np.uint64)
        codes = unpack(get("codes").as_py())
        c = np.zeros(len(words))
        if get("at").is_valid:
            c[np.asarray(get("at").values)] = np.asarray(get("n").values)
        single = (c + 0.5) / (total + 0.5 * (distinct + 1))
        before, pair = pairs(words, codes, lengths)
        unique, first, back = np.unique(pair, return_index=True, return_inverse=True)
        a, b = before[first], codes[first]
        level = (probe(shared.value, unique) if shared else
                 np.frombuffer(b"".join(get("levels").as_py()), np.uint8))
        follows = np.where(c[a] > 0, follow_chance(level, c[a], c[b], distinct), single[b])
        mixed = np.log10(pair_weight * follows + (1 - pair_weight) * single[b])
        return pa.Table.from_batches([record_batch(schema, [
            get("doc_ids").values, get("held_out").values, lengths,
            np.add.reduceat((c[codes] > 0).astype(np.int64), starts),
            np.full(len(lengths), total), np.add.reduceat(np.log10(single)[codes], starts),
            np.add.reduceat(mixed[back], starts)])])

    # Blocks are large, so each goes to its worker alone and not in a batch with others.
    return asking.groupBy("block").applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
