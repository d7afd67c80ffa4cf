"""Ranked search for words in all documents, with bit-sliced Bloom signatures.

Every document gets a Bloom signature of its words.  A block of signatures is
stored in slices: slice ``i`` holds bit ``i`` of every document, so the
documents that may hold a word are the conjunction of a few slices.  A word
that occurs 2, 4, 8 ... times is entered under further names, which bounds its
frequency too.  Signatures never miss a word, so the weighted sum over a
query's words is an upper bound of every document's score.  Only documents
whose bound reaches the best scores found so far are read and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from growthlens.llm.common import mix, record_batch, slices, stored, texts, word_hashes

BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
"""Bytes between terms: all of ASCII but digits and letters."""
BITS_PER_ENTRY, PROBES = 12, 4
SIZES = 64, 1 << 16
"""Documents are filed by their number of entries, from the first to the second of these.
Signatures of longer documents are denser, which only raises their bounds."""
BLOCK_DOCUMENTS = 4096
ITEM_BYTES = 128 << 10
"""Query text that goes to the workers at once; more queries take more passes over the index."""
RESCORED = 512
"""Documents that a task scores exactly at a time."""
NO_ID = -(1 << 63)

INDEX = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("texts", pa.list_(pa.string())),
    ("width", pa.int64()), ("slices", pa.binary()), ("terms", pa.binary()), ("holders", pa.binary()),
    ("n_documents", pa.int64()), ("n_terms", pa.int64())])
INDEX_DDL = ("doc_ids array<long>, lengths array<long>, texts array<string>, width long, slices binary, "
             "terms binary, holders binary, n_documents long, n_terms long")


def terms_of(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and the text it stands in."""
    data = [text.encode() for text in batch]
    codes, starts = word_hashes(b"\n".join(data).lower(), BETWEEN)
    return codes, np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, "right")


def frequencies(codes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct terms with their numbers of occurrences."""
    order = np.lexsort((codes, document))
    codes, document = codes[order], document[order]
    first = np.ones(len(codes), bool)
    first[1:] = (codes[1:] != codes[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(first)
    return codes[at], document[at], np.diff(at, append=len(codes))


def positions(codes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices that stand for each term at a level, as rows of ``PROBES`` numbers."""
    start = mix(codes + np.uint64(level * 0x2545F4914F6CDD1D & (1 << 64) - 1))
    steps = np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(start[:, None] + steps) % np.uint64(width)).astype(np.int64)


def levels(tf: np.ndarray) -> np.ndarray:
    """1 for a single occurrence, and one more for each doubling."""
    return np.frexp(tf)[1].astype(np.int64)


def index_documents(documents: DataFrame) -> DataFrame:
    """The search index of all documents: blocks of texts with their bit slices and counts.

    Every document is indexed, those without terms included.
    """

    def block(own: np.ndarray, ids: np.ndarray, batch: list[str], found: tuple[np.ndarray, ...],
              lengths: np.ndarray, size: int) -> pa.RecordBatch:
        codes, document, tf = found
        keep = np.isin(document, own)
        codes, column, level = codes[keep], np.searchsorted(own, document[keep]), levels(tf[keep])
        width = size * BITS_PER_ENTRY
        bits = np.zeros((width, len(own)), bool)
        for j in range(1, int(level.max(initial=0)) + 1):
            held = level >= j
            bits[positions(codes[held], j, width), column[held][:, None]] = True
        terms, holders = np.unique(codes, return_counts=True)
        return record_batch(INDEX, [
            [ids[own].tolist()], [lengths[own].tolist()], [[batch[i] for i in own.tolist()]], [width],
            [np.packbits(bits, axis=1).tobytes()], [terms.tobytes()], [holders.astype(np.int64).tobytes()],
            [int((lengths[own] > 0).sum())], [int(lengths[own].sum())]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            batch = texts(rows)
            ids = np.asarray(rows.column("doc_id").fill_null(NO_ID))
            codes, document = terms_of(batch)
            lengths = np.bincount(document, minlength=len(batch))
            found = frequencies(codes, document)
            entries = np.bincount(found[1], levels(found[2]), len(batch))
            sizes = 1 << np.ceil(np.log2(np.clip(entries, *SIZES))).astype(np.int64)
            for size in np.unique(sizes).tolist():
                filed = np.flatnonzero(sizes == size)
                for i in range(0, len(filed), BLOCK_DOCUMENTS):
                    yield block(filed[i:i + BLOCK_DOCUMENTS], ids, batch, found, lengths, size)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX_DDL)


class Queries(NamedTuple):
    """Queries as rows of the sorted table of all their terms."""

    ids: list[int | None]
    terms: np.ndarray
    own: list[np.ndarray]


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries that have terms, in blocks of bounded size."""
    block: list[tuple[int | None, str]] = []

    def coded() -> Queries:
        codes, item = terms_of([text for _, text in block])
        terms = np.unique(codes)
        rows = np.searchsorted(terms, codes)
        own = [np.unique(rows[item == i]) for i in range(len(block))]
        return Queries([i for i, _ in block], terms, own)

    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        if sum(len(text) for _, text in block) >= ITEM_BYTES:
            yield coded()
            block = []
    if block:
        yield coded()


def holders_of(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms."""
    wanted = index.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema([("row", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for own, n in zip(batch.column("terms"), batch.column("holders")):
                own, n = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.int64)
                if len(own):
                    at = np.minimum(np.searchsorted(own, wanted.value), len(own) - 1)
                    total += np.where(own[at] == wanted.value, n[at], 0)
        rows = np.flatnonzero(total)
        yield record_batch(schema, [rows, total[rows]])

    out = np.zeros(len(terms), np.int64)
    counted = index.select("terms", "holders").mapInArrow(run, "row long, n long").groupBy("row").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        out[row.row] = row.n
    return out


class Searcher:
    """Finds the best documents of one block of queries inside a task."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, terms: int, most: int) -> None:
        self.queries, self.weights, self.most = queries, weights, most
        self.documents, self.terms = documents, terms
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.own]
        self.least = np.ones(len(queries.own), np.int64)

    def share(self, tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term's frequency adds to a score, before the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + 20 * norm)

    def bounds(self, bits: np.ndarray, width: int, norm: np.ndarray) -> np.ndarray:
        """An upper bound of each document's score for each query."""
        terms = self.queries.terms
        level = np.zeros((len(terms), len(norm)), np.uint8)
        alive, held = np.arange(len(terms)), None
        for j in range(1, 64):
            now = np.bitwise_and.reduce(bits[positions(terms[alive], j, width)], axis=1)
            held = now if held is None else now & held
            some = held.any(axis=1)
            alive, held = alive[some], held[some]
            if not len(alive):
                break
            level[alive] += np.unpackbits(held, axis=1, count=len(norm))
        # A level's frequencies stay below the next doubling.
        highest = np.arange(int(level.max(initial=0)) + 1, dtype=np.int64)
        shares = self.share((1 << highest[:, None]) - 1, norm)
        column = np.arange(len(norm))
        return np.stack([self.weights[own] @ shares[level[own], column] for own in self.queries.own])

    def score(self, chosen: np.ndarray, batch: pa.ListScalar, ids: np.ndarray, norm: np.ndarray) -> None:
        """Score documents exactly for all queries and keep the best."""
        for i in range(0, len(chosen), RESCORED):
            part = chosen[i:i + RESCORED]
            codes, document = terms_of(batch.values.take(pa.array(part)).to_pylist())
            row = np.minimum(np.searchsorted(self.queries.terms, codes), len(self.queries.terms) - 1)
            known = self.queries.terms[row] == codes
            cell, tf = np.unique(row[known] * len(part) + document[known], return_counts=True)
            shares = np.zeros((len(self.queries.terms), len(part)), np.int64)
            shares.ravel()[cell] = self.share(tf, norm[part][cell % len(part)])
            for query, own in enumerate(self.queries.own):
                scores = self.weights[own] @ shares[own]
                good = scores >= self.least[query]
                if good.any():
                    self.keep(query, scores[good], ids[part[good]])

    def keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.best[query][0], scores])
        ids = np.concatenate([self.best[query][1], ids])
        order = np.lexsort((ids, -scores))[:self.most]
        self.best[query] = scores[order], ids[order]
        if len(order) == self.most:
            self.least[query] = scores[order[-1]]

    def search(self, row: dict[str, pa.Scalar]) -> None:
        """Search one block of the index."""
        ids, lengths = np.asarray(row["doc_ids"].values), np.asarray(row["lengths"].values)
        norm = 50 + 50 * lengths * self.documents // self.terms
        bits = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(row["width"].as_py(), -1)
        bounds = self.bounds(bits, row["width"].as_py(), norm)
        # The most promising documents first: their scores exclude most of the others.
        first = np.argpartition(-bounds, min(self.most, len(ids)) - 1, axis=1)[:, :self.most]
        promising = np.unique(first[np.take_along_axis(bounds, first, 1) >= self.least[:, None]])
        self.score(promising, row["texts"], ids, norm)
        others = np.flatnonzero((bounds >= self.least[:, None]).any(axis=0))
        self.score(np.setdiff1d(others, promising), row["texts"], ids, norm)


def search_index(index: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of an index for every query.

    See :func:`search` for the columns and the ranking.
    """
    spark = index.sparkSession
    documents, terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    ddl = "query long, item_id long, doc_id long, score long, task long"
    schema = pa.schema([(name, pa.int64()) for name in ("query", "item_id", "doc_id", "score", "task")])
    found, before = spark.createDataFrame([], ddl), 0
    for queries in query_blocks(items) if terms else ():
        holders = holders_of(index, queries.terms)
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        shared = spark.sparkContext.broadcast((queries, weights, before))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, weights, before = shared.value
            searcher = Searcher(queries, weights, documents, terms, most)
            for batch in batches:
                for i in range(batch.num_rows):
                    searcher.search({name: batch.column(name)[i] for name in batch.schema.names})
            task = TaskContext.get().partitionId()
            for query, (scores, ids) in enumerate(searcher.best):
                yield record_batch(schema, [
                    np.full(len(ids), before + query), [queries.ids[query]] * len(ids),
                    pa.array(ids, mask=ids == NO_ID), scores, np.full(len(ids), task)])

        read = index.select("doc_ids", "lengths", "texts", "width", "slices")
        found = found.union(read.mapInArrow(run, ddl))
        before += len(queries.ids)
    # Every task has its own best rows; groups of tasks are compared before all of them.
    order = [F.desc("score"), F.asc("doc_id")]
    near = W.partitionBy("query", F.col("task") % 64).orderBy(*order)
    final = W.partitionBy("query").orderBy(*order)
    for window in (near, final):
        found = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """Rank all documents for every item by the words they share.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored.  Terms are runs of ASCII digits and
    letters and of all other characters, with A-Z lower-cased.  A term counts
    more if few documents hold it, and if the document repeats it or is short.
    Returns ``item_id, rank, doc_id, score``: up to ``most`` documents with a
    score above 0 for each item, equal scores by ``doc_id``, those without an
    id first.

    Null and empty texts hold no terms and are never found; items without
    terms find nothing.  Every row is a document or an item of its own, also
    if its id or text occurs before.  Empty tables give an empty result.
    """
    return search_index(stored(index_documents(documents), "search-index"), items, most)
