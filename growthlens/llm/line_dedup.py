"""Removes lines that nearly repeat an earlier line of any document.

An exact set-similarity join: a line is the set of its runs of five words, and
a shorter line is a single run.
Sets are ordered by rarity, and two similar sets must share one of the first
few entries (prefix filter) at places that leave enough room for the rest
(positional filter), and be of similar size (length filter).  Remaining pairs
are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from growthlens.llm.common import discard, mix, record_batch, slices, stored, texts, word_hashes
from growthlens.llm.jaccard_join import distances

RUN = 5
"""Words in a run; all words of a shorter line are one run."""
BUCKETS = 1 << 16
FIRST_PIVOTS = 2


def by_line(line: np.ndarray, count: int) -> np.ndarray:
    """The order that sorts by line and keeps the entries of a line in place."""
    return np.argsort(line.astype(np.min_scalar_type(count)), kind="stable")


class Lines:
    """The runs of all lines of some texts, as parallel arrays sorted by line and hash."""

    def __init__(self, batch: list[str]) -> None:
        data = [text.encode() for text in batch]
        joined = b"\n".join(data).lower()
        codes, starts = word_hashes(joined)
        breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
        line = np.searchsorted(breaks, starts)  # lines of all texts, numbered through
        size = max(0, len(codes) - RUN + 1)
        runs = np.zeros(size, np.uint64)
        for i in range(RUN):
            runs = mix(runs + codes[i:size + i])
        whole = line[:size] == line[RUN - 1:]
        begin = np.flatnonzero(np.diff(line, prepend=-1))
        words = np.diff(begin, append=len(line))
        begin, words = begin[words < RUN], words[words < RUN]
        short = words.astype(np.uint64)
        for i in range(RUN - 1):
            more = words > i
            short[more] = mix(short[more] + codes[begin[more] + i])
        numbers, line = np.unique(np.concatenate([line[:size][whole], line[begin]]), return_inverse=True)
        runs = np.concatenate([runs[whole], short])
        order = np.argsort(runs)
        order = order[by_line(line[order], len(numbers))]
        runs, line = runs[order], line[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
        self.runs, self.line = runs[new], line[new]
        self.sizes = np.bincount(self.line, minlength=len(numbers))
        self.starts = np.cumsum(self.sizes) - self.sizes
        first = np.searchsorted(breaks, np.cumsum([0, *(len(d) + 1 for d in data)])[:-1])
        self.document = np.searchsorted(first, numbers, "right") - 1
        self.number = numbers - first[self.document]
        # Sums of scrambled hashes name a set, whatever its order.
        self.nodes = (np.add.reduceat(mix(self.runs + np.uint64(1)), self.starts) if len(numbers)
                      else np.zeros(0, np.uint64)).view(np.int64)


def run_weights(documents: DataFrame) -> Broadcast:
    """How many runs of the whole corpus fall into each bucket; light buckets hold rare runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            runs = Lines(texts(batch)).runs
            total += np.bincount((runs >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
        for part in range(16):
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "counts": [total.reshape(16, -1)[part].tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()])})

    rows = documents.select("text").mapInArrow(count, "part int, counts binary").groupBy(
        "part").applyInArrow(add, "part int, counts binary").collect()
    weights = np.zeros((16, BUCKETS // 16), np.int64)
    for row in rows:
        weights[row.part] = np.frombuffer(row.counts, np.int64)
    return documents.sparkSession.sparkContext.broadcast(weights.ravel())


def line_table(documents: DataFrame, least: int) -> DataFrame:
    """``doc_id, version, line, node, size, rare`` of every line that has words.

    ``rare`` starts the line's runs in order of rarity: as many as any similar
    line must share one of.  Equal lines of a batch list them once.
    """
    weights = run_weights(documents)
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int64()),
                        ("node", pa.int64()), ("size", pa.int32()), ("rare", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(texts(batch))
            weight = weights.value[(lines.runs >> np.uint64(48)).astype(np.int64)]
            order = np.argsort(weight, kind="stable")
            order = order[by_line(lines.line[order], len(lines.nodes))]
            listed = np.zeros(len(lines.nodes), np.int64)
            first = np.unique(lines.nodes, return_index=True)[1]
            listed[first] = lines.sizes[first] - -(-least * lines.sizes[first] // 100) + 1
            listed = np.minimum(listed, lines.sizes)
            place = np.arange(len(order)) - lines.starts[lines.line]
            rare = lines.runs[order][place < listed[lines.line]].view(np.int64)
            document = pa.array(lines.document, pa.int64())
            yield record_batch(schema, [
                batch.column("doc_id").take(document), batch.column("version").take(document),
                lines.number, lines.nodes, lines.sizes,
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *listed]), pa.int32()), pa.array(rare))])

    return documents.mapInArrow(
        run, "doc_id long, version long, line long, node long, size int, rare array<long>")


def line_sets(documents: DataFrame) -> DataFrame:
    """``node, shingles`` of the lines that ``wanted`` lists, the latter as packed sorted hashes."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(texts(batch))
            wanted = batch.column("wanted")
            place = np.repeat(np.arange(len(wanted)), pa.compute.list_value_length(wanted))
            keep = np.flatnonzero(np.isin((lines.document << 40) + lines.number,
                                          (place << 40) + np.asarray(wanted.flatten())))
            yield record_batch(schema, [lines.nodes[keep], [
                lines.runs[a:a + n].tobytes()
                for a, n in zip(lines.starts[keep].tolist(), lines.sizes[keep].tolist())]])

    return documents.select("text", "wanted").mapInArrow(run, "node long, shingles binary")


def ranked_members(shared: DataFrame, ranges: int = 64) -> DataFrame:
    """Number the sets of each cell by where they first occur, as ``rank`` from 1.

    Documents are cut into ranges of ids.  Each range of a cell numbers its own
    sets and adds the number that earlier ranges hold, so a run that very many
    lines share is spread over as many tasks.
    """
    cuts = shared.agg(F.percentile_approx("first.doc_id", [i / ranges for i in range(1, ranges)])).first()[0] or []
    part = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c < F.col("first.doc_id")))
    placed = shared.withColumn("part", F.coalesce(part, F.lit(0)) if cuts else F.lit(0))
    before = W.partitionBy("cell").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(placed.groupBy("cell", "part").agg(F.count("*").alias("n")).select(
        "cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(W.partitionBy("cell")).alias("total")).where("total > 1").drop("total"), "line-cells")
    own = F.row_number().over(W.partitionBy("cell", "part").orderBy("first"))
    members = stored(placed.withColumn("own", own).join(starts, ["cell", "part"])
                     .withColumn("rank", F.col("own") + F.col("start")).drop("part", "own", "start", "first"),
                     "line-members")
    discard(starts)
    return members


def repeated_sets(members: DataFrame, sets: DataFrame, least: int) -> DataFrame | None:
    """``node``: the sets that resemble one that occurs earlier.

    ``members`` has ``cell, node, rank, place, size``.  Every round compares the
    undecided sets with the next few earliest ones of their cell, twice as many
    as before.  Most of a large group of near copies is decided by its first
    members, so the group is never compared pair by pair.
    """
    found, low, width = None, 1, FIRST_PIVOTS
    while True:
        early = members.where(F.col("rank").between(low, low + width - 1)).select(
            "cell", F.col("node").alias("early"), F.col("rank").alias("r"), F.col("place").alias("p"),
            F.col("size").alias("s"))
        open_sets = members.where(F.col("rank") > low)
        if found is not None:
            open_sets = open_sets.join(found, "node", "left_anti")
        # Similar sets have at least this much in common.  All of it lies at or after
        # their first common run, whose cell therefore always lets the pair through.
        need = F.ceil((F.col("size") + F.col("s")) * least / (100 + least) - 1e-9)
        room = F.least(F.col("size") - F.col("place"), F.col("s") - F.col("p"))
        pairs = (open_sets.join(early, "cell").where("rank > r")
                 .where(F.least("size", "s") * 100 >= F.greatest("size", "s") * least)
                 .where(room >= need)
                 .select(F.col("node").alias("a"), F.col("early").alias("b")).distinct())
        alike = distances(pairs, sets).where(F.col("common") * 100 >= F.col("total") * least)
        new = alike.select(F.col("a").alias("node")).distinct()
        known, found = found, stored(new if found is None else found.union(new), "line-repeats")
        discard(known)
        low, width = low + width, 2 * width
        if members.where(F.col("rank") > low).isEmpty():
            return found


def with_repeats(documents: DataFrame, least: int = 80) -> DataFrame:
    """Add ``repeats``, the numbers of the lines that resemble an earlier line.

    ``documents`` needs ``doc_id`` and ``text``; all rows and other columns stay
    as they are.  Lines count from 0 and are compared in the order of ``doc_id``
    and line, with null ids first, on the input as it is.  Two lines are
    similar if their common runs of five words are at least ``least`` percent
    of all runs of both.  A line of fewer words is one run, so only lines of the
    same words match it.  Lines without words always stay.  Rows that repeat both
    id and text count as one document.  Null texts have no lines.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    texts_only = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", version.alias("version"))
    lines = stored(line_table(texts_only, least), "lines")
    at = F.struct("doc_id", "version", "line")
    firsts = stored(lines.groupBy("node").agg(F.min(at).alias("first")), "line-sets")

    # Most runs stand in one line only.  Counting the runs alone finds them, before any line moves.
    common = stored(lines.select(F.explode("rare").alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
                    .where("n > 1").select("cell"), "line-runs")
    shared = stored(lines.select("node", "size", F.posexplode("rare").alias("place", "cell")).join(common, "cell")
                    .distinct().join(firsts, "node"), "line-shared")
    members = ranked_members(shared)
    discard(common, shared)
    chosen = (firsts.join(members.select("node").distinct(), "node")
              .groupBy(F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version"))
              .agg(F.collect_list("first.line").alias("wanted")))
    sources = texts_only.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
    # Repeated rows bring the same lines again.
    sets = stored(line_sets(sources).dropDuplicates(["node"]), "line-contents")
    similar = repeated_sets(members, sets, least)
    discard(members, sets)

    own = documents.drop("repeats")
    # Names that the documents' own columns do not have.
    names = [next(n for n in (f"{name}{'_' * i}" for i in range(len(own.columns) + 1)) if n not in own.columns)
             for name in ("marked_id", "marked_version")]
    marked = (lines.join(firsts, "node").join(similar.distinct().withColumn("similar", F.lit(True)), "node", "left")
              .where(F.col("similar") | (F.col("first") != at))
              .groupBy(F.col("doc_id").alias(names[0]), F.col("version").alias(names[1]))
              .agg(F.sort_array(F.collect_set("line")).alias("repeats")))
    return own.join(marked, F.col("doc_id").eqNullSafe(F.col(names[0])) & (version == F.col(names[1])),
                    "left").drop(*names).withColumn("repeats", F.coalesce("repeats", F.array().cast("array<long>")))


def without_repeats(documents: DataFrame, least: int = 80) -> DataFrame:
    """Documents with the lines that :func:`with_repeats` finds taken out.

    ``n_removed`` counts them.  The other lines keep their order.
    """
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.array_contains("repeats", i.cast("long")))
    return (with_repeats(documents, least)
            .withColumn("text", F.when(F.size("repeats") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
            .withColumn("n_removed", F.size("repeats").cast("long")).drop("repeats"))
