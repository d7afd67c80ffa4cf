"""Exact similarity join of documents on the Jaccard distance of their word shingles.

Jaccard distance is a metric, so distances to a few pivots bound all others.
Texts without a common shingle are all equally far apart, where pivots tell
nothing; so the join first gathers documents that share one of their rarest
shingles, which every pair of similar documents does.  Inside such a cell,
pivots create Voronoi regions, documents near a border are copied to the
region next to them, and the regions are joined in the same way until they are
small.

The result is the groups that links connect.  A cell whose documents are in one
group already needs no more comparisons, which keeps large groups of near
copies from being compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from growthlens.llm.common import discard, mix, record_batch, slices, stored, texts, word_hashes
from growthlens.llm.graph import connected_components

BUCKETS = 1 << 18
"""Counters for the frequency of shingles; the rarest are those in the lightest buckets."""
FIRST_PIVOTS, MORE_PIVOTS = 6, 12
"""Pivots of a cell when it is first split, and their growth from one round to the next."""
SMALL_CELL = 4096
"""Cells of no more members are compared pair by pair instead of being split.

Counts alone rule out most of these pairs, so few of them are measured."""
TEXT_AT_ONCE = 1 << 20
"""Bytes of text whose shingles a worker holds together; they take many times the room of the text."""
PARTS = (0, 5, 10, 16)
"""Shingles are looked up in three parts, by their last four bits."""
SET = ("node", "size", "shared")
"""A set, how many shingles it has, and how many of them stand in other sets too."""
NO_ID = -(1 << 63)


def shingle_hashes(batch: list[str], size: int) -> list[np.ndarray]:
    """Hashes of all runs of ``size`` words of each text.

    A shorter text is a single run, a text without words has none.
    """
    data = [text.encode() for text in batch]
    codes, starts = word_hashes(b"\n".join(data).lower())
    ends = np.searchsorted(starts, np.cumsum([len(d) + 1 for d in data])).tolist()
    whole = np.full(max(0, len(codes) - size + 1), size, np.uint64)
    for i in range(size):
        whole = mix(whole + codes[i:len(whole) + i])
    found = []
    for a, b in zip([0, *ends], ends):
        if b - a >= size:
            found.append(whole[a:b - size + 1])
            continue
        run = np.full(min(1, b - a), b - a, np.uint64)
        for i in range(a, b):
            run = mix(run + codes[i])
        found.append(run)
    return found


def shingle_sets_of(batch: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of all runs of ``size`` words of each text."""
    return [np.unique(runs) for runs in shingle_hashes(batch, size)]


def _node(shingles: np.ndarray) -> int:
    """A signed 64-bit number that stands for a whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, node, n_shingles`` of every document; equal sets share a node."""
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=TEXT_AT_ONCE):
            sets = shingle_sets_of(texts(batch), size)
            yield record_batch(schema, [
                batch.column("doc_id"), [_node(s) if len(s) else None for s in sets], list(map(len, sets))])

    return documents.mapInArrow(run, "doc_id long, node long, n_shingles long")


class SetSource:
    """Makes the shingle sets of chosen nodes from one document each, whenever they are needed.

    Sets take more room than the texts, so only the texts are kept.
    """

    def __init__(self, documents: DataFrame, table: DataFrame, size: int) -> None:
        self.size = size
        self.key = F.coalesce("doc_id", F.lit(NO_ID))
        self.documents = documents.withColumn("key", self.key)
        self.first = stored(table.where("node IS NOT NULL").groupBy("node", "n_shingles").agg(
            F.min(self.key).alias("key"), F.lit(0).cast("long").alias("alone")), "similarity-sources")

    def texts(self, nodes: DataFrame | None = None) -> DataFrame:
        """The text behind each node, or behind those of ``nodes``.  Repeated ids can bring in others."""
        chosen = self.first if nodes is None else self.first.join(nodes.select("node").distinct(), "node", "left_semi")
        return self.documents.join(chosen.select("key").distinct(), "key", "left_semi").select("text")

    def packed(self, nodes: DataFrame, bits: int = 64) -> DataFrame:
        """``node, shingles``: the first ``bits`` bits of all hashes of a set, sorted and packed."""
        size, kind = self.size, np.dtype(f"u{bits // 8}")
        schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=TEXT_AT_ONCE):
                sets = [s for s in shingle_sets_of(texts(batch), size) if len(s)]
                yield record_batch(schema, [[_node(s) for s in sets],
                                            [(s >> np.uint64(64 - bits)).astype(kind).tobytes() for s in sets]])

        return self.texts(nodes).mapInArrow(run, "node long, shingles binary")


def keep_possible(source: SetSource, least: int) -> None:
    """Leave only the sets that can be similar to another one.

    A similar set holds at least ``least`` percent of a set's shingles.  Most
    documents have too many shingles that stand in no other set, also when they
    share long passages with many others.  A third of the shingles shows this
    for most sets, so the others are counted only for the sets that are left.
    """
    schema = pa.schema([("shingle", pa.int64()), ("node", pa.int64())])
    size = source.size
    for low, high in zip(PARTS, PARTS[1:]):

        def run(batches: Iterator[pa.RecordBatch], low=low, high=high) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=TEXT_AT_ONCE):
                sets = [s for s in shingle_sets_of(texts(batch), size) if len(s)]
                if sets:
                    nodes = np.repeat(np.array([_node(s) for s in sets], np.int64), list(map(len, sets)))
                    every = np.concatenate(sets)
                    part = every & np.uint64(PARTS[-1] - 1)
                    own = (part >= low) & (part < high)
                    yield record_batch(schema, [every[own].view(np.int64), nodes[own]])

        # Copies of a document have its node, so the first pass needs no choice among them.
        some = source.texts() if low else source.documents.select("text")
        holders = some.mapInArrow(run, "shingle long, node long").groupBy("shingle").agg(
            F.min("node").alias("node"), F.max("node").alias("other"))
        alone = holders.where("node = other").groupBy("node").agg(F.count("*").alias("more"))
        before = source.first
        counted = before.join(alone, "node", "left").withColumn(
            "alone", F.col("alone") + F.coalesce("more", F.lit(0))).drop("more")
        source.first = stored(counted.where((F.col("n_shingles") - F.col("alone")) * 100 >= F.col("n_shingles") * least),
                              "similarity-possible")
        discard(before)


def bucket_weights(documents: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each of ``BUCKETS`` buckets."""
    part = BUCKETS // 16
    schema = pa.schema([("part", pa.int32()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, most=TEXT_AT_ONCE):
            found = np.concatenate(shingle_hashes(texts(batch), size))
            total += np.bincount((found >> np.uint64(46)).astype(np.int64), minlength=BUCKETS)
        yield record_batch(schema, [list(range(16)), [total[i * part:(i + 1) * part].tobytes()
                                                      for i in range(16)]])

    def add(batches: Iterator[pa.Table]) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in batches.column("counts").to_pylist())
        return pa.table({"part": batches.column("part")[:1], "counts": pa.array([total.tobytes()])})

    rows = documents.select("text").mapInArrow(count, "part int, counts binary").groupBy(
        "part").applyInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.part)]
                          or [np.zeros(BUCKETS, np.int64)])


def rare_shingles(source: SetSource, least: int) -> DataFrame:
    """``node, shingles, core``: the rarest shingles of each set, enough for any similar pair to share one.

    The first ``core`` of them hold one that the smaller set of a similar pair
    shares, because everything the two share must fit in from there on.
    """
    weights = source.documents.sparkSession.sparkContext.broadcast(bucket_weights(source.texts(), source.size))
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64())), ("core", pa.int64())])
    size = source.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=TEXT_AT_ONCE):
            out = []
            for found in shingle_sets_of(texts(batch), size):
                if len(found):
                    keep = len(found) - -(-least * len(found) // 100) + 1
                    order = np.lexsort((found, weights.value[(found >> np.uint64(46)).astype(np.int64)]))
                    out.append((_node(found), found[order[:keep]].view(np.int64),
                                len(found) - -(-2 * least * len(found) // (100 + least)) + 1))
            if out:
                yield record_batch(schema, [list(c) for c in zip(*out)])

    return source.texts().mapInArrow(run, "node long, shingles array<long>, core long")


def cells(rare: DataFrame) -> DataFrame:
    """``cell, node, size, shared, core``: sets that share a rare shingle; equal cells are kept once.

    Most shingles stand in one set only.  They are found by counting the
    shingles alone, so they never travel with their sets.
    """
    common = stored(rare.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n")).where("n > 1").select("shingle"), "similarity-common")
    listed = rare.select(*SET, "core", F.posexplode("shingles").alias("place", "shingle")).select(
        "shingle", *SET, (F.col("place") < F.col("core")).alias("core"))
    shared = stored(listed.join(common, "shingle"), "similarity-postings")
    groups = shared.groupBy("shingle").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"),
        F.sum(F.xxhash64("node", "core").cast("decimal(20,0)")).alias("members"),
        F.max("core").alias("core")).where("low != high AND core")
    kept = stored(groups.groupBy("low", "high", "n", "members").agg(F.min("shingle").alias("shingle"))
                  .select("shingle"), "similarity-cells")
    members = stored(shared.join(kept, "shingle").select(F.col("shingle").alias("cell"), *SET, "core").distinct(),
                     "similarity-members")
    discard(common, shared, kept)
    return members


def _distinct(data: pa.Scalar, kind: type) -> np.ndarray:
    """The packed sorted values; equal ones are told apart by counting them."""
    values = np.frombuffer(data.as_buffer(), kind)
    if kind is np.uint64:
        return values
    places = np.arange(len(values))
    first = np.flatnonzero(np.diff(values.astype(np.int64), prepend=-1))
    return (values.astype(np.int64) << 40) + places - np.repeat(first, np.diff(np.append(first, len(values))))


def distances(pairs: DataFrame, sets: DataFrame, kind: type = np.uint64) -> DataFrame:
    """Add ``common`` and ``total``, the sizes of intersection and union, to pairs ``a, b``.

    ``sets`` has ``node`` and the packed sorted values of its set.
    """
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("common", pa.int64()), ("total", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, total = [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = _distinct(x, kind), _distinct(y, kind)
                n = len(np.intersect1d(x, y, assume_unique=True))
                common.append(n)
                total.append(len(x) + len(y) - n)
            yield record_batch(schema, [batch.column("a"), batch.column("b"), common, total])

    found = both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, common long, total long")
    return found.distinct()


def _possible(a: str, b: str, least: int) -> Column:
    """Whether two sets can be similar: what stands in no other set is not common to them."""
    common = F.least(f"{a}shared", f"{b}shared")
    return common * 100 >= (F.col(f"{a}size") + F.col(f"{b}size") - common) * least


def _central() -> Column:
    """Orders sets by their share of shingles that stand in no other set.

    A text that others were copied from has few of them, and most copies are
    nearer to it than to each other.
    """
    return F.struct((1 - F.col("shared") / F.col("size")).alias("own"), *SET)


def _in_order(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _open_cells(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The members of cells that still hold several groups, with their ``group`` and the cell's size ``n``."""
    named = members if groups is None else members.join(groups, "node", "left")
    group = F.col("node") if groups is None else F.coalesce("component", "node")
    named = named.select("cell", *SET, "core", "whole", group.alias("group"))
    mixed = named.groupBy("cell").agg(
        F.min("group").alias("a"), F.max("group").alias("b"), F.max("core").alias("core"),
        F.count("*").alias("n")).where("a != b AND core").select("cell", "n")
    return stored(named.join(mixed, "cell"), "similarity-cells")


def _regions(cells: DataFrame, pivots: DataFrame, known: DataFrame, far: float) -> DataFrame:
    """The regions around the pivots of each cell, or the cell itself where they would not save half the pairs."""
    near = cells.join(pivots, "cell").where("node != pivot").withColumns(
        dict(zip("ab", _in_order("node", "pivot")))).join(known, ["a", "b"]).select(
        "cell", *SET, "core", "n", "pivot", (1 - F.col("common") / F.col("total")).alias("d"))
    near = near.join(pivots.select("cell", F.col("pivot").alias("node")), ["cell", "node"], "left_anti")
    home = F.min(F.struct("d", "pivot")).over(W.partitionBy("cell", "node"))
    near_border = F.col("core") & (F.col("d") <= F.col("home.d") + 2 * far + 1e-9)
    spread = stored(near.withColumn("home", home).where(near_border | (F.col("pivot") == F.col("home.pivot"))).select(
        "cell", "n", "pivot", *SET, "core", (F.col("pivot") == F.col("home.pivot")).alias("settled")),
        "similarity-regions")
    regions = spread.groupBy("cell", "n", "pivot").agg(
        F.count("*").cast("double").alias("members"), F.max("settled").alias("settled")).where("settled")
    split = regions.groupBy("cell", "n").agg(F.sum(F.col("members") * F.col("members")).alias("pairs")).where(
        F.col("pairs") * 2 <= F.col("n").cast("double") * F.col("n")).select("cell")
    parts = spread.join(regions.join(split, "cell").select("cell", "pivot"), ["cell", "pivot"]).select(
        F.xxhash64("cell", "pivot").alias("cell"), *SET, "core", F.lit(False).alias("whole"))
    rest = cells.join(split, "cell", "left_anti").select("cell", *SET, "core", F.lit(True).alias("whole"))
    members = stored(parts.union(rest), "similarity-members")
    discard(spread)
    return members


def linked_nodes(members: DataFrame, source: SetSource, least: int) -> DataFrame | None:
    """The groups ``node, component`` of all sets that some chain of links connects.

    First, the members of a cell are measured against its most central one, which
    settles most groups of near copies.  Of the cells that still hold several
    groups, small ones are compared pair by pair, leaving out pairs of one group
    and those with too many shingles that stand in no other set.  Cells overlap
    much, so their pairs are far fewer than their members suggest, and each is
    measured once.

    Larger cells are split: all members are measured against pivots from
    different groups.  A member goes to the region of its nearest pivot, and
    also to every region that may hold a similar one: with pivots p and q and
    the greatest distance e of a link, a document of region p can only link to
    one of region q if it is no more than 2e farther from q than from p.  One
    document of a link is a core member of their cell, so only core members are
    copied.  Regions are cells of the next round.  Where most members lie near
    all borders, regions would only repeat the cell, which then is compared
    pair by pair too.

    Regions are made with the Jaccard distance of the shingles' first 16 bits,
    counted with repetition.  It is a metric too and never exceeds the real
    distance, so no link is lost; pairs that it leaves are verified in full.
    """
    coarse = stored(source.packed(members, 16), "similarity-coarse")
    alike = F.col("common") * 100 >= F.col("total") * least
    groups = None

    def measured(pairs: DataFrame) -> DataFrame:
        """The distances of the pairs, after their links have joined the groups."""
        nonlocal groups
        known = stored(distances(pairs.distinct(), coarse, np.uint16), "similarity-distances")
        likely = known.where(alike).select("a", "b")
        exact = source.packed(likely.select(F.explode(F.array("a", "b")).alias("node")))
        links = distances(likely, exact).where(alike).select("a", "b")
        before = groups
        if before is not None:
            links = links.union(before.select("node", "component"))
        groups = stored(connected_components(links, "a", "b"), "similarity-groups")
        discard(before)
        return known

    cells = _open_cells(members.withColumn("whole", F.lit(False)), None)
    first = cells.groupBy("cell").agg(F.min(_central()).alias("pivot"))
    others = cells.join(first, "cell").where("node != pivot.node")
    discard(measured(others.where(_possible("", "pivot.", least)).select(_in_order("node", "pivot.node"))))
    members, count = stored(others.select("cell", *SET, "core", "whole"), "similarity-members"), FIRST_PIVOTS
    while True:
        discard(cells)
        cells = _open_cells(members, groups)
        discard(members)
        if cells.isEmpty():
            discard(coarse, cells)
            return groups
        direct = F.col("whole") | (F.col("n") <= SMALL_CELL)
        x, y = cells.where(direct).alias("x"), cells.where(direct).alias("y")
        pairs = x.join(y, (F.col("x.cell") == F.col("y.cell")) & (F.col("x.node") < F.col("y.node"))
                       & (F.col("x.group") != F.col("y.group")) & (F.col("x.core") | F.col("y.core"))
                       & _possible("x.", "y.", least)).select(
            F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        large = cells.where(~direct)
        if large.isEmpty():
            discard(measured(pairs), coarse, cells)
            return groups
        # A cell's pivots are the most central members of its groups.
        rank = F.row_number().over(W.partitionBy("cell").orderBy("pivot"))
        pivots = large.groupBy("cell", "group").agg(F.min(_central()).alias("pivot")).withColumn("rank", rank).where(
            F.col("rank") <= count).select("cell", F.col("pivot.node").alias("pivot"))
        known = measured(pairs.union(large.join(pivots, "cell").where("node != pivot").select(
            _in_order("node", "pivot"))))
        members = _regions(large, pivots, known, 1 - least / 100)
        discard(known)
        count *= MORE_PIVOTS


def similar_groups(documents: DataFrame, least: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``.  Two documents are linked if
    their common shingles are at least ``least`` percent of all shingles of
    both.  Words are runs of characters between ASCII white space with A-Z
    lower-cased; a text shorter than ``size`` words is one shingle.  Returns
    ``doc_id, n_shingles, component_id``, one row per input row, where
    ``component_id`` is the smallest id that links reach, the row's own
    included.  Null texts and those without words link with nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = stored(shingle_sets(documents, size), "similarity-documents")
    source = SetSource(documents, table, size)
    keep_possible(source, least)
    sizes = source.first.select("node", F.col("n_shingles").alias("size"),
                                (F.col("n_shingles") - F.col("alone")).alias("shared"))
    rare = stored(rare_shingles(source, least).join(sizes, "node"), "similarity-shingles")
    members = cells(rare)
    discard(rare)
    groups = linked_nodes(members, source, least)
    discard(members, source.first)
    group = F.col("node")
    if groups is not None:
        table, group = table.join(groups, "node", "left"), F.coalesce("component", "node")
    table = table.withColumn("group", group)
    first = table.where("node is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return table.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
