"""Removes every long string that has already occurred, byte by byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier, in
the same document or one before it.  Equal strings contain the same rarest
short piece (by hash), so the text is cut into segments: runs of string starts
that share one occurrence of it.  Only segments whose piece occurs elsewhere can repeat.
Copies of a whole segment are recognised as such; where segments differ, as at
the edges of a shared passage, all their strings are sorted as suffixes.

The sort is deep-shallow: a multikey quicksort orders suffixes by their first
bytes, and blind tries order the few groups with long common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.common import discard, free_shuffles, mix, record_batch, slices, stored

PIECE = 20
"""Bytes in the short piece that equal strings have in common."""
SHALLOW = 24
"""Depth in bytes to which the quicksort works."""
CHUNK = 4096
"""Segments that are sorted together; more of them with one piece are merged afterwards."""
FILTER_BITS = 27
"""Bits of a piece's hash that tell whether it may occur twice; the filter takes 16 MB, however long the texts."""
BLOCK = 4096
"""Bytes of the filter that are built together."""


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from each position, by doubling the width."""
    h, width, total, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    for bit in range(PIECE.bit_length()):
        if PIECE >> bit & 1:
            n = len(data) - done - width + 1
            total = h if total is None else total[:n] * np.uint64(0x9E3779B97F4A7C15) + h[done:done + n]
            done += width
        if PIECE >> bit + 1:
            h = mix(h[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + h[width:])
            width *= 2
    return mix(total)


def running_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def segments(data: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut joined texts into segments: text, start, number of string starts, piece and content hash."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = piece_hashes(data)
    # The low bits hold the position, so the leftmost of equal pieces wins.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    place = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    place = (running_minimum(place, length - PIECE + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)[:len(place)]
    ends = np.cumsum(lengths)
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    last = ends[text[starts]] - length + 1  # no string may cross into the next text
    stop = np.minimum(np.append(starts[1:], len(place)), last)
    starts, stop = starts[starts < last], stop[starts < last]
    # The pieces of a segment, weighted by their place in it, name its content.
    powers, inverses = _powers(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    content = (sums[stop + length - PIECE] - sums[starts]) * inverses[starts]
    own = starts - (ends - lengths)[text[starts]]
    return (text[starts], own, stop - starts, hashes[place[starts]].view(np.int64),
            mix(content + (stop - starts).astype(np.uint64)).view(np.int64))


def deep_shallow(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Sort the strings of ``length`` bytes at ``starts``; returns a number per string, equal for equal ones.

    The quicksort takes eight bytes as one character, so each pass splits
    every group of equal beginnings into many.
    """
    padded = np.frombuffer(data + bytes(SHALLOW), np.uint8)
    group, alive = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in range(0, min(SHALLOW, length - 7), 8):
        rows = padded[(starts[alive] + depth)[:, None] + np.arange(8)]
        character = rows.view(">u8").ravel()
        order = np.lexsort((character, group[alive]))
        alive, character = alive[order], character[order]
        same = (character[1:] == character[:-1]) & (group[alive][1:] == group[alive][:-1])
        label = np.concatenate([[0], np.cumsum(~same)]) if len(alive) else np.zeros(0, np.int64)
        group[alive] = label + group.max(initial=0) + 1
        again = np.zeros(len(alive), bool)
        again[1:] |= same
        again[:-1] |= same
        alive = alive[again]
    fresh = int(group.max(initial=0)) + 1
    edges = np.flatnonzero(np.diff(group[alive])) + 1
    for members in np.split(alive, edges):
        if len(members) > 1:
            fresh = blind_trie(data, starts, members, group, length, fresh)
    return group


def blind_trie(data: bytes, starts: np.ndarray, members: np.ndarray, group: np.ndarray,
               length: int, fresh: int) -> int:
    """Tell apart strings with a long common beginning; equal ones get the same number.

    The trie stores only the bits at which strings branch.  A new string
    follows its own bits down to a leaf, and one comparison with the leaf
    shows where it really leaves the trie.
    """
    root = None  # a leaf is [-1, string, number], a branch [bit, zero side, one side]
    for member, at in zip(members.tolist(), starts[members].tolist()):
        value = int.from_bytes(data[at:at + length])
        if root is None:
            root, group[member] = [-1, value, fresh], fresh
            fresh += 1
            continue
        node = root
        while node[0] >= 0:
            node = node[1 + (value >> node[0] & 1)]
        differ = (node[1] ^ value).bit_length() - 1
        if differ < 0:
            group[member] = node[2]
            continue
        group[member], leaf = fresh, [-1, value, fresh]
        fresh += 1
        above, node = None, root
        while node[0] > differ:
            above, side = node, 1 + (value >> node[0] & 1)
            node = node[side]
        branch = [differ, leaf, node] if not value >> differ & 1 else [differ, node, leaf]
        if above is None:
            root = branch
        else:
            above[side] = branch
    return fresh


def piece_filter(pieces: DataFrame) -> np.ndarray:
    """One bit for each value of the hashes' last ``FILTER_BITS`` bits, set if some piece has it."""
    value = F.col("piece").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    blocks = pieces.select(F.bitmap_bucket_number(value).alias("block"), F.bitmap_bit_position(value).alias("bit"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in blocks.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        bits[(row.block - 1) * BLOCK:row.block * BLOCK] = np.frombuffer(row.bits, np.uint8)
    return bits


def find_segments(documents: DataFrame, length: int, among: Broadcast | None = None) -> DataFrame:
    """``doc_id, version, start, size, piece, content`` of all segments.

    With a ``piece_filter``, most segments whose piece it lacks are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()),
                        ("size", pa.int32()), ("piece", pa.int64()), ("content", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            text, *found = segments(np.frombuffer(b"".join(data), np.uint8),
                                    np.array(list(map(len, data)), np.int64), length)
            if among is not None:
                value = found[2] & ((1 << FILTER_BITS) - 1)
                maybe = np.flatnonzero(among.value[value >> 3] >> (value & 7).astype(np.uint8) & 1)
                text, found = text[maybe], [column[maybe] for column in found]
            for i in range(0, len(text), 1 << 16):
                part = slice(i, i + (1 << 16))
                row = pa.array(text[part])
                yield record_batch(schema, [batch.column("doc_id").take(row), batch.column("version").take(row),
                                            *(pa.array(c[part]).cast(t) for c, t in zip(found, schema.types[2:]))])

    return documents.mapInArrow(
        run, "doc_id long, version long, start int, size int, piece long, content long")


def segment_texts(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Add the text of each wanted segment, cut from its document."""
    lists = wanted.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "size", "chunks", "piece", "salt")).alias("parts"))
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                        ("chunks", pa.int32()), ("piece", pa.int64()), ("salt", pa.int32()), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = batch.column("parts")
            row = pa.compute.list_parent_indices(parts)
            fields = parts.flatten().flatten()
            data = batch.column("text").cast(pa.binary()).to_pylist()
            cut = [data[r][s:s + n + length - 1] for r, s, n in zip(
                row.to_pylist(), fields[0].to_pylist(), fields[1].to_pylist())]
            yield record_batch(schema, [batch.column("doc_id").take(row), batch.column("version").take(row),
                                        *fields, cut])

    return _match(documents, lists).select("doc_id", "version", "text", "parts").mapInArrow(
        run, "doc_id long, version long, start int, size int, chunks int, piece long, salt int, text binary")


def _match(documents: DataFrame, lists: DataFrame, how: str = "inner") -> DataFrame:
    right = lists.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return documents.join(right, (documents.version == right._version) & documents.doc_id.eqNullSafe(right._id),
                          how).drop("_id", "_version")


def sort_strings(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the segments, as ``doc_id, version, start, size, word``.

    Segments with the same piece and salt are sorted together.  Neighbouring
    strings with an equal before them become one row without a ``word``.  A
    string without one gets a row only if its piece has other parts, where
    ``word``, its hash, can meet it again.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()),
                        ("size", pa.int32()), ("word", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            if table.num_rows < CHUNK:
                rest = table
                continue
            piece, salt = (np.asarray(table.column(c)) for c in ("piece", "salt"))
            edge = np.flatnonzero((piece[1:] != piece[:-1]) | (salt[1:] != salt[:-1]))
            cut = int(edge[-1]) + 1 if len(edge) else 0
            rest = table.slice(cut)
            yield from finish(table.slice(0, cut))
        if rest is not None:
            yield from finish(rest)

    def finish(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        column = lambda name: np.asarray(table.column(name))
        data = table.column("text").to_pylist()
        sizes, lengths = column("size").astype(np.int64), np.array(list(map(len, data)))
        row = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        joined = b"".join(data)
        where = (np.cumsum(lengths) - lengths)[row] + inside
        group = deep_shallow(joined, where, length)
        at = column("start")[row] + inside
        document = np.unique(np.column_stack([table.column("doc_id").fill_null(-(1 << 63)), column("version")]),
                             axis=0, return_inverse=True)[1].ravel()[row]
        order = np.lexsort((at, document, group))
        heads = np.flatnonzero(np.diff(group[order], prepend=-1))
        head = order[np.repeat(heads, np.diff(np.append(heads, len(order))))]
        # A repeated row brings in the same string at the same place again.
        first = np.zeros(len(row), bool)
        first[order] = (document[order] == document[head]) & (at[order] == at[head])
        again = np.flatnonzero(~first)
        head = np.ones(len(again), bool)
        head[1:] = (np.diff(again) > 1) | (row[again[1:]] != row[again[:-1]])
        head = np.flatnonzero(head)
        alone = np.flatnonzero(first & (column("chunks")[row] > 1))
        keep = np.concatenate([again[head], alone])
        size = np.concatenate([np.diff(np.append(head, len(again))), np.ones(len(alone), np.int64)])
        for i in range(0, len(keep), 1 << 16):
            part = keep[i:i + (1 << 16)]
            rows = pa.array(row[part])
            words = [hashlib.blake2b(joined[w:w + length], digest_size=16).digest() if f else None
                     for w, f in zip(where[part].tolist(), first[part].tolist())]
            yield record_batch(schema, [
                table.column("doc_id").combine_chunks().take(rows), table.column("version").combine_chunks().take(rows),
                pa.array(at[part]).cast(pa.int32()), pa.array(size[i:i + (1 << 16)]).cast(pa.int32()), words])

    return texts.mapInArrow(run, "doc_id long, version long, start int, size int, word binary")


def repeated_ranges(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, version, ranges``: starts of strings that occur earlier, as ``start`` and ``size``."""
    spark = documents.sparkSession
    # Pieces are counted alone, so that few other segments than those that may repeat travel.
    pieces = stored(find_segments(documents, length).select("piece").groupBy("piece").count()
                    .where("count > 1").select("piece"), "repeat-pieces")
    free_shuffles(spark)
    among = spark.sparkContext.broadcast(piece_filter(pieces))
    known = stored(find_segments(documents, length, among).join(pieces, "piece"), "repeat-segments")
    discard(pieces)
    at = F.struct("doc_id", "version", "start")
    firsts = stored(known.groupBy("content").agg(
        F.min(F.struct("doc_id", "version", "start", "size", "piece")).alias("first")), "repeat-contents")
    free_shuffles(spark)
    whole = stored(known.join(firsts, "content").where(
        at != F.struct("first.doc_id", "first.version", "first.start")).select("doc_id", "version", "start", "size"),
        "repeat-copies")
    discard(known)
    one = firsts.select("content", "first.*")
    # Stored, so that the joins below can split a piece that very many texts share.
    edges = stored(one.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select(
        "piece", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")), "repeat-edges")
    wanted = one.join(edges, "piece").withColumn(
        "salt", F.pmod(F.xxhash64("content"), F.col("chunks")).cast("int"))
    texts = stored(segment_texts(documents, wanted, length), "repeat-texts")
    discard(firsts)
    strings = stored(sort_strings(
        texts.repartition("piece", "salt").sortWithinPartitions("piece", "salt"), length),
        "repeat-strings")
    discard(texts, edges)
    # Strings that were first among their own part meet those of the other parts.
    winners = strings.where("word is not null").groupBy("word").agg(F.min(at).alias("winner"), F.count("*").alias("n"))
    late = strings.where("word is not null").join(winners.where("n > 1"), "word").where(at != F.col("winner"))
    place = ["doc_id", "version", "start", "size"]
    single = strings.where("word is null").select(place).union(late.select(place))
    ranges = stored(whole.union(single).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "size")).alias("ranges")), "repeat-ranges")
    discard(whole, strings)
    return ranges


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes of strings that have occurred before.

    ``documents`` needs ``doc_id`` and ``text``.  A byte is removed if some
    string of ``length`` bytes that covers it also starts earlier: in a
    document with a smaller id (null ids come first), or further left in the
    same one.  All strings are judged on the input.  Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept``, one row per input row; ``n_spans`` counts the
    removed runs, and ``kept`` holds the remaining bytes, which may no longer
    be whole characters.  Null texts count as empty.  Of rows with equal ids
    the texts' hashes decide the order, and rows that repeat id and text count
    as one document.
    """
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                           F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges")):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    start, size = (np.asarray(f) for f in ranges.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()),
                            data[~gone].tobytes()))
            yield record_batch(schema, [batch.column("doc_id"), *map(list, zip(*out))])

    return _match(own, repeated_ranges(own, length), "left").select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
