"""Finds benchmark items that leaked into documents, edited copies included.

Random walks over the characters that follow each word start (the CGK
embedding) fall back into step after an edit, so copies still agree in a few
sampled positions of some walk.  Wherever a document's sample equals one of an
item, a window of the item's length is verified with the exact edit distance,
unless every piece of the item alone needs too many edits there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.llm.common import slices, texts

SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LEAST_WORDS = 5
STEPS, SAMPLED = 32, 14
"""Steps of a random walk, and how many of them make up its sample."""
RECALL = 0.99
"""The share of copies to find among those with as many edits as are allowed."""
CHECKPOINTS = (4, 6, 8)
"""After so many sampled characters, walks are dropped that no item's walk has begun like."""
AGREE = 0.03
"""How likely one word start of such a copy gives the item's sample, at the default similarity."""
PIECE = 60
"""Most characters of a piece; a column of its distance table fits one machine word."""
BLOCK_BYTES = 8 << 20
"""Text of benchmark items that goes to the workers at once."""

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("edits", T.LongType()),
    T.StructField("similarity", T.DoubleType())]))


def normal_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(SPACED).split()


def nearest(pattern: str, text: str) -> int:
    """The least edit distance between ``pattern`` and any part of ``text``.

    Myers' bit-parallel method: one column of the distance table is two
    integers that hold its differences.
    """
    m = len(pattern)
    peq: dict[str, int] = {}
    for i, c in enumerate(pattern):
        peq[c] = peq.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << m - 1
    up, down, score = full, 0, m
    best = m
    for c in text:
        eq = peq.get(c, 0)
        d0 = (((eq & up) + up) ^ up) | eq | down
        hp = down | ~(d0 | up) & full
        hn = up & d0
        if hp & top:
            score += 1
        elif hn & top:
            score -= 1
            best = min(best, score)
        hp = hp << 1 & full
        up = (hn << 1 | ~(d0 | hp)) & full
        down = hp & d0
    return best


class Item(NamedTuple):
    item_id: int
    words: list[bytes]


def symbols_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_starts(symbols: np.ndarray) -> np.ndarray:
    blank = np.concatenate([[True], symbols == 32])
    return np.flatnonzero(blank[:-1] & ~blank[1:])


def character_classes(symbols: np.ndarray) -> np.ndarray:
    """The row of random numbers for each character, with room for a walk behind the last one."""
    return np.concatenate([symbols & np.uint32(0xFFFF), np.zeros(STEPS, np.uint32)]).astype(np.intp)


class Matcher:
    """Finds the items of one block inside a task."""

    def __init__(self, items: list[Item], similarity: float, seed: int = 7) -> None:
        self.items = items
        self.texts = [b" ".join(i.words).decode() for i in items]
        self.lengths = np.array([len(t) for t in self.texts])
        self.most = ((1 - similarity) * self.lengths + 1e-9).astype(np.int64)
        # Short items have few word starts and need more walks.
        words = np.array([len(i.words) for i in items])
        walks = np.ceil(np.log(1 - RECALL) / (words * np.log(1 - AGREE))).astype(np.int64)
        random = np.random.default_rng(seed)
        # One random number for each character and walk; its bits say at which steps to move on.
        self.moves = random.integers(0, 1 << 63, (walks.max(), 1 << 16))
        self.samples = [set(random.choice(STEPS, SAMPLED, replace=False).tolist()) for _ in self.moves]
        symbols = symbols_of(" ".join(self.texts))
        starts = word_starts(symbols)
        begin = np.cumsum(self.lengths + 1) - self.lengths - 1
        item = np.searchsorted(begin, starts, "right") - 1
        classes = character_classes(symbols)
        self.tables = []
        for walk in range(len(self.moves)):
            own = walks[item] > walk
            begun = [np.zeros(1 << 18, bool) for _ in CHECKPOINTS]
            keys = self._sample(self.moves[walk].take(classes, mode="clip"), starts[own], walk, begun, learn=True)[1]
            order = np.argsort(keys)
            self.tables.append((keys[order], item[own][order], (starts - begin[item])[own][order], begun))

        # The edits of a copy spread over the pieces, so one of them has no more than its share.
        self.pieces = -(-self.lengths // PIECE)
        self.first_piece = np.cumsum(self.pieces) - self.pieces
        owner = np.repeat(np.arange(len(items)), self.pieces)
        number = np.arange(len(owner)) - self.first_piece[owner]
        self.offsets = number * self.lengths[owner] // self.pieces[owner]
        self.sizes = (number + 1) * self.lengths[owner] // self.pieces[owner] - self.offsets
        # Characters that share a class count as equal, which only lets more windows through.
        self.masks = np.zeros((len(owner), 64), np.uint64)
        for i in range(PIECE):
            row = np.flatnonzero(self.sizes > i)
            at = begin[owner[row]] + self.offsets[row] + i
            self.masks[row, symbols[at] & np.uint32(63)] |= np.uint64(1 << i)

    def _sample(self, coded: np.ndarray, starts: np.ndarray, walk: int, begun: list[np.ndarray],
                learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk from each start: read the current character, then move on or not, as its number says.

        Returns the starts that are left and their samples.  ``begun`` marks how
        the items' walks begin; ``learn`` enters these walks instead of dropping
        those that begin otherwise.
        """
        at, keys, taken = starts.copy(), np.zeros(len(starts), np.int64), 0
        for step in range(max(self.samples[walk]) + 1):
            now = coded.take(at, mode="clip")
            if step in self.samples[walk]:
                keys ^= now
                keys *= np.int64(0x1E3779B97F4A7C15)
                keys ^= keys >> 29
                taken += 1
            now >>= step
            now &= 1
            at += now
            if step in self.samples[walk] and taken in CHECKPOINTS:
                marks, place = begun[CHECKPOINTS.index(taken)], keys & 0x3FFFF
                if learn:
                    marks[place] = True
                else:
                    left = np.flatnonzero(marks[place])
                    starts, at, keys = starts[left], at[left], keys[left]
        return starts, keys

    def candidates(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows of document, item and place; the item would start less than its allowed edits after it."""
        every, found = word_starts(symbols), [np.zeros((0, 3), np.int64)]
        classes = character_classes(symbols)
        for walk, (keys, items, places, begun) in enumerate(self.tables):
            coded = self.moves[walk].take(classes, mode="clip")
            for i in range(0, len(every), 1 << 14):
                starts, own = self._sample(coded, every[i:i + (1 << 14)], walk, begun)
                low = np.searchsorted(keys, own)
                hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == own)
                low = low[hit]
                many = np.searchsorted(keys, own[hit], "right") - low
                row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                start = np.repeat(starts[hit], many)
                step = self.most[items[row]] + 1
                found.append(np.column_stack([np.searchsorted(ends, start, "right"), items[row],
                                              (start - places[row]) // step * step]))
        return np.unique(np.concatenate(found), axis=0)

    def plausible(self, symbols: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Those candidates that hold some piece of the item with its share of the edits."""
        _, item, start = found.T
        many = self.pieces[item]
        row = np.repeat(np.arange(len(found)), many)
        piece = np.arange(len(row)) + np.repeat(self.first_piece[item] - np.cumsum(many) + many, many)
        most = self.most[item][row]
        width = self.sizes[piece] + 3 * most + 1
        begin = start[row] + self.offsets[piece] - most
        classes = (symbols & np.uint32(63)).astype(np.int64)
        good, order, one = np.zeros(len(found), bool), np.argsort(width), np.uint64(1)
        for i in range(0, len(order), 4096):
            part = order[i:i + 4096]
            masks, at = self.masks[piece[part]].ravel(), begin[part]
            base, last = np.arange(len(part)) * 64, (self.sizes[piece[part]] - 1).astype(np.uint64)
            up, down = np.full(len(part), ~np.uint64(0)), np.zeros(len(part), np.uint64)
            score = self.sizes[piece[part]]
            best = score.copy()
            for step in range(int(width[part[-1]])):  # as in nearest(), for all rows together
                eq = masks[base + classes.take(at + step, mode="clip")]
                d0 = (((eq & up) + up) ^ up) | eq | down
                hp, hn = down | ~(d0 | up), up & d0
                score = score + (hp >> last & one).view(np.int64) - (hn >> last & one).view(np.int64)
                np.minimum(best, score, out=best)
                hp <<= one
                up = hn << one | ~(d0 | hp)
                down = hp & d0
            good[row[part[best <= most[part] // self.pieces[item[row[part]]]]]] = True
        return found[good]

    def find(self, batch: list[str]) -> list[list[dict]]:
        """The leaked items of each text."""
        split = [b" ".join(normal_words(t)).decode() for t in batch]
        joined = " ".join(split)
        ends = np.cumsum([len(t) + 1 for t in split])
        symbols = symbols_of(joined)
        best: dict[tuple[int, int], int] = {}
        for d, i, start in self.plausible(symbols, self.candidates(symbols, ends)).tolist():
            most = int(self.most[i])
            begin, end = int(ends[d]) - len(split[d]) - 1, int(ends[d]) - 1
            text = joined[max(begin, start - most):min(end, start + len(self.texts[i]) + 2 * most + 1)]
            edits = nearest(self.texts[i], text)
            if edits <= most:
                best[d, i] = min(edits, best.get((d, i), edits))
        out: list[list[dict]] = [[] for _ in batch]
        for (d, i), edits in sorted(best.items()):
            out[d].append({"item_id": self.items[i].item_id, "edits": edits,
                           "similarity": 1 - edits / len(self.texts[i])})
        return out


def short_leaks(items: list[Item], batch: list[str]) -> list[list[dict]]:
    """The items of few words that stand in each text as a whole run of words, without edits."""
    runs: dict[tuple[bytes, ...], list[int]] = {}
    for item in items:
        runs.setdefault(tuple(item.words), []).append(item.item_id)
    sizes = {len(run) for run in runs}
    out = []
    for text in batch:
        words = normal_words(text) if runs else []
        found = {run for n in sizes for run in zip(*(words[i:] for i in range(n)))} & runs.keys()
        out.append([{"item_id": i, "edits": 0, "similarity": 1.0} for run in sorted(found) for i in runs[run]])
    return out


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, so that any benchmark can be searched."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Add the column ``leaks``: the benchmark items that each document contains.

    ``documents`` needs ``text``; its rows and other columns stay as they are,
    but for a column ``leaks``, which is replaced.  ``benchmark`` has
    ``item_id`` and ``text``.  An item counts as leaked if some part of the
    document can be turned into it with edits of at most ``1 - similarity`` of
    its characters, letter case and ASCII punctuation aside.  About ``RECALL`` of
    the copies at that limit are found, and nearly all with fewer edits.  Items of fewer
    than five words must stand in the document word for word, as ordinary text
    resembles them by chance; items without words are never found.
    Null and empty texts have no leaks.  Each block of items is one pass over
    the documents.
    """
    spark = documents.sparkSession
    out = documents.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    schema = out.schema
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = [Item(i, words) for i, text in shared.value if (words := normal_words(text))]
            short = [i for i in items if len(i.words) < LEAST_WORDS]
            long = [i for i in items if len(i.words) >= LEAST_WORDS]
            matcher = Matcher(long, similarity) if long else None
            for batch in slices(batches):
                column = batch.schema.get_field_index("leaks")
                known = batch.column(column).to_pylist()
                found = matcher.find(texts(batch)) if matcher else [[]] * batch.num_rows
                kind = batch.schema.field(column).type
                exact = short_leaks(short, texts(batch))
                leaks = pa.array([a + b + c for a, b, c in zip(known, found, exact)], kind)
                yield batch.set_column(column, batch.schema.field(column), leaks)

        out = out.mapInArrow(run, schema)
    return out
