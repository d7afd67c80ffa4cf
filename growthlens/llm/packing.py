"""Packs documents into training sequences of several context sizes.

Every context size is a tier.  Whole longest windows are cut off long
documents first; what is left of a document goes to the smallest tier that
holds it.  Windows are filled from the longest tier down: the largest shorter
pieces that fit close the gap that a window's first piece leaves, and the last
few tokens are cut from a short document.  So every window is full and few
documents are cut.  Finished windows are dealt to step groups of about equal
token counts.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm.bpe import SPACE, Splitter, WordBpe
from growthlens.llm.common import record_batch, slices, texts

TIERS = (4096, 2048, 1024, 512, 256)
"""Context sizes, longest first; each is a power of two."""
STEP_TOKENS = 1 << 18
"""Tokens that a step group aims at."""
POOL_TOKENS = 1 << 22
"""Tokens a task holds before it packs them."""
WORDS_AT_ONCE = 2_000
WORDS_IN_MEMORY = 1_500_000
SEPARATORS = regex.compile("[\x1c-\x1f]")
"""Characters at which Python splits a text, but the vocabulary does not."""
BETWEEN = b"\xff" * 4
"""Stands between the ids of two strings; no token has this id."""


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    No token reaches across white space, so the ids of every string between
    white space are remembered too, and a text is put together from those.
    """

    def __init__(self, vocabulary: str) -> None:
        bpe = WordBpe(json.loads(vocabulary))
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.splitter = Splitter(bpe)
        self.lines = Splitter(bpe)
        self.lines.find = regex.compile(bpe.pattern + r"|\n").findall
        self.strings = regex.compile(f"[^{SPACE}]+").findall
        self.marks = {mark: np.array([i], "<u4").tobytes() for mark, i in bpe.special.items()} | {None: b""}
        self.ends = np.zeros(max(bpe.ids.values()) + 1, bool)
        self.ends[[i for token, i in bpe.ids.items() if token.endswith(bpe.end)]] = True
        self.known: dict[str, bytes] = {}
        self.whole: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Encode new words together, and cut the result after each word's last token."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i:i + WORDS_AT_ONCE]
            ids = self._ids(" ".join(part))
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part):
                data, places = ids.tobytes(), [0, *(4 * cuts).tolist()]
                pieces = (data[a:b] for a, b in zip(places, places[1:]))
            else:  # some word has no closing token of its own
                pieces = (self._ids(word).tobytes() for word in part)
            self.known.update(zip(part, pieces))

    def learn_strings(self, strings: list[str]) -> None:
        """Encode new strings without white space."""
        plain = [s for s in strings if "<|" not in s]
        for i in range(0, len(plain), 16 * WORDS_AT_ONCE):
            part = plain[i:i + 16 * WORDS_AT_ONCE]
            words = self.lines.words("\n".join(part))
            self.learn(list(set(words) - self.known.keys() - {"\n"}))
            ids = b"".join([BETWEEN if w == "\n" else self.known[w] for w in words])
            self.whole.update(zip(part, ids.split(BETWEEN), strict=True))
        for string in set(strings).difference(plain):
            pieces = self.splitter.pieces(string)
            self.learn(list({w for _, words in pieces for w in words} - self.known.keys()))
            self.whole[string] = b"".join(part for mark, words in pieces
                                          for part in (*map(self.known.__getitem__, words), self.marks[mark]))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers."""
        split = [self.strings(text) if SEPARATORS.search(text) else text.split() for text in batch]
        if len(self.known) + len(self.whole) > WORDS_IN_MEMORY:
            self.known.clear()
            self.whole.clear()
        self.learn_strings(list(set().union(*split) - self.whole.keys()))
        return [b"".join(map(self.whole.__getitem__, strings)) for strings in split]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a worker, which keeps the words of earlier tasks."""
    return WordEncoder(vocabulary)


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of the document with this number."""

    length: int
    document: int
    start: int


def fill_windows(pool: list[Piece], tiers: tuple[int, ...]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from the pieces, and the pieces of one window that could not be filled."""
    pool, windows = sorted(pool), []
    while pool:
        first = pool.pop()
        size = next(t for t in reversed(tiers) if t >= first.length)
        window, gap = [first], size - first.length
        while gap and pool:
            fits = bisect_right(pool, gap, key=lambda p: p.length) - 1
            if fits >= 0:
                piece = pool.pop(fits)
            else:
                whole = pool.pop(0)
                piece = whole._replace(length=gap)
                insort(pool, whole._replace(length=whole.length - gap, start=whole.start + gap))
            window.append(piece)
            gap -= piece.length
        if gap:
            return windows, window
        windows.append(window)
    return windows, []


def halving_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut leftover pieces into windows whose sizes are falling powers of two, so none needs padding."""
    left, windows = sum(p.length for p in pieces), []
    pieces = pieces[::-1]
    while left:
        gap = 1 << left.bit_length() - 1
        left -= gap
        window = []
        while gap:
            piece = pieces.pop()
            if piece.length > gap:
                pieces.append(piece._replace(length=piece.length - gap, start=piece.start + gap))
                piece = piece._replace(length=gap)
            window.append(piece)
            gap -= piece.length
        windows.append(window)
    return windows


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each window: largest windows first, each to the group with the fewest tokens."""
    load = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    groups = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = load[0]
        groups[i] = group
        heapq.heapreplace(load, (tokens + sizes[i], group))
    return groups


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Place the tokens of all documents in sequences of the given context sizes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a vocabulary file on the machine that calls
    this, and ``end_id`` closes every document.  Returns one row per piece:
    ``doc_id, start, length, tokens, doc_tokens, sequence_id, offset, window,
    step_group``.  ``tokens`` packs little-endian unsigned 32-bit ids,
    ``offset`` is the piece's place in its sequence, and ``window`` is the
    sequence's length.

    A null or empty text is its end token alone.  Repeated rows are packed as
    often as they occur, and an empty table gives no pieces.  Every task packs
    the documents it reads, so nothing is shuffled and no task depends on
    another.  All windows are full; the last few of a task may be shorter
    powers of two.
    """
    if any(t & t - 1 for t in tiers) or list(tiers) != sorted(set(tiers), reverse=True):
        raise ValueError("context sizes must be falling powers of two")
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ("window", pa.int32()), ("step_group", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary.value), np.array([end_id], "<u4").tobytes()
        next_sequence = next_group = TaskContext.get().partitionId() << 32
        held: dict[int, tuple[int | None, bytes]] = {}
        pool: list[Piece] = []
        full: list[list[Piece]] = []
        read = waiting = 0

        def rows(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_group
            sizes = [sum(p.length for p in w) for w in windows]
            groups = step_groups(sizes, step_tokens)
            out = []
            for window, size, group in zip(windows, sizes, groups):
                offset = 0
                for length, document, start in window:
                    doc_id, ids = held[document]
                    out.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                next_sequence, offset, size, next_group + group))
                    offset += length
                next_sequence += 1
            next_group += max(groups, default=-1) + 1
            for i in range(0, len(out), 4096):
                yield record_batch(schema, [list(c) for c in zip(*out[i:i + 4096])])

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts(batch))):
                held[read] = doc_id, ids + end
                tokens = len(ids) // 4 + 1
                rest = tokens % tiers[0]
                full += [[Piece(tiers[0], read, at)] for at in range(0, tokens - rest, tiers[0])]
                if rest:
                    pool.append(Piece(rest, read, tokens - rest))
                read += 1
                waiting += tokens
            if waiting >= POOL_TOKENS:
                windows, pool = fill_windows(pool, tiers)
                yield from rows(full + windows)
                full, waiting = [], sum(p.length for p in pool)
                held = {p.document: held[p.document] for p in pool}
        windows, pool = fill_windows(pool, tiers)
        yield from rows(full + windows + halving_windows(pool))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, "
             "offset long, window int, step_group long")
