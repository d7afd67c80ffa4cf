"""Byte-pair encoding with a shared word automaton, and decoding.

Most of a corpus repeats the same words.  The most frequent ones are encoded
once and compiled into a minimal acyclic transducer: an automaton in which
words share prefixes and suffixes, and whose path through the states adds up
to the word's position in a table of token ids.  Workers map its file into
memory, so all of them share one copy.  Any other word is merged exactly by
the vocabulary's rules.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.common import discard, record_batch, slices, stored, texts

# White space as Unicode defines it; unlike \s, this leaves out the separators U+001C-U+001F.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS_IN_MEMORY = 500_000
"""How many encoded words a worker remembers before it starts afresh."""
SHORT = 24
"""Words of up to this many bytes are merged without a heap."""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """The vocabulary and merge rules of a lower-case word-level BPE file."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pattern = splits[0]["pattern"]["Regex"].replace(r"\s", SPACE)
        self.symbols = byte_symbols()

    def merge(self, word: str) -> list[int]:
        """Token ids of one word: join the best-ranked neighbours until none can be."""
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.end
        if len(parts) <= SHORT:
            return self._merge_short(parts)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        ranks, last = self.ranks, len(parts)
        heap = [(r, i, pair) for i, pair in enumerate(zip(parts, parts[1:]))
                if (r := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= last or (parts[i], parts[j]) != pair:
                continue  # an earlier merge has used one of the two
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (r := ranks.get(new := (parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (r, i, new))
            if (h := before[i]) >= 0 and (r := ranks.get(new := (parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (r, h, new))
        return [self.ids[p] for p in parts if p and p in self.ids]

    def _merge_short(self, parts: list[str]) -> list[int]:
        """The same for few parts, where looking at all neighbours again costs less than a heap."""
        rank, never = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ids[p] for p in parts if p in self.ids]

    def tokens(self) -> np.ndarray:
        """The text of every token by its id."""
        table = {**self.ids, **self.special}
        out = np.full(max(table.values()) + 1, "", dtype=object)
        for text, i in table.items():
            out[i] = text
        return out


class Splitter:
    """Cuts a text into words and special tokens as the vocabulary expects."""

    def __init__(self, bpe: WordBpe) -> None:
        self.find = regex.compile(bpe.pattern).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, bpe.special)) + ")")
        self.marks = bpe.special

    def words(self, text: str) -> list[str]:
        # Lower-casing by single characters: a capital sigma has one small form.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.find(plain)

    def pieces(self, text: str) -> list[tuple[str | None, list[str]]]:
        """Runs of words, each with the special token that follows it or None."""
        if "<|" not in text:
            return [(None, self.words(text))]
        cut = self.special.split(text)
        return [(mark, self.words(run)) for run, mark in zip(cut[::2], [*cut[1::2], None])]


def compile_transducer(words: Sequence[str], ids: Sequence[Sequence[int]]) -> dict[str, np.ndarray]:
    """Compile words with their token ids into a minimal acyclic transducer.

    Words are added in byte order.  States that can no longer change are
    merged with an equal state, so common endings are stored once.  Each edge
    carries the number of words that sort before those behind it; the sum
    along a path is the word's row in the id table.
    """
    entries = sorted((w.encode(), i) for w, i in zip(words, ids))
    register: dict[tuple, int] = {}
    finals: list[bool] = []
    edges: list[tuple[tuple[int, int], ...]] = []

    def frozen(final: bool, out: list[tuple[int, int]]) -> int:
        key = (final, tuple(out))
        if key not in register:
            register[key] = len(finals)
            finals.append(final)
            edges.append(key[1])
        return register[key]

    path: list[list] = [[False, []]]  # open states from the root: final, edges so far
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            final, out = path.pop()
            path[-1][1].append((last[len(path) - 1], frozen(final, out)))

    for word, _ in entries:
        shared = len(os.path.commonprefix([word, last]))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = frozen(*path[0])

    below = []  # words that can be read from a state; edges lead to earlier states
    keys, targets, skipped = [], [], []
    for state, out in enumerate(edges):
        count = int(finals[state])
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            skipped.append(count)
            count += below[target]
        below.append(count)
    return {
        "keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64),
        "skipped": np.array(skipped, np.int64), "finals": np.array(finals, np.int64),
        "root": np.array([root], np.int64),
        "starts": np.cumsum([0, *(len(i) for _, i in entries)]).astype(np.int64),
        "ids": np.array([t for _, i in entries for t in i], np.int64)}


def save_arrays(arrays: dict[str, np.ndarray], folder: str) -> str:
    """Write the arrays one after the other, behind a line that says where each lies."""
    data = b"".join(a.tobytes() for a in arrays.values())
    head = json.dumps({k: len(a) for k, a in arrays.items()}).encode()
    head += b" " * (-(len(head) + 1) % 8) + b"\n"
    path = os.path.join(folder, f"lexicon-{uuid4().hex}")  # a session takes each file name once
    with open(path, "wb") as f:
        f.write(head + data)
    return path


class Transducer:
    """Looks words up in a compiled file that is mapped into memory."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            head = f.readline()
        at = len(head)
        for name, n in json.loads(head).items():
            array = np.memmap(path, np.int64, "r", at, (n,)) if n else np.zeros(0, np.int64)
            setattr(self, name, array)
            at += 8 * n

    def find(self, words: list[str]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that was not compiled.

        All words take one step at a time together.
        """
        if not words or not len(self.keys):
            return [None] * len(words)
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(raw), self.root[0])
        row = np.zeros(len(raw), np.int64)
        alive = np.arange(len(raw))
        for step in range(int(lengths.max())):
            alive = alive[lengths[alive] > step]
            key = state[alive] << 8 | data[begins[alive] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[edge] == key
            state[alive[~fits]] = -1
            alive, edge = alive[fits], edge[fits]
            state[alive] = self.targets[edge]
            row[alive] += self.skipped[edge]
            if not len(alive):
                break
        known = (state >= 0) & (self.finals[state] == 1)
        return [self.ids[self.starts[r]:self.starts[r + 1]] if k else None
                for k, r in zip(known.tolist(), row.tolist())]


def frequent_words(documents: DataFrame, spec: Broadcast, most: int) -> list[str]:
    """Up to ``most`` of the most frequent words of all texts, counted exactly.

    Counting how many words have each frequency gives the least frequency to
    take, so no more than these words leave the executors.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(WordBpe(spec.value))
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in texts(batch):
                for _, words in splitter.pieces(text):
                    counts.update(words)
            if len(counts) > WORDS_IN_MEMORY:
                yield record_batch(schema, [list(counts), list(counts.values())])
                counts.clear()
        yield record_batch(schema, [list(counts), list(counts.values())])

    totals = stored(documents.select("text").mapInArrow(count, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (totals.groupBy("n").agg(F.count("*").alias("words")).withColumn("upto", upto)  # a row per frequency
             .where(F.col("upto") <= most).agg(F.min("n")).first()[0])
    words = [] if least is None else [r.word for r in totals.where(F.col("n") >= least).select("word").collect()]
    discard(totals)
    return words


def share_lexicon(documents: DataFrame, spec: Broadcast, most: int) -> str:
    """Compile the frequent words and hand the file to all executors; returns its name."""
    words, bpe = frequent_words(documents, spec, most), WordBpe(spec.value)
    path = save_arrays(compile_transducer(words, [bpe.merge(w) for w in words]),
                       tempfile.mkdtemp(prefix="lexicon-"))
    documents.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


class Encoder:
    """Encodes and decodes texts inside a task."""

    def __init__(self, bpe: WordBpe, lexicon: Transducer) -> None:
        self.bpe, self.lexicon, self.splitter = bpe, lexicon, Splitter(bpe)
        self.known: dict[str, bytes] = {}
        self.tokens = bpe.tokens()

    def encode(self, batch: Iterable[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers."""
        split = [self.splitter.pieces(t) for t in batch]
        if len(self.known) > WORDS_IN_MEMORY:
            self.known.clear()
        new = list({w for pieces in split for _, words in pieces for w in words} - self.known.keys())
        for word, ids in zip(new, self.lexicon.find(new)):
            ids = self.bpe.merge(word) if ids is None else ids
            self.known[word] = np.asarray(ids, "<u4").tobytes()
        marks = {t: np.array([i], "<u4").tobytes() for t, i in self.bpe.special.items()}
        marks[None] = b""
        return [b"".join(part for mark, words in pieces
                         for part in (*map(self.known.__getitem__, words), marks[mark]))
                for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with a space between them."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")])


def encode_and_decode(documents: DataFrame, tokenizer: str,
                      lexicon_words: int = 50_000) -> DataFrame:
    """Token ids of every document and the text they decode to.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of
    a vocabulary file on the machine that calls this.  Returns ``doc_id,
    n_tokens, token_ids, decoded``, one row per input row.  ``token_ids``
    packs little-endian unsigned 32-bit integers, ready to be written as
    training shards.  A null text counts as empty and has no tokens.

    The frequent words come from all texts; their number only decides how
    much work is saved, never the result.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(json.load(f))
    name = share_lexicon(documents, spec, lexicon_words)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("token_ids", pa.binary()), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(WordBpe(spec.value), Transducer(SparkFiles.get(name)))
        for batch in slices(batches):
            ids = encoder.encode(texts(batch))
            yield record_batch(schema, [
                batch.column("doc_id"), [len(i) // 4 for i in ids], ids,
                [encoder.decode(i) for i in ids]])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids binary, decoded string")
