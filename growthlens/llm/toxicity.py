"""Toxicity scores from how well two compression dictionaries fit a text.

One zstandard dictionary is trained on ordinary text.  A second one adds what
is typical of toxic text.  A window that holds toxic language compresses to
fewer bytes with the second; other windows compress alike.  Words are written
as fixed-width codes first, so that only whole words can match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.common import slices, texts

SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
"""Turns every ASCII character but letters into a space."""
CODE = 6
"""Bytes that stand for one word."""
WINDOW = 128
"""Words that are compressed together."""
WORDS_IN_MEMORY = 500_000


class Model(NamedTuple):
    """Two dictionaries, and the line that turns a saving into log odds."""

    ordinary: bytes
    toxic: bytes
    slope: float
    offset: float


def letter_words(text: str) -> list[bytes]:
    """The lower-case words of a text, without ASCII digits and punctuation."""
    return text.lower().encode().translate(SPACED).split()


class WordCodes(dict):
    """Remembers each word's code."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_IN_MEMORY:
            self.clear()
        code = self[word] = xxhash.xxh3_64_digest(word)[:CODE]
        return code


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=1, min_match=CODE - 1,
        target_length=1, strategy=zstandard.STRATEGY_FAST, write_content_size=False,
        write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class Meter:
    """Measures inside a task how much the toxic dictionary saves on a text."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.codes = WordCodes()
        self.ordinary = _compressor(ordinary).compress
        self.toxic = _compressor(ordinary + toxic).compress

    def saving(self, text: str) -> float:
        """Bytes saved per word over all windows; a few words more damp short texts."""
        code = b"".join(map(self.codes.__getitem__, letter_words(text)))
        saved = 0
        for i in range(0, len(code), WINDOW * CODE):
            window = code[i:i + WINDOW * CODE]
            saved += max(0, len(self.ordinary(window)) - len(self.toxic(window)))
        return saved / (len(code) / CODE + 20)


def _train(samples: list[list[bytes]], size: int) -> bytes:
    """Train a dictionary on coded words; too little text is a dictionary as it is."""
    codes = WordCodes()
    coded = [b"".join(map(codes.__getitem__, words)) for words in samples if words]
    if sum(map(len, coded)) <= 10 * size:
        return b"".join(codes[w] for w in sorted({w for words in samples for w in words}))[-size:]
    pieces = [c[i:i + 4096] for c in coded for i in range(0, len(c), 4096)]
    try:
        return zstandard.train_dictionary(
            size, [p for p in pieces if len(p) >= 8], k=4 * CODE, d=CODE).as_bytes()
    except zstandard.ZstdError:  # the samples are too alike to choose from
        return b"".join(coded)[-size:]


def _typical(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> set[bytes]:
    """Words that toxic texts use far more often than chance and ordinary texts explain."""
    a, b = Counter(w for s in toxic for w in s), Counter(w for s in ordinary for w in s)
    share = len(toxic) / (len(toxic) + len(ordinary))
    found = set()
    for word, n in a.items():
        expected = share * (n + b[word])
        often = n / len(toxic) > 10 * (b[word] + 0.5) / max(1, len(ordinary))
        if often and n - expected > 4 * (expected + 0.25) ** 0.5:
            found.add(word)
    return found


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds, fitted by Newton's method with a weak prior."""
    a = np.column_stack([x, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (y - p) - 1e-3 * w
        curve = (a * (p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return max(0.0, float(w[0])), float(w[1])


def fit(sample: Sequence[tuple[str, int]], dictionary_bytes: int = 48_000) -> Model:
    """Train both dictionaries on labelled texts and calibrate the score.

    Two of three texts train the dictionaries, the rest calibrate.  With one
    kind of label only, every text gets the share of toxic texts as its score.
    """
    words = [(letter_words(text), int(toxic)) for text, toxic in sample]
    train = [x for i, x in enumerate(words) if i % 3]
    bad = [w for w, toxic in train if toxic]
    good = [w for w, toxic in train if not toxic]
    typical = _typical([set(w) for w in bad], [set(w) for w in good]) if bad else set()
    ordinary = _train([[w for w in ws if w not in typical] for ws in good], dictionary_bytes)
    toxic = _train([[w for w in ws if w in typical] for ws in bad], dictionary_bytes)
    meter = Meter(ordinary, toxic)
    held = [(meter.saving(text), toxic) for i, (text, toxic) in enumerate(sample) if not i % 3]
    x = np.array([h[0] for h in held], float)
    y = np.array([h[1] for h in held], float)
    return Model(ordinary, toxic, *(_logistic(x, y) if len(held) else (0.0, -1.0)))


def labelled_sample(documents: DataFrame, labels: DataFrame,
                    per_label: int) -> list[tuple[str, int]]:
    """Up to ``per_label`` texts of each label, spread evenly by a hash of the id.

    Long texts take part whole, as they do in scoring.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [known.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(per_label)
              for value in (0, 1)]
    # The chosen ids number at most 2 * per_label.
    rows = documents.select("doc_id", "text").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    picked = {(r.doc_id, r.text or "", r.toxic) for r in rows.toLocalIterator()}
    return [(text, toxic) for _, text, toxic in sorted(picked)]


def with_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 2500) -> DataFrame:
    """Add ``toxicity``, a score from 0 to 1; toxic texts are likely above one half.

    ``documents`` needs ``doc_id`` and ``text``; its rows and other columns stay
    as they are, but for a column ``toxicity``, which is replaced.  ``labels``
    has ``doc_id`` and ``toxic`` (0 or 1) for some documents, other values
    being ignored.  The model learns from a bounded sample of ``per_label``
    texts of each label; the score comes from the whole text alone.  Null and
    empty texts get the score of a text without findings.
    """
    model = fit(labelled_sample(documents, labels, per_label))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    out = documents.drop("toxicity").withColumn("toxicity", F.lit(None).cast("double"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, toxic, slope, offset = shared.value
        meter = Meter(ordinary, toxic)
        for batch in slices(batches):
            odds = slope * np.array([meter.saving(t) for t in texts(batch)]) + offset
            column = batch.schema.get_field_index("toxicity")
            yield batch.set_column(column, batch.schema.field(column),
                                   pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700)))))

    return out.mapInArrow(run, out.schema)
