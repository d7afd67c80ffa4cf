"""Packing and ranked search, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from tokenizers import Tokenizer

from growthlens.llm import lexical_search, packing

SCHEMA = "doc_id long, text string, start string, rank int, window int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    source = random.Random(4)
    words = ["".join(source.choice(["ka", "lo", "mi", "ré", "tu"]) for _ in range(source.randint(1, 4)))
             for _ in range(300)]
    out = [(i, " ".join(source.choices(words, k=source.choice([3, 40, 200])))) for i in range(150)]
    out += [(200, None), (201, ""), (202, " -- \n"), (203, "Ka KA ka-lo don't <|endoftext|> ½ é"), (None, "ka lo mi"),
            (204, " ".join(source.choices(words, k=12_000))), (1, out[1][1]), (5, "tu " * 70)]
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3).checkpoint()


def test_packed_tokens_are_whole_and_sequences_full(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path, end_id=2, tiers=(512, 256, 128)).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.tokens) == 4 * piece.length > 0
        sequences[piece.sequence_id].append(piece)
        texts[piece.doc_id, piece.doc_tokens].append(piece)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size == own[0].window <= 512 and size & size - 1 == 0
        assert len({p.step_group for p in own}) == 1
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id, len(ids)] += 1
        own = sorted(texts[doc_id, len(ids)], key=lambda p: p.start)
        if expected[doc_id, len(ids)] == 1 and sum(p.length for p in own) == len(ids):
            assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == ids
    assert {k: sum(p.length for p in own) for k, own in texts.items()} == {k: k[1] * n for k, n in expected.items()}


def test_each_string_is_split_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder, library = packing.WordEncoder(vocabulary := f.read()), Tokenizer.from_str(vocabulary)
    split, words = [], encoder.lines.words
    encoder.lines.words = lambda text: split.append(text) or words(text)
    # Made up: a separator that only Python splits at, a lone accent, capitals that share a small form.
    texts = ["Don't stop, don't!", "a\x1cb c", "x \u0301e ΣΑΣ İ", "stop,<|endoftext|>don't <|", "Don't stop, " * 500]
    for text, ids in zip(texts * 2, encoder.encode(texts) + encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    strings = "\n".join(split).split("\n")
    assert len(strings) == len(set(strings)) == 9


def test_windows_are_filled_from_shorter_tiers():
    pieces = [packing.Piece(n, i, 0) for i, n in enumerate([900, 70, 40, 30, 10, 6, 200, 8])]
    windows, left = packing.fill_windows(pieces, (1024, 256, 64))
    assert [sum(p.length for p in w) for w in windows] == [1024] and sum(p.length for p in left) == 240
    assert [sum(p.length for p in w) for w in packing.halving_windows(left)] == [128, 64, 32, 16]
    groups = packing.step_groups([64, 64, 32, 32, 32, 32], 128)
    assert groups[0] != groups[1] and Counter(groups) == {0: 3, 1: 3}


def ranked(documents: list[tuple], items: list[tuple], most: int) -> set[tuple]:
    """The definition, term by term."""
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    n, total = sum(bool(c) for _, c in terms), sum(sum(c.values()) for _, c in terms)
    holders = Counter(term for _, c in terms for term in c)
    out = set()
    for item_id, text in items:
        wanted, scores = set(TERM.findall((text or "").translate(LOWER))), []
        for doc_id, own in terms:
            norm = 50 + 50 * sum(own.values()) * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * own[t] // (
                1000 * own[t] + 20 * norm)) for t in wanted if own[t])
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        scores.sort()
        out |= {(item_id, rank, s[3], -s[0]) for rank, s in enumerate(scores[:most], 1)}
    return out


@pytest.mark.parametrize("block_documents, item_bytes", [(8, 200), (4096, 1 << 17)])
def test_search_equals_scoring_every_document(spark, monkeypatch, documents, rows, block_documents, item_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block_documents)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    items = [(i, " ".join((rows[i][1] or "").split()[:9])) for i in range(0, 40, 3)]
    items += [(100, None), (101, "?!"), (102, "unheard of"), (103, "KA, ka é"), (None, "tu")]
    table = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, score int")
    found = [tuple(r) for r in lexical_search.search(documents, table, most=7).collect()]
    assert set(found) == ranked(rows, items, 7) and len(found) == len(set(found))


def test_signatures_never_miss_a_term(documents):
    queries = next(lexical_search.query_blocks(documents.limit(40).withColumnRenamed("doc_id", "item_id")))
    for row in lexical_search.index_documents(documents).toArrow().to_batches():
        for i in range(row.num_rows):
            block = {name: row.column(name)[i] for name in row.schema.names}
            norm = np.full(len(block["doc_ids"].as_py()), 100)
            searcher = lexical_search.Searcher(queries, np.ones(len(queries.terms), np.int64), 1, 1, len(norm))
            bits = np.frombuffer(block["slices"].as_py(), np.uint8).reshape(block["width"].as_py(), -1)
            bounds = searcher.bounds(bits, block["width"].as_py(), norm)
            searcher.score(np.arange(len(norm)), block["texts"], np.arange(len(norm)), norm)
            for query, (scores, ids) in enumerate(searcher.best):
                assert (bounds[query][ids] >= scores).all()


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(documents.limit(0), path, 2).count() == 0
