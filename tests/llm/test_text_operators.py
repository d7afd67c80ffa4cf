"""Operators on texts, against brute force on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm import (
    bpe, decontamination, jaccard_join, language_model, line_dedup, lz_fingerprint, suffix_dedup, toxicity)
from growthlens.llm.common import shared_path

SCHEMA = "doc_id long, text string, lang string, component string, leaks int, node int"


def _words(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice(["ka", "lo", "mi", "ré", "tu"]) for _ in range(source.randint(1, 4)))
            for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, repetitive, empty, null and long texts."""
    base = _words(1, 120)
    passage = " ".join(_words(2, 60))
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base)) for k in range(1, 5)]
    out = [(1, " ".join(base)), (2, " ".join(base)), *enumerate(near, 3)]
    out += [(20 + i, " ".join(_words(30 + i, 25)) + "\n" + passage + "\n" + " ".join(_words(60 + i, 25)))
            for i in range(6)]
    out += [(40, None), (41, ""), (42, " \n\t "), (43, "One"), (44, "one"), (45, "tu " * 300),
            (46, "x" * 3000), (47, "ΣΑΣ İI don't <|endoftext|> 12 ½ é"), (48, " ".join(_words(9, 9000))),
            (1, " ".join(base)), (49, "a b c d e f g h\n" * 3)]
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    # The further columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", "c", 1, 2) for i, t in rows], SCHEMA).repartition(3).checkpoint()


def test_encoding_equals_the_tokenizers_library(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coded = bpe.encode_and_decode(documents, path, lexicon_words=50).collect()
    # The same words once more in the same session.
    assert sorted(coded) == sorted(bpe.encode_and_decode(documents, path, lexicon_words=50).collect())
    assert len(coded) == len(rows)
    texts = dict(rows)
    for row in coded:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_transducer_finds_compiled_words_only(tmp_path):
    words = ["tap", "taps", "top", "tops", "é", "a"]
    arrays = bpe.compile_transducer(words, [[i, i + 1] for i in range(len(words))])
    found = bpe.Transducer(bpe.save_arrays(arrays, str(tmp_path))).find([*words, "ta", "tapss", "b"])
    assert [f.tolist() for f in found[:6]] == [[i, i + 1] for i in range(6)] and found[6:] == [None] * 3
    assert len(set(arrays["targets"])) < 8  # common endings are shared


def test_repeated_strings_go(documents, rows):
    seen, expected = set(), {}
    for doc_id, text in sorted({(i, t or "") for i, t in rows}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            piece = data[p:p + 100]
            if piece in seen:
                gone[p:p + 100] = True
            seen.add(piece)
        expected[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    for row in suffix_dedup.remove_repeats(documents).collect():
        assert bytes(row.kept) == expected[row.doc_id]
        assert row.n_removed == row.n_bytes - len(row.kept)


def test_repeat_search_keeps_only_its_result(documents):
    folder = Path(shared_path(documents.sparkSession, "x").removeprefix("file:")).parent
    before = set(folder.glob("*-*"))
    result = suffix_dedup.remove_repeats(documents)
    assert result.count() == documents.count()
    assert [path.name.rsplit("-", 1)[0] for path in set(folder.glob("repeat-*")) - before] == ["repeat-ranges"]


def test_piece_filter_keeps_every_listed_piece(spark):
    documents = spark.createDataFrame([(i, f"{i % 7} " + "made up text " * 20) for i in range(30)],
                                      "doc_id long, text string").withColumn("version", F.lit(0).cast("long"))
    every = suffix_dedup.find_segments(documents, 100)
    one = every.orderBy("piece").select("piece").limit(1)
    among = spark.sparkContext.broadcast(suffix_dedup.piece_filter(one))
    kept = suffix_dedup.find_segments(documents, 100, among)
    assert 0 < kept.count() < every.count()
    assert kept.join(one, "piece").count() == every.join(one, "piece").count()


def test_suffix_sort_tells_strings_apart():
    source = random.Random(3)
    data = bytes(source.choice(b"ab") for _ in range(300)) * 2 + bytes(300)
    starts = np.arange(len(data) - 60)
    group = suffix_dedup.deep_shallow(data, starts, 60)
    names = {}
    for at, number in zip(starts, group.tolist()):
        assert names.setdefault(data[at:at + 60], number) == number
    assert len(set(names.values())) == len(names)


def test_language_model_base_is_exact(documents, rows):
    held_out = F.col("doc_id") % 3 == 0
    tokens = [(i, (t or "").encode().lower().split() + [b""]) for i, t in rows]
    counts = Counter(w for i, ws in tokens if i % 3 for w in ws)
    total = sum(counts.values())
    expected = {i: (len(ws), sum(w in counts for w in ws), sum(
        log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)) for i, ws in tokens}
    for row in language_model.score_documents(documents, held_out).collect():
        assert (row.n_tokens, row.n_known) == expected[row.doc_id][:2] and row.train_tokens == total
        assert row.base_score == pytest.approx(expected[row.doc_id][2])
        assert row.score < 0


def test_filter_returns_the_level_of_a_count():
    import pyarrow as pa
    pairs = language_model.mix(np.arange(1, 2001, dtype=np.uint64))
    n = np.arange(1, 2001) % 60 + 2
    bits = language_model.fill_slice(pa.table({"pair": pairs.view(np.int64), "n": n}))
    found = language_model.estimates(language_model.probe(np.frombuffer(bits, np.uint8)[None], pairs))
    assert (np.maximum(found / n, n / np.maximum(found, 1)) <= 2).all()
    absent = language_model.mix(np.arange(5000, 9000, dtype=np.uint64))
    assert (language_model.probe(np.frombuffer(bits, np.uint8)[None], absent) > 0).mean() < 0.01


def test_chances_after_a_word_add_up_to_one_at_most():
    import pyarrow as pa
    source = np.random.default_rng(3)
    words = language_model.mix(np.arange(1, 3001, dtype=np.uint64))
    text = source.zipf(1.3, 60_000) % 3000
    pair, n = np.unique(language_model.mix(language_model.mix(words[text[:-1]]) + words[text[1:]]), return_counts=True)
    bits = np.frombuffer(language_model.fill_slice(pa.table({"pair": pair.view(np.int64), "n": n})), np.uint8)[None]
    counts = np.bincount(text, minlength=3000).astype(float)
    for before in np.flatnonzero(counts)[::20]:
        level = language_model.probe(bits, language_model.mix(language_model.mix(words[[before]]) + words))
        chances = language_model.follow_chance(level, counts[[before]], counts, 3000)
        assert 0 < chances.sum() <= 1


def test_repeated_pairs_add_up(spark):
    pairs = language_model.mix(np.arange(1, 500, dtype=np.uint64)).view(np.int64).tolist()
    parts, _ = language_model.build_filter(spark.createDataFrame([(p, 3) for p in pairs * 3], "pair long, n long"))
    bits = np.frombuffer(parts.first().bits, np.uint8)[None]
    assert (language_model.probe(bits, np.array(pairs).view(np.uint64)) == language_model.levels(np.array([9]))).mean() > 0.98


def test_filter_grows_and_keeps_every_pair(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 1 << 10)
    source = np.random.default_rng(5)
    pairs = np.unique(language_model.mix(source.integers(1, 1 << 40, 30_000).astype(np.uint64)))
    n = np.arange(len(pairs)) % 5 + 1
    counted = spark.createDataFrame(list(zip(pairs.view(np.int64).tolist(), n.tolist())), "pair long, n long")
    parts, number = language_model.build_filter(counted)
    rows = {r.part: r.bits for r in parts.collect()}
    assert number > 32 and set(rows) == set(range(number))
    bits = np.stack([np.frombuffer(rows[i], np.uint8) for i in range(number)])
    assert (language_model.probe(bits, pairs) >= language_model.levels(n)).all()


def test_stored_filter_gives_the_scores_of_a_sent_one(documents):
    held_out = F.col("doc_id") % 3 == 0
    sent, kept = (sorted((r.doc_id, r.score) for r in language_model.score_documents(
        documents, held_out, sent_slices=n).collect()) for n in (32, 0))
    assert sent == kept


def _sets(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(documents, rows):
    sets = {i: _sets(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.similar_groups(documents).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), group[i]) for i, s in sets.items()}


def test_later_similar_lines_go(documents, rows):
    earlier, expected = [], defaultdict(list)
    for doc_id, text in sorted({(i, t or "") for i, t in rows}):
        for number, line in enumerate(text.split("\n")):
            runs = _sets(line)
            if runs:
                if any(100 * len(runs & e) >= 80 * len(runs | e) for e in earlier):
                    expected[doc_id].append(number)
                earlier.append(runs)
    found = line_dedup.with_repeats(documents).collect()
    assert len(found) == len(rows) and found[0].lang == "en"
    assert all(r.repeats == expected[r.doc_id] for r in found)


def test_repeats_of_short_lines_go(spark):
    table = spark.createDataFrame([(1, "Read more\n\nRead less"), (2, "read  more\n\nmore read\nread")],
                                  "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(table).collect()} == {
        1: "Read more\n\nRead less", 2: "\nmore read\nread"}


def test_leaks_are_found_with_edits(spark, documents):
    item = " ".join(_words(2, 60))
    changed = item.replace("ka", "ca", 3).upper() + "!"
    benchmark = spark.createDataFrame([(7, changed), (8, " ".join(_words(99, 40))), (9, None), (10, "C, d e!"),
                                       (11, "d c"), (12, "?")],
                                      "item_id long, text string")
    found = decontamination.with_leaks(documents, benchmark).collect()
    leaked = {r.doc_id: [x.item_id for x in r.leaks] for r in found if r.leaks}
    assert leaked == {i: [7] for i in range(20, 26)} | {49: [10]}
    assert decontamination.nearest("abcd", "xxabxdyy") == 1


def _edit_distance_to_part(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, c in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (p != c))
    return min(row)


def test_copies_with_scattered_typos_are_found():
    # Items and typos are made up for this test.
    source = random.Random(11)
    texts = ["".join(source.choice("abcdefghijklmnoprstuvwy   ") for _ in range(160)) for _ in range(100)]
    items = [decontamination.Item(i, decontamination.normal_words(t)) for i, t in enumerate(texts)]
    matcher = decontamination.Matcher(items, 0.8)
    third = [" ".join(w[:-1] + "z" if k % 3 == 0 else w for k, w in enumerate(t.split())) for t in texts]
    edited = ["".join(source.choice(["z", "", c + "z"]) if c != " " and source.random() < 0.18 else c
                      for c in t) for t in matcher.texts]
    for copies in (third, [" ".join(c.split()) for c in edited]):
        expected = {i: d for i, (t, c) in enumerate(zip(matcher.texts, copies))
                    if (d := _edit_distance_to_part(t, c)) <= 0.2 * len(t)}
        found = {i: x["edits"] for i, leaks in enumerate(matcher.find(copies)) for x in leaks}
        assert len(expected) > 80 and len(found) >= 0.97 * len(expected)
        assert all(expected[i] == edits for i, edits in found.items())


def test_pairs_are_hashed_and_looked_up_in_little_memory():
    words = np.arange(1, 1001, dtype=np.uint64)
    codes = np.random.default_rng(3).integers(0, 1000, 600_000)
    tracemalloc.start()
    _, found = language_model.pairs(words, codes, np.array([len(codes)]))
    hashing = tracemalloc.get_traced_memory()[1]
    filter_slices = np.full((2, language_model.SLICE_BYTES), 0x77, np.uint8)
    tracemalloc.reset_peak()
    level = language_model.probe(filter_slices, found)
    looking = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    some = np.r_[:50, 65_500:65_600, 599_950:600_000]
    assert (language_model.probe(filter_slices, found[some]) == level[some]).all() and level.max() > 1
    assert hashing < 2.5 * codes.nbytes and looking < 6 * codes.nbytes


def test_shingles_take_little_more_room_than_texts():
    class Documents:
        """Hands out the function that workers run."""

        def mapInArrow(self, run, schema):
            return run

    text = " ".join(_words(5, 16_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": [f"{i} {text}" for i in range(40)]})
    run = jaccard_join.shingle_sets(Documents(), 5)
    tracemalloc.start()
    rows = sum(b.num_rows for b in run(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 40 and most < 9 * batch.nbytes


def test_walks_unlike_any_item_end_early():
    # Items and texts are made up for this test.
    source = random.Random(12)
    make = lambda letters: " ".join("".join(source.choices(letters, k=6)) for _ in range(2000))
    item, other = make("abcdefgh"), make("stuvwxyz")
    matcher = decontamination.Matcher([decontamination.Item(1, decontamination.normal_words(item)[:20])], 0.8)
    left = []
    for text in (matcher.texts[0], other):
        symbols = decontamination.symbols_of(text)
        coded = matcher.moves[0][decontamination.character_classes(symbols)]
        left.append(len(matcher._sample(coded, decontamination.word_starts(symbols), 0, matcher.tables[0][3])[0]))
    assert left == [20, 0]


def test_toxic_texts_score_higher(spark):
    # Made-up words stand for insults.
    texts = [(i, " ".join(_words(i, 80) + ["grobnak", "vilsnot"] * (i % 4 == 0) * 3)) for i in range(400)]
    table = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(table, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[900] == scores[901] < 0.5


def test_long_labelled_texts_teach_whole(spark):
    text = "ordinary " * 5000 + "grobnak"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.labelled_sample(table, labels, 5) == [(text, 1)]


def test_fingerprints_and_successors(documents, rows):
    found = lz_fingerprint.compare_with_successors(documents).collect()
    order = sorted(rows, key=lambda r: -r[0])
    after = {order[i][0]: order[(i + 1) % len(order)][1] or "" for i in range(len(order))}
    assert len(found) == len(rows)
    prints, texts = defaultdict(set), dict(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[row.doc_id][:half]
        assert row.n_chars == len(text)
        if row.doc_id != 1:  # the repeated row follows itself
            assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        prints[text].add(row.fingerprint)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert all(len(p) == 1 for p in prints.values())


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (bpe.encode_and_decode(none, path), suffix_dedup.remove_repeats(none),
                   language_model.score_documents(none, F.lit(False)), jaccard_join.similar_groups(none),
                   line_dedup.without_repeats(none), lz_fingerprint.compare_with_successors(none),
                   toxicity.with_toxicity(none, labels)):
        assert result.count() == 0
