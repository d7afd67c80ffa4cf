"""Near copies of texts and lines in larger groups, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

from growthlens.llm import common, jaccard_join, line_dedup


def _shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _alike(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.fixture(scope="module")
def groups() -> list[tuple[int, str]]:
    """Chains of edited copies that share a passage with other groups, in no order."""
    source = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    passage = source.choices(words, k=30)
    rows = []
    for _ in range(12):
        text = source.choices(words, k=90) + passage
        for _ in range(source.choice([1, 3, 14])):
            rows.append(" ".join(text))
            for _ in range(source.choice([0, 1, 2, 4])):
                text[source.randrange(len(text))] = source.choice(words)
    source.shuffle(rows)
    return list(enumerate(rows))


def _linked(rows: list[tuple[int, str]]) -> dict[int, int]:
    """The smallest number that links reach from each text, by comparing all pairs."""
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if group[a] != group[b] and _alike(sets[a], sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return dict(enumerate(group))


@pytest.mark.parametrize("small", [1, 512])
@pytest.mark.parametrize("pivots, growth", [(1, 1), (6, 12)])
def test_regions_lose_no_link(spark, monkeypatch, groups, pivots, growth, small):
    monkeypatch.setattr(jaccard_join, "FIRST_PIVOTS", pivots)
    monkeypatch.setattr(jaccard_join, "MORE_PIVOTS", growth)
    monkeypatch.setattr(jaccard_join, "SMALL_CELL", small)
    found = jaccard_join.similar_groups(spark.createDataFrame(groups, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in found.collect()} == _linked(groups)


def test_each_pair_of_overlapping_cells_is_measured_once(spark, monkeypatch):
    """Texts that are almost similar share many cells, yet few pairs of them exist."""
    source = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(24):
        text = list(base)
        for place in source.sample(range(200), 6):
            text[place] = f"x{source.randrange(12)}"
        rows.append((i, " ".join(text)))
    counts, distances = [], jaccard_join.distances

    def counted(pairs, sets, kind=jaccard_join.np.uint64):
        if kind is jaccard_join.np.uint16:
            counts.append(pairs.count())
        return distances(pairs, sets, kind)

    monkeypatch.setattr(jaccard_join, "distances", counted)
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in found.collect()} == _linked(rows)
    assert len(counts) <= 2 and sum(counts) <= 24 * 23


def test_copies_of_one_text_are_measured_against_that_text(spark, monkeypatch):
    """The copies differ too much from each other to be linked directly."""
    source = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = [(40, " ".join(base))]
    for i in range(40):
        text = list(base)
        for place in source.sample(range(5, 195, 10), 3):
            text[place] = f"x{i}"
        rows.append((i, " ".join(text)))
    counts, distances = [], jaccard_join.distances

    def counted(pairs, sets, kind=jaccard_join.np.uint64):
        if kind is jaccard_join.np.uint16:
            counts.append(pairs.count())
        return distances(pairs, sets, kind)

    monkeypatch.setattr(jaccard_join, "distances", counted)
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(counts) == 40


def test_lines_of_tables_with_clashing_columns(spark, groups):
    lines = [text for _, text in groups]
    rows = [(i, "\n".join(lines[i:i + 3]), "a", 7, 8) for i in range(0, len(lines), 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _version string, _id int, marked_id int")
    earlier, expected = [], {}
    for doc_id, text, *_ in rows:
        expected[doc_id] = []
        for number, line in enumerate(text.split("\n")):
            own = _shingles(line)
            if any(_alike(own, e) for e in earlier):
                expected[doc_id].append(number)
            earlier.append(own)
    found = line_dedup.with_repeats(table.repartition(3)).collect()
    assert {r.doc_id: r.repeats for r in found} == expected
    assert {(r["_version"], r["_id"], r.marked_id) for r in found} == {("a", 7, 8)}


def test_spent_tables_are_removed(spark):
    table = common.stored(spark.range(10), "spent")
    path = common.STORED[table].removeprefix("file:")
    assert table.count() == 10 and os.path.isdir(path)
    common.discard(None, table)
    assert not os.path.exists(path)
