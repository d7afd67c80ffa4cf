"""Repair of conversations, against trying out all edits on short ones made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from growthlens.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, chunk int, tail string"
ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows: list[tuple[int | None, str, str]]) -> tuple:
    """The expected report of one conversation."""
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen
                      else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str, tuple]:
        options = []
        if i == len(rows):
            options += [(0, "", ())] if last in ("", "a") else []
        else:
            _, role, text = rows[i]
            cost, audit, kept = best(i + 1, last, 0)
            options.append((2 + cost, "D" + audit, kept))
            if faults[i] in ("", "truncated"):
                for letter, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if (last, new[:1]) in ALLOWED:
                        cost, audit, kept = best(i + 1, new[:1], 0)
                        options.append((price + 5 * (faults[i] != "") + cost, letter + audit, ((new, text), *kept)))
        for new in ("user", "assistant") if inserted < 3 else ():
            if (last, new[0]) in ALLOWED:
                cost, audit, kept = best(i, new[0], inserted + 1)
                options.append((5 + cost, "I" + audit, ((new, ""), *kept)))
        return min(options, default=(10 ** 9, "", ()))

    cost, audit, kept = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def made_up(conversations: int, seed: int) -> list[tuple]:
    source = random.Random(seed)
    rows = []
    for conv_id in [*range(conversations), None]:
        for turn in range(source.randint(1, 12)):
            role = source.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = source.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", None, f"Text {turn}.", f"Text {turn}"])
            rows.append((conv_id, source.choice([turn, turn, turn + 1, None]), role, text))
            rows += rows[-1:] * source.choice([0, 0, 0, 3])
    return rows


@pytest.mark.parametrize("chunk_rows", [2, 1 << 15])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(conversation_repair, "CHUNK_ROWS", chunk_rows)
    rows = made_up(60, 5)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(table).collect()}
    assert found.keys() == expected.keys()
    for conv_id, own in expected.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        assert found[conv_id] == cheapest(own)


def test_a_wrong_guess_runs_again():
    """Costs behind a chunk decide all of it when every row can take either side."""
    codes = ["u"] * 3
    guess = conversation_repair.END
    known = conversation_repair.head_costs(codes, guess)
    for tail in ((0, 0, 5, 0), (5, 5, 0, 5)):
        full = conversation_repair.head_costs(codes, tail)
        assert conversation_repair.head_costs(codes, tail, guess, known) == full


def test_repaired_rows_of_a_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK_ROWS", 16)
    rows = [(1, t, "assistant" if t % 2 else "user", f"Text {t}.", 0, "") for t in range(1000) if t != 500]
    pieces = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    pieces.sort(key=lambda p: p.chunk)
    assert len(pieces) > 20 and sum(p.cost for p in pieces) == 2
    assert [r for p in pieces for r in p.roles] == ["user", "assistant"] * 499


def test_no_conversations(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
