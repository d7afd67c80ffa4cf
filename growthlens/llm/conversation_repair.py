"""Repairs the structure of conversations with as few edits as possible.

A sound conversation may open with a system turn and then alternates between
user and assistant, who has the last word.  Rows are kept, given another role,
deleted or inserted, and the cheapest edits are found with the Viterbi
algorithm, from the end of a conversation to its start.

A single conversation can hold a large part of all rows, so it is cut into
chunks that are worked on at once.  Each chunk first guesses the costs behind
it.  After a few rows such costs usually differ from the true ones only by a
constant, which does not change any decision.  Chunks whose guess was wrong
run again with their successor's costs until all agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from growthlens.llm.common import record_batch, stored

BLANKS = " \t\n\v\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
"""What the edits cost; leaving a cut-off text in place costs extra."""

START, SYSTEM, USER, ASSISTANT = range(4)
"""What stands before the next row."""
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
"""The role that a new or renamed row takes."""
NEXT = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, TRUNCATED, GONE = "", "t", "x"
END = (0, 2 * INSERT, INSERT, 0)
"""Costs behind the last row: inserting what is still missing."""
CHUNK_ROWS, CHUNK_CHARACTERS = 1 << 15, 4 << 20

CHUNKS_DDL = ("conv_id long, chunk long, whole boolean, codes array<string>, roles array<string>, "
              "texts array<string>, copies array<long>, first_turn long, last_turn long, turns long, "
              "blank long, duplicate long, truncated long")
PIECES_DDL = ("conv_id long, chunk long, first_turn long, last_turn long, turns long, first_role string, "
              "last_role string, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, roles array<string>, texts array<string>")
REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a list of columns such as those above."""
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<string>": pa.list_(pa.string()),
             "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


@cache
def moves(state: int, code: str) -> tuple[tuple[str, int, int], ...]:
    """The edits of a row as ``letter, cost, next state``, in the order of their letters.

    ``code`` is the first letter of the row's role and its fault.
    """
    role, fault = code[:1], code[1:]
    out = [("D", DELETE, state)]
    if fault != GONE:
        extra = CUT_OFF if fault == TRUNCATED else 0
        if role == EXPECTED[state] or role == "s" and state == START:
            out.append(("K", extra, NEXT[role]))
        out.append(("R", RENAME + extra, NEXT[EXPECTED[state]]))
    return tuple(out)


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs when new rows may come first: a user, an assistant, or both."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return (min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant)


@cache
def before(code: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs from each state before a row, given those behind it."""
    return with_inserts([min(cost + behind[after] for _, cost, after in moves(state, code)) for state in range(4)])


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs up to a constant: two such vectors lead to the same decisions if they are equal."""
    least = min(costs)
    return tuple(c - least for c in costs)


def head_costs(codes: list[str], tail: tuple[int, ...], guess: tuple[int, ...] | None = None,
               known: tuple[int, ...] | None = None) -> tuple[int, ...]:
    """Relative costs before the first row, given those behind the last.

    With an earlier ``guess`` of the costs behind and the result ``known`` from it,
    the run stops as soon as both agree.
    """
    for code in reversed(codes):
        if guess is not None:
            if tail == guess:
                return known
            guess = relative(before(code, guess))
        tail = relative(before(code, tail))
    return tail


@cache
def cheapest(code: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The inserts before a row and its own edit, given the costs behind it, and the state they lead to."""
    own = ""
    direct = [min(cost + after[to] for _, cost, to in moves(s, code)) for s in range(4)]
    costs = with_inserts(direct)
    while not own or own[-1] == "I":
        new = NEXT[EXPECTED[state]]
        choices = [("I", INSERT + costs[new], new),
                   *((letter, cost + after[to], to) for letter, cost, to in moves(state, code))]
        letter, _, state = min(c for c in choices if c[1] == costs[state])
        own += letter
    return own, state


def trace(codes: list[str], tail: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each row, inserts before it included, and the state behind the last row.

    Of all cheapest edits, the first in the order of their letters.  With
    ``last``, a further entry holds the inserts that close the conversation.
    """
    behind = [tail]
    for code in reversed(codes):
        behind.append(relative(before(code, behind[-1])))
    behind.pop()
    edits = []
    for code in codes:
        own, state = cheapest(code, behind.pop(), state)
        edits.append(own)
    if last:
        own = ""
        while state in (SYSTEM, USER):
            own, state = own + "I", NEXT[EXPECTED[state]]
        edits.append(own)
    return edits, state


def fault_of(text: str, later: bool) -> str:
    kept = text.strip(BLANKS)
    if later or not kept:
        return GONE
    return SOUND if kept[-1] in ".!?" else TRUNCATED


def chunks_of(rows: DataFrame) -> DataFrame:
    """Conversations in order of their turns, as chunks of bounded size.

    Equal rows become one entry with a number of copies, so even a row that is
    repeated very often is a small entry.  ``whole`` marks chunks that are known
    to hold all of their conversation.
    """
    rows = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    names = {"_a": F.xxhash64("conv_id", "role", "text"), "_b": F.xxhash64("text", "role", "conv_id")}
    turn = F.struct("turn")
    # Texts that return in a later turn.  Stored, so that the join can split a text that fills a conversation.
    returning = stored(rows.select("turn", *[c.alias(n) for n, c in names.items()]).groupBy(*names)
                       .agg(F.min(turn).alias("_first"), F.max(turn).alias("_last"))
                       .where("_first != _last").drop("_last"), "conversation-repeats")
    entries = (rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
               .withColumns(names).join(returning, list(names), "left")
               .withColumn("later", F.coalesce(F.col("_first") != turn, F.lit(False))))
    ordered = (entries.select("conv_id", "turn", "role", "text", "copies", "later")
               .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    schema = arrow_schema(CHUNKS_DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def chunk(own: list[tuple], whole: bool) -> pa.RecordBatch:
            nonlocal number
            number += 1
            _, turns, roles, texts, copies, later = map(list, zip(*own))
            faults = [fault_of(t, x) for t, x in zip(texts, later)]
            blank = [not t.strip(BLANKS) for t in texts]
            known = [t for t in turns if t is not None]
            return record_batch(schema, [[x] for x in (
                own[0][0], number, whole, [r[:1] + f for r, f in zip(roles, faults)], roles,
                ["" if f == GONE else t for t, f in zip(texts, faults)], copies,
                known[0] if known else None, known[-1] if known else None, len(set(known)),
                sum(n for n, b in zip(copies, blank) if b),
                sum(n - 1 + x for n, b, x in zip(copies, blank, later) if not b), faults.count(TRUNCATED))])

        def split() -> Iterator[tuple[list[tuple], bool]]:
            """Chunks, and whether the conversation goes on in the next one."""
            own, size = [], 0
            for batch in batches:
                for row in zip(*(batch.column(n).to_pylist() for n in batch.schema.names)):
                    if own and (row[0] != own[0][0] or len(own) >= CHUNK_ROWS or size >= CHUNK_CHARACTERS):
                        yield own, row[0] == own[0][0]
                        own, size = [], 0
                    own.append(row)
                    size += len(row[3])
            if own:
                yield own, True  # the next task may have more of it

        goes_on = True
        for own, more in split():
            yield chunk(own, not goes_on and not more)
            goes_on = more

    return stored(ordered.mapInArrow(run, CHUNKS_DDL), "conversation-chunks")


def agreed_tails(parts: DataFrame) -> DataFrame:
    """``conv_id, chunk, tail, last``: the relative costs behind each chunk of ``parts``.

    All chunks first run with the costs of a conversation's end behind them.  A
    chunk whose successor reports other costs runs again, until none does.
    """
    own = W.partitionBy("conv_id").orderBy("chunk")
    ddl = "conv_id long, chunk long, tail array<long>, head array<long>"
    codes = parts.select("conv_id", "chunk", "codes")
    end = F.array(*[F.lit(c).cast("long") for c in END])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            heads = []
            for r in rows:
                guess, known = (tuple(r[n]) if r[n] else None for n in ("guess", "head"))
                heads.append(list(head_costs(r["codes"], tuple(r["tail"]), guess, known)))
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "chunk": batch.column("chunk"), "tail": batch.column("tail"),
                "head": pa.array(heads, pa.list_(pa.int64()))})

    none = F.lit(None).cast("array<long>")
    asked = codes.withColumns({"tail": end, "guess": none, "head": none})
    while True:
        known = stored(asked.mapInArrow(run, ddl), "conversation-costs")
        behind = known.withColumn("next", F.lead("head").over(own))
        due = F.coalesce("next", end)
        if behind.where(due != F.col("tail")).isEmpty():
            return behind.select("conv_id", "chunk", "tail", F.col("next").isNull().alias("last"))
        asked = codes.join(
            behind.select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"), due.alias("due"),
                          F.col("tail").alias("guess"), "head"),
            F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))).select(
            "conv_id", "chunk", "codes", F.col("due").alias("tail"), "guess", "head")


def entry_states(parts: DataFrame) -> DataFrame:
    """``conv_id, chunk, tail, last, state``: also what stands before each chunk.

    Every chunk reports where each of the four states leads.  Following these
    steps reads a few numbers per chunk.
    """
    ddl = "conv_id long, chunk long, tail array<long>, last boolean, "

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [[trace(r["codes"], tuple(r["tail"]), state, False)[1] for state in range(4)]
                    for r in batch.select(["codes", "tail"]).to_pylist()]
            yield batch.drop_columns(["codes"]).append_column("ends", pa.array(ends, pa.list_(pa.int64())))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = START
        for batch in batches:
            states = []
            for ends, last in zip(batch.column("ends").to_pylist(), batch.column("last").to_pylist()):
                states.append(state)
                state = START if last else ends[state]
            yield batch.drop_columns(["ends"]).append_column("state", pa.array(states, pa.int64()))

    return (parts.select("conv_id", "chunk", "tail", "last", "codes").mapInArrow(ways, ddl + "ends array<long>")
            .repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(follow, ddl + "state long"))


def edited(chunk: dict[str, Any]) -> dict[str, Any]:
    """A chunk's summary, edits and repaired rows."""
    tail, state = tuple(chunk["tail"] or END), chunk["state"] or START
    last = chunk["last"] is not False
    edits, _ = trace(chunk["codes"], tail, state, last)
    audit, cost, roles, texts = [], 0, [], []
    for own, code, role, text, copies in zip(
            edits, [*chunk["codes"], ""], [*chunk["roles"], ""], [*chunk["texts"], ""], [*chunk["copies"], 1]):
        for letter in own:
            if letter != "D":
                role_after = role if letter == "K" else ROLES[EXPECTED[state]]
                roles.append(role_after)
                texts.append("" if letter == "I" else text)
                state = NEXT[role_after[0]]
            cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[letter]
            cost += CUT_OFF if letter in "KR" and code[1:] == TRUNCATED else 0
        audit.append(own + "D" * (copies - 1))
        cost += DELETE * (copies - 1)
    initials = [r[:1] for r in chunk["roles"]]
    repeated = sum(n - 1 for n in chunk["copies"])
    return {name: chunk[name] for name in ("conv_id", "chunk", "first_turn", "last_turn", "turns", "blank",
                                           "duplicate", "truncated")} | {
        "first_role": initials[0], "last_role": initials[-1],
        "illegal": repeated + sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials)),
        "cost": cost, "audit": "".join(audit), "roles": roles, "texts": texts}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired rows of all conversations, with the edits that lead to them.

    ``rows`` needs ``conv_id, turn, role, text``; other columns are ignored.  A
    conversation's rows are taken by turn, nulls first, and by role and text
    within a turn.  Returns one row for each chunk of a conversation, in the
    order of ``chunk``: ``roles`` and ``texts`` after the repair, ``audit`` with a
    letter for each edit (K keep, R rename, D delete, I insert), its ``cost``,
    and counts of the faults before the repair.  Small conversations are a
    single chunk.

    Blank texts and those that their role has said before are always deleted.
    Of equally cheap repairs, the first in the order of their letters is taken.
    A null role or text counts as one space, and rows without ``conv_id`` are
    one conversation.  An empty table gives an empty result.
    """
    pieces = edited_chunks(chunks_of(rows))
    return pieces[0].union(pieces[1])


def edited_chunks(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edited chunks: those that are whole conversations, and the others."""

    schema = arrow_schema(PIECES_DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([edited(r) for r in batch.to_pylist()], schema=schema)

    alone = chunks.where("whole").withColumns({
        "tail": F.lit(None).cast("array<long>"), "last": F.lit(None).cast("boolean"), "state": F.lit(None).cast("long")})
    parts = chunks.where("NOT whole")
    names = ["tail", "last", "state"]

    def with_columns_of(other: DataFrame, columns: list[str]) -> DataFrame:
        other = other.select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"), *columns)
        same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))
        return parts.join(other, same).drop("_conv", "_chunk")

    tails = with_columns_of(agreed_tails(parts), names[:2])
    entered = stored(entry_states(tails), "conversation-states")
    return alone.mapInArrow(run, PIECES_DDL), with_columns_of(entered, names).mapInArrow(run, PIECES_DDL)


def report(pieces: DataFrame) -> DataFrame:
    """One row per conversation from its pieces, which must follow each other in a task.

    The digest of a conversation is taken while its pieces stream by.
    """

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            digest, audit, written, last, first_turn, turns = sha256(), [], False, None, None, 0
            for piece in own:
                for name in total:
                    total[name] += piece[name]
                if last:
                    total["illegal"] += last["last_role"] + piece["first_role"] not in LEGAL_PAIRS
                    turns -= piece["first_turn"] is not None and last["last_turn"] == piece["first_turn"]
                turns += piece["turns"]
                first_turn = piece["first_turn"] if first_turn is None else first_turn
                audit.append(piece["audit"])
                for role, text in zip(piece["roles"], piece["texts"]):
                    digest.update(f"{'\n' if written else ''}{role}:{text}".encode())
                    written = True
                last = piece
            gaps = 0 if first_turn is None else last["last_turn"] - first_turn + 1 - turns
            yield total | {"conv_id": conv_id, "gaps": gaps, "audit": "".join(audit),
                           "repaired_sha256": digest.hexdigest()}

    schema = arrow_schema(REPORT_DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in conversations(batches):
            rows.append(row)
            if len(rows) == 1024:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return pieces.mapInArrow(run, REPORT_DDL)


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired rows of every conversation in ``rows``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.  ``gaps`` counts missing turn numbers, ``illegal`` pairs of
    roles that may not follow each other; each row counts for its first fault.
    See :func:`repair_conversations` for the repair itself.
    """
    alone, parts = edited_chunks(chunks_of(rows))
    return report(alone).union(report(parts.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")))
