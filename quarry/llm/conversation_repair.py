"""Conversation structure repair: the cheapest edits after which turns alternate.

A repaired conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn.  The edits of a conversation are a shortest path
through its turns (Viterbi).  Conversations are cut into chunks that run in
parallel: each chunk first works backwards from an assumed cost vector, and is
run again with the real one of the chunk after it only until the two vectors
differ by a constant, from where on all choices are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.turns import chunk, conversation_digests, joined, ordered_turns, record_batches, same_conversation

WHITE = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5
# What the repaired turns so far end with: nothing, a system, a user or an assistant turn.
# The turn that may follow each is always a user turn, but for an assistant turn after a user turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
INITIALS = "-sua"
DELETED = -1  # code of a turn that has to go
FOUND = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("found", pa.list_(pa.int64()))])
EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
NOTHING = hashlib.sha256().hexdigest()
Vector = tuple[int, int, int, int]
CLOSED: Vector = (0, 2 * COSTS["I"], COSTS["I"], 0)  # cost of ending a conversation after each


@lru_cache(maxsize=None)
def step(after: Vector, code: int) -> tuple[Vector, tuple]:
    """The cost vector before a turn, less its minimum, from the one after it, and
    for each state the cheapest edits as (letter, state reached), the least letters if tied.

    ``code`` is twice the place of the role's initial in ``INITIALS``, plus one
    for a truncated turn.  Few vectors occur, so nearly every call is a look-up.
    """
    if code == DELETED:
        return after, tuple((("D", state),) for state in range(4))
    initial, cut = divmod(code, 2)
    best = []
    for state in range(4):
        ways = [(COSTS["D"] + after[state], "D", state), (COSTS["R"] + TRUNCATED * cut + after[NEXT[state]], "R", NEXT[state])]
        if initial == NEXT[state] or (initial == SYSTEM and state == EMPTY):
            ways.append((COSTS["K"] + TRUNCATED * cut + after[initial], "K", initial))
        cost, letter, to = min(ways)
        best.append((cost, letter, ((letter, to),)))
    for _ in range(2):  # an inserted turn leads to the next state; a third never pays
        best = [min(best[s], (COSTS["I"] + best[NEXT[s]][0], "I" + best[NEXT[s]][1], (("I", NEXT[s]), *best[NEXT[s]][2])))
                for s in range(4)]
    least = min(cost for cost, _, _ in best)
    return tuple(cost - least for cost, _, _ in best), tuple(edits for _, _, edits in best)


def costs_before(codes: list[int], after: Vector, known: tuple[Vector, Vector] | None = None) -> Vector:
    """The vector before a chunk.  ``known`` holds the vectors after and before it of
    an earlier run: as soon as both runs agree, the earlier result stands."""
    earlier = known[0] if known else None
    for code in reversed(codes):
        after = step(after, code)[0]
        if earlier is not None:
            earlier = step(earlier, code)[0]
            if earlier == after:
                return known[1]
    return after


def trace(codes: list[int], after: Vector, state: int, last: bool = True) -> tuple[list[tuple], int]:
    """The least of the cheapest edits, for each turn as a tuple of (letter, state
    reached), and the state after them.  ``last`` closes the conversation."""
    plans = []
    for code in reversed(codes):
        after, plan = step(after, code)
        plans.append(plan)
    edits = []
    for plan in reversed(plans):
        edits.append(plan[state])
        state = plan[state][-1][1]
    if last and edits:
        closing = []
        while state not in (EMPTY, ASSISTANT):
            state = NEXT[state]
            closing.append(("I", state))
        edits[-1] += tuple(closing)
    return edits, state


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, part, places, codes) of each conversation's turns in a chunk; rows come in order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (conv, part), piece in groupby(rows, lambda row: row[:2]):
        _, _, places, codes = zip(*piece)
        yield conv, part, places, codes


def _by_chunk(marks: DataFrame) -> DataFrame:
    """Every chunk in one task, its turns in order."""
    parts = marks.select("conv_id", chunk(F.col("place")).alias("part"), "place", "code")
    return parts.repartition("part").sortWithinPartitions("place")


def _boundaries(long: DataFrame) -> dict[tuple, tuple[Vector, int, bool]]:
    """For each chunk of the conversations in ``long``: the cost vector after it,
    the state before it, and whether it is the conversation's last.

    Only conversations that run over the end of a chunk come here, so the driver
    holds at most two vectors for every 65,536 turns.
    """

    def run(answer: Callable, jobs: dict | None = None) -> dict[tuple, Vector]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = ((conv, part, codes) for conv, part, _, codes in _pieces(batches) if jobs is None or (conv, part) in jobs)
            return record_batches(((c, p, answer(codes, jobs and jobs[c, p])) for c, p, codes in chunks), FOUND)

        return {(r.conv_id, r.part): tuple(r.found) for r in _by_chunk(long).mapInArrow(work, "conv_id long, part long, found array<long>").collect()}

    before = run(lambda codes, _: costs_before(codes, CLOSED))
    order = sorted(before, key=lambda key: (key[0] is not None, key[0] or 0, key[1]))
    follower = {a: b for a, b in zip(order, order[1:]) if a[0] == b[0]}
    after = dict.fromkeys(order, CLOSED)
    while jobs := {k: (after[k], before[k], before[n]) for k, n in follower.items() if after[k] != before[n]}:
        after |= {k: real for k, (_, _, real) in jobs.items()}
        before |= run(lambda codes, job: costs_before(codes, job[2], job[:2]), jobs)
    exits = run(lambda codes, real: [trace(codes, real, state, False)[1] for state in range(4)], after)
    found, state = {}, EMPTY
    for previous, key in zip([None, *order], order):
        state = exits[previous][state] if follower.get(previous) == key else EMPTY
        found[key] = (after[key], state, key not in follower)
    return found


def turn_marks(turns: DataFrame) -> DataFrame:
    """The first fault of each row of ``ordered_turns``, if any, its role's initial and its ``code`` for ``step``.

    Null role and text count as one space.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    ends = F.rtrim(text, F.lit(WHITE))
    initial = F.left(role, F.lit(1))
    rows = turns.select(
        "conv_id", "turn", "place", (ends == "").alias("blank"), (~F.right(ends, F.lit(1)).isin(*".!?")).alias("cut"),
        F.when(initial.isin(*INITIALS[1:]), initial).otherwise(INITIALS[0]).alias("initial"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("two"),
    )
    first = rows.where("not blank").groupBy("conv_id", "one", "two").agg(F.min("place").alias("place"))
    marked = rows.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    known = F.instr(F.lit(INITIALS), F.col("initial")) - 1
    code = F.when(F.col("blank") | F.col("first").isNull(), DELETED).otherwise(2 * known + F.col("cut").cast("int"))
    return marked.select("conv_id", "turn", "place", "initial", fault.alias("fault"), code.cast("int").alias("code"))


def repair_edits(marks: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row each in the order of
    ``place`` and ``step``: the letter ``edit`` (Keep, Rerole, Delete, Insert)
    and, for turns that get a new one, the ``role``."""
    parts = marks.groupBy("conv_id").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    long = parts.where(chunk(F.col("low")) < chunk(F.col("high"))).select(F.col("conv_id").alias("long_id"))
    boundaries = _boundaries(marks.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, part, places, codes in _pieces(batches):
                edits, _ = trace(codes, *boundaries.get((conv, part), (CLOSED, EMPTY, True)))
                for place, made in zip(places, edits):
                    for at, (letter, state) in enumerate(made):
                        yield conv, place, at, letter, ROLES[state] if letter in "IR" else None

        return record_batches(rows(), EDITS)

    return _by_chunk(marks).mapInArrow(work, "conv_id long, place long, step int, edit string, role string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired turns, report) of conversations given as conv_id, turn, role and text.

    Turns are taken in order of ``turn``, nulls first.  Each has at most one
    fault: blank, duplicate (role and text seen earlier in the conversation) or
    truncated (does not end in ``.``, ``!`` or ``?``).  Keeping a turn is free, a new
    role costs 1, deleting 2, which blank and duplicate turns need, an inserted
    turn without text 5, and a truncated turn that stays 5.  Among equally cheap
    edits the least string of initials wins.

    The repaired turns have conv_id, place, step, role and text, in the order of
    place and step.  The report has one row per conversation: gaps in the turn
    numbers, turns by fault, ``illegal`` neighbours, cost, the edits' initials as
    ``audit`` and ``repaired_sha256`` over ``role:text`` lines.

    Null role and text count as one space, null conv_id as one conversation.
    Repeated rows are duplicate turns; other columns are ignored.
    """
    turns = staged(ordered_turns(turns), "ordered-turns")
    marks = staged(turn_marks(turns), "turn-marks")
    edits = staged(repair_edits(marks), "turn-edits")
    texts = turns.select("place", F.col("role").alias("old_role"), "text")
    kept = edits.where("edit != 'D'").join(texts, "place").select(
        "conv_id", "place", "step", F.coalesce("role", "old_role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
    lines = kept.select("conv_id", "place", "step", F.concat(F.lit("\n"), "role", F.lit(":"), "text").alias("line"))
    number = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = marks.groupBy("conv_id").agg(*map(number, ("blank", "duplicate", "truncated")))
    gaps = marks.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    neighbours = joined(marks, ["place"], "initial", "roles").select(
        "conv_id", F.regexp_count("roles", F.lit("(?=..)(?!su|ua|au)")).cast("long").alias("illegal")
    )
    price = sum(F.when(F.col("edit") == letter, cost).otherwise(0) for letter, cost in COSTS.items())
    stays = edits.where("edit in ('K', 'R')").join(marks.where("fault = 'truncated'").select("place"), "place", "left_semi")
    costs = edits.select("conv_id", price.alias("cost")).unionAll(stays.select("conv_id", F.lit(TRUNCATED)))
    report = [
        gaps, faults, neighbours, costs.groupBy("conv_id").agg(F.sum("cost").alias("cost")),
        joined(edits, ["place", "step"], "edit", "audit"),
        conversation_digests(lines, ["place", "step"], {"repaired_sha256": "line"}, skip=1),
    ]
    return kept, reduce(same_conversation, report).fillna({"repaired_sha256": NOTHING})
