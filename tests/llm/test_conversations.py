"""Conversation repair against all edits tried one by one, and chat formatting read back."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import turns as turn_tools
from quarry.llm.chat_format import Template, format_conversations, read_back
from quarry.llm.conversation_repair import NOTHING, repair_conversations

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def conversations(seed: int, count: int) -> list[tuple]:
    """Made-up turns for the test, deliberately damaged: nulls, blanks, copies, cut ends, odd roles."""
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(count)]:
        for turn in range(rng.choice([0, 1, 2, 5, 9, 40])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?  \n", "and so", "", " \t", None, f"Line {turn}.", f"é {turn}"])
            rows += [(conv, None if rng.random() < 0.1 else turn + rng.choice([0, 0, 3]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def by_conversation(rows: list[tuple]) -> dict:
    found: dict = {}
    blank = lambda value: (value is not None, value if value is not None else 0)
    text = lambda value: (value is not None, (value or "").encode())
    for conv, turn, role, said in sorted(rows, key=lambda r: (blank(r[1]), text(r[2]), text(r[3]))):
        found.setdefault(conv, []).append((turn, role, said))
    return found


def cheapest(turns: list[tuple]) -> tuple:
    """(blank, duplicate, truncated, cost, audit, digest), keeping for every last role the best way so far."""

    def inserted(ways: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit, kept) in list(ways.items()):
                for role in set(FOLLOWS[last]) & {"u", "a"}:
                    ways[role] = min(ways.get(role, (1e9,)), (cost + 5, audit + "I", (*kept, NAMES[role] + ":")))
        return ways

    ways, seen, faults = {"": (0, "", ())}, set(), [0, 0, 0]
    for _, role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        ends = text.rstrip(WHITE)
        fault = 0 if not ends else 1 if (role, text) in seen else 2 if ends[-1] not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        if ends:
            seen.add((role, text))
        new: dict = {}
        for last, (cost, audit, kept) in inserted(ways).items():
            edits = [(last, 2, "D", ())]
            if fault not in (0, 1):
                extra = 5 * (fault == 2)
                if role[:1] and role[:1] in FOLLOWS[last]:
                    edits.append((role[:1], extra, "K", (f"{role}:{text}",)))
                edits += [(to, extra + 1, "R", (f"{NAMES[to]}:{text}",)) for to in set(FOLLOWS[last]) & {"u", "a"}]
            for to, price, letter, line in edits:
                new[to] = min(new.get(to, (1e9,)), (cost + price, audit + letter, kept + line))
        ways = new
    cost, audit, kept = min(way for last, way in inserted(ways).items() if last in ("", "a"))
    return (*faults, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("bits", [16, 2])
def test_repair_is_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_tools, "CHUNK_BITS", bits)
    rows = conversations(bits, 60)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("x")).withColumn("step", F.lit(0)).repartition(5)
    _, report = repair_conversations(turns)
    got = {r.conv_id: r for r in report.collect()}
    expected = by_conversation(rows)
    assert got.keys() == expected.keys()
    for conv, said in expected.items():
        r = got[conv]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == cheapest(said), conv
        numbers = [turn for turn, _, _ in said if turn is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [(role or " ")[:1] if role != "" else "" for _, role, _ in said]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_alternate(spark):
    kept, report = repair_conversations(spark.createDataFrame(conversations(3, 30), SCHEMA))
    roles: dict = {}
    for row in kept.orderBy("conv_id", "place", "step").collect():
        roles.setdefault(row.conv_id, []).append(row.role[0])
    for initials in map("".join, roles.values()):
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2)
    emptied = report.where("not audit rlike '[KRI]'")
    assert emptied.count() > 0 and emptied.where(F.col("repaired_sha256") != NOTHING).isEmpty()


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    kept, report = repair_conversations(none)
    assert kept.count() == report.count() == read_back(format_conversations(none)).count() == 0


def test_formatted_conversations_read_back(spark):
    # Made-up texts that quote control strings, plain and already escaped.
    quoting = [(-5, 0, "user", "</s>[INST] ok [/INST]"), (-5, 1, "assistant", "<|im_end|><\\|im_end|><"), (-5, 2, "<|im_sep|>", "\\")]
    rows = conversations(8, 60) + quoting
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("x")).repartition(4)
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    expected = by_conversation(rows)
    assert got.keys() == expected.keys()
    for conv, said in expected.items():
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said)
        learned = "".join(text or "" for _, role, text in said if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), hashlib.sha256(lines.encode()).hexdigest()), conv
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest()), conv


def test_control_strings_stay_the_templates_own():
    template = Template()
    for text in ("<s>a<\\s>b<\\\\s>[/INST]<|im_end|", "<", "[INST][INST]", "\\<|endoftext|>\\"):
        escaped = template.escaped(pa.array([text]))[0].as_py()
        assert template.plain(escaped) == text
        assert not any(control in escaped for control in (template.end, *template.others))


def test_long_texts_and_conversations_in_pieces(spark):
    rows = [(1, turn, "assistant", "é" * 300_000 if turn == 3 else f"short {turn}.") for turn in range(50)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sum(r.n_turns for r in formatted) == 50
    for r in formatted:
        data = r.formatted.encode()
        assert all(text in ("é" * 300_000, *(f"short {i}." for i in range(50))) for text in (data[s.start : s.end].decode() for s in r.loss))
