"""Runs of repeated words against a scan with every period."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quarry.llm.word_runs import collapse_runs, runs


def every_run(words: list) -> set[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = (p for p in range(1, period) if words[start : start + length - p] == words[start + p : start + length])
            if length >= max(6, 4 * period) and not any(shorter):
                found.add((start, length, period))
            start = max(end, start) + 1
    return found


def texts() -> list[list[str]]:
    """Made-up word sequences, many of them periodic from some word on."""
    rng = random.Random(12)
    out: list[list[str]] = [[], ["a"] * 6, ["a"] * 5, ["a", "b"] * 300]
    for _ in range(400):
        size, kinds = rng.randint(0, 90), rng.choice([1, 2, 3, 40])
        words = [f"w{rng.randint(0, kinds)}é" for _ in range(size)]
        if words and rng.random() < 0.6:
            start = rng.randrange(size)
            period = rng.randint(1, (size - start) // 3 + 1)
            words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
            if rng.random() < 0.3:
                words[rng.randrange(size)] = "other"
        out.append(words)
    return out


def test_runs():
    for words in texts():
        assert runs(words) == every_run(words), words


def test_long_run_takes_linear_time():
    assert runs([1] * 100_000) == {(0, 100_000, 1)}


@pytest.mark.parametrize("space", [" ", "\n \t"])
def test_collapsed_documents(spark, space):
    rows = [(i, space + space.join(words) + "\x0b") for i, words in enumerate(texts())] + [(None, None), (None, "a " * 9), (3, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).repartition(3)
    expected = []
    for doc, text in rows:
        words = (text or "").encode().split()
        found = sorted(every_run(words), key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        expected.append((doc, len(words), found, best, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    result = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.text) for r in collapse_runs(docs).collect()]
    assert sorted(map(repr, result)) == sorted(map(repr, expected))


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
