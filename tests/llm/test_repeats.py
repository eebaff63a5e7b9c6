"""Substring de-duplication against a direct scan of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import repeated_bytes, repeated_windows, repeats


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts: shared passages, copies, periodic runs, empty, null and odd characters."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, other = text(60), text(45)
    rows: list[str | None] = [text(rng.randint(0, 90)) for _ in range(30)]
    rows += [f"{text(rng.randint(0, 30))} {passage}\n{text(rng.randint(0, 30))}" for _ in range(12)]
    rows += [f"{other[3:]} {text(5)} {passage[7:250]} {other}" for _ in range(5)]
    rows += [rows[3], rows[3], None, "", "   \n\t ", "=" * 700, "ab " * 200, "=" * 400, "\x00" * 150, "x", passage, passage]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i * 3 - 20, rows[at]) for i, at in enumerate(order)]


def expected(rows, units, length):
    """doc_id -> set of covered units."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        parts = units(text or "")
        covered = set()
        for i in range(len(parts) - length + 1):
            window = tuple(parts[i : i + length])
            if window in seen:
                covered.update(range(i, i + length))
            seen.add(window)
        out[doc] = (parts, covered)
    return out


@pytest.mark.parametrize("crowded", [2000, 3])
def test_repeated_bytes(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(1)).repartition(3)
    got = {r.doc_id: r for r in repeated_bytes.strip_repeats(docs).collect()}
    for doc, (parts, covered) in expected(rows, lambda t: list(t.encode()), 100).items():
        kept = bytes(b for i, b in enumerate(parts) if i not in covered)
        runs = sum(1 for i in covered if i - 1 not in covered)
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == (len(parts), len(covered), runs), doc
        assert got[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert len(got) == len(rows)


@pytest.mark.parametrize("crowded", [2000, 3])
def test_repeated_words(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(1)).repartition(3)
    got = {r.doc_id: r for r in repeated_windows.strip_repeats(docs).collect()}
    for doc, (parts, covered) in expected(rows, lambda t: t.encode().split(), 20).items():
        kept = b" ".join(w for i, w in enumerate(parts) if i not in covered)
        assert (got[doc].n_words, got[doc].n_removed) == (len(parts), len(covered)), doc
        assert got[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert len(got) == len(rows)


@pytest.mark.parametrize("module", [repeated_bytes, repeated_windows])
def test_empty_table(spark, module):
    assert module.strip_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("crowded", [2000, 1])
@pytest.mark.parametrize("module", [repeated_bytes, repeated_windows])
def test_repeated_rows_are_one_document(spark, monkeypatch, module, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    one, two, shared = (" ".join(f"{w}{i}" for i in range(40)) for w in ("one", "two", "shared"))
    rows = [(1, f"{one} {shared}"), (2, f"{shared} {two}"), (None, f"{one} {shared}"), (None, None)]
    once = module.strip_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    twice = module.strip_repeats(spark.createDataFrame(rows[:2] + rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, twice)) == sorted(map(repr, once + [r for r in once if r.doc_id]))
    assert {r.doc_id: r.n_removed > 0 for r in once} == {1: False, 2: True, None: False}
