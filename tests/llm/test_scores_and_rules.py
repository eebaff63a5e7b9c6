"""Scores, quality rules, mixing and tokens against direct computations."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, class_ngrams, line_quality, source_mixing
from quarry.llm.arrays import LOWER_BYTE, Sums


def split(text):
    return [w.decode() for w in (text or "").encode().split()]


def made_up(seed: int = 1, n: int = 150):
    """Made-up sentences in which nouns and verbs take turns, with empty and null texts."""
    rng = random.Random(seed)
    nouns, verbs = [f"noun{i}" for i in range(40)], [f"Verb{i}" for i in range(40)]
    texts = [" ".join(rng.choice(verbs if i % 2 else nouns) for i in range(rng.randint(0, 120))) for _ in range(n)]
    return list(enumerate(texts + [None, "", " \n", "unseen wörds", "#a |b& c"]))


def test_scores(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit(0)).repartition(3)
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    got = {r.doc_id: r for r in class_ngrams.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()}
    lower = {i: ["".join(c.lower() if c < "\x80" else c for c in w) for w in split(t)] + [None] for i, t in rows}
    counts = Counter(w for i, ws in lower.items() if i not in held for w in ws)
    total = sum(counts.values())
    for i, ws in lower.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
    out = [r for i, r in got.items() if i in held]
    assert len(got) == len(rows) and sum(r.score for r in out) > sum(r.base_score for r in out)
    assert class_ngrams.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_scores_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = class_ngrams.score_documents(docs, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in got) == [(0, 1, 10), (0, 3, 10), (1, 3, 10), (1, 3, 10)]


def test_held_out_texts_teach_nothing(spark):
    rows = made_up(2)
    held = F.col("doc_id") % 5 == 0
    score = lambda rows: {
        r.doc_id: r.score
        for r in class_ngrams.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), held).collect() if r.doc_id % 5
    }
    changed = [(i, f"other{i} words{i} noun1 " * 30 if i % 5 == 0 else text) for i, text in rows]
    assert score(changed) == pytest.approx(score(rows))


def test_exchange_finds_turns():
    """Symbols 0-9 are always followed by 10-19 and the reverse; the last one stands for all other words."""
    bigrams = np.zeros((21, 21))
    bigrams[:10, 10:20] = bigrams[10:20, :10] = 50
    member = class_ngrams.exchange_classes(bigrams, 2)
    assert len(set(member[:10])) == len(set(member[10:20])) == 1 and member[0] != member[10] and member[20] == 2


def test_every_word_joins_a_class(spark, monkeypatch):
    """Nouns and verbs take turns; with few of them clustered beforehand, the others still join their kind."""
    monkeypatch.setattr(class_ngrams, "CORE", 12)
    rng = random.Random(4)
    near = lambda kind: f"{kind}{min(int(rng.expovariate(0.1)), 59)}"
    rows = [(i, " ".join(near(kind) for _ in range(40) for kind in ("noun", "verb"))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.lit(False)).repartition(4)
    chunks = class_ngrams.encode_chunks(docs).cache()
    found = {r.word: r for r in class_ngrams.assign_classes(chunks).collect()}
    counts = Counter(w for _, text in rows for w in text.split())
    assert sorted(r.n for r in found.values()) == sorted([*counts.values(), len(rows)])
    kinds = Counter()
    for name, n in counts.items():
        letters = np.frombuffer(name.encode(), np.uint8)
        word = found[Sums(LOWER_BYTE[letters]).spans(np.array([0]), np.array([len(letters)])).view(np.int64)[0]]
        assert word.n == n
        kinds[word["class"], name[:4]] += n
    assert sum(max(kinds[c, "noun"], kinds[c, "verb"]) for c in {c for c, _ in kinds}) > 0.95 * sum(counts.values())


def test_class_model_sums_to_one():
    """The words of all classes and the place of unseen ones share every context's probability."""
    rng = np.random.default_rng(3)
    pairs = rng.integers(0, 50, (5, 5)).astype(float)
    volume = pairs.sum(axis=0)
    model = 10 ** class_ngrams.class_model(pairs, volume, np.array([0.0, 3, 1, 0, 7]))
    assert (model[:, :5] * volume).sum(axis=1) + model[:, 5] == pytest.approx(np.ones(6))


def repeated_words(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})


def test_quality(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 9)}" for _ in range(n))
    notice = "Subscribe to our letter & more " + line(70)
    whole = "\n".join(line(20) for _ in range(5))
    texts = ["\n".join(line(rng.randint(0, 30)) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts += [f"{notice}\n{line(rng.randint(3, 9))}" for _ in range(30)] + [whole] * 30 + [None, "", "a|b\x0b#\r\na|b\x0b#\r\n\n\n"]
    texts += [whole.replace(whole[:3], f"new{i} ", 1) for i in range(30)]
    rows = [(i, t, None if i % 9 == 0 else "host") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1))
    got = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words, r = split(text), got[i]
        lines = [x for x in (text or "").split("\n") if split(x)]
        failed = len(words) < 50 or 100 * repeated_words(words) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines))), i
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "") and r.n_repeat_words == repeated_words(words), i
        assert r.base_failed == failed
        assert r.kept == (not failed and not (60 <= i < 90 and i % 9)), i
    clean = {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()}
    assert set(clean) == {i for i, r in got.items() if r.kept} and clean[95] == whole
    assert line_quality.judge_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("common", "own"), [(6, 2), (8, 1)])
def test_lines_that_occur_together(spark, common, own):
    """Made-up hosts: unrelated pages that share most of their lines, and edited copies of one page."""
    rng = random.Random(common)
    line = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 99)}" for _ in range(12))
    rows, want = [], set()
    for host in range(10):
        menu = [line() for _ in range(common)]
        want |= {(f"host{host}", x) for x in menu}
        rows += [(f"host{host}", "\n".join(menu + [line() for _ in range(own)])) for _ in range(40)]
        rows += [rows[-1]] * 100
    page = " \n ".join(line() for _ in range(12)).split(" ")
    for edits in (1, 4):
        for _ in range(300):
            copy = list(page)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at] = copy[at] if copy[at] == "\n" else f"new{rng.random()}"
            rows.append((f"copies{edits}", " ".join(copy)))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    found = line_quality.common_lines(line_quality.document_profiles(docs)).collect()
    hashes = spark.createDataFrame(sorted(want), "host string, text string").select(F.xxhash64("host", "text").alias("line"))
    assert {tuple(r) for r in found} == {tuple(r) for r in hashes.collect()}


def test_mixing(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "é", "z", None, "b"])) for i in range(9000)]
    rows += [(9000, None, "a"), (9001, "x " * 40, "tiny"), (9002, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("block", F.lit(1))
    plan = source_mixing.mixing_plan(docs).collect()
    assert len(plan) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        assert len(r.shards) <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.shards)
        target[r.source] = r.target
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while full := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in order:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 60, s
    shards = Counter(x for r in plan for x in r.shards)
    assert set(shards) <= set(range(16))
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})
    assert source_mixing.mixing_plan(docs.limit(0)).count() == 0


def test_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "x" * 5000, "it's  we'll\x1c\x85 \n\n 12३½", "日本語　テキスト\U0001f600", "<|endoftext|>", "ab" * 3000]
    texts += [t for _, t in made_up(3, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    got = {r.doc_id: r for r in byte_bpe.encode_documents(docs, ranks, text=True).collect()}
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (got[i].n_tokens, bytes(got[i].ids)) == (len(ids), packed)
        assert got[i].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0
    place = byte_bpe.PerfectHash(list(ranks))
    assert len({place(token) for token in ranks}) == len(ranks)


def test_shards_grow_with_the_data(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "word " * 50, "ab"[i % 2]) for i in range(8000)], "doc_id long, text string, source string")
    assert source_mixing.shard_depth(docs) == source_mixing.shard_depth(docs.limit(0)) == 0
    monkeypatch.setattr(source_mixing, "SHARD_BYTES", 400_000)
    assert source_mixing.shard_depth(docs.limit(2000)) == 1 and source_mixing.shard_depth(docs) == 3
    mix = source_mixing.mixed_documents(docs)
    rows = [r["count"] for r in mix.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) == 8 and max(rows) < 3 * min(rows)  # twelve blocks of about a thousand documents: one or two each
