"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import among, near_duplicate_components, without_near_duplicates
from quarry.llm.near_vectors import near_vector_components


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    want = roots({n for e in edges if e[0] != e[1] for n in e}, edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_among_drops_other_rows_before_the_exact_join(spark):
    docs = spark.range(-500, 20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    ids = docs.where("doc_id % 37 = 0").select("doc_id")
    found = among(docs.unionByName(docs.where("doc_id = 74")), ids)
    assert sorted(r.doc_id for r in found.collect()) == sorted([r.doc_id for r in ids.collect()] + [74])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner, (doc_id") < plan.index("getbit")


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_documents(spark):
    """Made-up texts: copies, chains of edited copies, short, empty and null texts."""
    rng = random.Random(2)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(40)]
    for at in (0, 1, 2, 3):
        words = " ".join(texts[at : at + 3]).split()
        for _ in range(25):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(words))] = "new"
            texts.append(" ".join(edited))
            if rng.random() < 0.3:
                words = edited
    texts += [None, None, "", " \n", "Solo", "solo", "a b c", "A  b\tc", "a b c d", texts[5].upper().replace("É", "é")]
    rows = list(enumerate(texts, -30))
    rng.shuffle(rows)
    sets = {i: shingles(t) for i, t in rows}
    edges = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = roots(sets, edges)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("x")).repartition(4)
    got = {r.doc_id: r for r in near_duplicate_components(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == set(want.values())
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(4, "the same few words in a row"), (4, "the same few words in a row"), (7, "The same few words in a row"), (None, "x"), (9, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == [4, 9]


def test_training_set_keeps_one_of_documents_that_share_four_fifths(spark):
    """Made-up pairs of texts at a similarity of 0.80 to 0.85."""
    rows = []
    for pair in range(200):
        words = [f"w{pair}x{i}" for i in range(100)]
        edited = words[:90] + [f"new{i}" for i in range(9 + pair % 2)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
        assert 0.80 <= len(shingles(rows[-1][1]) & shingles(rows[-2][1])) / len(shingles(rows[-1][1]) | shingles(rows[-2][1])) < 0.85
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()} == set(range(0, 400, 2))
    assert without_near_duplicates(docs).count() == 400


def test_planted_pairs_among_many_vectors(spark, tmp_path):
    """Random vectors, and 500 pairs of them at a cosine of 0.90 to 0.92."""
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((40_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    side = rows[500:1000] - (rows[500:1000] * rows[:500]).sum(axis=1, keepdims=True) * rows[:500]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.92, (500, 1))
    rows[500:1000] = cosine * rows[:500] + np.sqrt(1 - cosine**2) * side
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows.astype(np.float32))})
    pq.write_table(table, str(tmp_path / "vectors.parquet"))
    got = near_vector_components(spark.read.parquet(str(tmp_path / "vectors.parquet"))).where("not kept").collect()
    found = {r.vec_id: r.component_id for r in got}
    assert len(found) >= 497 and all(a == b + 500 for a, b in found.items())


def test_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 32))
    sizes = [1] * 40 + [3] * 15 + [70, 90, 120, 5, 5]
    rows = np.repeat(centres, sizes, axis=0)
    rows = (rows + 0.2 * rng.standard_normal(rows.shape)).astype(np.float32)
    vectors = [v.tolist() for v in rows] + [rows[0].tolist()] * 60 + [(rows[1] * 2).tolist()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [None], [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    ids = list(rng.permutation(len(vectors) + len(odd)).tolist())
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = {ids[i]: int(n) for i, n in enumerate(near.sum(axis=1))}
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(near)] + [(ids[-1], ids[-2])]
    links |= {i: 0 for i in ids[len(vectors) :]} | {ids[-1]: 1, ids[-2]: 1}
    want = roots(ids, edges)
    table = spark.createDataFrame(list(zip(ids, vectors + odd)), "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in near_vector_components(table.withColumn("width", F.lit(0))).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == links
    assert near_vector_components(table.limit(0)).count() == 0
