"""Operators checked against brute-force computations on rows built here."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.functions.aggregates import average_sql, register_average
from quarry.operators import curves
from quarry.operators.clusters import nearest_centre_cost, silhouette
from quarry.operators.landing import append_new, compact_latest, merge_latest, read_latest
from quarry.operators.metrics import metrics_by_label, regression_metrics, weighted_metrics
from quarry.operators.ranking import top_k_per_group
from quarry.operators.sampling import keyed_split, keyed_uniform, stratified_sample
from quarry.operators.stats import weighted_slot_summary


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(7)
    data = [(float(rnd.randint(0, 1)), float(rnd.randint(0, 40)) / 40.0) for _ in range(600)]
    return data, spark.createDataFrame(data, "label double, score double")


def brute_curve(data):
    P = sum(1 for y, _ in data if y == 1.0)
    N = len(data) - P
    out = []
    for t in sorted({s for _, s in data}, reverse=True):
        tp = sum(1 for y, s in data if s >= t and y == 1.0)
        fp = sum(1 for y, s in data if s >= t and y != 1.0)
        out.append((t, tp, fp))
    return P, N, out


@pytest.mark.parametrize("buckets", [1, 3, 16, 256])
def test_running_counts_match_brute_force(scored, buckets):
    data, df = scored
    P, N, expected = brute_curve(data)
    got = curves.running_counts(df, buckets=buckets).orderBy("rank").select("rank", "score", "tp", "fp").collect()
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["score"], r["tp"], r["fp"]) for r in got] == expected


def test_auc_counts_ties_half(scored):
    data, df = scored
    pos = [s for y, s in data if y == 1.0]
    neg = [s for y, s in data if y != 1.0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    row = curves.area_under_roc(df, buckets=5).first()
    assert row["auc"] == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    assert (row["positives"], row["negatives"]) == (len(pos), len(neg))


def test_roc_endpoints_and_monotone(scored):
    _, df = scored
    roc = curves.roc_curve(df, buckets=4).orderBy("point").collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0)
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(roc, roc[1:]))


def test_best_threshold_ties_go_high(spark):
    df = spark.createDataFrame([(1.0, 0.9), (0.0, 0.8), (1.0, 0.7)], "label double, score double")
    f1 = curves.f1_by_threshold(df)
    best = curves.best_threshold(f1).first()
    assert best["threshold"] == 0.7 and best["f1"] == pytest.approx(0.8)


def test_multiclass_metrics_with_unpredicted_label(spark):
    data = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 1.0), (2.0, 0.0)]
    df = spark.createDataFrame(data, "label double, prediction double")
    got = {r["label"]: r for r in metrics_by_label(df).collect()}
    assert got[2.0]["precision"] == 0.0 and got[2.0]["f1"] == 0.0
    assert got[1.0]["precision"] == pytest.approx(2 / 4)
    assert got[1.0]["fp_rate"] == pytest.approx(2 / 4)
    assert got[0.0]["recall"] == pytest.approx(1 / 2)
    w = weighted_metrics(df).first()
    assert w["accuracy"] == pytest.approx(3 / 6)
    assert w["weighted_recall"] == pytest.approx(w["accuracy"])


def test_regression_metrics(spark):
    y = np.array([1.0, 2.0, 4.0, 7.0])
    p = np.array([1.5, 2.0, 3.0, 8.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r["mse"] == pytest.approx(np.mean((y - p) ** 2))
    assert r["mae"] == pytest.approx(np.mean(np.abs(y - p)))
    assert r["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))


def test_keyed_split_is_stable_and_complete(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a_train, a_test = keyed_split(df, [0.6, 0.4], 1234, "k")
    b_train, _ = keyed_split(df.repartition(7), [0.6, 0.4], 1234, "k")
    ids_a = {r[0] for r in a_train.collect()}
    assert ids_a == {r[0] for r in b_train.collect()}
    assert len(ids_a) + a_test.count() == 5000
    assert abs(len(ids_a) - 3000) <= 4 * (0.24 * 5000) ** 0.5 + 1
    u = df.select(keyed_uniform(1234, "k").alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0.0 <= u[0] and u[1] < 1.0


def test_stratified_sample_rates(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 4).cast("double").alias("c"))
    df = df.withColumn("c", F.when(F.col("c") == 3.0, F.lit(None)).otherwise(F.col("c")))
    kept = stratified_sample(df, "c", {0.0: 0.1, 1.0: 0.2, 2.0: 0.5}, 42, "k")
    counts = {r["c"]: r["count"] for r in kept.groupBy("c").count().collect()}
    assert None not in counts
    for c, f in ((0.0, 0.1), (1.0, 0.2), (2.0, 0.5)):
        n = 5000
        assert abs(counts[c] - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    assert kept.count() == stratified_sample(df.repartition(3), "c", {0.0: 0.1, 1.0: 0.2, 2.0: 0.5}, 42, "k").count()


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None]), f"t{rnd.randint(0, 300)}", rnd.randint(0, 20)) for _ in range(3000)]
    df = spark.createDataFrame(data, "g string, term string, n int").dropDuplicates(["g", "term"])
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("term")], 10, F.col("term"), salts=8)
    local = {}
    for g, t, n in [tuple(r) for r in df.collect()]:
        local.setdefault(g, []).append((-n, t))
    for g, items in local.items():
        expected = [t for _, t in sorted(items)[:10]]
        actual = [r["term"] for r in got.where(F.col("g").eqNullSafe(g)).orderBy("rank").collect()]
        assert actual == expected


def test_silhouette_matches_brute_force_and_mllib(spark):
    rnd = np.random.default_rng(5)
    pts = np.vstack([rnd.normal(0, 1, (40, 3)), rnd.normal(6, 1, (30, 3)), [[20.0, 20.0, 20.0]]])
    groups = [0] * 40 + [1] * 30 + [2]
    df = spark.createDataFrame([([float(v) for v in p], g) for p, g in zip(pts, groups)], "x array<double>, g int")
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i, g in enumerate(groups):
        own = [j for j, h in enumerate(groups) if h == g and j != i]
        if not own:
            s.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j, h in enumerate(groups) if h == o]].mean() for o in set(groups) - {g})
        s.append((b - a) / max(a, b))
    row = silhouette(df, "x", "g", 3).first()
    assert row["silhouette"] == pytest.approx(float(np.mean(s)), rel=1e-9)
    assert row["groups"] == 3
    two = df.where("g < 2").select(array_to_vector("x").alias("features"), F.col("g").cast("double").alias("prediction"))
    mllib = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(two)
    ours = silhouette(df.where("g < 2"), "x", "g", 3).first()["silhouette"]
    assert ours == pytest.approx(mllib, rel=1e-6)


def test_nearest_centre_cost(spark):
    df = spark.createDataFrame([([0.0, 0.0], ), ([1.0, 0.0], ), ([9.0, 9.0], )], "x array<double>")
    row = nearest_centre_cost(df, "x", [[0.0, 0.0], [10.0, 10.0]], 2).first()
    assert row["cost"] == pytest.approx(1.0 + 2.0) and row["rows"] == 3


def test_weighted_summary_matches_numpy(spark):
    rnd = np.random.default_rng(11)
    x = rnd.normal(size=(50, 2))
    w = rnd.uniform(0.1, 2.0, 50)
    w[3], w[4] = 0.0, -0.3
    df = spark.createDataFrame([([float(a) for a in r], float(b)) for r, b in zip(x, w)], "features array<double>, weight double")
    got = {r["slot"]: r for r in weighted_slot_summary(df).collect()}
    for slot in (0, 1):
        col = x[:, slot]
        m = np.sum(w * col) / w.sum()
        var = np.sum(w * (col - m) ** 2) / (w.sum() - np.sum(w ** 2) / w.sum())
        assert got[slot]["weighted_mean"] == pytest.approx(m)
        assert got[slot]["weighted_variance"] == pytest.approx(var)
        assert got[slot]["variance"] == pytest.approx(np.var(col, ddof=1))
    single = spark.createDataFrame([([1.0], 2.0)], "features array<double>, weight double")
    r = weighted_slot_summary(single).first()
    assert r["variance"] == 0.0 and r["weighted_variance"] == 0.0


def test_named_average_is_exact_and_null_when_empty(spark):
    register_average(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate([2**40, 3, None, 5])], "k long, v long")
    df.createOrReplaceTempView("named_average_input")
    got = spark.sql(average_sql("named_average_input", "v", ["k"], "avg_v")).first()[0]
    assert got == pytest.approx((2**40 + 8) / 3)
    empty = df.where("v > 2e12")
    empty.createOrReplaceTempView("named_average_empty")
    assert spark.sql(average_sql("named_average_empty", "v", ["k"], "avg_v")).first()[0] is None


def test_append_new_is_idempotent(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    rows = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")], "k int, v string, d string")
    append_new(spark, rows, target, ["k"], ["d"])
    append_new(spark, rows, target, ["k"], ["d"])
    append_new(spark, rows.where("k = 3").union(spark.createDataFrame([(4, "e", "d2")], rows.schema)), target, ["k"], ["d"])
    assert sorted(r[0] for r in spark.read.parquet(target).select("k").collect()) == [1, 2, 3, 4]


def test_merge_latest_is_order_free(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up salary records for the test.
    recs = [("ann", 1, 10), ("bob", 1, 20), ("ann", 3, 30), ("ann", 2, 40), ("cy", 5, 50)]
    schema = "name string, t int, salary int"
    a = os.path.join(root, "a")
    merge_latest(spark, spark.createDataFrame(recs, schema), a, ["name"], ["t"])
    b = os.path.join(root, "b")
    for r in reversed(recs):
        merge_latest(spark, spark.createDataFrame([r], schema), b, ["name"], ["t"])
    merge_latest(spark, spark.createDataFrame(recs[:2], schema), b, ["name"], ["t"])
    def table(path):
        return sorted(tuple(r) for r in read_latest(spark, path, ["name"], ["t"]).select("name", "t", "salary").collect())

    assert table(a) == table(b) == [("ann", 3, 30), ("bob", 1, 20), ("cy", 5, 50)]
    compact_latest(spark, b, ["name"], ["t"])
    merge_latest(spark, spark.createDataFrame([("ann", 2, 1), ("di", 1, 2)], schema), b, ["name"], ["t"])
    # A later version that never got complete is not read, and the next one does not reuse it.
    os.makedirs(os.path.join(b, "v=2"))
    assert table(b) == [("ann", 3, 30), ("bob", 1, 20), ("cy", 5, 50), ("di", 1, 2)]
    compact_latest(spark, b, ["name"], ["t"])
    assert table(b) == [("ann", 3, 30), ("bob", 1, 20), ("cy", 5, 50), ("di", 1, 2)]


def test_append_new_with_null_partition(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    rows = spark.createDataFrame([(1, None), (None, "d"), (2, "d")], "k int, d string")
    for _ in range(2):
        append_new(spark, rows, target, ["k"], ["d"])
    assert spark.read.parquet(target).count() == 3


def test_one_json_object_a_line(spark):
    """Made-up broken lines."""
    from quarry.functions import json as J

    lines = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} xx', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}]', '{"a": 1}}', "[1]", None, ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(J.is_object(J.parse(F.col("line")))).collect()]
    assert got == [True, True] + [False] * 8


def test_digits_end_with_the_text(spark):
    from quarry.functions.numbers import is_int32

    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-0",)], "t string")
    assert [r[0] for r in df.select(is_int32(F.col("t"))).collect()] == [True, False, False, True]


def test_feature_width(spark):
    from quarry.sources import libsvm

    rows = [("points/x/a", i, line) for i, line in enumerate(["1 1:5", "0 1:2"])]
    parsed = libsvm.parse_points(spark.createDataFrame(rows, "path string, line_no int, line string"))
    assert libsvm.largest_index_width(parsed) == 1
    wide = libsvm.parse_points(spark.createDataFrame([("points/x/a", 1, "1 3:5")], "path string, line_no int, line string"))
    assert libsvm.largest_index_width(wide) == 3 and libsvm.densify(wide, 3).first()["x"] == [0.0, 0.0, 5.0]
    with pytest.raises(Exception, match="more than 2 features"):
        libsvm.densify(wide, 2).collect()
