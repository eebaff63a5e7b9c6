"""Jobs without reference SQL: checked by held-out accuracy, closed forms,
brute force or exact round trips on the stored tables."""

from __future__ import annotations

import math
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import observations, points, readings, sentences, specimens
from quarry.sources.libsvm import load_points


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed int (used to check hashing jobs)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(term: str, n: int) -> int:
    return murmur3_32(term.encode("utf-8")) % n


def majority_share(labels) -> float:
    values, counts = np.unique(np.asarray(labels), return_counts=True)
    return counts.max() / counts.sum()


@pytest.mark.parametrize(
    "job",
    [points.decision_tree_classification, points.random_forest_classification, points.perceptron_classification],
)
def test_multiclass_classifiers_beat_majority(spark, mid_folder, job):
    pred = job(spark, mid_folder).toPandas()
    col = "predicted_label" if "predicted_label" in pred else "prediction"
    assert set(pred[col].unique()) <= {0.0, 1.0, 2.0}
    acc = (pred["label"] == pred[col]).mean()
    assert acc > majority_share(pred["label"])


def test_naive_bayes_beats_majority_and_reports(spark, mid_folder):
    report = points.naive_bayes_report(spark, mid_folder)
    pred = report.predictions.toPandas()
    assert report.accuracy > majority_share(pred["label"])
    assert math.isclose(sum(math.exp(p) for p in report.log_priors), 1.0, rel_tol=1e-9)


def test_tree_node_table_shape(spark, mid_folder):
    nodes = points.tree_node_table(spark, mid_folder).toPandas()
    leaves = nodes[nodes["left_child"] == -1]
    internal = nodes[nodes["left_child"] != -1]
    assert len(leaves) == len(internal) + 1
    assert nodes["node_id"].is_unique
    assert set(internal["left_child"]) | set(internal["right_child"]) <= set(nodes["node_id"])
    assert leaves["split_feature"].isna().all() and (nodes["impurity"] >= 0).all()


def test_linear_regression_report_agrees_with_coefficients(spark, mid_folder):
    row = points.linear_regression_report(spark, mid_folder).first()
    pts, _ = load_points(spark, mid_folder, "regression", 10)
    x = np.array([r["x"] for r in pts.select("x").collect()])
    y = np.array([r["label"] for r in pts.select("label").collect()])
    p = row["intercept"] + x @ np.array(row["coefficients"])
    assert row["rmse"] == pytest.approx(np.sqrt(np.mean((y - p) ** 2)), rel=1e-9)
    assert row["r2"] <= 1.0
    res = points.linear_regression_residuals(spark, mid_folder).toPandas()
    assert np.allclose(res["residual"], res["label"] - res["prediction"])


def test_glm_matches_closed_form_ridge(spark, mid_folder):
    """The penalised objective has a closed-form minimiser; solve it with numpy."""
    pts, _ = load_points(spark, mid_folder, "regression", 10)
    x = np.array([r["x"] for r in pts.select("x").collect()])
    y = np.array([r["label"] for r in pts.select("label").collect()])
    n = len(y)
    sx = x.std(axis=0)
    sy = y.std()
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    lam = 0.3
    b = np.linalg.solve(xc.T @ xc / n + (lam / sy) * np.diag(sx ** 2), xc.T @ yc / n)
    b0 = y.mean() - x.mean(axis=0) @ b
    got = {r["term"]: r for r in points.glm_gaussian_coefficients(spark, mid_folder).collect()}
    for i in range(10):
        assert got[f"x{i}"]["coefficient"] == pytest.approx(b[i], rel=1e-4, abs=1e-6)
        assert got[f"x{i}"]["std_error"] > 0
        assert got[f"x{i}"]["t_value"] == pytest.approx(got[f"x{i}"]["coefficient"] / got[f"x{i}"]["std_error"])
    assert got["intercept"]["coefficient"] == pytest.approx(b0, rel=1e-4, abs=1e-6)
    stats = points.glm_fit_statistics(spark, mid_folder).first()
    dev = np.sum((y - b0 - x @ b) ** 2)
    assert stats["deviance"] == pytest.approx(dev, rel=1e-4)
    assert stats["residual_df"] == n - 11 and stats["null_df"] == n - 1
    assert stats["dispersion"] == pytest.approx(stats["deviance"] / (n - 11))
    assert stats["aic"] == pytest.approx(n * (math.log(2 * math.pi * stats["deviance"] / n) + 1) + 2 + 22)


def test_forest_regression_beats_label_spread(spark, mid_folder):
    pred = points.random_forest_regression(spark, mid_folder).toPandas()
    rmse = np.sqrt(np.mean((pred["label"] - pred["prediction"]) ** 2))
    assert rmse < pred["label"].std(ddof=0)


def test_kmeans_laws(spark, mid_folder):
    report = points.kmeans_cluster_report(spark, mid_folder).orderBy("cluster").collect()
    centres = np.array([r["center"] for r in report])
    assert tuple(centres[0]) < tuple(centres[1])
    pts, _ = load_points(spark, mid_folder, "clusters", 3)
    x = np.array([r["x"] for r in pts.select("x").collect()])
    nearest = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert [r["size"] for r in report] == [int((nearest == 0).sum()), int((nearest == 1).sum())]
    for k in (0, 1):
        assert np.allclose(x[nearest == k].mean(0), centres[k], rtol=1e-3)
    assert report[0]["silhouette"] == report[1]["silhouette"]


def test_bisecting_kmeans_cost(spark, mid_folder):
    rows = points.bisecting_kmeans_clusters(spark, mid_folder).orderBy("cluster").collect()
    assert sum(r["size"] for r in rows) == load_points(spark, mid_folder, "clusters", 3)[0].count()
    assert rows[0]["cost"] == rows[1]["cost"] > 0


def test_gaussian_mixture_properties(spark, mid_folder):
    report = points.gaussian_mixture_report(spark, mid_folder)
    comps = report.components.orderBy("component").collect()
    assert sum(c["weight"] for c in comps) == pytest.approx(1.0)
    for c in comps:
        cov = np.array(c["covariance"]).reshape(3, 3)
        assert np.allclose(cov, cov.T) and np.linalg.eigvalsh(cov).min() > -1e-9
    pts, _ = load_points(spark, mid_folder, "clusters", 3)
    x = np.array([r["x"] for r in pts.select("x").collect()])
    mu, cov = x.mean(0), np.cov(x.T, bias=True)
    inv, (_, logdet) = np.linalg.inv(cov), np.linalg.slogdet(cov)
    d = x - mu
    single = np.sum(-0.5 * (np.einsum("ij,jk,ik->i", d, inv, d) + logdet + 3 * np.log(2 * np.pi)))
    assert report.log_likelihood >= single - 1e-6
    probs = report.probabilities.toPandas()
    assert np.allclose(probs["probabilities"].map(sum), 1.0)


def test_lda_outputs(spark, mid_folder):
    topics = points.lda_topic_report(spark, mid_folder).toPandas()
    assert len(topics) == 30 and topics["weight"].between(0, 1).all()
    for _, g in topics.groupby("topic"):
        assert list(g.sort_values("rank")["weight"]) == sorted(g["weight"], reverse=True)
    docs = points.lda_document_topics(spark, mid_folder).toPandas()
    assert np.allclose(docs["topics"].map(sum), 1.0, atol=1e-6)
    bounds = points.lda_likelihood(spark, mid_folder).first()
    assert bounds.log_likelihood < 0 < bounds.log_perplexity


def test_specimen_logistic_and_history(spark, mid_folder):
    row = specimens.specimen_binary_logistic(spark, mid_folder).first()
    assert 0.0 <= row["auc"] <= 1.0 and 0.0 <= row["best_f1"] <= 1.0
    hist = [r["loss"] for r in specimens.logistic_loss_history(spark, mid_folder).orderBy("iteration").collect()]
    assert len(hist) <= 11 and all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


def test_point_multiclass_metrics_in_range(spark, mid_folder):
    rows = points.point_multiclass_logistic(spark, mid_folder).toPandas()
    assert ((rows.drop(columns="label") >= 0) & (rows.drop(columns="label") <= 1)).all().all()


def test_param_map_scoring_uses_second_fit(spark, mid_folder):
    fits = observations.param_map_fits(spark, mid_folder)
    model, params = fits.second, fits.params
    assert model.getMaxIter() == 30 and model.getRegParam() == 0.1 and model.getThreshold() == 0.55
    out = observations.logistic_param_map_scoring(spark, mid_folder).toPandas()
    assert ((out["my_probability"] > 0.55) == (out["prediction"] == 1.0)).all()
    used = {(r["fit"], r["param"]): r["value"] for r in params.collect()}
    assert used[("second", "maxIter")] == "30" and used[("first", "maxIter")] == "10"


def test_refit_comparison_scores_are_linear_in_the_features(spark, mid_folder):
    out = observations.logistic_refit_comparison(spark, mid_folder).toPandas()
    x = np.column_stack([np.array(out["features"].tolist()), np.ones(len(out))])
    for name, cut in (("first", 0.5), ("second", 0.55)):
        p = out[f"{name}_probability"].to_numpy()
        assert ((p > cut) == (out[f"{name}_prediction"] == 1.0)).all()
        logit = np.log(p / (1 - p))
        assert np.abs(x @ np.linalg.lstsq(x, logit, rcond=None)[0] - logit).max() < 1e-6
    assert (out["first_probability"] != out["second_probability"]).any()


def test_reading_screening_finds_the_rare_class(spark, mid_folder, tmp_path):
    run = readings.screen_readings(spark, mid_folder, str(tmp_path / "out"))
    found, summary = run.predictions.toPandas(), run.summary().first()
    assert run.penalties.count() == 6 and summary.test_area > 0.9
    assert ((found["probability"] >= summary.cut_off) == (found["prediction"] == 1.0)).all()
    lines = readings.landed_lines(spark, mid_folder, "measurement_lines", prefix="readings/").where("line != ''")
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    kept = readings.read_readings(spark, str(tmp_path / "out"))
    assert bad.count() > 0 and kept.count() + bad.count() == lines.count()
    line = {(r.path, r.line_no): r.line for r in lines.collect()}
    for r in kept.limit(200).collect():
        assert [*r.x, r.label] == [float(v) for v in line[r.path, r.line_no].split(",")]


def test_reading_problems(spark):
    # Lines made up for the test.
    lines = {"1,2,3,4,5,6,7,8e-1,1": None, "1,2": "field_count", "1,2,3,4,5,?,7,8,1": "not_a_number",
             "1,2,3,4,5,6,7,1e999,0": "not_a_number", "1,2,3,4,5,6,7,8,2": "bad_label"}
    rows = spark.createDataFrame([("readings/a.csv", i, x) for i, x in enumerate([*lines, ""])], "path string, line_no int, line string")
    assert {r.line: r.reason for r in readings.reading_problems(rows).collect()} == lines


def test_cluster_count_search_by_brute_force(spark, small_folder):
    found = points.cluster_count_search(spark, small_folder).orderBy("k").collect()
    x = np.array([r.x for r in load_points(spark, small_folder, "clusters", 3)[0].collect()])
    between = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    assert [r.k for r in found] == list(range(2, 9)) and sum(r.chosen for r in found) == 1
    for r in found:
        away = ((x[:, None] - np.array(r.centers)[None]) ** 2).sum(axis=2)
        own = away.argmin(axis=1)
        assert r.centers == sorted(r.centers) and r.cost == pytest.approx(away.min(axis=1).sum())
        scores = []
        for i, c in enumerate(own):
            mean = {g: between[i, own == g].sum() / max((own == g).sum() - (g == c), 1) for g in set(own)}
            a, b = mean.pop(c), min(mean.values())
            scores.append((b - a) / max(a, b) if (own == c).sum() > 1 else 0.0)
        assert r.silhouette == pytest.approx(np.mean(scores))
        assert not r.chosen or r.silhouette == max(f.silhouette for f in found)


def test_saved_vocabularies_count_new_sentences(spark, small_folder, tmp_path):
    listed = sentences.saved_vocabularies(spark, small_folder, str(tmp_path / "models")).where("model = 'sentence_count_vectors'")
    first = listed.where("position = 0").first().term
    model = sentences.PipelineModel.load(str(tmp_path / "models" / "sentence_count_vectors"))
    new = spark.createDataFrame([([first, "zzz", first],)], "tokens array<string>")
    assert model.transform(new).first().counts[0] == 2.0


def test_saved_vocabularies_count_the_sentences_once(spark, small_folder):
    """The listed frequencies come from the counts that chose the terms, not from another pass."""
    listed = sentences.saved_vocabularies(spark, small_folder)
    assert listed.count() > 0 and not any("sentences.parquet" in file for file in listed.inputFiles())


def test_saved_vocabularies_share_the_distinct_sentences(spark, tmp_path, monkeypatch):
    """The models are fitted on the sentences that were merged for the counts, and nothing stays cached."""
    # Sentences made up for the test: one delivered twice, one without text, one empty, one with repeated spaces.
    rows = [(1, "b a"), (1, "b a"), (2, "A  b b"), (3, None), (4, ""), (5, "c")]
    spark.createDataFrame(rows, "sentence_id bigint, text string").write.parquet(f"{tmp_path}/sentences.parquet")

    def cached():
        return sentences.sentences(spark, str(tmp_path), ("sentence_id", "text")).storageLevel.useMemory

    def watched(job):
        def run(*args, **kwargs):
            shared.append(cached())
            return job(*args, **kwargs)
        return run

    shared = []
    for job in (sentences.count_vectors, sentences.sentence_topics):
        monkeypatch.setattr(sentences, job.__name__, watched(job))
    listed = sentences.saved_vocabularies(spark, str(tmp_path), str(tmp_path / "models"))
    assert shared == [True, True] and not cached()
    assert sorted(tuple(r) for r in listed.collect()) == [
        ("sentence_count_vectors", 0, "b", 2, 3), ("sentence_count_vectors", 1, "", 2, 2),
        ("sentence_count_vectors", 2, "a", 2, 2), ("sentence_lda_topics", 0, "b", 2, 3), ("sentence_lda_topics", 1, "a", 2, 2),
    ]


def test_mixed_record_hashing_matches_reference_hash(spark, mid_folder):
    got = {r["record_id"]: (r["indices"], r["values"]) for r in observations.mixed_record_hashing(spark, mid_folder).collect()}
    recs = spark.read.parquet(f"{mid_folder}/mixed_records.parquet").collect()
    n = 262144
    for r in recs[:500]:
        acc: dict[int, float] = {}
        if r["amount"] is not None:
            acc[bucket("amount", n)] = acc.get(bucket("amount", n), 0.0) + r["amount"]
        if r["active"] is not None:
            k = bucket(f"active={'true' if r['active'] else 'false'}", n)
            acc[k] = acc.get(k, 0.0) + 1.0
        for c in ("count_text", "category"):
            if r[c] is not None:
                k = bucket(f"{c}={r[c]}", n)
                acc[k] = acc.get(k, 0.0) + 1.0
        idx, vals = got[r["record_id"]]
        assert idx == sorted(acc)
        assert np.allclose(vals, [acc[i] for i in sorted(acc)], equal_nan=True)


def test_tf_idf_matches_brute_force(spark, mid_folder):
    toks = {r["sentence_id"]: r["tokens"] for r in sentences.sentence_tokens(spark, mid_folder).collect()}
    m = len(toks)
    tf = {sid: {} for sid in toks}
    for sid, ts in toks.items():
        for t in ts:
            b = bucket(t, 20)
            tf[sid][b] = tf[sid].get(b, 0) + 1
    df = np.zeros(20)
    for counts in tf.values():
        for b in counts:
            df[b] += 1
    idf = np.log((m + 1) / (df + 1))
    got = {r["sentence_id"]: (r["indices"], r["values"]) for r in sentences.sentence_tf_idf(spark, mid_folder).collect()}
    for sid in list(toks)[:400]:
        idx, vals = got[sid]
        assert idx == sorted(tf[sid])
        assert np.allclose(vals, [tf[sid][b] * idf[b] for b in idx])


def test_naive_bayes_model_formula(spark, mid_folder):
    labelled = sentences.sentences(spark, mid_folder).where(F.col("label").isNotNull())
    toks = sentences.tokenized(labelled.select("sentence_id", "label", "text")).collect()
    classes = sorted({r["label"] for r in toks})
    counts = {c: np.zeros(1000) for c in classes}
    docs = {c: 0 for c in classes}
    for r in toks:
        docs[r["label"]] += 1
        for t in r["tokens"]:
            counts[r["label"]][bucket(t, 1000)] += 1
    got = {(r["label"], r["bucket"]): r for r in sentences.sentence_naive_bayes_model(spark, mid_folder).collect()}
    total = sum(docs.values())
    for c in classes:
        prior = math.log((docs[c] + 1) / (total + len(classes)))
        theta = np.log((counts[c] + 1) / (counts[c].sum() + 1000))
        for b in (0, 1, 17, 999):
            assert got[(c, b)]["log_prior"] == pytest.approx(prior)
            assert got[(c, b)]["log_theta"] == pytest.approx(theta[b])


def test_word2vec_shapes(spark, mid_folder):
    result = sentences.word2vec(spark, mid_folder)
    vecs = result.sentences.toPandas()
    assert vecs["vector"].map(len).eq(3).all()
    assert result.words.count() > 0


def test_sentence_classifier_beats_majority(spark, mid_folder):
    run = sentences.train_sentence_classifier(spark, mid_folder)
    assert run.held_out_accuracy > run.majority_share
    scores = sentences.sentence_classifier_scoring(spark, mid_folder).toPandas()
    assert scores["probability"].between(0, 1).all()
    assert ((scores["probability"] > 0.5) == (scores["prediction"] == 1.0)).all()


def test_sentence_topics(spark, mid_folder):
    topics = sentences.sentence_lda_topics(spark, mid_folder).toPandas()
    assert len(topics) == 30 and topics["term"].notna().all()


def test_quantiles_within_rank_tolerance(spark, mid_folder):
    got = observations.approx_amount_quantiles(spark, mid_folder).orderBy("q").collect()
    amounts = np.sort([
        r[0] for r in spark.read.parquet(f"{mid_folder}/mixed_records.parquet").select("amount").collect()
        if r[0] is not None and not math.isnan(r[0])
    ])
    n = len(amounts)
    for r in got:
        lo = np.searchsorted(amounts, r["amount"], side="left") + 1
        hi = np.searchsorted(amounts, r["amount"], side="right")
        target = r["q"] * n
        assert min(abs(lo - target), abs(hi - target)) <= 0.001 * n + 1 or lo <= target <= hi


def test_chi_square_against_formula(spark, mid_folder):
    obs = spark.read.parquet(f"{mid_folder}/observations.parquet").toPandas()
    obs = obs[obs["features"].map(lambda f: f is not None and len(f) == 4 and all(v is not None for v in f))]
    obs = obs[obs["label"].notna()]
    got = {r["slot"]: r for r in observations.chi_square_feature_tests(spark, mid_folder).collect()}
    for slot in (1, 2):
        table = obs.assign(v=obs["features"].map(lambda f: f[slot])).groupby(["v", "label"]).size().unstack(fill_value=0)
        o = table.to_numpy(dtype=float)
        e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
        stat = float(((o - e) ** 2 / e).sum())
        dof = (o.shape[0] - 1) * (o.shape[1] - 1)
        assert got[slot]["statistic"] == pytest.approx(stat)
        assert got[slot]["degrees_of_freedom"] == dof
    assert got[2]["p_value"] == 1.0


def test_approximate_distinct_counts_within_tolerance(spark, mid_folder):
    from quarry.plans import persons

    approx = {r["label"]: r["distinct_terms"] for r in sentences.approx_distinct_terms(spark, mid_folder).collect()}
    rows = sentences.sentences(spark, mid_folder, ("sentence_id", "label", "text"))
    exact = rows.select("label", F.explode(sentences.terms(F.col("text"))).alias("t")).groupBy("label").agg(
        F.countDistinct("t").alias("n")
    )
    for r in exact.collect():
        assert abs(approx[r["label"]] - r["n"]) <= 0.05 * r["n"]
    names = persons.line_names(spark, mid_folder).select("file_date", persons.name_key(F.col("name")).alias("k"))
    exact_names = {r["file_date"]: r["n"] for r in names.where("k <> ''").groupBy("file_date").agg(F.countDistinct("k").alias("n")).collect()}
    for r in persons.approx_distinct_person_names(spark, mid_folder).collect():
        assert abs(r["distinct_names"] - exact_names[r["file_date"]]) <= 0.05 * exact_names[r["file_date"]]


def test_forest_node_tables(spark, mid_folder):
    nodes = points.forest_node_table(spark, mid_folder).toPandas()
    assert nodes["tree_id"].nunique() == 20
    for _, tree in nodes.groupby("tree_id"):
        assert (tree["left_child"] == -1).sum() == (tree["left_child"] != -1).sum() + 1


def test_deviance_residuals(spark, small_folder):
    rows = points.glm_deviance_residuals(spark, small_folder).toPandas()
    stats = points.glm_fit_statistics(spark, small_folder).first()
    assert abs(rows["deviance_residual"].sum()) < 1e-6 * len(rows)
    assert (rows["deviance_residual"] ** 2).sum() == pytest.approx(stats["deviance"])


def test_regression_forest_nodes(spark, small_folder):
    nodes = points.regression_forest_nodes(spark, small_folder).toPandas()
    assert sorted(nodes["tree_id"].unique()) == list(range(20))
    for _, tree in nodes.groupby("tree_id"):
        inner = tree[tree["left_child"] >= 0]
        assert len(tree) == 2 * len(inner) + 1
        assert sorted([*inner["left_child"], *inner["right_child"]]) == sorted(set(tree["node_id"]) - {0})


def test_held_out_report_beats_constants(spark, mid_folder):
    rows = points.held_out_model_report(spark, mid_folder).collect()
    assert len(rows) == 9
    for r in rows:
        assert r.value > r.baseline if r.metric == "accuracy" else r.value < r.baseline, r


def test_best_threshold_is_applied(spark, small_folder):
    """As many lines are predicted positive as score at the best threshold or above."""
    rows = specimens._specimen_training(spark, small_folder)
    report = specimens.binary_logistic_report(spark, rows)
    best = report.summary.first()["best_threshold"]
    predicted = report.model.transform(rows).where("prediction = 1").count()
    assert predicted == report.scored.where(F.col("score") >= best).count() > 0


def test_sentence_vector_is_the_mean_of_its_words(spark, small_folder):
    run = sentences.word2vec(spark, small_folder)
    known = {r.word: np.array(r.vector) for r in run.words.collect()}
    texts = sentences.sentences(spark, small_folder, ("sentence_id", "text")).select("sentence_id", sentences.words(F.col("text")).alias("w"))
    for r in run.sentences.join(texts, "sentence_id").limit(50).collect():
        mean = sum((known[w] for w in r.w or ()), np.zeros(3)) / max(len(r.w or ()), 1)
        assert np.allclose(r.vector, mean, atol=1e-5)


def test_count_values(spark, odd_folder):
    rows = observations.mixed_record_count_values(spark, odd_folder).collect()
    assert {r.status for r in rows} <= {"missing", "valid", "rejected"}
    for r in rows:
        good = r.count_text is not None and re.fullmatch(r"[+-]?[0-9]+", r.count_text, re.A) is not None
        assert r.count_value == (int(r.count_text) if good else None)
