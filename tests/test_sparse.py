"""Very wide records stay sparse from the line to the fitted model."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from quarry.plans import points, wide
from quarry.sources.libsvm import densify, largest_index_width, parse_points, sparse_points

LINES = "path string, line_no int, line string"


def wide_lines(spark):
    rows = [f"{i % 2} {1 + i % 2}:2 {500 + i}:1.5 1000000:{i % 3}" for i in range(40)]
    return spark.createDataFrame([("wide/a.txt", i, line) for i, line in enumerate(rows)], LINES)


def test_a_line_keeps_its_own_items_through_fits(spark):
    parsed = parse_points(wide_lines(spark))
    with points.vectors(parsed) as (rows, width):
        assert width == 1_000_000
        first = rows.where("line_no = 0").first().features
        assert first == SparseVector(width, [0, 499, 999_999], [2.0, 1.5, 0.0]) and len(first.values) == 3
        stored = rows.select(F.unwrap_udt("features").alias("v")).agg(F.max(F.size("v.values")), F.max("v.type")).first()
        assert tuple(stored) == (3, 0)
        model = LogisticRegression(maxIter=5).fit(rows)
        assert model.numFeatures == width and model.coefficients[0] < 0 < model.coefficients[1]
        topics = LDA(k=2, maxIter=1, seed=1).fit(rows)
        assert topics.vocabSize() == width and topics.transform(rows).count() == 40


def test_sparse_and_dense_vectors_agree(spark, small_folder):
    parsed = points.valid_points(spark, small_folder, "multiclass")
    width = largest_index_width(parsed)
    sparse = {(r.path, r.line_no): r.features.toArray().tolist() for r in sparse_points(parsed, width).collect()}
    dense = {(r.path, r.line_no): r.x for r in densify(parsed, width).collect()}
    assert sparse == dense


def test_an_item_past_the_width_fails_the_job(spark):
    parsed = parse_points(spark.createDataFrame([("points/x/a", 1, "1 3:5")], LINES))
    with pytest.raises(Exception, match="more than 2 features"):
        sparse_points(parsed, 2).collect()


def test_wide_records_are_told_apart(spark, mid_folder, tmp_path):
    run = wide.score_wide_records(spark, mid_folder, str(tmp_path))
    scores = run.scores.toPandas()
    assert run.test_auc > 0.65 and len(scores) >= 500
    assert scores["probability"].between(0, 1).all()
    assert ((scores["probability"] > 0.5) == (scores["prediction"] == 1.0)).all()
    model = LogisticRegressionModel.load(run.model_path)
    listed = {r.feature: r.coefficient for r in run.coefficients.collect()}
    assert 0.0 not in listed.values() and all(model.coefficients[i] == c for i, c in listed.items())
    records = wide.labelled_records(spark, mid_folder)
    assert 0.3 < len(scores) / records.count() < 0.5
