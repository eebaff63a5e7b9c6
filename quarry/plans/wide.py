"""Jobs over very wide, sparse LIBSVM records (``wide_lines``)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.curves import area_under_roc
from quarry.operators.models import class_one_probability, require_two_classes
from quarry.operators.sampling import keyed_split
from quarry.plans.points import vectors
from quarry.session import work_dir
from quarry.sources.libsvm import parse_points
from quarry.sources.tables import landed_lines

SPLIT_SEED = 1234


def labelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines labelled 0 or 1, parsed: ``path, line_no, label, indices, values``."""
    parsed = parse_points(landed_lines(spark, folder, "wide_lines"))
    return parsed.where("reason is null and label in (0, 1)").select("path", "line_no", "label", "indices", "values")


@dataclass
class ScoringRun:
    """A saved model, its non-zero coefficients by 0-based feature index, the scored
    test records and the area under their ROC curve (null with a single class)."""

    model_path: str
    coefficients: DataFrame
    scores: DataFrame
    test_auc: float | None


def score_wide_records(spark: SparkSession, folder: str, target: str | None = None) -> ScoringRun:
    """Fit a logistic model on 60% of the records, save it, and score the others with
    the model loaded back.

    Records stay sparse throughout; what grows with the width (a million slots) is
    the model, one number a slot, which every task and the driver hold.
    """
    target = target or work_dir(spark, "wide_records")
    with vectors(labelled_records(spark, folder)) as (points, _):
        train, test = keyed_split(points, [0.6, 0.4], SPLIT_SEED, "path", "line_no")
        require_two_classes(train)
        LogisticRegression(maxIter=10, regParam=0.001).fit(train).save(f"{target}/model")
        model = LogisticRegressionModel.load(f"{target}/model")
        scored = model.transform(test).withColumn("probability", class_one_probability())
        scored.select("path", "line_no", "label", "probability", "prediction").write.parquet(f"{target}/scores")
    scores = spark.read.parquet(f"{target}/scores")
    weights = model.coefficients.toArray()
    used = np.flatnonzero(weights)
    coefficients = spark.createDataFrame(zip(used.tolist(), weights[used].tolist()), "feature int, coefficient double")
    auc = area_under_roc(scores.select("label", F.col("probability").alias("score"))).first()["auc"]
    return ScoringRun(f"{target}/model", coefficients, scores, auc)


def wide_record_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability and prediction of every record held out from training."""
    return score_wide_records(spark, folder).scores
