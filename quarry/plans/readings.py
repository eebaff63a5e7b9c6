"""Screening of the raw readings (``measurement_lines`` under ``readings/``) for
their rare class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import number_or_null
from quarry.operators import curves
from quarry.operators.models import class_one_probability, persisted
from quarry.operators.sampling import keyed_split, keyed_uniform
from quarry.session import stored, work_dir
from quarry.sources.libsvm import densify, parse_points
from quarry.sources.measurements import libsvm_text
from quarry.sources.tables import landed_lines

FEATURES = 8
FOLDS = 3
SEED = 1234
_KEYED_LINE = r"(?s)^(.*?) # (.*):([0-9]+)\z"


def reading_problems(lines: DataFrame) -> DataFrame:
    """Non-empty reading lines with ``reason``, null for usable ones.

    Usable are eight finite numbers followed by the label 0 or 1.
    """
    fields = F.split("line", ",", -1)
    finite = lambda f: F.coalesce(F.abs(number_or_null(f)) < float("inf"), F.lit(False))
    reason = (
        F.when(F.size(fields) != FEATURES + 1, "field_count")
        .when(~F.forall(fields, finite), "not_a_number")
        .when(~number_or_null(F.get(fields, FEATURES)).isin(0.0, 1.0), "bad_label")
    )
    return lines.where("line != ''").withColumn("reason", reason)


def write_readings(lines: DataFrame, target: str) -> None:
    """Write usable readings as LIBSVM text to ``target/points`` and the others to ``target/quarantine``.

    Each text line ends in a comment, ``# path:line_no``, that keeps the reading's key.
    """
    judged = reading_problems(lines)
    with persisted(judged):
        text = F.concat(libsvm_text(F.col("line")), F.lit(" # "), "path", F.lit(":"), F.col("line_no").cast("string"))
        judged.where("reason is null").select(text).write.text(f"{target}/points")
        judged.where("reason is not null").select("path", "line_no", "line", "reason").write.parquet(f"{target}/quarantine")


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    """The points that ``write_readings`` wrote: path, line_no, label, x and features."""
    part = lambda i: F.regexp_extract("value", _KEYED_LINE, i)
    lines = spark.read.text(f"{target}/points").select(
        part(2).alias("path"), part(3).cast("int").alias("line_no"), part(1).alias("line")
    )
    return densify(parse_points(lines), FEATURES)


@dataclass
class ReadingScreening:
    """Held-out predictions, the mean area per penalty pair, the chosen penalties and the cut-off."""

    predictions: DataFrame
    penalties: DataFrame
    reg_param: float
    elastic_net: float
    cut_off: float

    def summary(self) -> DataFrame:
        """One row: the chosen penalties, the cut-off, and the test area, precision and recall."""
        right = F.sum(F.col("label") * F.col("prediction"))
        rates = self.predictions.agg(
            F.try_divide(right, F.sum("prediction")).alias("precision"), F.try_divide(right, F.sum("label")).alias("recall")
        )
        return curves.area_under_roc(self.predictions, "probability").select(
            F.lit(self.reg_param).alias("reg_param"), F.lit(self.elastic_net).alias("elastic_net"),
            F.lit(self.cut_off).alias("cut_off"), F.col("auc").alias("test_area"),
            rates.select("precision").scalar().alias("precision"), rates.select("recall").scalar().alias("recall"),
        )


def screen_readings(spark: SparkSession, folder: str, target: str | None = None) -> ReadingScreening:
    """Choose penalties by cross-validation on 60% of the readings and flag the rare class in the rest."""
    target = target or work_dir(spark, "readings")
    write_readings(landed_lines(spark, folder, "measurement_lines", prefix="readings/"), target)
    points = read_readings(spark, target)
    fold = F.floor(keyed_uniform(SEED + 1, "path", "line_no") * FOLDS).cast("int")
    train, test = keyed_split(points.withColumn("fold", fold), [0.6, 0.4], SEED, "path", "line_no")
    lr = LogisticRegression(maxIter=10)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 0.3]).addGrid(lr.elasticNetParam, [0.0, 0.8]).build()
    search = CrossValidator(
        estimator=lr, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(), numFolds=FOLDS, foldCol="fold",
        parallelism=len(grid),
    )
    with persisted(train):
        fitted = search.fit(train)
        best = fitted.bestModel
        scored = best.transform(train).select("label", class_one_probability().alias("score"))
        with persisted(scored):
            cut_off = curves.best_threshold(curves.f1_by_threshold(scored)).first()["threshold"]
    areas = [(p[lr.regParam], p[lr.elasticNetParam], float(a)) for p, a in zip(grid, fitted.avgMetrics)]
    probability = class_one_probability()
    predictions = stored(best.transform(test).select(
        "path", "line_no", "label", probability.alias("probability"),
        (probability >= cut_off).cast("double").alias("prediction"),
    ), f"{target}/predictions")
    penalties = spark.createDataFrame(areas, "reg_param double, elastic_net double, mean_area double")
    return ReadingScreening(predictions, penalties, best.getRegParam(), best.getElasticNetParam(), cut_off)


def rare_reading_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and flag of the rare class for every held-out reading."""
    return screen_readings(spark, folder).predictions
