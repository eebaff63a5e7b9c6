"""Evaluation metrics over plain label and prediction columns.

Multiclass metrics first reduce the rows to a confusion table (one row per
observed ``(label, prediction)`` pair, partially aggregated before the
exchange); everything after that works on a table whose size is bounded by
the number of classes squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Row count per ``(label, prediction)``."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def metrics_by_label(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class value found in label or prediction: ``tp_rate, fp_rate,
    precision, recall, f1`` (precision 0 when never predicted, F1 0 when
    precision and recall are both 0).
    """
    conf = confusion(df, label, prediction)
    per_value = (
        conf.select(F.col("label").alias("v"), F.col("n").alias("actual"), F.lit(0).alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"))
        .unionByName(
            conf.select(F.col("prediction").alias("v"), F.lit(0).alias("actual"), F.col("n").alias("predicted"),
                        F.lit(0).alias("tp"))
        )
        .groupBy("v")
        .agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    )
    total = Window.partitionBy(F.lit(0))
    per_value = per_value.withColumn("total", F.sum("actual").over(total))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), F.lit(0.0))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    fp_rate = F.coalesce(
        F.try_divide((F.col("predicted") - F.col("tp")).cast("double"), F.col("total") - F.col("actual")), F.lit(0.0)
    )
    out = per_value.select(
        F.col("v").cast("double").alias("label"),
        recall.alias("tp_rate"),
        fp_rate.alias("fp_rate"),
        precision.alias("precision"),
        recall.alias("recall"),
        "actual",
        "total",
        "tp",
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def weighted_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, error and label-frequency weighted per-label metrics."""
    per = metrics_by_label(df, label, prediction)
    share = F.col("actual") / F.col("total")
    return per.agg(
        (F.sum("tp") / F.max("total")).alias("accuracy"),
        (F.lit(1.0) - F.sum("tp") / F.max("total")).alias("error"),
        F.sum(share * F.col("precision")).alias("weighted_precision"),
        F.sum(share * F.col("recall")).alias("weighted_recall"),
        F.sum(share * F.col("f1")).alias("weighted_f1"),
        F.sum(share * F.col("tp_rate")).alias("weighted_tp_rate"),
        F.sum(share * F.col("fp_rate")).alias("weighted_fp_rate"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``accuracy``, ``error`` and ``rows``."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows")).select(
        "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"), "rows"
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows, mse, rmse, mae, r2`` in a single aggregation pass."""
    err = F.col(label) - F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
    )
