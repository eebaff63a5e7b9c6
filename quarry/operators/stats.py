"""Descriptive statistics, correlation and independence tests.

Per-slot figures unpivot an array column with ``posexplode`` and aggregate by
slot; the number of slots is small, and partial aggregation means each task
sends one row per slot through the exchange.  Correlation and chi-square
tests use MLlib, whose results are matrices of width-squared size on the
driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slot_values(df: DataFrame, features: str = "features", keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot an array column into ``slot, x`` rows, keeping ``keep`` columns."""
    return df.select(*keep, F.posexplode(features).alias("slot", "x")).withColumn("slot", F.col("slot").cast("int"))


def group_slot_profile(df: DataFrame, group: str, features: str = "features") -> DataFrame:
    """Per ``(group, slot)``: ``rows, mean, stddev`` (sample), ``min, max``."""
    long = slot_values(df, features, keep=(group,))
    return long.groupBy(group, "slot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def weighted_slot_summary(df: DataFrame, features: str = "features", weight: str = "weight") -> DataFrame:
    """Per slot: unweighted ``rows, mean, variance`` and weighted ``weight_sum,
    weighted_mean, weighted_variance``.

    Weighted variance is ``sum(w (x - m)^2) / (W - sum(w^2) / W)``; a single
    row (or a single weighted row) has variance 0.  Every weight that is not null
    counts, negative ones too.  The weighted mean is
    found first and broadcast back by slot (one row per slot) so the second
    pass sums exact deviations.
    """
    long = slot_values(df, features, keep=(weight,))
    plain = long.groupBy("slot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x").alias("mean"),
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).otherwise(F.var_samp("x")).alias("variance"),
    )
    w = long.where(F.col(weight).isNotNull())
    first = w.groupBy("slot").agg(
        F.sum(weight).alias("weight_sum"),
        F.try_divide(F.sum(F.col(weight) * F.col("x")), F.sum(weight)).alias("weighted_mean"),
        F.sum(F.col(weight) * F.col(weight)).alias("w2"),
        F.count_if(F.col(weight) != 0).alias("weighted_rows"),
    )
    second = (
        w.join(F.broadcast(first.select("slot", "weighted_mean")), "slot")
        .groupBy("slot")
        .agg(F.sum(F.col(weight) * (F.col("x") - F.col("weighted_mean")) ** 2).alias("dev"))
    )
    denom = F.col("weight_sum") - F.try_divide(F.col("w2"), F.col("weight_sum"))
    weighted = first.join(second, "slot").select(
        "slot",
        "weight_sum",
        "weighted_mean",
        F.when(F.col("weighted_rows") == 0, F.lit(None).cast("double"))
        .when(F.col("weighted_rows") == 1, F.lit(0.0))
        .otherwise(F.try_divide(F.col("dev"), denom))
        .alias("weighted_variance"),
    )
    return plain.join(weighted, "slot", "left").select(
        "slot", "rows", "mean", "variance", "weight_sum", "weighted_mean", "weighted_variance"
    )


def correlation_long(spark: SparkSession, df: DataFrame, features: str = "features", methods=("pearson", "spearman")) -> DataFrame:
    """Correlation matrices as ``method, i, j, corr`` rows.

    MLlib computes the matrix distributedly (Spearman ranks through a
    distributed sort); the d x d result is small and becomes rows here.
    """
    vec = df.select(array_to_vector(features).alias("v"))
    rows = []
    for method in methods:
        m = Correlation.corr(vec, "v", method).first()[0].toArray()
        d = m.shape[0]
        rows.extend((method, i, j, float(m[i, j])) for i in range(d) for j in range(d))
    schema = T.StructType(
        [
            T.StructField("method", T.StringType()),
            T.StructField("i", T.IntegerType()),
            T.StructField("j", T.IntegerType()),
            T.StructField("corr", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def chi_square_tests(df: DataFrame, slots: list[int], features: str = "features", label: str = "label") -> DataFrame:
    """Pearson chi-square independence test of each chosen slot against the label.

    Returns ``slot, statistic, degrees_of_freedom, p_value``.
    """
    picked = df.select(
        array_to_vector(F.array(*[F.get(F.col(features), s) for s in slots])).alias("v"),
        F.col(label).cast("double").alias("label"),
    )
    result = ChiSquareTest.test(picked, "v", "label", flatten=True)
    mapping = F.element_at(F.array(*[F.lit(s) for s in slots]), F.col("featureIndex") + 1)
    return result.select(
        mapping.cast("int").alias("slot"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("degrees_of_freedom"),
        F.col("pValue").cast("double").alias("p_value"),
    )
