"""Exact threshold curves of a score against a binary label.

Every distinct score is a threshold; rows with ``score >= t`` are predicted
positive.  The curves need running totals over scores in descending order.
A window without a partition key would pull every distinct score into one
task, so the running totals are built in three distributed steps:

1. ``groupBy(score)`` gives positives and negatives per distinct score
   (partial aggregation before the exchange);
2. approximate quantiles split the score range into ``buckets`` ranges of
   similar size, and ``Bucketizer`` assigns each score its range;
3. per-range totals (one row per range, so their size is bounded by
   ``buckets``) become offsets through a tiny window, are broadcast, and
   a window partitioned by range adds the running totals inside each range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct non-null score."""
    positive = (F.col(label) == 1.0).cast("long")
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("score"))
        .agg(F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    )


def class_totals(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``P`` positives and ``N`` negatives."""
    positive = (F.col(label) == 1.0).cast("long")
    return scored.agg(
        F.coalesce(F.sum(positive), F.lit(0)).alias("P"),
        F.coalesce(F.sum(1 - positive), F.lit(0)).alias("N"),
    )


def _running(scored: DataFrame, score: str, label: str, buckets: int) -> tuple[DataFrame, int]:
    counts = score_counts(scored, score, label)
    probs = [i / buckets for i in range(1, buckets)]
    stats = counts.agg(
        F.percentile_approx("score", probs, 10000).alias("q"), F.count(F.lit(1)).alias("k")
    ).first()
    cuts = stats["q"] or []
    splits = sorted({float(c) for c in cuts if c is not None and not math.isnan(c)})
    inner = [s for s in splits if math.isfinite(s)] or [0.0]
    splits = [-math.inf] + inner + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket", handleInvalid="keep").transform(counts)

    per_bucket = bucketed.groupBy("bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_rows")
    )
    higher = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("b_pos").over(higher), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(higher), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_rows").over(higher), F.lit(0)).alias("o_rows"),
        F.sum("b_pos").over(everything).alias("P"),
        F.sum("b_neg").over(everything).alias("N"),
    )
    within = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    run = bucketed.join(F.broadcast(offsets), "bucket").select(
        "score",
        (F.col("o_rows") + F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("score")))).alias("rank"),
        "pos",
        "neg",
        (F.col("o_pos") + F.sum("pos").over(within)).alias("tp"),
        (F.col("o_neg") + F.sum("neg").over(within)).alias("fp"),
        "P",
        "N",
    )
    return run, int(stats["k"])


def running_counts(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct score, descending: ``rank`` (1 = highest), ``pos``, ``neg``,
    ``tp`` and ``fp`` (rows with score >= this score), plus ``P`` and ``N``.

    One small job first finds the bucket boundaries (and the number of
    distinct scores); the returned plan then shuffles the scores once.
    """
    return _running(scored, score, label, buckets)[0]


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC: ``point, threshold, fpr, tpr`` with (0, 0) first and (1, 1) last."""
    run, distinct_scores = _running(scored, score, label, buckets)
    inner = run.select(
        F.col("rank").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    ends = scored.sparkSession.createDataFrame(
        [(0, None, 0.0, 0.0), (distinct_scores + 1, None, 1.0, 1.0)],
        "point int, threshold double, fpr double, tpr double",
    )
    return ends.unionByName(inner)


def f1_by_threshold(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct score: ``threshold, precision, recall, f1``."""
    run = running_counts(scored, score, label, buckets)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("P"))
    return run.select(
        F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall")
    ).select(
        "threshold",
        "precision",
        "recall",
        F.when((F.col("precision") + F.col("recall")) > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(F.lit(0.0))
        .alias("f1"),
    )


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row: ``auc`` (ties count half), ``positives``, ``negatives``.

    Each negative contributes the positives scored strictly above it plus
    half of those tied with it; this equals the trapezoid area under the
    exact ROC curve.
    """
    run = running_counts(scored, score, label, buckets)
    return run.agg(
        F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)).alias("pairs"),
        F.coalesce(F.max("P"), F.lit(0)).alias("P"),
        F.coalesce(F.max("N"), F.lit(0)).alias("N"),
    ).select(
        F.try_divide(F.col("pairs"), (F.col("P") * F.col("N")).cast("double")).alias("auc"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
    )


def best_threshold(f1_table: DataFrame) -> DataFrame:
    """The row of an F1-by-threshold table with the highest F1 (ties: highest threshold)."""
    return f1_table.orderBy(F.desc("f1"), F.desc("threshold")).limit(1)


def apply_threshold(scored: DataFrame, threshold: float, score: str = "score") -> DataFrame:
    """Scored rows with ``prediction = 1.0`` when ``score >= threshold``."""
    return scored.withColumn("prediction", (F.col(score) >= F.lit(threshold)).cast("double"))
