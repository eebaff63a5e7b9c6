"""Repeatable splits and samples that do not depend on partitioning.

``randomSplit`` and ``sampleBy`` draw per partition, so the same seed gives
other rows when the input is partitioned differently.  Here every row's
draw is a pure function of the seed and the row's key: the first eight hex
digits of ``md5('<seed>:<key>')`` read as an integer and divided by 2^32.
Rows that share a key always land together, and adding rows never moves
an existing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) determined by the seed and the key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2**32)


def keyed_split_part(weights: list[float], names: list[str], seed: int, *keys: Column | str) -> Column:
    """Name of the part a row falls in, by cumulative normalised weights."""
    total = float(sum(weights))
    u = keyed_uniform(seed, *keys)
    expr = None
    upper = 0.0
    for i, (w, name) in enumerate(zip(weights, names)):
        upper += w / total
        bound = F.lit(name)
        if i == len(weights) - 1:
            expr = bound if expr is None else expr.otherwise(bound)
        else:
            expr = F.when(u < upper, bound) if expr is None else expr.when(u < upper, bound)
    return expr


def keyed_split(df: DataFrame, weights: list[float], seed: int, *keys: str) -> list[DataFrame]:
    """Split ``df`` into len(weights) disjoint, complete parts by key."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = df.withColumn("_part", keyed_split_part(weights, names, seed, *keys))
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def stratified_sample(df: DataFrame, column: str, fractions: dict[float, float], seed: int, *keys: str) -> DataFrame:
    """Keep each row of stratum ``c`` independently with probability ``fractions[c]``.

    Rows of other or null strata are never kept.  The draw is keyed, so the
    same seed and input give the same rows on any partitioning.
    """
    rate = None
    for value, f in fractions.items():
        rate = F.when(F.col(column) == value, F.lit(float(f))) if rate is None else rate.when(F.col(column) == value, F.lit(float(f)))
    return df.where(keyed_uniform(seed, *keys) < F.coalesce(rate, F.lit(0.0)))
