"""Ranks, numbers and medians without funnelling a large group into one task.

A window partitioned only by the group key sends every row of a group to
one task; with few groups (three label values, say) that task holds a third
of the data.  ``top_k_per_group`` first ranks inside ``(group, salt)``
sub-partitions, keeps each one's local top k, and only then ranks the
survivors (at most ``k * salts`` per group) by group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored, work_dir

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_of: Column,
    salts: int = DEFAULT_SALTS,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; add ``rank`` from 1.

    ``salt_of`` is any column that varies within a group (the ranked item's
    key); its hash spreads a group over ``salts`` sub-partitions.  ``order``
    must be a total order for ranks to be repeatable.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(final).cast("int"))
        .where(F.col(rank_name) <= k)
        .drop("_salt", "_local")
    )


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 by ``order``, a total order.

    Rows are sorted in ranges and written once; each range's first number is the
    number of rows before it.  Only these counts, one for each task, are broadcast.
    """
    place = F.monotonically_increasing_id()
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), work_dir(df.sparkSession, "numbered"))
    part, within = F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = ranges.groupBy(part).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    joined = ranges.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return joined.select(*df.columns, (F.col("_start") + within).alias(name))


def group_medians(df: DataFrame, group: str, value: str, width: int = 1 << 20) -> DataFrame:
    """The exact median of a whole-number column for each group, as ``group, median``.

    Values are counted in steps of ``width``, then one by one in the step or two
    that hold the middle, so a window sees counts, never a group's rows.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    step = F.floor(F.col("_v") / width)
    steps = values.groupBy("_g", step.alias("_s")).agg(F.count("*").alias("_n"))
    low, high = F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)

    def middle(counts: DataFrame, keys: list[str], by: str, start: Column) -> DataFrame:
        """Counted values around the middle ranks ``low`` and ``high``, numbered from 0."""
        before = Window.partitionBy(*keys).orderBy(by)
        ranked = counts.withColumn("_before", start + F.sum("_n").over(before) - F.col("_n"))
        return ranked.where((F.col("_before") <= high) & (F.col("_before") + F.col("_n") > low))

    totals = steps.withColumn("_total", F.sum("_n").over(Window.partitionBy("_g")))
    held = middle(totals, ["_g"], "_s", F.lit(0)).select(F.col("_g").alias("_h"), F.col("_s").alias("_t"), "_total", "_before")
    inside = values.join(held, F.col("_g").eqNullSafe(F.col("_h")) & (step == F.col("_t")))
    counts = inside.groupBy("_g", "_t", "_v", "_total", F.col("_before").alias("_from")).agg(F.count("*").alias("_n"))
    found = middle(counts, ["_g", "_t"], "_v", F.col("_from"))
    exact = F.col("_v").cast("decimal(38,1)")
    return found.groupBy(F.col("_g").alias(group)).agg(((F.min(exact) + F.max(exact)) / 2).cast("double").alias("median"))
