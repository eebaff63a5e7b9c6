"""Idempotent writes into keyed Parquet tables.

Two patterns, both safe to repeat after a crash or a replayed batch:

``append_new``
    Rows are keyed and never change once landed (a line of a file, a
    sentence).  Only keys not yet in the target are appended, so re-running
    the same input adds nothing.

``merge_latest`` / ``read_latest``
    One row per key where a newer record replaces an older one (an
    employee's current salary, a running word count).  A merge appends the
    winners of its own input and nothing else; reading picks per key the row
    that is greatest by the given order.  Because "greatest" is idempotent and
    order-free, applying the same records again, in any order or batching,
    gives the same table.  ``compact_latest`` writes the current rows as a new
    version, which readers take up once it is complete; until then the old
    one stays as it is.  Old versions are left for the table's owner to remove.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import list_folder


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Equality of ``columns``, null equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    key: list[str],
    partition_by: list[str] | None = None,
) -> None:
    """Append rows whose key is not in ``target`` yet.

    Rows that share a key must be identical copies (a line listed twice, a
    redelivered record); they collapse through a hash ``distinct``.  When the
    target is partitioned, only partitions present in ``rows`` are read for
    the anti-join, and each partition gets as many writers as its size asks for.
    """
    fresh = rows.distinct()
    existing = read_or_none(spark, target)
    if existing is not None:
        if partition_by:
            parts = fresh.select(*partition_by).distinct()
            existing = existing.join(parts, _same(existing, parts, partition_by), "left_semi")
        seen = existing.select(*key)
        fresh = fresh.join(seen, _same(fresh, seen, key), "left_anti")
    if partition_by:
        fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)
    else:
        fresh.write.mode("append").parquet(target)


def _winners(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key the greatest row by ``order``, found with an aggregate that
    combines map-side, so a key with a large share of the rows is no burden."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    best = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def _versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(int(n[2:]) for n in list_folder(spark, target) if n.startswith("v="))


def _current(spark: SparkSession, target: str) -> str:
    """Folder of the newest complete version."""
    done = [v for v in _versions(spark, target) if "_SUCCESS" in list_folder(spark, f"{target}/v={v}")]
    return f"{target}/v={max(done, default=0)}"


def merge_latest(spark: SparkSession, updates: DataFrame, target: str, key: list[str], order: list[str]) -> None:
    """Upsert ``updates`` into ``target``: per key, the greatest row by ``order``
    (compared left to right) wins.  The cost follows the updates, not the table."""
    _winners(updates, key, order).write.mode("append").parquet(_current(spark, target))


def read_latest(spark: SparkSession, target: str, key: list[str], order: list[str]) -> DataFrame:
    """The current row of every key in a table written by ``merge_latest``."""
    return _winners(spark.read.parquet(_current(spark, target)), key, order)


def compact_latest(spark: SparkSession, target: str, key: list[str], order: list[str]) -> None:
    """Write the current rows as the table's next version.  One writer at a time."""
    read_latest(spark, target, key, order).write.parquet(f"{target}/v={max(_versions(spark, target)) + 1}")
