"""A named, mergeable average that SQL can call.

Spark's pandas aggregate functions have no partial step: called over a
whole table they move every row into one task.  The average is therefore
split the way a mergeable aggregate works: built-in ``sum`` and ``count``
compute partial states per key range (combined map-side, exact in 64 bits,
raising on overflow under ANSI mode), and the registered function
``average_of_parts`` merges at most ``PARTS`` partial states into the final
double.  Its input is bounded by ``PARTS`` however large the table is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

AVERAGE_FUNCTION = "average_of_parts"
PARTS = 1024
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


@pandas_udf(DoubleType())
def average_of_parts(part_sum: pd.Series, part_count: pd.Series) -> float:
    """Merge partial ``(sum, count)`` states into an average; null when empty.

    Partial sums are added as Python integers, so the merge is exact and a
    total beyond 64 bits raises instead of wrapping.
    """
    total = sum(int(v) for v in part_sum.dropna())
    if total < INT64_MIN or total > INT64_MAX:
        raise OverflowError("sum of values exceeds 64 bits")
    count = int(part_count.fillna(0).sum())
    return None if count == 0 else total / count


def register_average(spark: SparkSession) -> str:
    """Register ``average_of_parts`` for SQL and return its name."""
    spark.udf.register(AVERAGE_FUNCTION, average_of_parts)
    return AVERAGE_FUNCTION


def average_sql(view: str, column: str, key_columns: list[str], alias: str) -> str:
    """SQL computing the named average of ``column`` over ``view``.

    ``key_columns`` spread rows over ``PARTS`` partial states; any columns
    that vary from row to row will do.
    """
    keys = ", ".join(key_columns)
    # The neutral state (no sum, count 0) keeps one input row even for an
    # empty table, so the result is always one row (null when empty).
    return (
        f"SELECT {AVERAGE_FUNCTION}(part_sum, part_count) AS {alias} FROM ("
        f"SELECT sum(CAST({column} AS BIGINT)) AS part_sum, count({column}) AS part_count "
        f"FROM {view} GROUP BY pmod(xxhash64({keys}), {PARTS}) "
        f"UNION ALL SELECT CAST(NULL AS BIGINT) AS part_sum, CAST(0 AS BIGINT) AS part_count)"
    )
