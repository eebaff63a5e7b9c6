"""Comma-separated integer lines (``numbers/*.txt``).

A line is split at ',' and trailing empty tokens are dropped, so a blank
line or a lone trailing comma adds no token.  A token is valid when it is an
optional sign and ASCII digits that fit a signed 32-bit integer; everything
else (inner empty tokens, padding, decimals, hex, non-ASCII digits, values
beyond 32 bits) is rejected.  Totals are added in 64 bits, and Spark's ANSI
arithmetic raises on overflow instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import int32_or_null


def number_tokens(line: Column) -> Column:
    """Tokens of a number line; trailing empty tokens (and blank lines) give none."""
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def line_totals(lines: DataFrame) -> DataFrame:
    """Per line: 64-bit total of its valid tokens and the count of rejected ones.

    Works row by row with higher-order functions, so no shuffle is needed
    beyond the de-duplication of lines the caller has done.
    """
    tokens = number_tokens(F.col("line"))
    values = F.transform(tokens, lambda t: int32_or_null(t).cast("bigint"))
    return lines.select(
        *[c for c in lines.columns if c != "line"],
        F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint"))).alias("total"),
        F.size(F.filter(values, lambda v: v.isNull())).cast("int").alias("rejected"),
    )


def rejected_tokens(lines: DataFrame) -> DataFrame:
    """One row per rejected token: ``path, line_no, position (1-based), token``."""
    exploded = lines.select(
        "path", "line_no", F.posexplode(number_tokens(F.col("line"))).alias("pos", "token")
    )
    return exploded.where(int32_or_null(F.col("token")).isNull()).select(
        "path", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def grand_total(totals: DataFrame) -> DataFrame:
    """One row: ``lines``, ``total`` and ``rejected`` over per-line totals."""
    return totals.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )
