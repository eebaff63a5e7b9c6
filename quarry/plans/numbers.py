"""Jobs over the comma-separated integer lines (``number_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import numbers as N
from quarry.sources.tables import landed_lines

TABLE = "number_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed_lines(spark, folder, TABLE)


def number_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: 64-bit total of its valid integer tokens and the rejected count."""
    return N.line_totals(_lines(spark, folder))


def number_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct lines, total of all valid tokens, rejected tokens."""
    return N.grand_total(N.line_totals(_lines(spark, folder)))


def number_token_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table: every rejected token with its file, line and position."""
    return N.rejected_tokens(_lines(spark, folder))


# Reference SQL (DuckDB) for the number-line jobs.
NUMBER_TOKENS_CTE = """
WITH lines AS (SELECT DISTINCT path, line_no, line FROM number_lines),
toks AS (
  SELECT path, line_no,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS t
  FROM lines
)
"""

VALID_TOKEN = "(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)"

NUMBER_LINE_TOTALS_SQL = NUMBER_TOKENS_CTE + f"""
SELECT path, line_no,
       COALESCE(list_sum(list_transform(t, lambda x: CASE WHEN {VALID_TOKEN} THEN CAST(x AS BIGINT) ELSE 0 END)), 0)::BIGINT AS total,
       len(list_filter(t, lambda x: NOT {VALID_TOKEN}))::INTEGER AS rejected
FROM toks
"""

NUMBER_GRAND_TOTAL_SQL = f"""
SELECT count(*)::BIGINT AS lines, COALESCE(sum(total), 0)::BIGINT AS total, COALESCE(sum(rejected), 0)::BIGINT AS rejected
FROM ({NUMBER_LINE_TOTALS_SQL})
"""

NUMBER_TOKEN_REJECTS_SQL = NUMBER_TOKENS_CTE + f"""
SELECT path, line_no, position::INTEGER AS position, x AS token FROM (
  SELECT path, line_no, generate_subscripts(t, 1) AS position, unnest(t) AS x FROM toks
) WHERE NOT {VALID_TOKEN}
"""
