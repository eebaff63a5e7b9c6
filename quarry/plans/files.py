"""Inventory of the landed files behind the four line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import path_file_date, path_folder, read_table

LINE_TABLES = ("person_lines", "number_lines", "measurement_lines", "point_lines")


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: source table, folder, file date, distinct lines,
    times listed, arrival time and arrival delay in hours.

    Rows are first reduced per ``(path, line_no)`` (a near-unique key, so no
    skew), then per path; a file with a huge share of the lines still has
    its lines spread over many tasks in the first step and only one row per
    task in the second.
    """
    parts = [
        read_table(spark, folder, t).select("path", "line_no", "arrived_at").withColumn("source", F.lit(t))
        for t in LINE_TABLES
    ]
    rows = reduce(DataFrame.unionByName, parts)
    per_line = rows.groupBy("source", "path", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max("arrived_at").alias("arrived_at")
    )
    per_file = per_line.groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("copies").alias("rows"),
        F.max("arrived_at").alias("arrived_at"),
    )
    file_date = path_file_date(F.col("path"))
    delay = F.timestamp_diff("MICROSECOND", file_date.cast("timestamp_ntz"), F.col("arrived_at")) / 3.6e9
    return per_file.select(
        "path",
        "source",
        path_folder(F.col("path")).alias("folder"),
        file_date.alias("file_date"),
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("rows") / F.col("lines")).cast("bigint").alias("copies"),
        "arrived_at",
        delay.alias("delay_hours"),
    )


# Reference SQL (DuckDB) for the file inventory.
LANDED_FILE_INVENTORY_SQL = """
WITH all_rows AS (
  SELECT 'person_lines' AS source, path, line_no, arrived_at FROM person_lines
  UNION ALL SELECT 'number_lines', path, line_no, arrived_at FROM number_lines
  UNION ALL SELECT 'measurement_lines', path, line_no, arrived_at FROM measurement_lines
  UNION ALL SELECT 'point_lines', path, line_no, arrived_at FROM point_lines
),
per_line AS (
  SELECT source, path, line_no, count(*) AS c, max(arrived_at) AS a FROM all_rows GROUP BY source, path, line_no
),
per_file AS (
  SELECT source, path, count(*) AS lines, sum(c) AS total_rows, max(a) AS arrived_at
  FROM per_line GROUP BY source, path
)
SELECT path, source, split_part(path, '/', 1) AS folder,
       CAST(regexp_extract(path, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS file_date,
       lines::BIGINT AS lines, (total_rows // lines)::BIGINT AS copies, arrived_at,
       (epoch_us(arrived_at) - epoch_us(CAST(CAST(regexp_extract(path, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS TIMESTAMP))) / 3.6e9
         AS delay_hours
FROM per_file
"""
