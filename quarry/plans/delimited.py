"""Loading the folders of delimited text files with the types found in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.models import persisted
from quarry.session import work_dir
from quarry.sources.delimited import infer_columns, read_typed, widening_fields
from quarry.sources.tables import landed_lines

# table, path prefix, path suffix, separator, whether line 1 of a file is its header
FOLDERS = {
    "people": ("person_lines", "people/", ".csv", ";", True),
    "specimens": ("measurement_lines", "specimens/", None, ",", False),
    "readings": ("measurement_lines", "readings/", None, ",", False),
}


def delimited_file_schemas(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Name, type and fields by type of every column of the delimited folders.

    Each folder is also loaded typed as ``target/<folder>``, next to the texts that
    widen its columns in ``target/<folder>_widening``.  The driver holds one row per column.
    """
    target = target or work_dir(spark, "delimited")
    found = []
    for name, (table, prefix, suffix, separator, header) in FOLDERS.items():
        lines = landed_lines(spark, folder, table, prefix=prefix, suffix=suffix)
        with persisted(lines):
            schema = infer_columns(lines, separator, header)
            columns = schema.collect()
            read_typed(lines, columns, separator, header).write.parquet(f"{target}/{name}")
            widening_fields(lines, columns, separator, header).write.parquet(f"{target}/{name}_widening")
        found.append(spark.createDataFrame(columns, schema.schema).select(F.lit(name).alias("folder"), "*"))
    return reduce(DataFrame.unionAll, found)


# --- Reference SQL (DuckDB) ------------------------------------------------------------

DELIMITED_FILE_SCHEMAS_SQL = """
WITH lines AS (
  SELECT DISTINCT 'people' AS folder, path, line_no, line_no = 1 AS heading, string_split(line, ';') AS f
  FROM person_lines WHERE starts_with(path, 'people/') AND ends_with(path, '.csv')
  UNION ALL
  SELECT DISTINCT split_part(path, '/', 1), path, line_no, false, string_split(line, ',')
  FROM measurement_lines WHERE starts_with(path, 'specimens/') OR starts_with(path, 'readings/')
),
raw AS (SELECT folder, path, heading, generate_subscripts(f, 1) - 1 AS position, trim(unnest(f), E' \\t\\r\\n\\f\\x0b') AS field FROM lines),
fields AS (
  SELECT folder, path, heading, position, regexp_replace(field, '^"(.*)"$', '\\1') AS field FROM raw
),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL THEN 1
                 WHEN regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 2
                 WHEN regexp_full_match(field, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 3
                 ELSE 4 END AS kind
  FROM fields WHERE field <> ''
)
SELECT folder, position::INTEGER AS position,
       coalesce(arg_min(field, path) FILTER (heading), '_c' || position) AS column_name,
       ['int', 'bigint', 'double', 'string'][max(kind) FILTER (NOT heading)] AS inferred_type,
       count_if(NOT heading AND kind = 1)::BIGINT AS ints, count_if(NOT heading AND kind = 2)::BIGINT AS bigints,
       count_if(NOT heading AND kind = 3)::BIGINT AS doubles, count_if(NOT heading AND kind = 4)::BIGINT AS strings
FROM typed GROUP BY folder, position HAVING count_if(NOT heading) > 0
"""
