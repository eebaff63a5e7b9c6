"""Reading the stored tables and the landed-line tables.

A *line table* holds one row per line of a landed file:
``path, line_no, line, arrived_at``.  A file that was listed twice lands all
of its rows twice, and rows equal in ``(path, line_no)`` are identical, so
every job first reduces a line table to one row per ``(path, line_no)``.
That key is almost unique, so the hash exchange behind the de-duplication is
never skewed, however large a single file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ("path", "line_no")


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``; repeated listings of a file collapse.

    Copies are identical rows, so a plain ``distinct`` over the selected
    columns gives the same result as de-duplicating on the key, and it runs
    as a hash aggregate (``dropDuplicates`` keeps the other columns with
    ``first``, which forces a sort-based aggregate for text).  Select the
    needed columns before calling this so the exchange carries only them.
    """
    return lines.distinct()


def landed_lines(
    spark: SparkSession,
    folder: str,
    table: str,
    prefix: str | None = None,
    suffix: str | None = None,
    columns: tuple[str, ...] = ("path", "line_no", "line"),
) -> DataFrame:
    """Distinct lines of ``table`` whose path starts/ends with the given text.

    The prefix filter is pushed into the Parquet scan as a string predicate.
    """
    df = read_table(spark, folder, table)
    if prefix is not None:
        df = df.where(F.col("path").startswith(prefix))
    if suffix is not None:
        df = df.where(F.col("path").endswith(suffix))
    return distinct_lines(df.select(*columns))


def path_folder(path: Column) -> Column:
    """Text of the path before its first '/'."""
    return F.substring_index(path, "/", 1)


def path_extension(path: Column) -> Column:
    """File extension without the dot ('' when there is none)."""
    return F.regexp_extract(path, r"\.([^./]+)$", 1)


def path_file_date(path: Column) -> Column:
    """The date of the path's ``dt=YYYY-MM-DD`` segment."""
    return F.to_date(F.regexp_extract(path, r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1))


def path_dataset(path: Column) -> Column:
    """The segment after ``points/`` in a LIBSVM point path."""
    return F.regexp_extract(path, r"^points/([^/]+)/", 1)
