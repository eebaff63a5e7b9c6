"""Delimited text without a schema: column names and types found in the data.

A line is split at every separator; fields lose surrounding whitespace, then
double quotes around the whole field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from quarry.sources.persons import csv_fields

# From the narrowest to the widest; a column takes the widest type that it holds.
TYPES = ("int", "bigint", "double", "string")


def field_type(field: Column) -> Column:
    """The narrowest type that holds a field: null for an empty one."""
    whole = field.rlike(INTEGER_PATTERN)
    return (
        F.when(field == "", None)
        .when(whole & field.try_cast("int").isNotNull(), "int")
        .when(whole & field.try_cast("bigint").isNotNull(), "bigint")
        .when(field.rlike(NUMBER_PATTERN), "double")
        .otherwise("string")
    )


def typed_fields(lines: DataFrame, separator: str, header: bool) -> DataFrame:
    """One row per non-empty field: path, position, field, ``heading`` (line 1 of a file with a header) and type."""
    fields = lines.select(
        "path", (F.lit(header) & (F.col("line_no") == 1)).alias("heading"),
        F.posexplode(csv_fields(F.col("line"), separator)).alias("position", "field"),
    )
    return fields.where("field != ''").withColumn("type", field_type(F.col("field")))


def infer_columns(lines: DataFrame, separator: str = ",", header: bool = False) -> DataFrame:
    """Name, type and data fields by type of every column, in one pass over the lines.

    ``lines`` has path, line_no and line.  A column is a position, from 0, with at
    least one non-empty data field.  It is named by the header of the first path
    that names it, else ``_c`` and its position.
    """
    data = ~F.col("heading")
    counts = [F.count_if(data & (F.col("type") == t)).alias(f"{t}s") for t in TYPES]
    name = F.min(F.when(F.col("heading"), F.struct("path", "field")))["field"]
    columns = typed_fields(lines, separator, header).groupBy("position").agg(name.alias("name"), *counts)
    widest = F.coalesce(*[F.when(F.col(f"{t}s") > 0, t) for t in reversed(TYPES)])
    return columns.where(widest.isNotNull()).select(
        "position", F.coalesce("name", F.concat(F.lit("_c"), F.col("position").cast("string"))).alias("column_name"),
        widest.alias("inferred_type"), *[f"{t}s" for t in TYPES],
    )


def widening_fields(lines: DataFrame, columns: list[Row], separator: str = ",", header: bool = False) -> DataFrame:
    """The texts that widen a column beyond the type most of its fields have, with their counts."""
    usual = [(c.position, max(range(len(TYPES)), key=lambda i: c[f"{TYPES[i]}s"])) for c in columns]
    rank = F.coalesce(*[F.when(F.col("position") == position, i) for position, i in usual]) if usual else F.lit(None).cast("int")
    wider = F.array_position(F.array(*map(F.lit, TYPES)), F.col("type")) - 1 > rank
    fields = typed_fields(lines, separator, header).where(~F.col("heading") & wider)
    return fields.groupBy("position", "type", "field").agg(F.count("*").alias("fields"))


def read_typed(lines: DataFrame, columns: list[Row], separator: str = ",", header: bool = False) -> DataFrame:
    """The data lines as a table with the names and types of ``infer_columns``; empty fields are null.

    Names that repeat, in any case, get their position added.
    """
    taken = {"path", "line_no"}
    fields = F.col("_fields")
    out = []
    for column in sorted(columns, key=lambda c: c.position):
        name = column.column_name
        while name.lower() in taken:
            name = f"{name}_{column.position}"
        taken.add(name.lower())
        out.append(F.nullif(F.get(fields, column.position), F.lit("")).cast(column.inferred_type).alias(name))
    data = lines.where((F.col("line") != "") & ~(F.lit(header) & (F.col("line_no") == 1)))
    return data.select("path", "line_no", csv_fields(F.col("line"), separator).alias("_fields")).select("path", "line_no", *out)
