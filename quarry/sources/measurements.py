"""Measurement CSV lines: ``specimens/`` (four numbers and a class name) and
``readings/`` (numeric fields with the 0/1 class last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import DECIMAL_PATTERN
from quarry.functions.text import strip_whitespace

SPECIMEN_FIELDS = 5
POSITIVE_CLASS = "Velora-minor"


def specimen_parts(lines: DataFrame) -> DataFrame:
    """Split specimen lines; flag validity.

    A line is valid when it splits at ',' into exactly five fields whose
    first four are decimal numbers.  ``class_name`` is the fifth field exactly
    as written.  Empty lines are removed; other invalid lines keep
    ``valid = false`` for the quarantine.
    """
    fields = F.split(F.col("line"), ",", -1)
    numbers = F.slice(fields, 1, 4)
    ok = (F.size(fields) == SPECIMEN_FIELDS) & F.forall(numbers, lambda f: f.rlike(DECIMAL_PATTERN))
    return lines.where(F.col("line") != "").select(
        *lines.columns,
        ok.alias("valid"),
        F.when(ok, F.transform(numbers, lambda f: f.cast("double"))).alias("features"),
        F.when(ok, F.get(fields, 4)).alias("class_name"),
    )


def specimens(lines: DataFrame, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Valid specimen rows: ``features`` (4 doubles), ``class_name``, 0/1 ``label``."""
    parts = specimen_parts(lines)
    return parts.where("valid").select(
        *[c for c in lines.columns if c != "line"],
        "features",
        "class_name",
        (F.col("class_name") == F.lit(positive)).cast("double").alias("label"),
    )


def specimen_quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty specimen lines that are not valid, with a reason."""
    fields = F.split(F.col("line"), ",", -1)
    parts = specimen_parts(lines)
    return parts.where(~F.col("valid")).select(
        "path",
        "line_no",
        "line",
        F.when(F.size(fields) != SPECIMEN_FIELDS, F.lit("field_count"))
        .otherwise(F.lit("not_a_number"))
        .alias("reason"),
    )


def cleaned_specimens(lines: DataFrame) -> DataFrame:
    """Non-empty specimen lines with ``features`` and a cleaned ``class_name``.

    Four decimal numbers are enough: the name is lower-cased and trimmed, and null
    where it is empty or missing.  ``features`` is null for other lines.
    """
    fields = F.split(F.col("line"), ",", -1)
    numbers = F.slice(fields, 1, SPECIMEN_FIELDS - 1)
    usable = F.size(fields).isin(SPECIMEN_FIELDS - 1, SPECIMEN_FIELDS) & F.forall(numbers, lambda f: f.rlike(DECIMAL_PATTERN))
    name = F.lower(strip_whitespace(F.get(fields, SPECIMEN_FIELDS - 1)))
    return lines.where("line != ''").select(
        "path", "line_no", "line",
        F.when(usable, F.transform(numbers, lambda f: f.cast("double"))).alias("features"),
        F.when(usable & (name != ""), name).alias("class_name"),
    )


def score_and_label(specimen_rows: DataFrame) -> DataFrame:
    """The rule-based score used by curve reports: ``1 / (1 + third number)``."""
    return specimen_rows.select(
        "path",
        "line_no",
        "label",
        (F.lit(1.0) / (F.lit(1.0) + F.get(F.col("features"), 2))).alias("score"),
    )


def libsvm_text(line: Column, separator: str = ",") -> Column:
    """A delimited record rewritten as a LIBSVM line, the last field first.

    Every other field k = 1, 2, ... becomes ``k:field`` exactly as written
    (zeros, exponents and junk included); there is no validation.
    """
    fields = F.split(line, separator, -1)
    n = F.size(fields)
    features = F.transform(F.slice(fields, 1, n - 1), lambda f, i: F.concat((i + 1).cast("string"), F.lit(":"), f))
    label = F.get(fields, n - 1)
    return F.when(n > 1, F.concat_ws(" ", label, F.array_join(features, " "))).otherwise(label)
