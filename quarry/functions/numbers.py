"""Strict number recognition for text fields.

``try_cast`` alone is too lenient for landed text: it accepts surrounding
spaces (``' 15'``).  Each test below first checks the exact shape with a
regular expression and only then casts, so every decision stays a JVM
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A general number as written in data files: decimal with optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def int32_or_null(text: Column) -> Column:
    """The value of an integer token that fits a signed 32-bit int, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), _try_cast(text, "int"))


def is_int32(text: Column) -> Column:
    """True when the token is a valid signed 32-bit integer, False otherwise."""
    return F.coalesce(int32_or_null(text).isNotNull(), F.lit(False))


def decimal_or_null(text: Column) -> Column:
    """A plain decimal number as double, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), _try_cast(text, "double"))


def number_or_null(text: Column) -> Column:
    """A decimal number, exponent allowed, as double; else null."""
    return F.when(text.rlike(NUMBER_PATTERN), _try_cast(text, "double"))


def truncated_whole(text: Column) -> Column:
    """A plain decimal number truncated toward zero to bigint, else null."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), _try_cast(_try_cast(text, "decimal(38,9)"), "bigint")
    )


def _try_cast(col: Column, to: str) -> Column:
    return col.try_cast(to)
