"""Splitting and tokenizing text with JVM-side expressions.

``String.split`` semantics, which the line formats were written for, differ
from Spark's ``split``: Java drops trailing empty fields and returns the
whole input when the separator never matches.  ``java_split`` reproduces
that, so parsers and tokenizers stay inside whole-stage code generation
instead of crossing into Python.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = r"\s"


def java_split(text: Column, pattern: str) -> Column:
    """Split like Java's ``String.split(pattern)``.

    - trailing empty fields are dropped;
    - an empty input gives ``['']``;
    - an input made only of separators gives ``[]``;
    - leading and inner empty fields are kept;
    - null stays null.
    """
    stripped = F.regexp_replace(text, rf"(?:{pattern})+\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def literal_split(text: Column, separator: str) -> Column:
    """``java_split`` on a literal separator string."""
    return java_split(text, re.escape(separator))


def tokenize(text: Column) -> Column:
    """Lower-case, then split at every single whitespace character.

    Empty tokens from leading or repeated whitespace are kept, trailing ones
    dropped; ``''`` gives ``['']`` and null gives ``[]``.  This equals
    ``pyspark.ml.feature.Tokenizer`` on non-null text, without its failure on
    null.
    """
    return F.coalesce(java_split(F.lower(text), WHITESPACE), F.array().cast("array<string>"))


def terms(text: Column) -> Column:
    """Lower-cased whitespace-separated terms with empty tokens removed."""
    return F.filter(tokenize(text), lambda t: t != "")


def words(text: Column) -> Column:
    """Split at single spaces keeping case; null text has no words."""
    return F.coalesce(literal_split(text, " "), F.array().cast("array<string>"))


def strip_whitespace(text: Column) -> Column:
    """Remove surrounding whitespace (Java ``\\s``), keeping inner spacing."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def collapse_whitespace(text: Column) -> Column:
    """Runs of whitespace become one space; surrounding whitespace removed."""
    return strip_whitespace(F.regexp_replace(text, r"\s+", " "))


@pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normalisation; Spark SQL has no built-in for it.

    Arrow-batched.  Callers apply it after reducing rows to distinct
    values, so it runs once per distinct string rather than once per row.
    """
    import unicodedata

    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)
