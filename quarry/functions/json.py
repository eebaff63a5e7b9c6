"""Typed access to JSON-line records through Spark's VARIANT type.

Each line is parsed once with ``try_parse_json``; a field is then taken only
when its JSON kind is the one asked for, so a quoted ``"43"`` never becomes
the number 43 and ``31.5`` never becomes an integer.  All of it runs as JVM
expressions.

JSON kinds as reported by ``schema_of_variant``: integers within signed
64 bits are ``BIGINT``; other exact numbers are ``DECIMAL(p,s)``; numbers with
an exponent are ``DOUBLE``; then ``STRING``, ``BOOLEAN``, ``VOID`` (null),
``OBJECT<...>`` and ``ARRAY<...>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(line: Column) -> Column:
    """The line as a VARIANT, null unless it is exactly one JSON value.

    The parser stops after the first value; put into an array and into an
    object, a line with anything after it either fails or gives two values.
    An object that repeats a key is not valid.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1) & F.try_parse_json(
        F.concat(F.lit('{"v":'), line, F.lit("}"))
    ).isNotNull()
    return F.when(alone, F.try_parse_json(line))


def is_object(doc: Column) -> Column:
    """True when the parsed line is one JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column, key: str) -> Column:
    """The VARIANT value of a top-level key (null when absent)."""
    return F.variant_get(doc, _path(key), "variant")


def kind(doc: Column, key: str) -> Column:
    """JSON kind of a top-level key, null when the key is absent."""
    return F.schema_of_variant(field(doc, key))


def has_key(doc: Column, key: str) -> Column:
    """True when the key is present, even with an explicit null."""
    return field(doc, key).isNotNull()


def string_field(doc: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    return F.when(kind(doc, key) == "STRING", F.variant_get(doc, _path(key), "string"))


def integer_field(doc: Column, key: str, bits: int = 64) -> Column:
    """The key's value when it is a JSON integer within signed ``bits``."""
    value = F.when(kind(doc, key) == "BIGINT", F.variant_get(doc, _path(key), "bigint"))
    if bits == 32:
        return F.when(value.between(-(2**31), 2**31 - 1), value.cast("int"))
    return value


def whole_number_field(doc: Column, key: str) -> Column:
    """Any JSON number truncated toward zero to a 64-bit whole number.

    A number that does not fit 64 bits raises an error rather than wrap.
    """
    k = kind(doc, key)
    numeric = (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE")
    return F.when(numeric, F.variant_get(doc, _path(key), "bigint"))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
