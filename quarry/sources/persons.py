"""Person and employee records landed as JSON Lines, ';' CSV and ',' text.

Paths look like ``people/dt=YYYY-MM-DD/<writer>-<seq>.json|csv|txt`` and
``employees/dt=.../<writer>-<seq>.json``.  Parsing is expression-only: JSON
through VARIANT, delimited text through ``split``/``from_csv``, so the plans
keep predicate pushdown and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import json as J
from quarry.functions.numbers import INTEGER_PATTERN, truncated_whole
from quarry.functions.text import literal_split, strip_whitespace
from quarry.sources.tables import path_extension, path_file_date

# The conformed person table.
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("format", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("job", T.StringType(), True),
        T.StructField("file_date", T.DateType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
    ]
)

# The record type JSON person lines are bound to, by field name.
PERSON_RECORD = T.StructType(
    [T.StructField("age", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)

def json_people(lines: DataFrame) -> DataFrame:
    """Parse JSON person lines: object flag, name, 64- and 32-bit ages, job."""
    doc = J.parse(F.col("line"))
    return lines.withColumn("_doc", doc).select(
        *[c for c in lines.columns if c != "line"],
        "line",
        J.is_object(F.col("_doc")).alias("is_object"),
        J.string_field(F.col("_doc"), "name").alias("name"),
        J.integer_field(F.col("_doc"), "age").alias("age"),
        J.integer_field(F.col("_doc"), "age", bits=32).alias("age32"),
        J.kind(F.col("_doc"), "age").alias("age_kind"),
        J.string_field(F.col("_doc"), "job").alias("job"),
    )


def unquote(field: Column) -> Column:
    """Remove one pair of double quotes wrapping the whole field."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def csv_fields(line: Column, separator: str = ";") -> Column:
    """Fields of a delimited line, each trimmed and unquoted."""
    return F.transform(F.split(line, separator.replace("|", "\\|"), -1), lambda f: unquote(strip_whitespace(f)))


def csv_people(lines: DataFrame) -> DataFrame:
    """Parse ``name;age;job`` lines (header at line 1 is removed)."""
    f = csv_fields(F.col("line"))
    return lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        *lines.columns,
        F.get(f, 0).alias("name"),
        F.nullif(F.get(f, 1), F.lit("")).alias("age_text"),
        F.nullif(F.get(f, 2), F.lit("")).alias("job"),
    )


def text_people(lines: DataFrame) -> DataFrame:
    """Parse ``name,age`` lines: Java-style split, trailing empty fields dropped."""
    f = literal_split(F.col("line"), ",")
    return lines.select(
        *lines.columns,
        F.size(f).alias("fields"),
        F.get(f, 0).alias("name"),
        strip_whitespace(F.get(f, 1)).alias("age_text"),
    )


def integer_text_age(age_text: Column) -> Column:
    """Age text as a 32-bit int when it is a sign and ASCII digits, else null."""
    return F.when(age_text.rlike(INTEGER_PATTERN), age_text.try_cast("int"))


def conform_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)`` person rows; see ``conformed_people``."""
    return split_conformed(conformed_people(lines))


def conformed_people(lines: DataFrame) -> DataFrame:
    """Conform ``people/`` lines of all three formats, one row per non-empty line.

    ``lines`` holds distinct ``path, line_no, line, arrived_at`` rows.  Each
    row carries ``reason`` (null when accepted); ``split_conformed`` turns it
    into accepted rows following ``PERSON_SCHEMA`` and quarantined lines.
    Empty lines go to neither.
    """
    base = lines.where(F.col("line") != "").withColumn("format", path_extension(F.col("path")))

    def only(form: str) -> Column:
        """The line where it has the format, so that every parser sees its own lines alone."""
        return F.when(F.col("format") == form, F.col("line"))

    parsed = base.where(~((F.col("format") == "csv") & (F.col("line_no") == 1))).select(
        "*", J.parse(only("json")).alias("_doc"), csv_fields(only("csv")).alias("_csv"), literal_split(only("txt"), ",").alias("_txt")
    )
    doc, csv, txt = F.col("_doc"), F.col("_csv"), F.col("_txt")
    age, kind = J.integer_field(doc, "age", bits=32), J.kind(doc, "age")
    read = parsed.select(
        *base.columns,
        F.coalesce(J.string_field(doc, "name"), F.get(csv, 0), strip_whitespace(F.get(txt, 0))).alias("name"),
        F.coalesce(J.string_field(doc, "job"), F.nullif(F.get(csv, 2), F.lit(""))).alias("job"),
        F.nullif(F.coalesce(F.get(csv, 1), strip_whitespace(F.get(txt, 1))), F.lit("")).alias("_age_text"),
        age.alias("_age"), (kind != "VOID").alias("_has_age"), J.is_object(doc).alias("_object"),
    )
    json_reason = (
        F.when(~F.col("_object"), "not_json_object")
        .when(F.col("name").isNull() | (F.col("name") == ""), "missing_name")
        .when(F.col("_has_age") & F.col("_age").isNull(), "bad_age")
    )
    reason = (
        F.when(F.col("format") == "json", json_reason)
        .when(F.col("format").isin("csv", "txt"), _text_reason(F.col("name"), F.col("_age_text")))
        .otherwise("unknown_format")
    )
    return read.select(*base.columns, "name", "job", F.coalesce("_age", integer_text_age(F.col("_age_text"))).alias("age"), reason.alias("reason"))


def split_conformed(everything: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed lines into ``(accepted, quarantined)`` by their reason."""
    accepted = everything.where(F.col("reason").isNull()).select(
        "path", "line_no", "format", "name", "age", "job",
        path_file_date(F.col("path")).alias("file_date"), "arrived_at",
    )
    quarantined = everything.where(F.col("reason").isNotNull()).select(
        "path", "line_no", "line", "reason"
    )
    return accepted, quarantined


def _text_reason(name: Column, age_text: Column) -> Column:
    return (
        F.when(name.isNull() | (name == ""), "missing_name")
        .when(age_text.isNotNull() & ~age_text.rlike(INTEGER_PATTERN), "bad_age")
        .when(age_text.isNotNull() & age_text.try_cast("int").isNull(), "age_out_of_range")
    )


def employee_records(lines: DataFrame) -> DataFrame:
    """Parse ``employees/`` JSON lines that are objects with a numeric salary.

    ``salary`` is any JSON number truncated toward zero to bigint; ``name`` is
    the string value of key "name" unchanged (null allowed).
    """
    doc = J.parse(F.col("line"))
    parsed = lines.withColumn("_doc", doc).select(
        *[c for c in lines.columns if c != "line"],
        J.is_object(F.col("_doc")).alias("_obj"),
        J.string_field(F.col("_doc"), "name").alias("name"),
        J.whole_number_field(F.col("_doc"), "salary").alias("salary"),
    )
    return parsed.where(F.col("_obj") & F.col("salary").isNotNull()).drop("_obj")


def csv_age(age_text: Column) -> Column:
    """A CSV age: decimal text truncated toward zero, else null."""
    return truncated_whole(age_text)
