"""LIBSVM point lines: ``label index:value ...`` with 1-based indices.

Lines are parsed with JVM expressions into a label, 0-based ``indices`` and
aligned ``values``; validation flags each rule so invalid lines can be
quarantined with a reason.  Models read sparse vectors, which hold a line's own
items however wide its data set is; jobs that need every slot of a narrow set
get dense arrays.  The width comes from one aggregate.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import NUMBER_PATTERN
from quarry.sources.tables import landed_lines, path_dataset

ITEM_PATTERN = r"^[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse non-blank LIBSVM lines, keeping a ``reason`` for invalid ones.

    Output: the input columns plus ``dataset``, ``label``, ``indices``
    (file index - 1), ``values``, ``items`` (index:value count), ``reason``
    (null for valid lines).  Each step reads the previous step's column, so
    a line is split once and every check is linear (or n log n) in its items.
    The result leaves through a generator of one row a line: Spark would copy
    the whole parse into a filter on ``reason`` otherwise, once for every use
    of a step's column.
    """
    keep = list(lines.columns)
    parts = lines.where(F.trim(F.col("line")) != "").select(
        *keep, F.split(F.trim(F.col("line")), " +", -1).alias("_parts")
    )
    items = parts.select(
        *keep,
        F.get(F.col("_parts"), 0).alias("_label_text"),
        F.slice(F.col("_parts"), 2, F.size(F.col("_parts"))).alias("_items"),
    )
    split_items = items.select(
        *keep,
        "_label_text",
        "_items",
        F.transform("_items", lambda it: F.substring_index(it, ":", 1).try_cast("int")).alias("_file_indices"),
        F.transform("_items", lambda it: F.substring_index(it, ":", -1).try_cast("double")).alias("_values"),
    )
    idx = F.col("_file_indices")
    ascending = (F.sort_array(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    reason = (
        F.when(~F.col("_label_text").rlike(NUMBER_PATTERN), "bad_label")
        .when(~F.forall("_items", lambda it: it.rlike(ITEM_PATTERN)), "bad_item")
        .when(F.exists(idx, lambda i: i.isNull() | (i < 1)), "bad_index")
        .when(~ascending, "indices_not_ascending")
    )
    checked = split_items.select(*keep, "_label_text", "_file_indices", "_values", reason.alias("reason"))
    ok = F.col("reason").isNull()
    parsed = F.struct(
        path_dataset(F.col("path")).alias("dataset"),
        F.when(ok, F.col("_label_text").cast("double")).alias("label"),
        F.when(ok, F.transform("_file_indices", lambda i: i - 1)).alias("indices"),
        F.when(ok, F.col("_values")).alias("values"),
        F.size("_file_indices").alias("items"),
        "reason",
    )
    return checked.select(*keep, F.inline(F.array(parsed)))


def kept_pairs(indices: Column, values: Column, width: int) -> Column:
    """``(i, v)`` structs of the items below ``width``, in index order."""
    return F.filter(F.arrays_zip(indices.alias("i"), values.alias("v")), lambda z: z["i"] < width)


def dense_from_pairs(pairs: Column, width: int) -> Column:
    """A dense ``array<double>`` of ``width`` slots from ascending ``(i, v)`` pairs.

    Built in one linear pass: each pair contributes the zeros of the gap
    before it and then its value, and zeros pad the tail.  ``pairs`` should
    be a column reference: Spark re-evaluates an expression each time a
    lambda body reads it.
    """
    n = F.size(pairs)

    def piece(k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(pairs, k - 1)["i"] + 1)
        gap = F.array_repeat(F.lit(0.0), (F.get(pairs, k)["i"] - start).cast("int"))
        return F.concat(gap, F.array(F.get(pairs, k)["v"]))

    body = F.when(n > 0, F.flatten(F.transform(F.sequence(F.lit(0), n - 1), piece))).otherwise(
        F.array().cast("array<double>")
    )
    return F.concat(body, F.array_repeat(F.lit(0.0), (F.lit(width) - F.size(body)).cast("int")))


def dense_features(indices: Column, values: Column, width: int) -> Column:
    """A dense ``array<double>`` of ``width`` slots; omitted slots are 0 (small inputs)."""
    return dense_from_pairs(kept_pairs(indices, values, width), width)


@F.arrow_udf(VectorUDT())
def _as_vector(parts: pa.Array) -> pa.Array:
    """The stored form of a vector, taken as it is; SQL has no cast to MLlib's type."""
    return parts


def sparse_vector(indices: Column, values: Column, width: int) -> Column:
    """An MLlib sparse vector of ``width`` slots from ascending 0-based indices and their values."""
    return _as_vector(F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), indices.alias("indices"), values.alias("values")
    ))


def valid_points(spark: SparkSession, folder: str, dataset: str, unlabelled: bool = False) -> DataFrame:
    """Valid parsed lines of one point data set: ``path, line_no, label, indices, values``.

    With ``unlabelled``, lines whose label is no number stay as rows of nulls, for
    jobs that must not go on without them.
    """
    lines = landed_lines(spark, folder, "point_lines", prefix=f"points/{dataset}/")
    kept = F.col("reason").isNull() | (F.lit(unlabelled) & (F.col("reason") == "bad_label"))
    return parse_points(lines).where(kept).select("path", "line_no", "label", "indices", "values")


def largest_index_width(parsed: DataFrame) -> int:
    """Feature width of parsed points: largest 0-based index + 1 (one aggregate)."""
    largest = parsed.agg(F.max(F.array_max("indices"))).first()[0]
    return 0 if largest is None else int(largest) + 1


def _within(width: int) -> Column:
    """The indices of a line; one past ``width`` fails the job instead of losing the item."""
    message = F.concat(F.lit(f"more than {width} features: "), "path", F.lit(" line "), F.col("line_no").cast("string"))
    return F.when(
        F.coalesce(F.array_max("indices"), F.lit(-1)) >= width, F.raise_error(message).cast("array<int>")
    ).otherwise(F.col("indices"))


def sparse_points(parsed: DataFrame, width: int) -> DataFrame:
    """Parsed points with a sparse ``features`` vector of ``width`` slots: a line with
    three items holds three, explicit zeros included."""
    w = max(width, 1)
    return parsed.select("path", "line_no", "label", sparse_vector(_within(w), F.col("values"), w).alias("features"))


def densify(parsed: DataFrame, width: int) -> DataFrame:
    """Parsed points of a narrow set with a dense ``x`` array and ``features`` vector of ``width`` slots.

    The values of a line that lists every slot are its dense array already.
    """
    w = max(width, 1)
    full = F.size("_indices") == w
    checked = parsed.select("path", "line_no", "label", "values", _within(w).alias("_indices"))
    pairs = checked.withColumn("_kv", F.when(~full, kept_pairs(F.col("_indices"), F.col("values"), w)))
    x = F.when(full, F.col("values")).otherwise(dense_from_pairs(F.col("_kv"), w))
    return pairs.select("path", "line_no", "label", x.alias("x")).withColumn("features", array_to_vector("x"))


def load_points(
    spark: SparkSession, folder: str, dataset: str, width: int | None = None
) -> tuple[DataFrame, int]:
    """Valid points of one data set with a dense ``features`` vector.

    Returns ``(points, width)``.  When ``width`` is not given it is the largest
    index found, computed with one aggregate.  Columns: ``path, line_no,
    label, x (array<double>), features (vector)``.
    """
    parsed = valid_points(spark, folder, dataset)
    if width is None:
        width = largest_index_width(parsed)
    return densify(parsed, width), width
