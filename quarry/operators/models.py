"""Helpers around pyspark.ml estimators: fitting with explicit settings and
turning fitted models into small report DataFrames.

Fits run on the executors (MLlib aggregates gradients and split statistics
with tree aggregation); only model-sized values (coefficients, loss
histories, tree nodes, topic matrices) come back to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import work_dir


@contextmanager
def persisted(*frames: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Keep DataFrames cached (memory, spilling to disk) for the duration of a fit.

    Iterative estimators and multi-pass reports read their input many times;
    without this each pass would re-read and re-parse the source.  Caches
    are released on exit; a lost executor's blocks are recomputed from
    lineage.  Rows that are cached already are shared and stay cached, for
    whoever cached them.
    """
    own = [df for df in frames if df.storageLevel == StorageLevel.NONE]
    for df in own:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for df in own:
            df.unpersist()


def class_one_probability(probability: str = "probability") -> Column:
    """The class-1 entry of an MLlib probability vector."""
    return F.get(vector_to_array(F.col(probability)), 1)


def loss_history(spark: SparkSession, history: list[float]) -> DataFrame:
    """Objective value per iteration as ``iteration, loss`` rows."""
    rows = [(i, float(v)) for i, v in enumerate(history)]
    schema = T.StructType([T.StructField("iteration", T.IntegerType()), T.StructField("loss", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def params_table(spark: SparkSession, estimator, fit_name: str, overrides: dict | None = None) -> DataFrame:
    """The parameters a fit used, as ``fit, param, value`` text rows."""
    values = {p.name: estimator.getOrDefault(p) for p in estimator.params if estimator.isDefined(p)}
    for p, v in (overrides or {}).items():
        values[p.name] = v
    rows = [(fit_name, k, str(v)) for k, v in sorted(values.items())]
    return spark.createDataFrame(rows, "fit string, param string, value string")


def require_two_classes(df: DataFrame, label: str = "label") -> None:
    """Fail unless the label column holds exactly the values 0 and 1."""
    found = {r[0] for r in df.select(label).distinct().limit(3).collect()}
    if found != {0.0, 1.0}:
        raise ValueError(f"binary fit needs labels 0 and 1 on every line, found {found}")


def _node_columns(node: Column | None = None) -> list[Column]:
    def c(name: str) -> Column:
        return F.col(name) if node is None else node[name]

    internal = c("leftChild") >= 0
    split = c("split")
    continuous = split["numCategories"] < 0
    return [
        c("id").cast("int").alias("node_id"),
        c("prediction").alias("prediction"),
        c("impurity").alias("impurity"),
        F.when(internal, c("gain")).alias("gain"),
        c("leftChild").cast("int").alias("left_child"),
        c("rightChild").cast("int").alias("right_child"),
        F.when(internal, split["featureIndex"]).cast("int").alias("split_feature"),
        F.when(internal & continuous, F.get(split["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(internal & ~continuous, split["leftCategoriesOrThreshold"]).alias("categories"),
    ]


def tree_nodes(spark: SparkSession, model, folder: str | None = None) -> DataFrame:
    """Nodes of a fitted decision tree as a table (one row per node).

    The model's own persisted form is the node table: saving writes it as
    Parquet under ``folder/data``, which is read back here.  Leaves have
    children -1 and null split fields; ``threshold`` is set for continuous
    splits (left when value <= threshold), ``categories`` for categorical
    ones (left when the value is in the list).
    """
    folder = folder or work_dir(spark, "tree")
    model.save(folder)
    return spark.read.parquet(f"{folder}/data").select(*_node_columns())


def forest_nodes(spark: SparkSession, model, folder: str | None = None) -> DataFrame:
    """Nodes of every tree of a fitted forest, with ``tree_id`` first."""
    folder = folder or work_dir(spark, "forest")
    model.save(folder)
    data = spark.read.parquet(f"{folder}/data")
    return data.select(F.col("treeID").cast("int").alias("tree_id"), *_node_columns(F.col("nodeData")))
