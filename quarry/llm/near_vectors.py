"""Near-duplicate vectors from sorted projection passes.

Each pass hashes every vector to the signs of random projections and sorts by
the concatenated signs; a vector is compared with its next ``NEIGHBOURS`` in
that order.  Links of all passes join into components.  Equal vectors count as
one from the start, and within each component every pair is compared in blocks
in the end, so that groups wider than the window lose no link.

The more vectors, the more of them stand between two similar ones, so the
number of passes grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import staged, table

LEAST_PASSES = 12
#: Probability that no pass brings a pair at the threshold together, for vectors spread evenly.
MISSED = 0.001
BITS = 63
NEIGHBOURS = 40
BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_for(count: int, threshold: float) -> int:
    """Passes after which a pair at ``threshold`` among ``count`` vectors is missed with probability ``MISSED``.

    A pass brings a pair together when it agrees in as many leading signs as
    leave ``NEIGHBOURS`` of all vectors.
    """
    signs = math.log2(max(count / NEIGHBOURS, 2))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return max(LEAST_PASSES, math.ceil(math.log(MISSED) / math.log1p(-together))) if together < 1 else LEAST_PASSES


def sorted_passes(vectors: DataFrame, threshold: float, passes: int, seed: int = 5) -> DataFrame:
    """Links (a, b) between vectors of ``vectors`` (vec_id, width, embedding)
    that are neighbours in the order of at least one of ``passes`` passes."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]
        for batch in batches:
            widths = batch.column(1).to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                if width not in planes:
                    planes[width] = np.random.default_rng([seed, width]).standard_normal((passes, width, BITS))
                rows = _matrix(part.column(2))
                for turn, plane in enumerate(planes[width]):
                    key = (rows @ plane > 0) @ weights
                    columns = [pa.array(np.full(len(part), turn, np.int64)), pa.array(key), *part.columns]
                    yield pa.RecordBatch.from_arrays(columns, names=["turn", "key", "vec_id", "width", "embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            fresh = pa.Table.from_batches([batch])
            held = (pa.concat_tables([before, fresh]) if before is not None else fresh).combine_chunks()
            known = len(held) - len(fresh)
            groups = held["turn"].to_numpy() * (1 << 32) + held["width"].to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
            ids = held["vec_id"].to_numpy()
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                rows = _matrix(held["embedding"].chunk(0).slice(start, end - start))
                for step in range(1, min(NEIGHBOURS, end - start - 1) + 1):
                    near = np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= threshold
                    at = np.flatnonzero(near) + start
                    at = at[at + step >= known]
                    if len(at):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[at + step])], names=["a", "b"])
            before = held.slice(max(0, len(held) - NEIGHBOURS))

    ordered = (
        vectors.mapInArrow(project, "turn long, key long, vec_id long, width int, embedding array<float>")
        .repartitionByRange("turn", "width", "key", "vec_id")
        .sortWithinPartitions("turn", "width", "key", "vec_id")
    )
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, links): how many vectors, copies counted, each links with in its component.

    ``members`` has component, vec_id, copies and embedding.  A component is
    cut into blocks by hash, and every two of its blocks meet in one group.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "vec_id", "copies", "embedding",
    )

    def count(group: pa.Table) -> pa.Table:
        rows = _matrix(group["embedding"].combine_chunks())
        copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        links = np.zeros(len(rows), np.int64)
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = rows[one] @ rows[two].T >= threshold
        if low == high:
            np.fill_diagonal(near, False)
        else:
            links[two] = copies[one] @ near
        links[one] = near @ copies[two]
        return pa.table({"vec_id": group["vec_id"], "links": links})

    counted = met.groupBy("component", "low", "high").applyInArrow(count, "vec_id long, links long")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("links"))


def near_vector_components(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per vector: vec_id, n_links (others at ``threshold`` or more by cosine),
    component_id (the smallest vec_id that links lead to) and kept (whether it
    is that vector).

    Vectors that are null, empty or zero, or hold null or non-finite values,
    link with nothing, nor do vectors of different widths.  vec_id must be
    unique and not null; other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(vectors["vec_id"].cast("long"), F.col("embedding").cast("array<float>"))
    groups = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = staged(
        groups.select(F.col("first_id").alias("vec_id"), F.size("embedding").alias("width"), "embedding", "copies"),
        "distinct-vectors",
    )
    passes = passes_for(distinct.count(), threshold)
    links = sorted_passes(distinct.select("vec_id", "width", "embedding"), threshold, passes)
    parts = staged(connected_components(links), "vector-components").withColumnRenamed("node", "vec_id")
    linked = count_links(distinct.join(parts, "vec_id").select("component", "vec_id", "copies", "embedding"), threshold)
    known = (
        distinct.select("vec_id", "copies", "embedding").join(parts, "vec_id", "left").join(linked, "vec_id", "left")
        .select(
            F.col("vec_id").alias("first_id"), "embedding", F.coalesce("component", "vec_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every vector of ``folder``."""
    return near_vector_components(table(spark, folder, "embeddings"))
