"""Conversation turns in order, and digests of what each conversation holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BITS = 16


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with a ``place`` that numbers the rows by
    conversation and turn, nulls first; role and text settle ties.

    Rows are dealt by ranges, so a conversation of any length spreads over many tasks.
    """
    rows = turns.select(*[turns[c] for c in ("conv_id", "turn", "role", "text")])
    keys = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")]
    dealt = rows.repartitionByRange(*keys, F.left("text", F.lit(50)).asc_nulls_first())  # bounds hold no long texts
    return dealt.sortWithinPartitions(*keys, F.col("text").asc_nulls_first()).withColumn("place", F.monotonically_increasing_id())


def chunk(place: Column) -> Column:
    """Number of the run of at most 65,536 consecutive rows that ``place`` lies in."""
    return F.shiftright(place, CHUNK_BITS)


def joined(rows: DataFrame, order: list[str], text: str, name: str) -> DataFrame:
    """``text`` of all rows of a conversation in one string, put together from chunks."""
    parts = rows.groupBy("conv_id", chunk(F.col("place")).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, text))), lambda r: r[text]), "").alias("_text")
    )
    pieces = F.array_sort(F.collect_list(F.struct("part", "_text")))
    return parts.groupBy("conv_id").agg(F.array_join(F.transform(pieces, lambda r: r["_text"]), "").alias(name))


def same_conversation(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on conv_id, null equal to null."""
    other = right.withColumnRenamed("conv_id", "_id")
    return left.join(other, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def conversation_digests(
    rows: DataFrame, order: list[str], digests: dict[str, str], sums: list[str] | None = None, skip: int = 0
) -> DataFrame:
    """For each conversation the SHA-256 of the strings in some columns, run
    together in ``order`` without the first ``skip`` bytes, and the sums of others.

    ``digests`` maps result names to columns.  A digest has to read its conversation
    from end to end, so one task streams it; no more than one Arrow batch is held.
    """
    sums = sums or []
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.string()) for n in digests], *[(n, pa.int64()) for n in sums]])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def found() -> Iterator[tuple]:
            for conv, group in groupby(lines, lambda row: row[0]):
                states, totals, start = [hashlib.sha256() for _ in digests], [0] * len(sums), skip
                for _, *values in group:
                    for state, text in zip(states, values):
                        state.update(text.encode()[start:])
                    totals = [total + value for total, value in zip(totals, values[len(digests) :])]
                    start = 0
                yield conv, *[state.hexdigest() for state in states], *totals

        return record_batches(found(), schema)

    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    columns = ["conv_id long", *[f"{n} string" for n in digests], *[f"{n} long" for n in sums]]
    return dealt.select(F.col("conv_id").cast("long"), *digests.values(), *sums).mapInArrow(digest, ", ".join(columns))
