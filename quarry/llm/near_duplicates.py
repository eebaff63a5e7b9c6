"""Near-duplicate documents from MinHash bands and odd sketches.

Each distinct set of word shingles gets ``BANDS * ROWS`` MinHash samples.
Bands of samples bring similar documents together; the samples folded into a
parity bitmap (an odd sketch) estimate a pair's similarity from the number of
bits in which two bitmaps differ.  Documents that met in a band also get the
odd sketch of their full set, which differs in no more bits than the sets do
in shingles and so rules out pairs without losing any.  Pairs that pass both
are confirmed on their full shingle sets.

A band's documents are first compared with its most connected one only.  Then those
of its documents that are still in different components are compared with one
another, so a large group of near copies costs about one comparison a member
and still no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import LOWER_BYTE, Sums, list_array, mix, text_slices, word_spans
from quarry.llm.components import connected_components
from quarry.llm.staging import staged, table

SHINGLE = 5
#: A pair shares no band with a probability of 1 in a million at similarity 0.85, and of 7 in 100,000 at 0.80.
BANDS, ROWS = 24, 5
SKETCH_WORDS, FULL_WORDS = 8, 32
#: The bitmap of document ids that every task gets is never larger than this (4 MB).
FILTER_BITS = 1 << 25
_SALT = mix(np.arange(1, 1 + BANDS * ROWS, dtype=np.uint64))


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; none without words."""
    for _, _, data, offsets in text_slices(column):
        start, end, first = word_spans(data, offsets)
        words = Sums(LOWER_BYTE[data]).spans(start, end)
        sums = Sums(words)
        windows = sums.windows(SHINGLE)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(windows[a : b - SHINGLE + 1])
            elif b > a:
                yield sums.spans(np.array([a]), np.array([b]))
            else:
                yield np.zeros(0, np.uint64)


def _samples(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples, one row per set; the sets lie one after another."""
    out = np.empty((len(starts), BANDS * ROWS), np.uint64)
    for i, salt in enumerate(_SALT):
        out[:, i] = np.minimum.reduceat((shingles ^ salt) * (salt | np.uint64(1)), starts)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    keys = (mix(samples) * _SALT).reshape(len(samples), BANDS, ROWS).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of how many samples fall on each of 64 * SKETCH_WORDS bits."""
    sketch = np.zeros((len(samples), SKETCH_WORDS), np.uint64)
    place = mix(samples + _SALT) % np.uint64(64 * SKETCH_WORDS)
    row = np.arange(len(samples))
    for i in range(samples.shape[1]):
        sketch[row, place[:, i] >> np.uint64(6)] ^= np.uint64(1) << (place[:, i] & np.uint64(63))
    return sketch


def _full_sketch(shingles: np.ndarray) -> np.ndarray:
    """The same over all shingles of one set, on 64 * FULL_WORDS bits."""
    bits = np.bincount((shingles % np.uint64(64 * FULL_WORDS)).astype(np.int64), minlength=64 * FULL_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets), bands and sketch."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
         ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(_shingles(part.column(1)))
                size = np.array([len(s) for s in sets], np.int64)
                full = size > 0
                bands, odd, keys = np.zeros((0, BANDS), np.uint64), np.zeros((0, SKETCH_WORDS), np.uint64), np.zeros(len(size), np.uint64)
                if full.any():
                    shingles = np.concatenate(sets)
                    starts = (np.cumsum(size) - size)[full]
                    samples = _samples(shingles, starts)
                    bands, odd = _bands(samples), _odd_sketch(samples)
                    keys[full] = np.add.reduceat(mix(shingles), starts)
                columns = [
                    part.column(0), pa.array(size), pa.array(keys.view(np.int64)),
                    list_array(bands.view(np.int64).ravel(), full * BANDS),
                    list_array(odd.view(np.int64).ravel(), full * SKETCH_WORDS),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    types = "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>"
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(sketch, types)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles, full): the set of shingle hashes of every row, and its odd sketch."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(_shingles(part.column(1)))
                flat = np.concatenate(sets).view(np.int64)
                full = np.concatenate([_full_sketch(s) for s in sets])
                lists = list_array(flat, np.array([len(s) for s in sets])), list_array(full, np.full(len(sets), FULL_WORDS))
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], names=["doc_id", "shingles", "full"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<long>, full array<long>")


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (each once), without shuffling the texts of most others.

    Every task gets a bitmap of the hashed ids and drops what is not in it; an
    exact join follows.  The more ids, the more other rows get as far as that join.
    """

    def place(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(FILTER_BITS)) + 1

    at = place(ids["doc_id"])
    bitmaps = ids.groupBy(F.bitmap_bucket_number(at).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits")
    )
    at = F.bitmap_bit_position(place(docs["doc_id"])).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(docs["doc_id"])) == F.col("_part"))
    return likely.where(F.getbit(byte, at % 8) == 1).select(*docs.columns).join(ids, "doc_id")


def _bits_apart(a: Column, b: Column, words: int) -> Column:
    return sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(words))


def most_bits(percent: int) -> int:
    """In how many bits the sketches of a pair that shares ``percent`` may differ: the mean and five standard deviations."""
    samples, bits, apart = BANDS * ROWS, 64 * SKETCH_WORDS, 1 - percent / 100
    even = (1 - 2 / bits) ** (2 * samples * apart)  # every sample that differs flips two bits
    return math.ceil(bits / 2 * (1 - even) + 5 * 2 * even * math.sqrt(samples * apart * (1 - apart)))


def _close(a: Column, b: Column, percent: int) -> Column:
    """Whether two (size, sketch, full) can belong to sets that share ``percent`` of their union."""
    most = (100 - percent) * (a["size"] + b["size"])
    return (_bits_apart(a["sketch"], b["sketch"], SKETCH_WORDS) <= most_bits(percent)) & (
        (100 + percent) * _bits_apart(a["full"], b["full"], FULL_WORDS) <= most
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share ``percent`` of their union or more."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return pairs.join(side("b"), "b").join(side("a"), "a").where(100 * common >= percent * union).select("a", "b")


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, itself included) and kept (whether it is that document).

    Documents link when their sets of lower-cased five-word shingles share
    ``percent`` of their union; a shorter text is one shingle.  Null texts and
    texts without words link with nothing.  Repeated rows of a
    doc_id must be equal and get equal results; rows without a doc_id have a
    null component.  Other columns are ignored.
    """
    sketches = staged(sketch_documents(docs), "shingle-sketches")
    first = sketches.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    distinct = sketches.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(bands.join(met, "band"), "shared-bands")
    # The document that meets most others is likely the one that near copies were made from.
    members = shared.groupBy("doc_id").agg(F.sum("size").alias("meets"))
    sets = staged(shingle_sets(among(docs.select("doc_id", "text"), members.select("doc_id"))), "candidate-sets")
    known = (
        sketches.select("doc_id", "sketch").join(members, "doc_id").join(sets, "doc_id")
        .select("doc_id", F.struct("meets", F.negative("doc_id").alias("id"), F.size("shingles").alias("size"), "sketch", "full").alias("own"))
    )
    shared = shared.drop("size").join(known, "doc_id")
    shared = staged(shared.join(shared.groupBy("band").agg(F.max("own").alias("top")), "band"), "shared-bands")
    shared = shared.withColumn("hub", -F.col("top.id"))

    def confirm(pairs: DataFrame) -> DataFrame:
        return staged(_confirmed(pairs.distinct(), sets, percent), "confirmed-links")

    near_hub = shared.where((F.col("doc_id") != F.col("hub")) & _close(F.col("own"), F.col("top"), percent))
    links = confirm(near_hub.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
    parts = connected_components(links)
    own = parts.select(F.col("node").alias("doc_id"), "component")
    hubs = parts.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = (
        shared.join(own, "doc_id", "left").join(hubs, "hub", "left")
        .select(
            "band", "doc_id", "own", F.coalesce("component", "doc_id").alias("part"),
            F.coalesce("hub_component", "hub").alias("hub_part"), "hub",
        )
    )
    apart = placed.where("part != hub_part").select(
        "band", F.col("doc_id").alias("a"), F.col("part").alias("part_a"), F.col("own").alias("own_a")
    )
    others = placed.where("doc_id != hub").withColumnRenamed("band", "band_b")
    rest = apart.join(
        others,
        (F.col("band") == F.col("band_b")) & (F.col("part_a") != F.col("part"))
        & _close(F.col("own_a"), F.col("own"), percent),
    )
    more = confirm(rest.select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")))
    parts = connected_components(links.unionByName(more))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(first, ["set_key", "n_shingles"], "left")
        .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near duplicates.

    Of repeated rows of a doc_id one stays; rows without a doc_id go.
    """
    kept = near_duplicate_components(docs, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of ``folder``."""
    return near_duplicate_components(table(spark, folder, "documents"))
