"""Mix the sources of a corpus to target weights, in Spark's own functions.

Each source's documents are dealt into blocks of about ``BLOCK_DOCUMENTS`` by
a hash.  A source's target says how many whole passes over its blocks the mix
takes and how much of one more pass, for which blocks are drawn in permuted
order; the last of them is drawn in part, document by document.

The drawn blocks then go down a splitting tree: each node passes exactly half
of its blocks, drawn at random without replacement, to either child.  The
sources' shares of the halves follow the multivariate hypergeometric
distribution, and each leaf is one output shard with its own disjoint blocks.
Only the table of blocks, a thousandth of the documents, takes part in this.

Every draw comes from hashes of keys, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged, table, words

BLOCK_DOCUMENTS = 1000
SHARD_BYTES = 128 << 20


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source its target: weighted parts of ``share`` times all sizes.

    Sources in code point order, null last, take ``weights`` in turn.  None
    gets above ``most`` times its own size; the excess goes to the others by
    weight.  With sources ordered by size per weight, those that reach their
    limit come first, so running sums give the common level of the rest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    limit = most * F.col("source_size")
    fullest = Window.orderBy("full_at", "place")
    before = F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - before) / weight_left
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * common, F.col("limit"))))
        .drop("place", "weight", "limit", "full_at", "level")
    )


def _draw(seed: int, *keys: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def split_blocks(drawn: DataFrame, depth: int, seed: int) -> DataFrame:
    """``drawn`` with a ``shard`` from 0 to 2 ** depth - 1, by repeated exact halving."""
    tree = drawn.withColumn("shard", F.lit(0))
    for level in range(depth):
        node = Window.partitionBy("shard")
        order = node.orderBy(_draw(seed + level, "source", "block", "turn"), "source", "block", "turn")
        second = F.row_number().over(order) * 2 > F.count("*").over(node) + F.pmod(F.col("shard"), F.lit(2))
        tree = tree.withColumn("_second", second.cast("int")).withColumn(
            "shard", 2 * F.col("shard") + F.col("_second")
        ).drop("_second")
    return tree


def mixing_plan(docs: DataFrame, depth: int = 4, seed: int = 17) -> DataFrame:
    """Per document: size, source_size, target and ``shards``, the output
    shard of each of its copies in the mix (at most two, often none).

    A null text has size 0; a null source is a source of its own.
    """
    sized = staged(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes"
    )
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    ).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.ceil(F.col("_documents") / BLOCK_DOCUMENTS).alias("_blocks"),
    )
    dealt = (
        sized.join(sources, sized["source"].eqNullSafe(sources["_source"]))
        .withColumn("block", F.pmod(_draw(seed, "doc_id"), F.col("_blocks")))
        .drop("_source", "_blocks")
    )
    blocks = dealt.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    permuted = Window.partitionBy("source").orderBy(_draw(seed + 1, "block"), "block")
    blocks = (
        blocks.withColumn("passes", passes.cast("int"))
        .withColumn("start", F.sum("words").over(permuted) - F.col("words"))
        .withColumn("part", F.col("target") - F.col("passes") * F.col("source_size") - F.col("start"))
    )
    turns = F.col("passes") + (F.col("part") > 0).cast("int")
    drawn = blocks.where(turns > 0).select(
        "source", "block", "words", "passes", "part", F.explode(F.sequence(F.lit(1), turns)).alias("turn")
    )
    tickets = (
        split_blocks(drawn, depth, seed + 2)
        .groupBy("source", "block")
        .agg(
            F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("_turns"),
            F.first("passes").alias("_passes"),
            F.first("part").alias("_part"),
            F.first("words").alias("_words"),
        )
        .withColumnsRenamed({"source": "_source", "block": "_block"})
    )
    placed = dealt.join(
        tickets, dealt["source"].eqNullSafe(tickets["_source"]) & (dealt["block"] == tickets["_block"]), "left"
    )
    # Only the last block of a source is drawn in part; its documents are taken in order up to the part's end.
    cut = (F.col("_part") > 0) & (F.col("_part") < F.col("_words"))
    within = Window.partitionBy("_source", "_block").orderBy(_draw(seed + 3, "doc_id"), "doc_id")
    whole = placed.where(~F.coalesce(cut, F.lit(False))).withColumn("shards", F.coalesce("_turns", F.array()))
    last = (
        placed.where(cut)
        .withColumn("_end", F.sum("size").over(within))
        .withColumn(
            "shards",
            F.when(F.col("_end") - F.col("size") / 2 <= F.col("_part"), F.col("_turns")).otherwise(
                F.slice("_turns", F.lit(1), F.col("_passes"))
            ),
        )
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "shards"]
    return whole.select(*columns).unionByName(last.select(*columns))


def shard_depth(docs: DataFrame) -> int:
    """Halvings that bring the mix, one and a half times ``docs``, to shards of about ``SHARD_BYTES`` of text."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(0, math.ceil(math.log2(max(1, 1.5 * total / SHARD_BYTES))))


def mixed_documents(docs: DataFrame, depth: int | None = None, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, in
    2 ** depth shuffled output shards, by default as many as the data need.

    Repeated rows of a doc_id count as one document; rows without a doc_id are left out.

    Each shard is one task: Spark deals rows by a key's hash, so every shard
    gets a number whose hash leads to a task of its own.
    """
    docs = docs.where(docs["doc_id"].isNotNull()).dropDuplicates(["doc_id"])
    depth = shard_depth(docs) if depth is None else depth
    shards = 2**depth
    plan = mixing_plan(docs, depth, seed).where(F.size("shards") > 0)
    copies = plan.select(F.col("doc_id").alias("_id"), F.posexplode("shards").alias("_copy", "_shard"))
    task = F.pmod(F.hash("id"), F.lit(shards))
    seats = docs.sparkSession.range(40 * shards).groupBy(task.alias("_shard")).agg(F.min("id").alias("_seat"))
    return (
        docs.join(copies.join(seats, "_shard"), docs["doc_id"] == copies["_id"])
        .repartition(shards, "_seat")
        .sortWithinPartitions("_seat", _draw(seed + 4, "_id", "_copy"))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document of ``folder``."""
    return mixing_plan(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken")
    )
