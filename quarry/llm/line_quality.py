"""Quality rules with cross-document line frequency, in Spark's own functions.

Menus, notices and licence lines repeat over the unrelated documents of one
host.  Every line is normalised and hashed, and per host the distinct
documents that hold it are counted.  Lines above the limits are removed, and
documents that consist of little else are rejected.

Copies and near copies of one document also share their lines, yet those are
content.  Documents with equal lines count once.  The others are told apart by
their own lines, those that are neither common nor an edited form of a common
line.  If the ends of these lines are typically found in k documents, each of
the k counts as 1/k, so that a group of near copies counts about once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import let, staged, table, words

SYMBOLS = r"[#*$%&|<>]"
#: Own lines with a smaller share of a document's words do not tell it from a near copy.
LEAST_OWN = 0.05


def _host() -> Column:
    return F.coalesce(F.col("source"), F.lit(""))


def _line_hash(tokens: Column) -> Column:
    """Hash of a normalised line of a host; other hosts' lines never meet it."""
    return F.xxhash64(_host(), F.lower(F.array_join(tokens, " ")))


def _line_ends(tokens: Column) -> Column:
    """Hashes, per host, of up to three words at a line's begin and end, and of the three
    next to these if the line has twelve.  They never overlap, so an edit of
    one word leaves all but one of them; a single word has none."""
    size = F.least(F.lit(3), F.floor(F.size(tokens) / 2).cast("int"))
    part = lambda place, start, n: F.xxhash64(_host(), F.lit(place), F.lower(F.array_join(F.slice(tokens, start, n), " ")))
    outer = F.array(part(0, F.lit(1), size), part(1, -size, size))
    inner = F.array(part(2, 4, 3), part(3, -6, 3))
    return (
        F.when(F.size(tokens) >= 12, F.concat(outer, inner)).when(size > 0, outer).otherwise(F.array().cast("array<long>"))
    )


def _repeated_positions(tokens: Column, size: int) -> Column:
    """Sorted positions of the windows of ``size`` words found at least twice."""
    count = F.greatest(F.size(tokens) - F.lit(size - 1), F.lit(0))
    hashed = F.slice(
        F.transform(
            tokens,
            lambda w, i: F.struct(
                F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, size)]).alias("h"), i.alias("at")
            ),
        ),
        F.lit(1),
        count,
    )
    return let(
        F.sort_array(hashed),
        lambda s: F.sort_array(
            F.transform(
                F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
                lambda x: x["at"],
            )
        ),
    )


def _covered(positions: Column, size: int) -> Column:
    """Number of words under windows of ``size`` words that start at sorted ``positions``."""
    steps = F.transform(
        positions,
        lambda p, i: F.least(F.lit(size), F.coalesce(F.get(positions, i + 1) - p, F.lit(size))),
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def document_profiles(docs: DataFrame) -> DataFrame:
    """Per document: its counts, and each line's hash, number of words and ends.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    and lines, hashed with their host (null source: the empty name).  A null text has no words and no lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("raw"), words(line).alias("w"))),
        lambda x: F.size(x["w"]) > 0,
    )

    def measured(parts: Column) -> Column:
        return let(
            F.flatten(F.transform(parts, lambda x: x["w"])),
            lambda w: let(
                _repeated_positions(w, 3),
                lambda r: F.struct(
                    F.size(w).cast("long").alias("n_words"),
                    F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                    (F.size(parts) - F.size(F.array_distinct(F.transform(parts, lambda x: x["raw"]))))
                    .cast("long")
                    .alias("n_dup_lines"),
                    _covered(r, 3).alias("n_repeat_words"),
                    F.transform(
                        parts,
                        lambda x: F.struct(
                            _line_hash(x["w"]).alias("line"),
                            F.size(x["w"]).alias("n"),
                            _line_ends(x["w"]).alias("ends"),
                        ),
                    ).alias("lines"),
                ),
            ),
        )

    return docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, measured).alias("m"),
    ).select("doc_id", "n_symbols", "m.*")


def _middle(name: str) -> Column:
    """The lower median of a group's values."""
    return F.get(F.array_sort(F.collect_list(name)), F.floor((F.count(name) - 1) / 2).cast("int"))


def common_lines(profiles: DataFrame, min_documents: int = 10) -> DataFrame:
    """Hashes of the lines that at least ``min_documents`` unrelated documents of a host hold.

    Counts combine before each shuffle, so that a line found in a third of all
    documents is no burden.  What is small is written first: Spark then sees its
    size and broadcasts it only if it is.
    """
    distinct = profiles.select(F.array_sort(F.array_distinct("lines")).alias("lines")).where(F.size("lines") > 0)
    distinct = distinct.withColumn("page", F.xxhash64(F.transform("lines", lambda x: x["line"])))
    pages = staged(distinct.groupBy("page").agg(F.first("lines").alias("lines")), "distinct-pages")
    held = pages.select("page", F.inline("lines"))
    often = staged(held.groupBy("line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_documents), "frequent-lines")
    known_ends = staged(held.join(often, "line").select(F.explode("ends").alias("end")).distinct(), "frequent-ends")
    new = held.join(often, "line", "left_anti").where(F.size("ends") > 0)
    edited = new.select("page", "line", F.explode("ends").alias("end")).join(known_ends, "end", "left_semi")
    edited = staged(edited.select("page", "line").distinct(), "edited-lines")
    # Lines stay whole until their ends are counted: an exploded line takes four times the room.
    own = staged(new.join(edited, ["page", "line"], "left_anti").select("page", "n", "ends"), "own-lines")
    ends = own.select("page", (F.col("n") / F.size("ends")).alias("n"), F.explode("ends").alias("end"))
    met = ends.groupBy("end").agg(F.count("*").alias("met")).where("met > 1")
    told = ends.join(met, "end", "left").withColumn("met", F.coalesce("met", F.lit(1)))
    told = told.groupBy("page").agg(F.sum("n").alias("own_words"), _middle("met").alias("alike"))
    # A document without own lines goes by its frequent ones.
    bare = held.join(often, "line").groupBy("page").agg(_middle("pages").alias("pages"))
    n_words = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    hashes = pages.select("page", n_words.alias("n_words"), F.transform("lines", lambda x: x["line"]).alias("lines"))
    own_enough = F.col("own_words") >= LEAST_OWN * F.col("n_words")
    weighed = hashes.join(bare, "page").join(told, "page", "left").select(
        (1 / F.when(own_enough, F.col("alike")).otherwise(F.col("pages"))).alias("weight"), F.explode("lines").alias("line")
    )
    counted = weighed.groupBy("line").agg(F.sum("weight").alias("unrelated"))
    return staged(counted.where(F.col("unrelated") > min_documents - 1e-6).select("line"), "common-lines")


def judge_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_common_share: float = 0.8,
    min_documents: int = 10,
) -> DataFrame:
    """The profile of every document with ``base_failed``, ``kept``, the number
    of words in common lines (``n_common_words``) and their hashes.

    Rejected are documents with fewer than ``min_words`` words, with too many
    words in repeated windows, or with more than ``max_common_share`` of their
    words in common lines.  Null and empty texts are rejected.  Repeated rows
    of a ``doc_id`` must be equal; they count once.
    """
    profiles = staged(document_profiles(docs.select("doc_id", "source", "text")), "line-profiles")
    lines = profiles.select("doc_id", F.inline("lines")).drop("ends")
    common = (
        lines.join(common_lines(profiles, min_documents), "line")
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_common_words"), F.collect_set("line").alias("common_lines"))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    return (
        profiles.drop("lines").dropDuplicates(["doc_id"])
        .join(common, "doc_id", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("n_common_words") <= max_common_share * F.col("n_words"))
        )
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, without common lines.

    Repeated rows of a document all stay; rows without a doc_id go, as no verdict can name them.
    """
    verdicts = judge_documents(docs).where("kept").select(F.col("doc_id").alias("_id"), "common_lines")
    stripped = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common_lines", _line_hash(words(line)))), "\n"
    )
    text = F.when(F.col("common_lines").isNull(), F.col("text")).otherwise(stripped)
    joined = docs.join(verdicts, docs["doc_id"] == verdicts["_id"]).withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document of ``folder``."""
    return judge_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_common_words",
    )
