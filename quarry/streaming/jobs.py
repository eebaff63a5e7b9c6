"""Continuous versions of the ingestion and counting jobs.

Every job reads Parquet files as they land in a folder (``pattern`` selects
the file names), keeps its progress in a checkpoint folder, and writes
through ``foreachBatch`` into tables whose writes are idempotent
(``append_new`` / ``merge_latest``).  A batch replayed after a failure
therefore neither loses nor doubles rows.

Copies of a record (a file listed twice, a sentence delivered twice) are told
by their key alone, never by a watermark: a file may land days behind the
others and still counts in full.  Where the sink is keyed, it drops the copies;
where a running total is kept, the keys seen stay in the state store, which
RocksDB holds on disk.

``trigger_once=True`` processes what is available and stops (useful for
scheduled runs and tests); otherwise the query keeps running and the
handle is returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import terms
from quarry.operators.landing import append_new, compact_latest, merge_latest, read_latest, read_or_none
from quarry.plans.persons import land_people
from quarry.plans.sentences import score_sentences
from quarry.sources import numbers as N

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)
SENTENCE_SCHEMA = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _start_stateful(spark: SparkSession, writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    """Start with the state on disk; the session's own choice is restored after."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return _start(writer, checkpoint, trigger_once)
    finally:
        spark.conf.set(STATE_STORE, before)


# --- Person files ----------------------------------------------------------------------


def stream_person_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    pattern: str = "*.parquet",
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Land person lines continuously into ``target/people`` and ``target/quarantine``.

    Late files (arriving long after their ``dt`` day) are accepted into their
    own file date; the keyed tables drop copies.
    """
    lines = read_landing(spark, landing, LINE_SCHEMA, pattern, files_per_batch)
    people = lines.where(F.col("path").startswith("people/"))

    def land(batch: DataFrame, epoch: int) -> None:
        land_people(batch.sparkSession, batch, target)

    return _start(people.writeStream.foreachBatch(land), f"{target}/_checkpoint", trigger_once)


# --- Number totals ---------------------------------------------------------------------


def stream_number_totals(
    spark: SparkSession,
    landing: str,
    target: str,
    pattern: str = "*.parquet",
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``lines, total, rejected`` over all distinct number lines seen so far.

    The running aggregate lives in the checkpointed state store; each batch adds
    its totals to the table ``target/totals``, of which ``number_totals`` reads the newest.
    """
    lines = read_landing(spark, landing, LINE_SCHEMA, pattern, files_per_batch).dropDuplicates(["path", "line_no"])
    totals = N.line_totals(lines).groupBy().agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("total").cast("bigint").alias("total"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).coalesce(1).write.mode("append").parquet(f"{target}/totals")

    writer = totals.writeStream.outputMode("update").foreachBatch(publish)
    return _start_stateful(spark, writer, f"{target}/_checkpoint", trigger_once)


def number_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest row that ``stream_number_totals`` wrote."""
    return spark.read.parquet(f"{target}/totals").orderBy(F.desc("epoch")).limit(1).select("lines", "total", "rejected")


# --- Sentence feed -----------------------------------------------------------------------


COMPACT_EVERY = 50


def stream_word_counts(
    spark: SparkSession,
    landing: str,
    target: str,
    pattern: str = "*.parquet",
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running occurrences per word over distinct sentences.

    Counts live in the state store; each batch's changed words are merged into
    the keyed table ``target/counts`` (a count only grows, so the larger
    value wins and a replay is harmless), compacted every ``COMPACT_EVERY``
    batches.  ``word_counts`` reads it.
    """
    feed = read_landing(spark, landing, SENTENCE_SCHEMA, pattern, files_per_batch).dropDuplicates(["sentence_id"])
    counts = feed.select(F.explode(terms(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_latest(batch.sparkSession, batch, f"{target}/counts", ["word"], ["occurrences"])
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_latest(batch.sparkSession, f"{target}/counts", ["word"], ["occurrences"])

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return _start_stateful(spark, writer, f"{target}/_checkpoint", trigger_once)


def word_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current ``word, occurrences`` of a word-count stream."""
    return read_latest(spark, f"{target}/counts", ["word"], ["occurrences"])


def hourly_windows(sentences: DataFrame) -> DataFrame:
    """Window columns and the on-time flag of each sentence.

    The window is the hour of ``posted_at``; a sentence is on time when it
    was received before the window end plus two hours.
    """
    start = F.date_trunc("hour", F.col("posted_at")).cast("timestamp_ntz")
    return sentences.select(
        "sentence_id",
        "label",
        "posted_at",
        "received_at",
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        (start + F.expr("INTERVAL 3 HOURS")).alias("closes_at"),
    ).withColumn("on_time", F.col("received_at") < F.col("closes_at"))


def hourly_counts(windows: DataFrame) -> DataFrame:
    """Per window: on-time sentences, on-time positives and late sentences."""
    return windows.groupBy("window_start", "window_end").agg(
        F.count_if("on_time").cast("bigint").alias("sentences"),
        F.count_if(F.col("on_time") & (F.col("label") == 1.0)).cast("bigint").alias("positives"),
        F.count_if(~F.col("on_time")).cast("bigint").alias("late"),
    )


def stream_hourly_counts(
    spark: SparkSession,
    landing: str,
    target: str,
    pattern: str = "*.parquet",
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Emit each hourly window once its two extra hours have passed.

    Every sentence goes into ``target/sentences``, keyed and partitioned by
    posting date; late ones also into the side table ``target/late``.  The feed
    arrives in reception order, so the latest reception time tells which
    windows are over; their counts are appended to ``target/closed``.  A file
    that lands behind that order changes no emitted row, but its sentences are
    in the keyed table, from which ``finish_hourly_counts`` takes the final counts.
    """
    feed = hourly_windows(read_landing(spark, landing, SENTENCE_SCHEMA, pattern, files_per_batch))
    dated = feed.withColumn("posted_date", F.to_date("posted_at"))

    def land(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        append_new(session, batch, f"{target}/sentences", ["sentence_id"], ["posted_date"])
        append_new(session, batch.where(~F.col("on_time")), f"{target}/late", ["sentence_id"], ["posted_date"])
        now = batch.agg(F.max("received_at")).first()[0]
        closed = read_or_none(session, f"{target}/closed")
        since = closed.agg(F.max("window_start")).first()[0] if closed is not None else None
        due = session.read.parquet(f"{target}/sentences").where(F.col("on_time") & (F.col("closes_at") <= F.lit(now)))
        if since is not None:
            due = due.where((F.col("posted_date") >= F.lit(since).cast("date")) & (F.col("window_start") > F.lit(since)))
        emitted = hourly_counts(due).drop("late")
        append_new(session, emitted, f"{target}/closed", ["window_start"])

    return _start(dated.writeStream.foreachBatch(land), f"{target}/_checkpoint", trigger_once)


def finish_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """The final hourly table after the feed has ended, windows still open included."""
    return hourly_counts(spark.read.parquet(f"{target}/sentences"))


@dataclass
class ScoringStream:
    query: StreamingQuery
    output: str


def stream_sentence_scoring(
    spark: SparkSession,
    landing: str,
    model_path: str,
    target: str,
    pattern: str = "*.parquet",
    trigger_once: bool = True,
    files_per_batch: int | None = None,
) -> ScoringStream:
    """Score unlabelled sentences as they arrive with a saved text classifier.

    The model is loaded once on the driver and shipped with the tasks; each
    batch appends scores keyed by sentence_id, so a replayed batch adds
    nothing.
    """
    model = PipelineModel.load(model_path)
    feed = read_landing(spark, landing, SENTENCE_SCHEMA, pattern, files_per_batch)
    unlabelled = feed.where(F.col("label").isNull()).select("sentence_id", "text", F.to_date("posted_at").alias("posted_date"))

    def score(batch: DataFrame, epoch: int) -> None:
        dated = batch.distinct()
        scores = score_sentences(model, dated).join(dated.select("sentence_id", "posted_date"), "sentence_id")
        append_new(batch.sparkSession, scores, f"{target}/scores", ["sentence_id"], ["posted_date"])

    q = _start(unlabelled.writeStream.foreachBatch(score), f"{target}/_checkpoint", trigger_once)
    return ScoringStream(q, f"{target}/scores")
