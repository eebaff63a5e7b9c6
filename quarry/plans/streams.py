"""Named jobs that run the streaming versions over a folder of stored tables.

Each job streams the files of one table of ``folder`` through its continuous job until the available input
is processed, then returns the job's final table.  Output and checkpoints
go to a fresh folder under the session's checkpoint folder unless one is
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.sentences import train_sentence_classifier
from quarry.session import list_folder, work_dir
from quarry.sources.persons import PERSON_SCHEMA
from quarry.streaming import jobs as S


def _landing(spark: SparkSession, folder: str, table: str) -> dict[str, str]:
    """Where a table's files land: its own folder, or ``folder`` if it is a single file."""
    path = f"{folder}/{table}.parquet"
    if list_folder(spark, path):
        return {"landing": path, "pattern": "*.parquet"}
    return {"landing": folder, "pattern": f"{table}.parquet"}


def streaming_person_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Conformed person table built by the continuous person-file ingest."""
    target = target or work_dir(spark, "person_stream")
    S.stream_person_ingest(spark, target=target, **_landing(spark, folder, "person_lines"))
    return spark.read.parquet(f"{target}/people").select(*[f.name for f in PERSON_SCHEMA.fields])


def streaming_number_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Final running totals of the number-line stream."""
    target = target or work_dir(spark, "number_stream")
    S.stream_number_totals(spark, target=target, **_landing(spark, folder, "number_lines"))
    return S.number_totals(spark, target)


def streaming_word_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Final per-word occurrence counts of the sentence stream."""
    target = target or work_dir(spark, "word_stream")
    S.stream_word_counts(spark, target=target, **_landing(spark, folder, "sentences"))
    return S.word_counts(spark, target).select("word", F.col("occurrences").cast("bigint"))


def hourly_sentence_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per posting hour: on-time sentences and positives, and late arrivals."""
    target = target or work_dir(spark, "hourly_stream")
    S.stream_hourly_counts(spark, target=target, **_landing(spark, folder, "sentences"))
    return S.finish_hourly_counts(spark, target)


def streaming_sentence_scoring(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Scores of unlabelled sentences from the stream, by a model trained first."""
    target = target or work_dir(spark, "scoring_stream")
    run = train_sentence_classifier(spark, folder, f"{target}/model")
    stream = S.stream_sentence_scoring(
        spark, model_path=run.model_path, target=target, **_landing(spark, folder, "sentences")
    )
    return spark.read.parquet(stream.output).select("sentence_id", "probability", "prediction")
