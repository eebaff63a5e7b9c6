"""Streaming jobs over several batches, with a restart in the middle.

The landing folder is filled here, file by file, from the stored tables;
each stream must end with exactly what the batch job computes.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import numbers, persons, sentences
from quarry.streaming import jobs as S


def land_in_parts(df, folder: str, key: str, parts: int, prefix: str) -> None:
    """Write ``df`` as ``parts`` Parquet files ordered by ``key`` (arrival order)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{prefix}-{i:03d}")
        )


def collect_files(folder: str, landing: str) -> None:
    """Link the part files into one flat landing folder, the newest rows first."""
    for sub in sorted(os.listdir(folder), reverse=True):
        for name in os.listdir(os.path.join(folder, sub)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, sub, name), path := os.path.join(landing, f"{sub}-{name}"))
                # The stream takes files by their time.
                turn = 1_700_000_000 - 60 * int(sub.rsplit("-", 1)[1])
                os.utime(path, (turn, turn))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_number_totals_stream_survives_restart(spark, small_folder, scratch):
    lines = spark.read.parquet(f"{small_folder}/number_lines.parquet")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_parts(lines, staged, "arrived_at", 4, "numbers")
    collect_files(staged, landing)
    target = os.path.join(scratch, "out")
    q = S.stream_number_totals(spark, landing, target, files_per_batch=1)
    assert q.lastProgress is not None
    # A second run on the same checkpoint (a restart) must not count anything twice.
    S.stream_number_totals(spark, landing, target, files_per_batch=1)
    got = S.number_totals(spark, target).first()
    expected = numbers.number_grand_total(spark, small_folder).first()
    assert tuple(got) == tuple(expected)


def test_person_stream_equals_batch_landing(spark, small_folder, scratch):
    lines = spark.read.parquet(f"{small_folder}/person_lines.parquet")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_parts(lines, staged, "arrived_at", 3, "people")
    collect_files(staged, landing)
    target = os.path.join(scratch, "stream")
    S.stream_person_ingest(spark, landing, target, files_per_batch=1)
    S.stream_person_ingest(spark, landing, target, files_per_batch=1)
    streamed = spark.read.parquet(f"{target}/people").select("path", "line_no", "name", "age", "job")
    batch = persons.ingest_person_files(spark, small_folder, os.path.join(scratch, "batch")).select(
        "path", "line_no", "name", "age", "job"
    )
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_word_count_stream_equals_batch(spark, small_folder, scratch):
    feed = spark.read.parquet(f"{small_folder}/sentences.parquet")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_parts(feed, staged, "received_at", 3, "feed")
    collect_files(staged, landing)
    target = os.path.join(scratch, "words")
    S.stream_word_counts(spark, landing, target, files_per_batch=1)
    S.stream_word_counts(spark, landing, target, files_per_batch=1)
    got = S.word_counts(spark, target).select("word", F.col("occurrences").cast("bigint"))
    expected = sentences.term_document_frequency(spark, small_folder).select(
        F.col("term").alias("word"), "occurrences"
    )
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_hourly_counts_stream_with_restart_equals_batch(spark, small_folder, scratch):
    feed = spark.read.parquet(f"{small_folder}/sentences.parquet")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_parts(feed, staged, "received_at", 4, "feed")
    collect_files(staged, landing)
    target = os.path.join(scratch, "hourly")
    S.stream_hourly_counts(spark, landing, target, files_per_batch=1)
    S.stream_hourly_counts(spark, landing, target, files_per_batch=1)
    windows = S.hourly_windows(feed.distinct())
    got = S.finish_hourly_counts(spark, target)
    expected = S.hourly_counts(windows)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    late = spark.read.parquet(f"{target}/late")
    assert late.count() == windows.where("NOT on_time").count()


def test_streams_read_tables_stored_as_folders(spark, small_folder, scratch):
    from quarry.plans import streams

    for name in ("number_lines", "sentences"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.streaming_number_totals, streams.hourly_sentence_counts):
        one, parts = job(spark, small_folder), job(spark, scratch)
        assert one.count() == parts.count() > 0 and one.exceptAll(parts).count() == 0
