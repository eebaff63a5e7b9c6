"""Tables that jobs leave behind, types found in delimited text, pay, and strict labels."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking import group_medians, numbered
from quarry.plans import delimited, observations, pay, persons, points, sentences, specimens, streams
from quarry.sources import delimited as D

from .conftest import duckdb_for

LINES = "path string, line_no int, line string"


def write_lines(spark, folder, table: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return str(folder)


def test_column_types(spark):
    header = [("people/b.csv", 1, "name;age"), ("people/a.csv", 1, ' "first name" ;age;note')]
    data = ["Ada;31;;7", "Bo;;x", ' "9" ;2147483648;;1e400', "12;+5;;-0", "", "Cy;99999999999999999999;", '3;"";;.5']
    lines = spark.createDataFrame(header + [("people/a.csv", i + 2, line) for i, line in enumerate(data)], LINES)
    columns = D.infer_columns(lines, ";", header=True).orderBy("position").collect()
    assert [tuple(c) for c in columns] == [
        (0, "first name", "string", 3, 0, 0, 3), (1, "age", "double", 2, 1, 1, 0),
        (2, "note", "string", 0, 0, 0, 1), (3, "_c3", "double", 2, 0, 2, 0),
    ]
    table = D.read_typed(lines, columns, ";", header=True)
    assert [f.dataType.simpleString() for f in table.schema.fields[2:]] == ["string", "double", "string", "double"]
    by_line = {r.line_no: r for r in table.collect()}
    assert len(by_line) == 6 and tuple(by_line[2])[2:] == ("Ada", 31.0, None, 7.0) and by_line[8].age is None
    wider = {(r.position, r.field): r.type for r in D.widening_fields(lines, columns, ";", header=True).collect()}
    assert wider == {(0, "Ada"): "string", (0, "Bo"): "string", (0, "Cy"): "string", (1, "2147483648"): "bigint",
                     (1, "99999999999999999999"): "double", (3, "1e400"): "double", (3, ".5"): "double"}


def test_names_that_repeat_and_no_lines(spark):
    lines = spark.createDataFrame([("a", 1, "x,X,path"), ("a", 2, "1,2,3")], LINES)
    assert D.read_typed(lines, D.infer_columns(lines, ",", True).collect(), ",", True).columns == ["path", "line_no", "x", "X_1", "path_2"]
    none = lines.where("false")
    assert D.infer_columns(none).collect() == [] and D.widening_fields(none, []).count() == D.read_typed(none, []).count() == 0


def test_delimited_folders_are_loaded_typed(spark, small_folder, tmp_path):
    schemas = delimited.delimited_file_schemas(spark, small_folder, str(tmp_path)).collect()
    for folder in delimited.FOLDERS:
        kinds = dict(spark.read.parquet(str(tmp_path / folder)).dtypes)
        assert all(kinds[r.column_name] == r.inferred_type for r in schemas if r.folder == folder)


def test_specimen_quarantine_table(spark, mid_folder, tmp_path):
    target = str(tmp_path / "out")
    first = specimens.load_specimen_table(spark, mid_folder, target).count()
    broken = spark.read.parquet(f"{target}/quarantine")
    assert broken.count() == specimens.specimen_quarantine(spark, mid_folder).count() > 0
    assert {r.reason for r in broken.select("reason").distinct().collect()} <= {"field_count", "not_a_number"}
    assert specimens.load_specimen_table(spark, mid_folder, target).count() == first and broken.count() == spark.read.parquet(f"{target}/quarantine").count()


def test_point_tables(spark, mid_folder, tmp_path):
    target = str(tmp_path / "out")
    landed = points.ingest_libsvm_points(spark, mid_folder, target).count()
    assert points.ingest_libsvm_points(spark, mid_folder, target).count() == landed
    assert {f[8:] for f in os.listdir(f"{target}/points") if f.startswith("dataset=")} == {
        r.dataset for r in points.dataset_widths(spark, mid_folder).collect()
    }
    assert spark.read.parquet(f"{target}/quarantine").count() == points.point_quarantine(spark, mid_folder).count()


def test_rejected_counts_table(spark, mid_folder, tmp_path):
    values = observations.mixed_record_count_values(spark, mid_folder, str(tmp_path / "rejects"))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.count() == values.where("status = 'rejected'").count() > 0


def test_widths_of_point_sets(spark, small_folder):
    widths = {r.dataset: r.width for r in points.dataset_widths(spark, small_folder).collect()}
    largest: dict = {}
    for r in points.valid_point_lines(spark, small_folder).collect():
        largest[r.dataset] = max([largest.get(r.dataset, 0), *(i + 1 for i in r.indices)])
    assert widths == largest


def test_unreadable_binary_label_fails_the_job(spark, tmp_path):
    rows = [("points/binary/a.txt", i, f"{i % 2} 1:{i}") for i in range(20)]
    good = write_lines(spark, tmp_path / "good", "point_lines", rows)
    assert points.point_binary_logistic(spark, good).count() == 1
    for label in ("yes", "2", "nan"):
        bad = write_lines(spark, tmp_path / label, "point_lines", [*rows, ("points/binary/b.txt", 1, f"{label} 1:3")])
        with pytest.raises(ValueError, match="labels 0 and 1"):
            points.point_binary_logistic(spark, bad)


def test_quotes_do_not_protect_a_separator(spark, tmp_path):
    rows = [(1, "name;age;job"), (2, '"x;30";40;j'), (3, "y;20;j")]
    folder = write_lines(spark, tmp_path / "t", "person_lines", [("people/a.csv", n, line) for n, line in rows])
    assert persons.person_csv_age_average(spark, folder).first().average_age == 20.0


def test_people_are_read_in_one_scan(spark, small_folder):
    plan = persons.person_quarantine(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_label_names_invert_the_index(spark, mid_folder):
    index = {r.label_index: r.class_name for r in specimens.label_frequency_index(spark, mid_folder).collect()}
    assert {r.label_index: r.class_name for r in specimens.label_names(spark, mid_folder).collect()} == index
    assert sorted(index) == list(range(len(index)))


def test_numbered_rows(spark):
    rows = [(i * 37 % 1000, f"k{i % 7}") for i in range(1000)]
    got = numbered(spark.createDataFrame(rows, "a int, b string").repartition(9), [F.desc("b"), F.asc("a")], "n").collect()
    expected = sorted(rows, key=lambda r: r[0])
    expected.sort(key=lambda r: r[1], reverse=True)
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.n)] == expected and sorted(r.n for r in got) == list(range(1000))


@pytest.mark.parametrize("width", [1 << 20, 3])
def test_medians_by_group(spark, width):
    groups = {"a": [5], "b": [1, 9], "c": [7, 7, 2, 8], None: [-4, 100, 3, 3, 2**62], "even": list(range(-50, 50))}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("a", None)]
    got = {r.g: r.median for r in group_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v", width).collect()}
    assert got == {g: float(statistics.median(values)) for g, values in groups.items()}


def test_salary_history_takes_late_files(spark, tmp_path):
    def lines(*records: tuple) -> object:
        rows = [(f"employees/{day}.json", n, f'{{"name": " {name} ", "salary": {salary}}}', dt.datetime(2026, 1, day))
                for day, n, name, salary in records]
        return spark.createDataFrame(rows, f"{LINES}, arrived_at timestamp_ntz")

    target = str(tmp_path / "salaries")
    history = lambda: sorted(
        (r.name, r.salary, r.valid_from.day, r.valid_to and r.valid_to.day)
        for r in pay.salary_periods(pay.read_latest(spark, target, pay.RECORD_KEY, pay.RECORD_ORDER)).collect()
    )
    first = lines((1, 1, "Ada", 10), (1, 2, "Ada", 20.9), (3, 1, "Ada", 20), (5, 1, "Ada", 10), (5, 1, "Bo", 7))
    pay.land_salaries(first, target)
    once = history()
    assert once == [("Ada", 10, 5, None), ("Ada", 20, 1, 5), ("Bo", 7, 5, None)]
    pay.land_salaries(first, target)
    assert history() == once
    pay.land_salaries(lines((2, 1, "Ada", 30)), target)
    assert history() == [("Ada", 10, 5, None), ("Ada", 20, 1, 2), ("Ada", 20, 3, 5), ("Ada", 30, 2, 3), ("Bo", 7, 5, None)]


def test_specimen_names_are_completed(spark, mid_folder, tmp_path):
    found = specimens.complete_classes(spark, mid_folder, str(tmp_path))
    assert found.accuracy > found.majority_share
    named = {r.class_name for r in found.specimens.where("not filled").select("class_name").distinct().collect()}
    filled = found.specimens.where("filled")
    assert filled.count() > 0 and {r.class_name for r in filled.collect()} <= named
    lines = spark.read.parquet(os.path.join(mid_folder, "measurement_lines.parquet")).where("path like 'specimens/%' and line != ''")
    assert found.specimens.count() + spark.read.parquet(str(tmp_path / "quarantine")).count() == lines.select("path", "line_no").distinct().count()


def test_no_specimen_has_a_name(spark, tmp_path):
    rows = [("specimens/a.csv", 1, "1.0,2,3,4"), ("specimens/a.csv", 2, "1,2,3,4, "), ("specimens/a.csv", 3, "1,2,3,4,x,y")]
    found = specimens.complete_classes(spark, write_lines(spark, tmp_path / "t", "measurement_lines", rows), str(tmp_path / "out"))
    assert [(r.class_name, r.filled) for r in found.specimens.collect()] == [(None, True)] * 2 and found.accuracy is None


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_mixture_does_not_depend_on_partitions(spark, small_folder, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        likelihood = points.gaussian_mixture_report(spark, small_folder).log_likelihood
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert likelihood == pytest.approx(points.gaussian_mixture_report(spark, small_folder).log_likelihood, rel=1e-9)


def test_vocabulary_limit(spark, small_folder):
    with pytest.raises(ValueError, match="distinct words"):
        sentences.word2vec(spark, small_folder, vocabulary=10)


def test_stream_scores_every_unlabelled_sentence(spark, small_folder):
    scored = streams.streaming_sentence_scoring(spark, small_folder).toPandas()
    expected = duckdb_for(small_folder).execute("SELECT count(DISTINCT sentence_id) FROM sentences WHERE label IS NULL").fetchone()[0]
    assert len(scored) == expected == scored["sentence_id"].nunique()
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1.0)).all()
