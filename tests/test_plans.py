"""Physical plans: parsing stays in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from quarry.operators.models import persisted
from quarry.plans import files, numbers, observations, persons, points, sentences, specimens
from quarry.sources.libsvm import ITEM_PATTERN, densify, sparse_points, valid_points

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "AggregateInPandas", "FlatMapGroupsInPandas", "MapInPandas")

JVM_ONLY = [
    numbers.number_line_totals, numbers.number_token_rejects, persons.person_json_report,
    persons.average_age_by_job, persons.top_salaries, persons.highest_salary_employees,
    persons.teenager_greetings, specimens.exact_roc_curve, specimens.load_specimen_table,
    specimens.measurement_csv_to_libsvm, points.ingest_libsvm_points, points.libsvm_dataset_profile,
    observations.validate_observations, observations.keyed_train_test_split, observations.mixed_record_hashing,
    sentences.sentence_tokens, sentences.top_terms_by_label, sentences.term_document_frequency,
    files.landed_file_inventory,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, small_folder, job):
    plan = plan_text(job(spark, small_folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortAggregate" not in plan


def test_path_filters_are_pushed_to_the_scan(spark, small_folder):
    df = persons.person_json_report(spark, small_folder)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "StringStartsWith(path,people/)" in formatted
    assert "StringEndsWith(path,.json)" in formatted
    assert "ReadSchema: struct<path:string,line_no:int,line:string>" in formatted


def test_python_only_after_reducing_to_distinct_names(spark, small_folder):
    plan = plan_text(persons.person_name_counts(spark, small_folder))
    python_at = plan.find("ArrowEvalPython")
    assert python_at >= 0
    # Plan text lists the root first: an aggregate below the Python node means
    # rows were reduced to distinct names before normalisation.
    assert plan.find("HashAggregate", python_at) > python_at
    assert plan.count("ArrowEvalPython") == 1


def test_terms_are_counted_within_their_sentence(spark, small_folder):
    """Only the merging of redelivered sentences and the totals per term exchange rows."""
    plan = plan_text(sentences.term_document_frequency(spark, small_folder))
    assert plan.count("Exchange hashpartitioning") == 2


def test_term_frequencies_of_odd_sentences(spark, tmp_path):
    # Sentences made up for the test: one delivered twice, one without text, one empty, one with repeated spaces.
    rows = [(1, "b a B"), (1, "b a B"), (2, " A  b b\t"), (3, None), (4, ""), (5, "  "), (6, "c")]
    spark.createDataFrame(rows, "sentence_id bigint, text string").write.parquet(f"{tmp_path}/sentences.parquet")
    found = sentences.term_document_frequency(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("a", 2, 2), ("b", 2, 4), ("c", 1, 1)]


def test_term_counts_keep_columns_and_null_tokens(spark):
    rows = [(1, "x", ["b", None, "a", "b", None]), (2, None, ["a"]), (3, "x", []), (4, "x", None)]
    df = spark.createDataFrame(rows, "sentence_id bigint, label string, tokens array<string>")
    counts = {tuple(r) for r in sentences.term_counts(df, "tokens", ("label",)).collect()}
    assert counts == {(1, "x", None, 2), (1, "x", "a", 1), (1, "x", "b", 2), (2, None, "a", 1)}


def test_name_counts_of_odd_lines(spark, tmp_path):
    """Copies of a line count once, equal lines of a file each; lines without a name do not count."""
    # Names made up for the test.
    files = {
        "people/dt=2026-01-01/a.json": ['{"name": "Jos\u00e9"}', '{"name": "Jos\u00e9"}', '{"name": null}', '{"name": 5}', "{", ""],
        "people/dt=2026-01-01/b.csv": ["name;age", ' "JOSE\u0301" ;3', ";4", "Ann;"],
        "people/dt=2026-01-01/c.txt": ["ann,5", " ,6", ""],
        "employees/dt=2026-01-01/d.json": ['{"name": " ann ", "salary": 1}'],
        "other/e.log": ["ann,7"],
    }
    lines = [(path, i, line) for path, text in files.items() for i, line in enumerate(text, 1)]
    spark.createDataFrame(lines + lines[:8], "path string, line_no int, line string").write.parquet(f"{tmp_path}/person_lines.parquet")
    found = persons.person_name_counts(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("ann", 3, 3), ("jos\u00e9", 3, 2)]


def test_point_lines_are_parsed_once(spark, small_folder):
    """Leaving out invalid lines does not parse every line again."""
    plan = plan_text(valid_points(spark, small_folder, "multiclass"))
    assert plan.count(ITEM_PATTERN) == 1


def test_shared_rows_are_cached_once(spark, tmp_path):
    """A job reuses the lines and vectors that its caller cached, and leaves them cached."""
    lines = [("points/multiclass/a.txt", i, f"{i % 3} 1:{i} 3:0.5") for i in range(6)]
    spark.createDataFrame(lines, "path string, line_no int, line string").write.parquet(f"{tmp_path}/point_lines.parquet")

    def parsed():
        return valid_points(spark, str(tmp_path), "multiclass")

    def cached(df):
        return df.storageLevel.useMemory

    with points.point_set(spark, str(tmp_path), "multiclass"):
        assert cached(parsed()) and cached(sparse_points(parsed(), 3))
        with persisted(parsed()):
            pass
        assert cached(parsed())
    assert not cached(parsed()) and not cached(sparse_points(parsed(), 3))


def test_dense_points_of_full_and_partial_lines(spark):
    rows = [("a", 1, 0.0, [0, 1, 2], [5.0, 0.0, 7.0]), ("a", 2, 1.0, [1], [3.0]), ("a", 3, 1.0, [], [])]
    schema = "path string, line_no int, label double, indices array<int>, values array<double>"
    dense = {r.line_no: r for r in densify(spark.createDataFrame(rows, schema), 3).collect()}
    assert {k: r.x for k, r in dense.items()} == {1: [5.0, 0.0, 7.0], 2: [0.0, 3.0, 0.0], 3: [0.0, 0.0, 0.0]}
    assert all(r.features.toArray().tolist() == r.x for r in dense.values())
    wide = spark.createDataFrame([("a", 1, 0.0, [0, 1, 3], [1.0, 2.0, 3.0])], schema)
    with pytest.raises(Exception, match="more than 3 features: a line 1"):
        densify(wide, 3).collect()
