"""Unit tests of the parsing and splitting rules, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.numbers import int32_or_null, truncated_whole
from quarry.functions.text import java_split, literal_split, terms, tokenize
from quarry.sources import measurements as M
from quarry.sources import numbers as N
from quarry.sources.libsvm import dense_features, parse_points
from quarry.sources.persons import conform_people


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_java_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,",), (",a",), (None,), ("a",)], "s string")
    got = [r[0] for r in df.select(literal_split(F.col("s"), ",")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], None, ["a"]]


def test_tokenize_matches_ml_tokenizer_on_non_null_text(spark):
    texts = ["Hello  World", " lead", "trail  ", "", "   ", "Tab\there\nnew", "ÉCOLE été", "a\x0bb"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ours = [r[0] for r in df.select(tokenize(F.col("text"))).collect()]
    ml = [r[0] for r in Tokenizer(inputCol="text", outputCol="t").transform(df).select("t").collect()]
    assert ours == ml


def test_tokenize_null_is_empty_and_terms_drop_empty(spark):
    df = spark.createDataFrame([(None,), ("A  b ",)], "text string")
    assert [r[0] for r in df.select(tokenize(F.col("text"))).collect()] == [[], ["a", "", "b"]]
    assert [r[0] for r in df.select(terms(F.col("text"))).collect()] == [[], ["a", "b"]]


def test_java_split_on_regex(spark):
    df = spark.createDataFrame([("a  b",)], "s string")
    assert df.select(java_split(F.col("s"), r"\s")).first()[0] == ["a", "", "b"]


@pytest.mark.parametrize(
    "token, value",
    [("15", 15), ("+4", 4), ("-0", 0), (" 15", None), ("15 ", None), ("2.5", None), ("x7", None),
     ("1e3", None), ("0x1F", None), ("99999999999", None), ("2147483647", 2147483647),
     ("2147483648", None), ("-2147483648", -2147483648), ("", None), ("٤٢", None), ("７", None)],
)
def test_int32_tokens(spark, token, value):
    assert spark.range(1).select(int32_or_null(F.lit(token))).first()[0] == value


def test_truncated_whole(spark):
    df = spark.createDataFrame([("31.9",), ("-31.9",), ("3O",), ("",), ("+7",), (".5",)], "s string")
    assert [r[0] for r in df.select(truncated_whole(F.col("s"))).collect()] == [31, -31, None, None, 7, 0]


def test_number_line_totals_and_rejects(spark):
    # Made-up number lines with the kinds of junk the landed files carry.
    lines = spark.createDataFrame(
        [("f", 1, "1,2,3"), ("f", 2, "1,,2,"), ("f", 3, ""), ("f", 4, " 15,x7,+4"), ("f", 5, ",,"),
         ("f", 6, "2147483647,2147483647")],
        "path string, line_no int, line string",
    )
    totals = {r[0]: (r[1], r[2]) for r in N.line_totals(lines).select("line_no", "total", "rejected").collect()}
    assert totals == {1: (6, 0), 2: (3, 1), 3: (0, 0), 4: (4, 2), 5: (0, 0), 6: (4294967294, 0)}
    rejects = rows(N.rejected_tokens(lines).orderBy("line_no", "position"), "line_no", "position", "token")
    assert rejects == [(2, 2, ""), (4, 1, " 15"), (4, 2, "x7")]
    grand = N.grand_total(N.line_totals(lines)).first()
    assert tuple(grand) == (6, 4294967307, 3)


def test_json_kinds(spark):
    lines = ['{"name":"A","age":31}', '{"name":"B","age":"43"}', '{"age":31.5}', '{"age":3e1}',
             '{"name":null,"age":null}', '{"name":"C"', "", "[1]", '{"age":2147483648}']
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(J.parse(F.col("line")).alias("d"))
    got = df.select(
        J.is_object(F.col("d")), J.string_field(F.col("d"), "name"), J.integer_field(F.col("d"), "age"),
        J.integer_field(F.col("d"), "age", bits=32),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, "A", 31, 31), (True, "B", None, None), (True, None, None, None), (True, None, None, None),
        (True, None, None, None), (False, None, None, None), (False, None, None, None),
        (False, None, None, None), (True, None, 2147483648, None),
    ]


def test_whole_number_salaries(spark):
    df = spark.createDataFrame([('{"s":4535.75}',), ('{"s":-2.5}',), ('{"s":"7"}',), ('{"s":4.5e3}',)], "line string")
    got = [r[0] for r in df.select(J.whole_number_field(J.parse(F.col("line")), "s")).collect()]
    assert got == [4535, -2, None, 4500]


def test_conform_people_accepts_and_quarantines(spark):
    # Made-up person lines in the three landed formats.
    data = [
        ("people/dt=2026-01-02/w-1.json", 1, '{"name":"Ana","age":30}'),
        ("people/dt=2026-01-02/w-1.json", 2, '{"name":"Bo","age":"30"}'),
        ("people/dt=2026-01-02/w-1.json", 3, '{"name":"Cy"}'),
        ("people/dt=2026-01-02/w-1.json", 4, '{"name":"Di", "age":'),
        ("people/dt=2026-01-02/w-1.json", 5, ""),
        ("people/dt=2026-01-03/w-2.csv", 1, "name;age;job"),
        ("people/dt=2026-01-03/w-2.csv", 2, ' "Eve" ; 41 ; Data Engineer '),
        ("people/dt=2026-01-03/w-2.csv", 3, "Fay;;Clerk"),
        ("people/dt=2026-01-03/w-2.csv", 4, "Gus;4.5;Clerk"),
        ("people/dt=2026-01-04/w-3.txt", 1, "Hal, 22"),
        ("people/dt=2026-01-04/w-3.txt", 2, "Ivy,3O"),
        ("people/dt=2026-01-04/w-3.txt", 3, "Jo"),
        ("people/dt=2026-01-04/w-3.txt", 4, "Kim,2147483648"),
    ]
    lines = spark.createDataFrame(
        [(p, n, x, None) for p, n, x in data], "path string, line_no int, line string, arrived_at timestamp_ntz"
    )
    accepted, quarantined = conform_people(lines)
    acc = {(r["path"][-5:], r["line_no"]): (r["name"], r["age"], r["job"]) for r in accepted.collect()}
    assert acc == {
        (".json", 1): ("Ana", 30, None),
        (".json", 3): ("Cy", None, None),
        ("2.csv", 2): ("Eve", 41, "Data Engineer"),
        ("2.csv", 3): ("Fay", None, "Clerk"),
        ("3.txt", 1): ("Hal", 22, None),
        ("3.txt", 3): ("Jo", None, None),
    }
    bad = {(r["line_no"], r["reason"]) for r in quarantined.collect()}
    assert bad == {(2, "bad_age"), (4, "not_json_object"), (4, "bad_age"), (2, "bad_age"), (4, "age_out_of_range")}
    assert quarantined.count() == 5


def test_specimen_validity_and_libsvm_rewrite(spark):
    # Made-up measurement lines, some malformed on purpose.
    lines = spark.createDataFrame(
        [("s", 1, "5.1,3.5,1.4,0.2,Velora-minor"), ("s", 2, "5.1,NA,1.4,0.2,Velora-minor"),
         ("s", 3, "5.1,3.5,1.4,0.2"), ("s", 4, "5.1,3.5,1.4,0.2, Velora-minor "), ("s", 5, "")],
        "path string, line_no int, line string",
    )
    got = rows(M.specimens(lines).orderBy("line_no"), "line_no", "class_name", "label")
    assert got == [(1, "Velora-minor", 1.0), (4, " Velora-minor ", 0.0)]
    assert M.specimen_quarantine(lines).count() == 2
    rec = spark.createDataFrame([("1.0,?,1e3,0",), ("7",)], "line string")
    assert [r[0] for r in rec.select(M.libsvm_text(F.col("line"))).collect()] == ["0 1:1.0 2:? 3:1e3", "7"]


def test_parse_points_rules(spark):
    # Made-up LIBSVM lines covering each validation rule.
    lines = spark.createDataFrame(
        [("points/a/x.txt", 1, "1 1:0.5 3:2e-1 "), ("points/a/x.txt", 2, "x 1:1"),
         ("points/a/x.txt", 3, "0 2:1 1:1"), ("points/a/x.txt", 4, "0 0:1"), ("points/a/x.txt", 5, "0 1:a"),
         ("points/a/x.txt", 6, "   "), ("points/a/x.txt", 7, "2"), ("points/a/x.txt", 8, "1 1:1 1:2")],
        "path string, line_no int, line string",
    )
    parsed = {r["line_no"]: (r["label"], r["indices"], r["values"], r["reason"])
              for r in parse_points(lines).collect()}
    assert parsed[1] == (1.0, [0, 2], [0.5, 0.2], None)
    assert parsed[2][3] == "bad_label"
    assert parsed[3][3] == "indices_not_ascending"
    assert parsed[4][3] == "bad_index"
    assert parsed[5][3] == "bad_item"
    assert 6 not in parsed
    assert parsed[7] == (2.0, [], [], None)
    assert parsed[8][3] == "indices_not_ascending"
    dense = parse_points(lines).where("line_no = 1").select(dense_features(F.col("indices"), F.col("values"), 4))
    assert dense.first()[0] == [0.5, 0.0, 0.2, 0.0]
