"""Every job that has reference SQL must return exactly what the SQL returns."""

from __future__ import annotations

import pytest

from quarry.plans import delimited, files, numbers, observations, pay, persons, points, sentences, specimens, streams
from quarry.plans.sql import ORACLES

from .conftest import assert_same_rows, duckdb_for

JOBS = {}
for module in (delimited, files, numbers, observations, pay, persons, points, sentences, specimens, streams):
    for name in ORACLES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            JOBS[name] = fn


@pytest.fixture(scope="module")
def mid_con(mid_folder):
    return duckdb_for(mid_folder)


@pytest.fixture(scope="module")
def odd_con(odd_folder):
    return duckdb_for(odd_folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, mid_folder, mid_con, name):
    assert_same_rows(JOBS[name](spark, mid_folder), mid_con, ORACLES[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd_folder, odd_con, name):
    assert_same_rows(JOBS[name](spark, odd_folder), odd_con, ORACLES[name])
