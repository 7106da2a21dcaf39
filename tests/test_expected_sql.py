"""Every query with a DuckDB statement of its result must match it on the sf0.01 store."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck_rows, spark_rows
from touchline import jobs
from touchline.expected_sql import expected_sql

STATEMENTS = expected_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(name, spark, sf_dir, duck):
    job = getattr(jobs, name)
    got = spark_rows(job(spark, sf_dir))
    want = duck_rows(duck, STATEMENTS[name])
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def odd_store():
    from tests.conftest import data_root, duck_for

    directory = os.path.join(data_root(), "odd")
    con = duck_for(directory)
    yield directory, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_odd_rows(name, spark, odd_store):
    directory, con = odd_store
    got = spark_rows(getattr(jobs, name)(spark, directory))
    want = duck_rows(con, STATEMENTS[name])
    assert got == want, diff(got, want)
