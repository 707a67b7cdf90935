"""Every job with a SQL statement of its result matches DuckDB on the same Parquet files."""

from __future__ import annotations

import os

import pytest

from conftest import compare_with_sql
from stowage.plans import sql_statement, sql_statement_names
from stowage.plans.catalog import JOBS

ONLY = os.environ.get("STOWAGE_TEST_ONLY")
NAMES = [n for n in sql_statement_names() if not ONLY or n in ONLY.split(",")]


def test_every_statement_has_a_job():
    assert set(sql_statement_names()) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    compare_with_sql(JOBS[name](spark, sf001), sql_statement(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    compare_with_sql(JOBS[name](spark, odd_dir), sql_statement(name), odd_dir)
