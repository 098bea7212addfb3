"""Tests that compare each exact-result job with its reference SQL statement run in DuckDB."""

import pytest

from tagcrate.jobs.catalog import JOBS
from tagcrate.jobs.sql import load_statements
from tests.helpers import collect_multiset, run_sql

STATEMENTS = load_statements()


def assert_matches_statement(spark, job_name, data_dir):
    actual_df = JOBS[job_name](spark, data_dir)
    expected = run_sql(STATEMENTS[job_name], data_dir)
    assert actual_df.columns == expected.column_names
    assert collect_multiset(actual_df) == collect_multiset(expected)
    return expected.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_collection(spark, sample_dir, name):
    assert assert_matches_statement(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_edge_cases_with_half_hour_timezone_offset(spark, configure, odd_dir, name):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert assert_matches_statement(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_empty_tables(spark, empty_dir, name):
    assert_matches_statement(spark, name, empty_dir)
