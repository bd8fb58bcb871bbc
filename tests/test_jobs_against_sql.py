"""Tests comparing every job that has a SQL equivalent with its reference query in DuckDB."""

import pytest

from skyledger.plans.catalog import jobs, sql_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = sql_statements()


def _assert_job_matches_sql(spark, job_name: str, data_dir: str) -> int:
    result_df = jobs()[job_name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[job_name])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_typical_telemetry(spark, small_dir, name):
    _assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_hot_keys_split(spark, awkward_dir, name):
    assert _assert_job_matches_sql(spark, name, awkward_dir) > 0
