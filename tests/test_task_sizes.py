"""Tests that the task count scales with the bronze table size, keeping rows per task bounded."""

import re
from datetime import timedelta

import pytest

from skyledger.plans.catalog import jobs, sql_statements
from skyledger.sources.dataset import TASK_BYTES_SETTING
from tests.awkward_fleet import START, bronze_row, write_tables
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def fleet_dir(tmp_path) -> str:
    rows = [
        bronze_row(START + timedelta(seconds=45 * (step % 150))) for step in range(200)
    ]
    return write_tables(tmp_path, bronze_telemetry=rows)


@pytest.fixture
def session(spark, fleet_dir, tmp_path):
    """Return an isolated session configured to split the bronze table across seven tasks."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        TASK_BYTES_SETTING,
        str((tmp_path / "bronze_telemetry.parquet").stat().st_size // 7 + 1),
    )
    return isolated_session


def test_fault_audit_shuffle_partitions_scale_with_table_size(
    session, fleet_dir, capsys
):
    audit_df = jobs()["fault_audit"](session, fleet_dir)
    audit_df.explain()
    assert set(
        re.findall(r", (\d+)\), ENSURE_REQUIREMENTS", capsys.readouterr().out)
    ) == {"7"}
    assert_same_rows(audit_df, run_sql(fleet_dir, sql_statements()["fault_audit"]))


def test_resampling_sets_advisory_partition_size_unless_already_configured(
    session, fleet_dir
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    resampled_df = jobs()["voltage_resample"](session, fleet_dir)
    assert session.conf.get(conf_key) == "32m"
    assert_same_rows(
        resampled_df, run_sql(fleet_dir, sql_statements()["voltage_resample"])
    )
    session.conf.set(conf_key, "1g")
    jobs()["voltage_resample"](session, fleet_dir)
    assert session.conf.get(conf_key) == "1g"


def test_curation_input_splits_scale_with_table_size(session, fleet_dir):
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    curated_df = jobs()["curated_batch"](session, fleet_dir)
    assert (
        session.read.parquet(
            f"{fleet_dir}/bronze_telemetry.parquet"
        ).rdd.getNumPartitions()
        >= 7
    )
    assert_same_rows(curated_df, run_sql(fleet_dir, sql_statements()["curated_batch"]))
