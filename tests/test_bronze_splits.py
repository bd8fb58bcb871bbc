"""Test the bronze input split size limit, which bounds per-task memory for aggregations and sorts."""

import pytest

from skyledger.plans.catalog import jobs
from skyledger.session import overridden
from skyledger.sources.dataset import read_bronze

GROUPING_JOBS = [
    "traffic_rollup",
    "fault_audit",
    "voltage_resample",
    "curated_batch",
    "stuck_sensor_runs",
    "watermark_delay_sweep",
]


def test_read_bronze_uses_small_splits_unless_overridden(spark, tmp_path):
    spark.range(0, 8, numPartitions=8).write.parquet(
        str(tmp_path / "bronze_telemetry.parquet")
    )
    # Make each tiny file count as 15 MB, and simulate a cluster with no idle cores.
    large_file_conf = {
        "spark.sql.files.openCostInBytes": "15m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with overridden(
        spark, {**large_file_conf, "spark.sql.files.maxPartitionBytes": "1g"}
    ):
        assert read_bronze(spark, str(tmp_path)).rdd.getNumPartitions() == 1
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert read_bronze(spark, str(tmp_path)).rdd.getNumPartitions() == 3


@pytest.mark.parametrize("job", GROUPING_JOBS)
def test_bronze_grouping_jobs_limit_split_size(spark, small_dir, job):
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    jobs()[job](spark, small_dir)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
