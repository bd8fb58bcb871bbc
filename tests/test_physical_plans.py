"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from skyledger.plans.catalog import jobs


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_name: str) -> str:
        jobs()[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_validation_filters_are_pushed_down_and_lineage_columns_are_pruned(plan_of):
    plan = plan_of("fleet_heatmap")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(metrics.battery_voltage,50", plan
    )
    assert "_source_file" not in plan and "ingestion_timestamp" not in plan


def test_gap_detection_reads_two_columns(plan_of):
    assert "ReadSchema: struct<satellite_id:string,event_timestamp:string>" in plan_of(
        "dropout_gaps"
    )


def test_deduplicates_before_shuffle_and_parses_timestamps_once_after(plan_of):
    plan = plan_of("fleet_counters")
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Generate")
    )
    assert plan.count("try_cast") == 1


def test_rolling_mean_shuffles_stored_readings_once(plan_of):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of("battery_critical"), re.MULTILINE))
        == 1
    )


@pytest.mark.parametrize(
    "job", ["top_satellites_per_station", "fleet_scorecard", "quarantine_review_sample"]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        "visibility_coverage",
        "station_outages",
        "malformed_line_audit",
        "voltage_resample",
    ],
)
def test_range_joins_and_parsing_avoid_cross_joins_and_python_udfs(plan_of, job):
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan_of(job))
