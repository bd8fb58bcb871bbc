"""Tests for the gold reports against manually calculated results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.analytics import reports
from skyledger.functions.values import assign_tier
from skyledger.operators import curation
from skyledger.plans import reports as jobs
from skyledger.telemetry import SIGNAL_TIERS
from tests.awkward_fleet import START, bronze_row
from tests.support import assert_same_rows, create_bronze_df, collect_as_dicts


def _create_readings_df(spark, rows):
    return curation.readings(create_bronze_df(spark, rows))


def test_rolling_window_spans_50_readings_regardless_of_time_gaps(spark):
    rows = [
        bronze_row(START + timedelta(days=i**2), 20.0 if i else 50.0) for i in range(51)
    ]
    monitor_rows = collect_as_dicts(
        reports.voltage_monitor(_create_readings_df(spark, rows)).orderBy("event_ts")
    )
    rolling_means = [row["rolling_avg_voltage"] for row in monitor_rows]
    assert rolling_means[:4] == [50.0, 35.0, 30.0, 27.5]
    assert rolling_means[49:] == [20.6, 20.0]


def test_health_status_uses_decimal_rounded_mean(spark):
    cases = [
        (24.9994, 24.999, "CRITICAL"),
        (24.9995, 25.0, "WARNING"),
        (29.999, 29.999, "WARNING"),
        (30.0, 30.0, "NOMINAL"),
        (1.0005, 1.001, "CRITICAL"),
    ]
    rows = [
        bronze_row(volts=voltage, satellite_id=str(voltage)) for voltage, _, _ in cases
    ]
    monitor_df = reports.voltage_monitor(_create_readings_df(spark, rows))
    assert_same_rows(
        monitor_df.select("battery_voltage", "rolling_avg_voltage", "health_status"),
        cases,
        tolerance=0,
    )


def test_signal_statistics_skip_nulls_and_round_half_away_from_zero(spark):
    signals = {
        "some": [-90.0, -70.0, None],
        "one": [-100.01],
        "none": [None],
        "half": [-60.0, -60.01],
    }
    rows = [
        bronze_row(dbm=dbm, satellite_id=satellite_id)
        for satellite_id, values in signals.items()
        for dbm in values
    ]
    report_df = reports.signal_report(_create_readings_df(spark, rows))
    assert_same_rows(
        report_df.select(
            "satellite_id",
            "reading_count",
            "avg_signal_dbm",
            "signal_stddev",
            "signal_quality",
        ),
        [
            ("some", 3, -80.0, 14.14, "GOOD"),
            ("one", 1, -100.01, None, "POOR"),
            ("none", 1, None, None, "EXCELLENT"),
            ("half", 2, -60.01, 0.01, "GOOD"),
        ],
        tolerance=0,
    )


def test_assign_tier_supports_custom_null_label(spark):
    tier_col = assign_tier(F.lit(None).cast("double"), SIGNAL_TIERS, if_null="UNKNOWN")
    assert spark.range(1).select(tier_col).first()[0] == "UNKNOWN"


def test_alert_report_counts_duplicates_and_blank_but_not_null_satellite_ids(spark):
    quarantine_df = curation.to_quarantine_records(
        create_bronze_df(spark, [bronze_row(satellite_id=s) for s in (None, None, " ")])
    )
    assert_same_rows(
        reports.alert_report(quarantine_df).select(
            "alert_count", "affected_satellites"
        ),
        [(3, 1)],
    )


def test_refresh_overwrites_stored_report(spark, warehouse):
    reports.VOLUME_REPORT.refresh(
        warehouse, _create_readings_df(spark, [bronze_row(satellite_id="SAT-OLD")])
    )
    reports.VOLUME_REPORT.refresh(
        warehouse, _create_readings_df(spark, [bronze_row(satellite_id="SAT-NEW")])
    )
    assert_same_rows(
        warehouse.read(reports.VOLUME_REPORT.name).select("satellite_id"),
        [("SAT-NEW",)],
    )


@pytest.mark.parametrize(
    ("job", "position"),
    [
        (jobs.telemetry_volume_by_station, lambda row: -row["record_count"]),
        (
            jobs.signal_strength_report,
            lambda row: (row["min_signal_dbm"] is not None, row["min_signal_dbm"]),
        ),
        (jobs.subsystem_alert_correlation, lambda row: -row["alert_count"]),
        (jobs.signal_ranking, lambda row: row["weakness_rank"]),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, job, position):
    sort_keys = [position(row) for row in job(spark, awkward_dir).collect()]
    assert len(set(sort_keys)) > 2
    assert sort_keys == sorted(sort_keys)
