"""Tests for per-delivery report refreshes, the refresh log and the dashboard pages built from the reports."""

import threading
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq

from skyledger.analytics import pages
from skyledger.sources.landing import land_atomically
from skyledger.sources.replay import ReplayClock
from skyledger.sources.warehouse import Table
from skyledger.streaming.deliveries import DeliveryFlow
from skyledger.streaming.intake import IngestConfig
from tests.awkward_fleet import START
from tests.landing_files import (
    TRIGGER_INTERVAL,
    assert_reports_match_rebuild,
    json_line,
    write_landing_file,
    voltage_line,
)
from tests.support import assert_same_rows, crash_after, get_parquet_mtimes

_QUARTER_HOUR = timedelta(minutes=15)


def test_logs_each_delivery_once_despite_refresh_lag_and_failure(
    spark, open_medallion, landing, tmp_path
):
    clock = ReplayClock()
    refresh_allowed = threading.Event()
    original_refresh = DeliveryFlow.refresh
    medallion = open_medallion(
        by_delivery=True, intake=IngestConfig(clock, _QUARTER_HOUR)
    )
    # The second delivery's new reading falls between the first two and changes the later one's rolling average.
    deliveries = [
        [voltage_line(1, 30.0), voltage_line(3, 30.0), voltage_line(3, 99.0)],
        [voltage_line(2, 24.0), voltage_line(3, 30.0)],
        [""],
    ]
    with mock.patch.object(
        DeliveryFlow,
        "refresh",
        lambda flow: refresh_allowed.wait(600) and original_refresh(flow),
    ):
        pipeline_run = medallion.start(TRIGGER_INTERVAL)
        try:
            for index, lines in enumerate(deliveries):
                clock.now = START + index * _QUARTER_HOUR
                write_landing_file(tmp_path / "upload", f"{index}.json", *lines)
                land_atomically(
                    spark, str(tmp_path / "upload"), str(landing), str(index)
                )
                pipeline_run.close_delivery()
            assert medallion.refresh_log().isEmpty()
            with crash_after(
                Table,
                "write",
                lambda table, df: "monitor" in table.name and df.count() == 3,
            ):
                refresh_allowed.set()
                pipeline_run.processAllAvailable()
        finally:
            refresh_allowed.set()
            pipeline_run.stop()

    medallion = open_medallion()
    medallion.run_once()
    expected = {
        "telemetry_volume_by_station": [(1, 2, 1, 0), (1, 3, 1, 1), (1, 3, 0, 0)],
        "voltage_degradation_monitor": [(2, 2, 2, 0), (3, 3, 2, 1), (3, 3, 0, 0)],
        "signal_strength_report": [(1, 2, 1, 0), (1, 3, 1, 1), (1, 3, 0, 0)],
        "subsystem_alert_correlation": [(1, 1, 1, 0), (1, 1, 0, 0), (1, 1, 0, 0)],
    }
    assert_same_rows(
        medallion.refresh_log(),
        [
            (START + n * _QUARTER_HOUR, name, *row)
            for name, rows in expected.items()
            for n, row in enumerate(rows)
        ],
    )
    assert_reports_match_rebuild(medallion)
    assert_same_rows(
        medallion.read("telemetry_quarantine").select(
            "_source_file", "ingestion_timestamp", "quarantine_timestamp"
        ),
        [("0.json", START, START)],
    )


def test_parquet_statistics_enable_file_skipping_by_satellite(
    open_medallion, landing, tmp_path
):
    write_landing_file(
        landing,
        "1.json",
        *(
            json_line(minute, satellite_id=f"SAT-{n}")
            for minute in range(5)
            for n in range(40)
        ),
    )
    open_medallion(intake=IngestConfig(satellite_ranges=8)).run_once()
    for table in ("telemetry_curated", "voltage_degradation_monitor"):
        file_mtimes = get_parquet_mtimes(tmp_path / "out" / "generation-0" / table)
        satellite_id_stats = [
            pq.read_metadata(path).row_group(0).column(0).statistics
            for path in file_mtimes
        ]
        assert len(satellite_id_stats) == 8
        assert sum(
            stats.min <= "SAT-17" <= stats.max for stats in satellite_id_stats
        ) in (1, 2)


def test_pages_reflect_refresh_without_bronze_or_curated_tables(
    spark, open_medallion, landing, tmp_path
):
    write_landing_file(
        landing,
        "1.json",
        json_line(0, ground_station_id="GS-A", metrics={"battery_voltage": 20.0}),
    )
    medallion = open_medallion()
    medallion.run_once()
    assert medallion.dashboard(["GS-A"])["quality_counters"].first().total_alerts == 0
    write_landing_file(landing, "2.json", voltage_line(1, 99.0, subsystem=None))
    medallion.run_once()
    for table in ("bronze_telemetry", "telemetry_curated"):
        spark.sql(f"DROP TABLE {medallion.namespace}.{table}")
    mtimes_before = get_parquet_mtimes(tmp_path / "out")

    trend = dict.fromkeys(
        ["min_rolling_voltage", "max_rolling_voltage", "last_rolling_voltage"], 20
    )
    ranking = {
        "weakness_rank": 1,
        "min_signal_dbm": None,
        "avg_signal_dbm": None,
        "reading_count": 1,
    }
    breakdown = dict.fromkeys(
        ["alert_count", "subsystem_alerts", "share", "code_rank"], 1
    )
    tiers = {"critical_readings": 1, "warning_readings": 0, "nominal_readings": 0}
    alerts = {
        "total_alerts": 1,
        "subsystems": 0,
        "error_codes": 1,
        "affected_satellites": 1,
    }
    critical = {"battery_voltage": 20, "rolling_avg_voltage": 20}
    expected = {
        ("Fleet Overview", "fleet_heatmap", "SAT-1", None, None): {
            "gs_a": 1,
            "other_stations": 0,
            "total": 1,
        },
        ("Fleet Overview", "fleet_counters", None, None, None): {
            "total_records": 1,
            "satellites": 1,
            "stations": 1,
        },
        ("Battery Health", "battery_trend", "SAT-1", None, START): {
            "readings": 1,
            **trend,
        },
        ("Battery Health", "battery_counters", None, None, None): tiers,
        ("Battery Health", "battery_critical", "SAT-1", "GS-A", START): critical,
        ("Comms Quality", "signal_ranking", "SAT-1", "EXCELLENT", None): ranking,
        (
            "Data Quality",
            "quality_breakdown",
            None,
            "OOB_BATTERY_VOLTAGE",
            None,
        ): breakdown,
        ("Data Quality", "quality_counters", None, None, None): alerts,
    }
    assert_same_rows(
        pages.unpivot_pages(
            pages.build_page_datasets(spark, medallion.namespace, ["GS-A"])
        ),
        [
            (*dimensions, measure, None if value is None else float(value))
            for dimensions, measures in expected.items()
            for measure, value in measures.items()
        ],
    )
    assert get_parquet_mtimes(tmp_path / "out") == mtimes_before
