"""Tests for row retention in streaming sink tables."""

from datetime import datetime, timedelta

import pytest

from skyledger.sources.replay import ReplayClock
from skyledger.sources.warehouse import Table
from skyledger.streaming.intake import IngestConfig
from skyledger.streaming.medallion import LAYERS, TABLES
from tests.awkward_fleet import START
from tests.landing_files import (
    assert_reports_match_rebuild,
    write_landing_file,
    voltage_line,
)
from tests.support import assert_same_rows, crash_after, get_parquet_mtimes

_ONE_WEEK_RETENTION = dict.fromkeys(LAYERS, timedelta(days=7))


def test_interrupted_expiry_applies_exact_intraday_cutoff_and_ingestion_resumes(
    open_medallion, landing, tmp_path
):
    clock = ReplayClock()
    medallion = open_medallion(intake=IngestConfig(clock))
    second_run_time = START + timedelta(microseconds=1)
    for index, run_time in enumerate(
        [START, second_run_time, START + timedelta(days=1)]
    ):
        clock.now, mtimes_before = run_time, get_parquet_mtimes(tmp_path / "out")
        write_landing_file(
            landing,
            f"{index}.json",
            voltage_line(20 + index, 10.0 * index, fw="a"),
            voltage_line(index, 99.0),
        )
        medallion.run_once()
    new_files = get_parquet_mtimes(tmp_path / "out").items() - mtimes_before.items()
    last_day_files = {
        (path, mtime) for path, mtime in new_files if "ingestion_period" in str(path)
    }

    # A duplicate of an expired reading, a late reading and a new reading.
    write_landing_file(
        landing,
        "3.json",
        voltage_line(20, 0.0),
        voltage_line(12, 5.0),
        voltage_line(23, 30.0),
    )
    clock.now = second_run_time + timedelta(days=7)
    with crash_after(Table, "clear_partition"):
        medallion.expire(retention=_ONE_WEEK_RETENTION)
    medallion = open_medallion(intake=IngestConfig(clock))
    assert medallion.expire(retention=_ONE_WEEK_RETENTION) == dict.fromkeys(LAYERS, 0)
    assert [medallion.read(table).count() for table in TABLES] == [4, 2, 2, 1, 2, 1, 1]
    assert (
        last_day_files
        and last_day_files <= get_parquet_mtimes(tmp_path / "out").items()
    )

    assert medallion.run_once() == 1
    assert [medallion.read(table).count() for table in TABLES] == [7, 2, 3, 1, 3, 1, 1]
    monitor_df = medallion.read("voltage_degradation_monitor")
    assert_same_rows(monitor_df.select("rolling_avg_voltage"), zip([10.0, 15.0, 20.0]))
    assert_same_rows(
        medallion.read("subsystem_alert_correlation").select("first_alert"),
        [(second_run_time,)],
    )
    assert_reports_match_rebuild(medallion)

    clock.now += timedelta(days=8)
    assert medallion.expire(retention=_ONE_WEEK_RETENTION) == {
        "bronze": 7,
        "quarantine": 2,
        "curated": 3,
    }
    assert [medallion.read(table).count() for table in TABLES] == [0] * 7
    assert not any(
        get_parquet_mtimes(tmp_path / "out" / "generation-0" / table)
        for table in LAYERS.values()
    )
    assert "fw" in medallion.read("telemetry_curated").columns
    assert len(list(landing.iterdir())) == 4


def test_expire_rejects_naive_datetime(open_medallion):
    with pytest.raises(ValueError, match="time zone"):
        open_medallion().expire(datetime(2025, 1, 1))
