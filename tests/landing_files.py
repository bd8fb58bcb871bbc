"""Helpers for writing synthetic landing files and checking reports against a full rebuild."""

import json
from datetime import timedelta
from pathlib import Path

from skyledger.analytics.reports import ALERT_REPORT, REPORTS
from skyledger.streaming.medallion import Medallion
from skyledger.telemetry import RECORD_SCHEMA
from tests.awkward_fleet import START, bronze_row
from tests.support import assert_same_rows

TRIGGER_INTERVAL = timedelta(milliseconds=300)


def json_line(minute: int = 0, **overrides) -> str:
    row = bronze_row(START + timedelta(minutes=minute))
    return json.dumps({name: row[name] for name in RECORD_SCHEMA.names} | overrides)


def voltage_line(minute: int, volts: float, **overrides) -> str:
    return json_line(
        minute,
        metrics={"battery_voltage": volts, "signal_dbm": -60.0 - minute},
        **overrides,
    )


def write_landing_file(landing_dir: Path, name: str, *lines: str) -> None:
    (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def assert_reports_match_rebuild(medallion: Medallion) -> None:
    for report in REPORTS:
        silver_df = medallion.read(
            "telemetry_quarantine" if report is ALERT_REPORT else "telemetry_curated"
        )
        assert_same_rows(medallion.read(report.name), report.build(silver_df))
