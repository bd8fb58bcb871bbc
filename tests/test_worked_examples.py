"""Tests for jobs on small boundary-case inputs, with hand-calculated expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from skyledger.plans.catalog import jobs
from tests.awkward_fleet import bronze_row, write_tables
from tests.support import assert_same_rows

STATION = "GS-ARVENNOC"


def timestamp_at(minute: float) -> datetime:
    return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(minutes=minute)


def make_telemetry_row(
    event_minute: float,
    arrival_minute: float | None = None,
    by: str = "SAT-1",
    **overrides,
) -> dict:
    ingestion_ts = timestamp_at(
        event_minute if arrival_minute is None else arrival_minute
    )
    return bronze_row(
        timestamp_at(event_minute),
        satellite_id=by,
        ingestion_timestamp=ingestion_ts,
        **overrides,
    )


def make_visibility_windows(*intervals: tuple) -> list[dict]:
    columns = ("window_id", "satellite_id", "ground_station_id", "rise_ts", "set_ts")
    rows = [
        (
            window_id,
            "SAT-1",
            station,
            timestamp_at(rise_minute),
            set_minute and timestamp_at(set_minute),
        )
        for window_id, (station, rise_minute, set_minute) in enumerate(intervals)
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


EXAMPLES = {
    "arrival_lag_by_station": (
        {
            "bronze_telemetry": [
                make_telemetry_row(0, 10),
                make_telemetry_row(1),
                make_telemetry_row(1, 50),
                make_telemetry_row(2, 13),
                make_telemetry_row(3, 13),
            ]
        },
        [(STATION, 4, 600.0, 660.0, 660.0, 660.0, 1, 1)],
    ),
    "watermark_delay_sweep": (
        {
            "bronze_telemetry": [
                make_telemetry_row(60),
                make_telemetry_row(56, 60),
                *(make_telemetry_row(minute, 61) for minute in (55, 55, 56, 30)),
            ]
        },
        [
            (1, 4, 2, 2, 1),
            (5, 3, 2, 2, 2),
            (10, 1, 1, 3, 3),
            (30, 1, 1, 3, 3),
            (60, 0, 0, 4, 4),
        ],
    ),
    "layer_reconciliation": (
        {
            "bronze_telemetry": [
                make_telemetry_row(55),
                make_telemetry_row(55),
                make_telemetry_row(500, 59, volts=None),
                make_telemetry_row(45, 60),
                make_telemetry_row(46, 60),
                make_telemetry_row(55, 61),
            ]
        },
        [
            (timestamp_at(0), None, 3, 1, 0, 1, 1),
            (timestamp_at(60), timestamp_at(45), 3, 0, 1, 1, 1),
        ],
    ),
    "dropout_incidents": (
        {
            "bronze_telemetry": [
                make_telemetry_row(minute, by=satellite_id)
                for satellite_id, minutes in {
                    "A": (0, 10),
                    "B": (9, 20),
                    "C": (20, 30),
                    "D": (25, 28.5),
                }.items()
                for minute in minutes
            ],
            "satellites": [
                {"satellite_id": satellite_id, "orbit_plane": "P", "plane_slot": slot}
                for slot, satellite_id in enumerate("ABCD")
            ],
        },
        [
            (
                "A",
                timestamp_at(0),
                timestamp_at(10),
                timestamp_at(0),
                "A",
                timestamp_at(20),
                2,
            ),
            (
                "B",
                timestamp_at(9),
                timestamp_at(20),
                timestamp_at(0),
                "A",
                timestamp_at(20),
                2,
            ),
            (
                "C",
                timestamp_at(20),
                timestamp_at(30),
                timestamp_at(20),
                "C",
                timestamp_at(30),
                1,
            ),
        ],
    ),
    "station_outages": (
        {
            "bronze_telemetry": [
                make_telemetry_row(0),
                make_telemetry_row(10),
                make_telemetry_row(19, 21),
                make_telemetry_row(15, 21),
                make_telemetry_row(10, 30),
                make_telemetry_row(12, 15),
            ],
            "station_retransmits": [
                make_telemetry_row(11, 90),
                make_telemetry_row(11, 90),
                make_telemetry_row(21, 90),
            ],
            "ground_stations": [{"ground_station_id": STATION}],
        },
        [(STATION, timestamp_at(10), timestamp_at(21), 2, 2)],
    ),
    "off_schedule_readings": (
        {
            "bronze_telemetry": [
                make_telemetry_row(0),
                make_telemetry_row(10),
                make_telemetry_row(20),
                make_telemetry_row(30, ground_station_id=None),
            ],
            "visibility_windows": make_visibility_windows(
                (STATION, 0, 10), ("GS-2", 5, 20), ("GS-2", 6, 11), (STATION, 0, None)
            ),
        },
        [
            ("SAT-1", timestamp_at(10), "POWER", STATION, -70.0, 1),
            ("SAT-1", timestamp_at(20), "POWER", STATION, -70.0, 0),
        ],
    ),
    "signal_drift_by_station": (
        {
            "bronze_telemetry": [
                make_telemetry_row(minute, dbm=dbm)
                for minute, dbm in {
                    0: -70.0,
                    59: -80.0,
                    60: -70.0,
                    61: -60.0,
                    62: -50.0,
                    63: None,
                    180: -1.0,
                }.items()
            ]
        },
        [(STATION, timestamp_at(60), 3, 2, -60.0, -75.0, 2 / 3)],
    ),
    "voltage_resample": (
        {
            "bronze_telemetry": [
                make_telemetry_row(minute, volts=volts)
                for minute, volts in [
                    (0.5, 20),
                    (0.5, 22),
                    (2.5, 25),
                    (13, 30),
                    (23, 40),
                ]
            ]
        },
        [
            ("SAT-1", timestamp_at(1), 22.0, 120.0),
            ("SAT-1", timestamp_at(2), 24.0, 120.0),
            ("SAT-1", timestamp_at(13), 30.0, 0.0),
            *(
                ("SAT-1", timestamp_at(minute), minute + 17.0, 600.0)
                for minute in range(14, 23)
            ),
            ("SAT-1", timestamp_at(23), 40.0, 0.0),
        ],
    ),
    "voltage_spikes": (
        {
            "bronze_telemetry": [
                make_telemetry_row(minute, by=satellite_id, volts=volts)
                for satellite_id, baseline_count, final_volts in [
                    ("A", 20, 31.5),
                    ("B", 19, 40.0),
                    ("C", 20, 31.0),
                ]
                for minute, volts in enumerate([30.0] * baseline_count + [final_volts])
            ]
        },
        [("A", timestamp_at(20), STATION, 31.5, 30.0, 1.5)],
    ),
    "duplicate_delay_profile": (
        {
            "bronze_telemetry": [
                make_telemetry_row(0, arrival_minute)
                for arrival_minute in (0, 0, 1, 10, 61)
            ]
        },
        [(STATION, 4, 1, 2, 3, 3, 3660.0)],
    ),
    "satellite_clock_offsets": (
        {
            "bronze_telemetry": [
                make_telemetry_row(0, by="A"),
                make_telemetry_row(1.5, 0, by="B"),
                make_telemetry_row(0, 1, by="C"),
                make_telemetry_row(-3000, 0, by="D"),
            ]
        },
        [
            ("A", 1, 0, 0.0, 0.0, "OK"),
            ("B", 1, 0, -90.0, 90.0, "FAST"),
            ("C", 1, 0, 60.0, -60.0, "OK"),
            ("D", 1, 1, None, None, None),
        ],
    ),
    "station_planned_load": (
        {
            "visibility_windows": make_visibility_windows(
                *[
                    (STATION, *interval)
                    for interval in [(0, 10), (5, 20), (10, 30), (15, 15), (70, 80)]
                ]
            )
        },
        [
            (STATION, timestamp_at(0), 3, 2, timestamp_at(5)),
            (STATION, timestamp_at(60), 1, 1, timestamp_at(70)),
        ],
    ),
    "watermark_poisoning_report": (
        {
            "bronze_telemetry": [
                make_telemetry_row(60, 0, by="FAST"),
                make_telemetry_row(1),
                make_telemetry_row(50, 2),
                make_telemetry_row(51, 3),
                make_telemetry_row(-30, 4),
            ]
        },
        [("FAST", 2, 1, timestamp_at(1), timestamp_at(2), 3600.0)],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: jobs()[job](spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(run, job):
    tables, expected = EXAMPLES[job]
    assert_same_rows(run(job, **tables), expected)


def test_signal_outliers_outside_visibility_window_do_not_affect_mean(run):
    rows = [
        make_telemetry_row(-5, dbm=1e30),
        make_telemetry_row(1, dbm=2e6),
        make_telemetry_row(2, dbm=-70.0),
        make_telemetry_row(10, dbm=1e30),
    ]
    coverage_df = run(
        "visibility_coverage",
        bronze_telemetry=rows,
        visibility_windows=make_visibility_windows((STATION, 0, 10)),
    )
    assert_same_rows(coverage_df.select("avg_signal_dbm"), [(999_965.0,)])


def test_signal_bias_split_recovers_offsets_for_chain_of_over_1000_stations(run):
    offsets = {f"GS-{n}": float(n % 7 - 3) for n in range(1_001)}
    rows = [
        make_telemetry_row(
            0, by=f"SAT-{n}", ground_station_id=station, dbm=offsets[station] - 70
        )
        for n in range(1_000)
        for station in (f"GS-{n}", f"GS-{n + 1}")
    ]
    station_rows = [
        {"ground_station_id": station} for station in [*offsets, "GS-UNUSED"]
    ]
    bias_df = run(
        "signal_bias_split", bronze_telemetry=rows, ground_stations=station_rows
    )
    assert_same_rows(
        bias_df.where("kind = 'station'").select("entity_id", "effect_db"),
        offsets.items(),
        tolerance=1e-6,
    )
