"""A small fleet dataset covering edge cases. All data, including the corrupt text, is synthetic.

Timestamps lie on a 30-second grid, so gaps fall exactly on every threshold and many rows tie. The data is
skewed: one satellite sends a third of the rows, and one payload has hundreds of duplicates.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 31, 22, 30, tzinfo=UTC)
TICK = timedelta(seconds=30)
TICKS = 300

_TEXT = pa.string()
_NUMBER = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_BRONZE = {
    "satellite_id": _TEXT,
    "event_timestamp": _TEXT,
    "subsystem": _TEXT,
    "ground_station_id": _TEXT,
    "metrics": pa.struct({"battery_voltage": _NUMBER, "signal_dbm": _NUMBER}),
    "ingestion_timestamp": _INSTANT,
    "_source_file": _TEXT,
}
SCHEMAS = {
    "bronze_telemetry": _BRONZE,
    "station_retransmits": _BRONZE,
    "landing_lines": {
        "file_path": _TEXT,
        "line_no": pa.int64(),
        "landed_at": _INSTANT,
        "raw_line": _TEXT,
    },
    "visibility_windows": {
        "window_id": pa.int64(),
        "satellite_id": _TEXT,
        "ground_station_id": _TEXT,
        "rise_ts": _INSTANT,
        "set_ts": _INSTANT,
        "peak_elevation_deg": _NUMBER,
    },
    "satellites": {
        "satellite_id": _TEXT,
        "orbit_plane": _TEXT,
        "plane_slot": pa.int32(),
    },
    "battery_outcomes": {"satellite_id": _TEXT, "failed": pa.bool_()},
    "ground_stations": {"ground_station_id": _TEXT},
}

_SATELLITE_IDS = [
    "SAT-1",
    "SAT-2",
    "SAT-3",
    "SAT-4",
    "SAT-5",
    "sat-1",
    " SAT-1",
    "\t",
    "SAT‑6",
    "SAT-\U0001f6f0",
]
_STATIONS = ["GS-ARVENNOC", "GS-BRISKMOOR", "GS-CALDRYTH"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "  ",
    "\t",
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-03-31",
    "2025-03-31T24:00:00Z",
]


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table as Parquet. Tables not given in `rows` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def bronze_row(
    event_ts: datetime = START,
    volts: float | None = 30.5,
    dbm: float | None = -70.0,
    **overrides,
) -> dict:
    """Build a valid bronze row ingested at its event time, then apply any column overrides."""
    return {
        "satellite_id": "SAT-1",
        "event_timestamp": event_ts.isoformat(),
        "subsystem": "POWER",
        "ground_station_id": "GS-ARVENNOC",
        "metrics": {"battery_voltage": volts, "signal_dbm": dbm},
        "ingestion_timestamp": event_ts,
        "_source_file": "first.json",
    } | overrides


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sent_rows = [
        row for satellite_id in _SATELLITE_IDS for row in _history(rng, satellite_id)
    ]
    bronze = [row for row in sent_rows if rng.random() < 0.93]
    bronze += [_retransmit(rng, row) for row in rng.sample(bronze, 150)]
    bronze += [_retransmit(rng, bronze_row(START + 40 * TICK)) for _ in range(300)]
    bronze += [
        bronze_row(START + 90 * TICK, volts=99.0, _source_file="23:15.json")
    ] * 120
    for year, tick in [(1969, 0), (1970, 0), (1901, 150), (2044, TICKS)]:
        bronze.append(
            bronze_row(
                datetime(year, 1, 1, tzinfo=UTC),
                ingestion_timestamp=START + tick * TICK,
            )
        )
    bronze += [
        bronze_row(START + tick * TICK, satellite_id="SAT-SHY")
        for tick in (0, 20, 41, 200, TICKS - 21)
    ]
    bronze += [
        bronze_row(START + tick * TICK, satellite_id="SAT-LATE")
        for tick in (100, TICKS - 20)
    ]
    rng.shuffle(bronze)
    retransmits = [
        _retransmit(rng, row)
        for row in rng.choices(sent_rows, k=200) + [bronze_row(START + 40 * TICK)] * 40
    ]
    slots = [1, 2, 3, 3, 4, None, 2, 5]
    return {
        "bronze_telemetry": bronze,
        "station_retransmits": retransmits,
        "landing_lines": _landing_lines(rng, bronze[:700]),
        "visibility_windows": [_window(rng, window_id) for window_id in range(220)],
        "satellites": [
            {
                "satellite_id": name,
                "orbit_plane": None if slot == 5 else "PL-1",
                "plane_slot": slot,
            }
            for name, slot in zip(
                [*_SATELLITE_IDS[:7], "SAT-UNHEARD"], slots, strict=True
            )
        ],
        "battery_outcomes": [
            {"satellite_id": name, "failed": rng.choice([True, False, None])}
            for name in _SATELLITE_IDS
        ],
        "ground_stations": [
            {"ground_station_id": name} for name in [*_STATIONS, "GS-UNUSED"]
        ],
    }


def _history(rng: random.Random, satellite_id: str) -> list[dict]:
    """Generate one satellite's rows, with gaps at threshold boundaries and voltage steps, flatlines and spikes."""
    rows, tick, baseline, noise = [], 0, 25.0, 0.0
    while tick < TICKS:
        if rng.random() < 0.04:
            baseline = rng.choice([21.0, 24.9995, 25.25, 27.0, 30.0, 35.0])
            noise = rng.choice([0.0, 0.01, 0.255])
        for _ in range(
            rng.choice([2, 4, 6] if satellite_id == "SAT-1" else [1, 1, 1, 2])
        ):
            volts = (
                baseline + noise * rng.randint(-2, 2)
                if rng.random() < 0.98
                else rng.choice([0.0, 50.0, baseline + 1])
            )
            rows.append(
                _inject_fault(rng, _reading(rng, satellite_id, tick, round(volts, 4)))
            )
        tick += rng.choice([7, 8, 10, 11, 20, 21]) if rng.random() < 0.07 else 1
    return rows


def _reading(rng: random.Random, satellite_id: str, tick: int, volts: float) -> dict:
    event_ts = (
        START + tick * TICK + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, 999]))
    )
    timestamp_variants = [
        event_ts.isoformat(),
        event_ts.isoformat().replace("+00:00", "Z"),
        f" {event_ts:%Y-%m-%d %H:%M:%S.%f}789 ",
        event_ts.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(),
    ]
    outliers = {
        "SAT-3": [math.nan],
        "SAT-4": [math.inf, 1e7],
        "SAT-5": [-math.inf, 0.0001],
    }.get(satellite_id, [None])
    signals = (
        outliers
        if rng.random() < 0.04
        else [-120.0, -100.0, -80.005, -80.0, -70.25, -60.0, -30.0]
    )
    stations = _STATIONS[:2] if 100 < tick < 160 else _STATIONS
    ingested_at = (
        START
        + min(tick + rng.choice([0, 0, 0, 1, 4, 5, 20, 21, 130, -20, -21]), TICKS)
        * TICK
    )
    return bronze_row(
        event_ts,
        volts,
        None if satellite_id == "\t" else rng.choice(signals),
        satellite_id=satellite_id,
        event_timestamp=rng.choice(timestamp_variants),
        subsystem=rng.choice(
            ["POWER", "POWER", "COMMS", "power", "", None, 'TH"É\\RMAL']
        ),
        ground_station_id=rng.choice([*stations, *stations, None, "", "gs-arvennoc"]),
        **_lineage(max(ingested_at, START)),
    )


def _lineage(ingested_at: datetime) -> dict:
    return {
        "ingestion_timestamp": ingested_at,
        "_source_file": f"{ingested_at:%H}:{ingested_at.minute // 5 * 5:02d}.json",
    }


def _inject_fault(rng: random.Random, row: dict) -> dict:
    if rng.random() < 0.03:
        row["satellite_id"] = rng.choice([None, "", "  "])
    if rng.random() < 0.05:
        row["event_timestamp"] = rng.choice(_INVALID_TIMESTAMPS)
    if rng.random() < 0.06:
        volts = rng.choice([None, math.nan, -0.01, 50.01, math.inf])
        row["metrics"] = rng.choice(
            [None, {"battery_voltage": volts, "signal_dbm": None}]
        )
    return row


def _retransmit(rng: random.Random, row: dict) -> dict:
    retransmitted_at = (
        row["ingestion_timestamp"] + rng.choice([0, 0, 1, 2, 20, 120, 121]) * TICK
    )
    return row | _lineage(min(retransmitted_at, START + TICKS * TICK))


def _window(rng: random.Random, window_id: int) -> dict:
    rise_ts = START + rng.randrange(-20, TICKS + 20, 10) * TICK
    edge_case_ends = [None, rise_ts, rise_ts - TICK, datetime(9000, 1, 1, tzinfo=UTC)]
    return {
        "window_id": window_id,
        "satellite_id": rng.choice(
            ["SAT-1", "SAT-1", *_SATELLITE_IDS[:6], "SAT-UNHEARD"]
        ),
        "ground_station_id": rng.choice([*_STATIONS, ""]),
        "rise_ts": rise_ts,
        "set_ts": (
            rng.choice(edge_case_ends)
            if rng.random() < 0.1
            else rise_ts + rng.choice([10, 20, 40]) * TICK
        ),
        "peak_elevation_deg": rng.choice([None, math.nan, 10.0, 45.0, 80.0]),
    }


def _landing_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Generate three batches of landing lines with schema drift: added fields and changing types."""
    added_fields = [
        [{}],
        [
            {"count": 1, "ratio": 2, "mode": 1, "spare": None},
            {"count": 2**40, "ratio": 0.5, "mode": "safe"},
        ],
        [
            {"count": 1.5, "ratio": "high", "flags": []},
            {"Count": True, "pointing": {"roll": 1.5, "locked": None}},
        ],
    ]
    lines = []
    for index, row in enumerate(
        sorted(rows, key=lambda row: row["ingestion_timestamp"])
    ):
        batch_index = 3 * index // len(rows)
        record = {name: row[name] for name in list(_BRONZE)[:5]} | rng.choice(
            added_fields[batch_index]
        )
        if rng.random() < 0.05:
            record |= rng.choice(
                [
                    {"ground_station_id": 901},
                    {"metrics": "off"},
                    {"metrics": {"signal_dbm": "-1"}},
                ]
            )
        text = (
            json.dumps(record, ensure_ascii=rng.random() < 0.5)
            .replace("NaN", "null")
            .replace("Infinity", "99")
        )
        if rng.random() < 0.05:
            text = rng.choice(
                ["", " \t", "{}", "[1]", "link reset", text[:-1], text + " x"]
            )
        subdir = (
            rng.choice(["", "GS-ARVENNOC/", "far away/GS+Ø 100%/"])
            if batch_index
            else ""
        )
        landed_at = START + timedelta(minutes=30 * batch_index + rng.choice([0, 29]))
        path = f"{subdir}{batch_index}.json"
        lines.append(
            {
                "file_path": path,
                "line_no": index + 1,
                "landed_at": landed_at,
                "raw_line": text,
            }
        )
    return lines
