"""Tests for ingesting landing files into the seven medallion tables. Valid and malformed lines are all synthetic."""

import json
import threading
from collections import Counter
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest

from skyledger.analytics import raw_lines, reports
from skyledger.plans import ingestion
from skyledger.plans.catalog import jobs
from skyledger.plans.reports import HEATMAP_STATIONS
from skyledger.sources import files
from skyledger.sources import landing as landing_module
from skyledger.sources.appending import BatchCommitLog
from skyledger.sources.landing import OVERFLOW, parse_lines
from skyledger.sources.warehouse import Table
from skyledger.streaming.bronze import BronzeIngest
from skyledger.streaming.gold import ReadingReports
from skyledger.streaming.medallion import TABLES
from skyledger.telemetry import METRICS, PAYLOAD, RECORD_SCHEMA, TEXT_FIELDS
from tests.awkward_fleet import START
from tests.landing_files import (
    TRIGGER_INTERVAL,
    assert_reports_match_rebuild,
    json_line,
    write_landing_file,
)
from tests.support import (
    assert_same_rows,
    crash_after,
    get_parquet_mtimes,
    query,
    collect_as_dicts,
    collect_as_tuples,
)


def _parse_line_reference(line: str) -> tuple:
    try:
        record = json.loads(line)
    except ValueError:
        record = None
    record = record if isinstance(record, dict) else {}
    metrics = record["metrics"] if isinstance(record.get("metrics"), dict) else {}
    text_values = [record.get(name) for name in TEXT_FIELDS]
    return (
        *[
            value if value is None or isinstance(value, str) else json.dumps(value)
            for value in text_values
        ],
        *[
            float(metrics[name]) if type(metrics.get(name)) in (int, float) else None
            for name in METRICS
        ],
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_bronze_matches_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = collect_as_tuples(
        query(data_dir, "SELECT raw_line, file_path FROM landing_lines")
    )
    bronze_df = ingestion.bronze_ingest(spark, data_dir).where(
        "ingestion_timestamp IS NOT NULL"
    )
    expected = [
        (*_parse_line_reference(line), path)
        for line, path in lines
        if line.strip(" \t")
    ]
    assert_same_rows(bronze_df.select(*PAYLOAD, "_source_file"), expected, tolerance=0)


INVALID_JSON_OBJECTS = [
    "{'subsystem': 1}",
    '{"subsystem": "x", "a": NaN}',
    '{"subsystem": "x", "a": 01}',
    '{"subsystem": "x",}',
    '{"subsystem": "x"} {}',
    '{"subsystem": "x"},{}',
    '{"subsystem": "x"}]',
    '{"subsystem": "x"}]}',
    '{"subsystem": "x", "metrics": {"signal_dbm": 1}',
    '[{"subsystem": "x"}]',
    "null",
    '""',
    "7",
]


def test_bronze_nulls_malformed_lines_and_partially_parses_type_mismatches(spark):
    expected = dict.fromkeys(INVALID_JSON_OBJECTS, (None, None, None)) | {
        '{"subsystem": "x", "subsystem": 2.0, "metrics": {"signal_dbm": 1, "signal_dbm": 2e0}}': (
            "2.0",
            None,
            2.0,
        ),
        '{"metrics": {"battery_voltage": "NaN", "signal_dbm": -1}, "subsystem": "\\u00c9"}': (
            "É",
            None,
            -1.0,
        ),
        '{"metrics": {"battery_voltage": 1, "battery_voltage": "", "signal_dbm": [1]}}': (
            None,
            None,
            None,
        ),
        '{"metrics": [{"signal_dbm": 1}], "subsystem": true, "Subsystem": "y"}': (
            "true",
            None,
            None,
        ),
    }
    lines_df = spark.createDataFrame(
        [(line, line) for line in expected], "raw_line string, _source_file string"
    )
    parsed_df = parse_lines(lines_df, RECORD_SCHEMA).select(
        "_source_file", "subsystem", "metrics.*"
    )
    assert {row[0]: row[1:] for row in collect_as_tuples(parsed_df)} == expected


def test_schema_validation_requires_single_strict_json_object(spark):
    expected = [(line, "NOT_AN_OBJECT", None) for line in INVALID_JSON_OBJECTS] + [
        ('{"subsystem": "x", "subsystem": 1}', "WRONG_TYPE", "subsystem"),
        (
            '{"metrics": {"signal_dbm": "NaN"}, "satellite_id": []}',
            "WRONG_TYPE",
            "satellite_id|metrics.signal_dbm",
        ),
    ]
    valid_lines = [
        ' \t{"subsystem": 1, "subsystem": "x"} ',
        '{"Subsystem": 1}',
        '{"metrics": {"signal_dbm": 1e3}}',
        "\t",
    ]
    lines = [
        ("a.json", 1, line) for line in [*valid_lines, *(row[0] for row in expected)]
    ]
    violations_df = raw_lines.find_schema_violations(
        spark.createDataFrame(lines, "file_path string, line_no long, raw_line string")
    )
    assert_same_rows(
        violations_df.select("raw_line", "problem", "bad_fields"), expected
    )


def test_infers_types_from_first_delivery_and_nulls_later_mismatches(
    warehouse, landing
):
    first_line = '{"n": 1, "x": 1.0, "big": 9223372036854775808, "mix": 1, "list": [1], "box": {"a": 1.5, "A": 2}}'
    write_landing_file(
        landing,
        "1.json",
        first_line,
        '{"mix": "a", "later": null, "bag": {}, "subsystem": {"b": 1.0, "a": true}}',
    )
    BronzeIngest(warehouse, str(landing)).catch_up()
    later_line = '{"n": 1.5, "x": 2, "mix": [1], "list": [2, 2.5], "box": [], "bag": {"k": 1}, "later": false}'
    write_landing_file(landing, "new/2.json", later_line)
    bronze_df = BronzeIngest(warehouse, str(landing)).catch_up()

    assert_same_rows(
        bronze_df.select(
            "subsystem",
            "n",
            "x",
            "big",
            "mix",
            "list",
            "box",
            "bag",
            "later",
            "_source_file",
        ),
        [
            (
                None,
                1,
                1.0,
                2.0**63,
                "1",
                [1],
                {"A": 2, "a_": 1.5},
                None,
                None,
                "1.json",
            ),
            (
                '{"b":1.0,"a":true}',
                None,
                None,
                None,
                "a",
                None,
                None,
                [],
                None,
                "1.json",
            ),
            (
                None,
                None,
                2.0,
                None,
                "[1]",
                [2, None],
                None,
                [("k", "1")],
                False,
                "new/2.json",
            ),
        ],
    )


def test_schema_evolution_adds_sanitized_columns_to_silver_but_not_gold(
    open_medallion, landing
):
    write_landing_file(landing, "1.json", json_line(0), json_line(1, satellite_id=None))
    open_medallion().run_once()
    fields = {
        "fw": "a",
        "FW": "b",
        "event_ts": "c",
        "Subsystem": "d",
        "a.b `c`": "e",
        "json": "f",
        "it's {x}?": "g",
    }
    write_landing_file(
        landing,
        "2.json",
        json_line(0, **fields),
        json_line(2, **fields),
        json_line(3, satellite_id=None, **fields),
    )
    medallion = open_medallion()
    medallion.run_once()

    for table in ("telemetry_curated", "telemetry_quarantine"):
        rows = collect_as_dicts(medallion.read(table).orderBy("event_timestamp"))
        new_column_values = [
            [row[field.name] for field in medallion.fields()[len(RECORD_SCHEMA) :]]
            for row in rows
        ]
        assert [Counter(values) for values in new_column_values] == [
            Counter([None] * 7),
            Counter("abcdefg"),
        ]
    assert len(medallion.read("voltage_degradation_monitor").columns) == 6


def test_runs_resume_and_full_refresh_recovers_late_rows(
    spark, open_medallion, landing, tmp_path
):
    write_landing_file(landing, "1.json", json_line(0), json_line(0), json_line(40))
    assert open_medallion().run_once() == 0
    write_landing_file(
        landing,
        "2.json",
        json_line(40),
        json_line(31),
        json_line(30),
        json_line(5),
        json_line(5, metrics=None),
    )
    assert open_medallion().run_once() == 2

    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    medallion = open_medallion()
    assert medallion.run_once() == 0
    assert get_parquet_mtimes(tmp_path / "out") == mtimes_before
    assert [medallion.read(table).count() for table in TABLES] == [8, 1, 3, 1, 3, 1, 1]
    assert collect_as_tuples(
        medallion.late_rows().orderBy("batch_id").select("late_rows")
    ) == [(0,), (2,)]

    with crash_after(BatchCommitLog, "write"):
        medallion.full_refresh()
    assert [
        spark.table(f"{medallion.namespace}.{table}").count() for table in TABLES
    ] == [8, 1, 3, 1, 3, 1, 1]
    assert open_medallion().read("telemetry_curated").count() == 3

    medallion.full_refresh()
    assert [medallion.read(table).count() for table in TABLES] == [8, 1, 5, 1, 5, 1, 1]
    assert all(
        table.description
        for table in spark.catalog.listTables(medallion.namespace)
        if not table.isTemporary
    )


def test_failures_propagate_without_data_loss_or_duplicates(
    spark, open_medallion, landing
):
    write_landing_file(
        landing,
        "1.json",
        json_line(0, firmware="v2"),
        json_line(0),
        json_line(1),
        json_line(2, metrics=None),
    )
    curated_failure = (
        files,
        "move_into",
        lambda *args: "telemetry_curated" in args[-1],
    )
    for failure in [
        (BatchCommitLog, "write"),
        curated_failure,
        (Table, "write", lambda table, _: "monitor" in table.name),
    ]:
        with crash_after(*failure):
            open_medallion(refresh_reports=failure is not curated_failure).start(
                TRIGGER_INTERVAL
            ).awaitTermination(timeout=300)
        assert not spark.streams.active
    medallion = open_medallion()
    medallion.run_once()
    assert [medallion.read(table).count() for table in TABLES] == [4, 1, 2, 1, 2, 1, 1]


def test_empty_landing_folder_creates_empty_tables(open_medallion):
    medallion = open_medallion()
    medallion.full_refresh()
    assert_same_rows(
        medallion.inventory().select("table_name", "records"),
        [(table, 0) for table in TABLES],
    )


def test_continuous_run_counts_alerts_exactly_once_across_shutdown(spark, small_dir):
    report_df = ingestion.medallion_continuous_run(spark, small_dir).where(
        "first_alert <= last_alert"
    )
    reference_sql = "SELECT subsystem, error_code, count(*), count(DISTINCT satellite_id) FROM landed_rows"
    assert_same_rows(
        report_df.drop("first_alert", "last_alert"),
        query(small_dir, f"{reference_sql} WHERE NOT is_valid GROUP BY ALL"),
    )
    assert not spark.streams.active


def test_wide_record_uses_overflow_column_without_blocking_ingestion(
    warehouse, landing
):
    extra_fields = {f"k{index}": index for index in range(2_500)}
    write_landing_file(
        landing, "1.json", json_line(0, **extra_fields), json_line(1, firmware="v2")
    )
    BronzeIngest(warehouse, str(landing)).catch_up()
    write_landing_file(landing, "2.json", json_line(2, later=True, _overflow="its own"))
    rows = collect_as_dicts(
        BronzeIngest(warehouse, str(landing)).catch_up().orderBy("event_timestamp")
    )
    assert [json.loads(row[OVERFLOW] or "null") for row in rows] == [
        extra_fields,
        None,
        None,
    ]
    actual = [
        (row["satellite_id"], row["firmware"], row["later"], row["_overflow_"])
        for row in rows
    ]
    assert actual == [
        ("SAT-1", None, None, None),
        ("SAT-1", "v2", None, None),
        ("SAT-1", None, True, "its own"),
    ]


def test_column_limit_prioritizes_most_frequent_fields(warehouse, landing, monkeypatch):
    monkeypatch.setattr(landing_module, "MAX_COLUMNS", len(RECORD_SCHEMA) + 1)
    write_landing_file(landing, "1.json", '{"a": [1]}', '{"b": 2}', '{"b": 3}')
    bronze_df = BronzeIngest(warehouse, str(landing)).catch_up()
    assert_same_rows(
        bronze_df.select("b", OVERFLOW), [(None, '{"a":[1]}'), (2, None), (3, None)]
    )


def test_ingests_hidden_files_with_original_names(spark, tmp_path):
    paths = [
        "_b.json",
        ".c.json",
        "_GS/d.json",
        "GS/e._COPYING_",
        "unhidden~f~",
        "plain.json",
    ]
    schema = "file_path string, line_no long, landed_at timestamp, raw_line string"
    lines_df = spark.createDataFrame([(path, 1, START, "{}") for path in paths], schema)
    lines_df.write.parquet(str(tmp_path / "landing_lines.parquet"))
    assert_same_rows(
        ingestion.bronze_ingest(spark, str(tmp_path)).select("_source_file"), zip(paths)
    )


def test_field_profile_counts_duplicate_path_once_per_line(spark):
    profile_df = raw_lines.profile_json_fields(
        spark.createDataFrame([('{"a.b": 1, "a": {"b": 2}}',)], "raw_line string")
    )
    assert_same_rows(
        profile_df.select("field_path", "kind", "present_lines"),
        [("a", "struct", 1), ("a.b", "bigint", 1)],
    )


def _make_reading_json(minute: int, satellite_id: str) -> str:
    metrics = {
        "battery_voltage": 20.0 + minute * 7 % 11,
        "signal_dbm": -60.0 - minute % 37,
    }
    return json_line(minute, satellite_id=satellite_id, metrics=metrics)


def test_reports_update_after_incremental_loads_and_expiry(
    spark, open_medallion, landing, tmp_path
):
    # Window frames that fill with a lookback of two hours, several days or the full history, and one that never fills.
    history_minutes = {
        "steady": range(9_700, 10_000),
        "sparse": range(7_000, 10_000, 45),
        "returning": range(60),
        "new": [],
    }
    write_landing_file(
        landing,
        "1.json",
        *(
            _make_reading_json(m, name)
            for name, minutes in history_minutes.items()
            for m in minutes
        ),
        json_line(metrics=None),
    )
    medallion = open_medallion()
    medallion.run_once()
    monitor_mtimes = get_parquet_mtimes(
        tmp_path / "out" / "generation-0" / reports.VOLTAGE_REPORT.name
    )
    invalid_lines = [
        json_line(metrics=None),
        json_line(metrics=None, satellite_id="new"),
    ]
    write_landing_file(
        landing,
        "2.json",
        *(
            _make_reading_json(m, name)
            for name in history_minutes
            for m in (9_995, 10_030)
        ),
        *invalid_lines,
    )
    medallion.run_once()

    assert (
        len(monitor_mtimes.items() - get_parquet_mtimes(tmp_path / "out").items())
        == 1
        < len(monitor_mtimes)
    )
    assert_reports_match_rebuild(medallion)
    medallion.read("bronze_telemetry").write.parquet(
        str(tmp_path / "bronze_telemetry.parquet")
    )
    for name, dataset_df in medallion.dashboard(HEATMAP_STATIONS).items():
        assert_same_rows(dataset_df, jobs()[name](spark, str(tmp_path)))

    expired_counts = medallion.expire(datetime.now(UTC) + timedelta(days=32))
    assert [layer for layer, row_count in expired_counts.items() if row_count] == [
        "bronze"
    ]
    medallion.expire(datetime.now(UTC) + timedelta(days=92))
    write_landing_file(
        landing,
        "3.json",
        _make_reading_json(10_031, "steady"),
        _make_reading_json(10_030, "steady"),
    )
    medallion.run_once()
    assert [medallion.read(table).count() for table in TABLES] == [2, 0, 1, 1, 1, 1, 0]
    assert_reports_match_rebuild(medallion)


def test_streams_restart_only_on_schema_change_and_do_not_block_on_reports(
    open_medallion, landing
):
    medallion = open_medallion()
    reports_allowed = threading.Event()
    silver_run_ids = []
    with mock.patch.object(
        ReadingReports, "apply", lambda *_: reports_allowed.wait(600)
    ):
        pipeline_run = medallion.start(TRIGGER_INTERVAL)
        try:
            for minute, fields in enumerate([{}, {}, {"firmware": "v2"}]):
                write_landing_file(landing, "_upload", json_line(minute, **fields))
                (landing / "_upload").rename(landing / f"{minute}.json")
                for query_index in range(3):
                    pipeline_run.queries[query_index].processAllAvailable()
                silver_run_ids.append(pipeline_run.queries[2].runId)
            reports_allowed.set()
            pipeline_run.processAllAvailable()
        finally:
            reports_allowed.set()
            pipeline_run.stop()
    assert silver_run_ids[0] == silver_run_ids[1] != silver_run_ids[2]
    assert_same_rows(
        medallion.read("telemetry_curated").select("firmware"),
        [(None,), (None,), ("v2",)],
    )
