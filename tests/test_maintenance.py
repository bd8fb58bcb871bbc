"""Tests that maintenance jobs write the expected tables and are idempotent."""

from collections import defaultdict
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.reports import MONITOR_COLUMNS
from skyledger.maintenance import retention, rollback
from skyledger.maintenance.archive import LandingArchive
from skyledger.maintenance.backfill import CuratedStore, MonitorStore, SignalStore
from skyledger.maintenance.dead_letters import DeadLetterQueue
from skyledger.maintenance.satellite_store import SatelliteStore
from skyledger.operators import curation
from skyledger.plans import maintenance
from skyledger.plans.catalog import sql_statements
from skyledger.plans.inputs import NAMESPACE_SETTING, TABLES_SETTING
from skyledger.session import overridden
from skyledger.sources import files
from skyledger.sources.dataset import read_bronze, read_table
from skyledger.sources.replay import restore_files
from skyledger.sources.warehouse import Table
from tests.awkward_fleet import START, bronze_row
from tests.support import (
    assert_same_rows,
    create_bronze_df,
    crash_after,
    get_parquet_mtimes,
    query,
    run_sql,
    collect_as_tuples,
)


@pytest.fixture
def bronze(spark, awkward_dir):
    return read_bronze(spark, awkward_dir)


@pytest.fixture
def resent(spark, awkward_dir):
    return read_table(spark, awkward_dir, "station_retransmits")


def test_retransmit_merge_is_idempotent_after_crash(
    warehouse, awkward_dir, bronze, resent
):
    store = CuratedStore(warehouse)
    store.add(bronze)
    with crash_after(files, "move_into"):
        store.add_retransmits(resent)
    store.add_retransmits(resent)
    store.add_retransmits(resent)
    expected = run_sql(awkward_dir, sql_statements()["retransmit_merge"])
    assert_same_rows(store.read().select(expected.column_names), expected)
    expected_errors = query(
        awkward_dir, "SELECT error_code FROM resent_rows WHERE NOT is_valid"
    )
    assert_same_rows(store.quarantine.read().select("error_code"), expected_errors)


def test_signal_report_upsert_is_idempotent(warehouse, awkward_dir, bronze, resent):
    store = SignalStore(warehouse)
    for batch_df in (bronze, resent.where("subsystem = 'POWER'"), resent):
        store.add(batch_df)
    mtimes_before = get_parquet_mtimes(store.table.folder)
    store.add(resent)
    assert get_parquet_mtimes(store.table.folder) == mtimes_before
    assert_same_rows(
        store.read(), run_sql(awkward_dir, sql_statements()["signal_report_upsert"])
    )


def test_monitor_backfill_matches_full_rebuild(warehouse, awkward_dir, bronze, resent):
    store = MonitorStore(warehouse)
    store.add(bronze)
    store.add(resent)
    assert store.add(resent).isEmpty()
    expected = query(
        awkward_dir,
        f"SELECT {', '.join(MONITOR_COLUMNS)} FROM monitors WHERE reading_set = 'merged'",
    )
    assert_same_rows(store.table.read().select(*MONITOR_COLUMNS), expected)


def test_dead_letter_replay_is_idempotent_and_retains_unrecoverable_rows(
    warehouse, awkward_dir, bronze
):
    dlq = DeadLetterQueue(warehouse)
    dlq.load(bronze.where("subsystem IS NULL"))
    dlq.add(bronze.where("subsystem IS NOT NULL"))
    with crash_after(Table, "write_partition"):
        dlq.replay()
    dlq.replay()
    assert_same_rows(
        dlq.replay(), run_sql(awkward_dir, sql_statements()["quarantine_replay"])
    )
    retained_sql = "SELECT error_code FROM invalid_rows WHERE error_code NOT IN ('MISSING_TIMESTAMP', 'INVALID_TIMESTAMP')"
    assert_same_rows(
        dlq.held.read().select("error_code"), query(awkward_dir, retained_sql)
    )


def test_rollback_matches_rebuild_without_corrupt_files(warehouse, bronze):
    curated_table = rollback.curated_with_lineage(warehouse, bronze)
    outcomes_df = rollback.roll_back_corrupt_files(curated_table, bronze)
    assert set(collect_as_tuples(outcomes_df.select("outcome"))) == {
        ("kept",),
        ("deleted",),
    }
    remaining_df = bronze.join(
        warehouse.read("withdrawn_files"), "_source_file", "left_anti"
    )
    assert_same_rows(
        curated_table.read().drop("event_hour"),
        curation.readings_with_lineage(remaining_df),
    )


def test_retention_uses_exact_cutoff_and_does_not_rewrite_newer_partitions(
    spark, warehouse
):
    ages = [
        timedelta(days=2),
        timedelta(microseconds=1),
        timedelta(0),
        -timedelta(days=2),
    ]
    tables = retention.store_layers_by_date(
        warehouse, create_bronze_df(spark, [bronze_row(START - age) for age in ages])
    )
    latest_day_mtimes = get_parquet_mtimes(
        f"{tables[0].folder}/ingestion_date=2025-04-02"
    )

    def run_retention() -> list[tuple]:
        report_df = retention.apply_retention(tables, START + timedelta(days=30))
        return sorted(
            collect_as_tuples(report_df.groupBy("table_name").sum("rows_removed"))
        )

    assert run_retention() == [("bronze", 2), ("curated", 0)]
    assert run_retention() == [("bronze", 0), ("curated", 0)]
    assert (
        latest_day_mtimes
        and latest_day_mtimes.items() <= get_parquet_mtimes(tables[0].folder).items()
    )
    assert not get_parquet_mtimes(f"{tables[0].folder}/ingestion_date=2025-03-29")


@pytest.mark.parametrize("through_arrow", [True, False])
def test_archive_restores_exact_bytes_and_detects_corruption(
    spark, warehouse, awkward_dir, tmp_path, through_arrow
):
    lines_df = read_table(spark, awkward_dir, "landing_lines")
    archive = LandingArchive(warehouse)
    archive.pack(lines_df)
    with mock.patch(
        "skyledger.sources.replay._arrow_reaches", return_value=through_arrow
    ):
        archive.restore(str(tmp_path / "restored"))

    expected_contents = defaultdict(bytes)
    for path, line in collect_as_tuples(
        lines_df.orderBy("line_no").select("file_path", "raw_line")
    ):
        expected_contents[tmp_path / "restored" / path] += line.encode() + b"\n"
    # Ignore the checksum files that Hadoop's local file system writes alongside each file.
    restored_paths = [
        path
        for path in (tmp_path / "restored").rglob("*")
        if path.is_file() and path.suffix != ".crc"
    ]
    assert {path: path.read_bytes() for path in restored_paths} == expected_contents
    assert len(get_parquet_mtimes(archive.lines.folder)) < len(expected_contents)

    archive.lines.write(
        archive.lines.read().withColumn("raw_line", F.translate("raw_line", "7", "8"))
    )
    with pytest.raises(ValueError, match="disagree"):
        archive.verify()


def test_restore_is_idempotent_and_rejects_overwrites_and_path_traversal(
    spark, tmp_path
):
    def restore(path: str, line: str) -> None:
        lines_df = spark.createDataFrame(
            [(path, 1, line)], "file_path string, line_no long, raw_line string"
        )
        restore_files(lines_df, str(tmp_path))

    restore("a.json", "{}")
    restore("a.json", "{}")
    with pytest.raises(Exception, match="FileExistsError"):
        restore("a.json", "something else")
    with pytest.raises(Exception, match="outside the target folder"):
        restore("../escaped.json", "{}")
    assert (tmp_path / "a.json").read_text() == "{}\n"


def test_satellite_store_overwrite_removes_stale_buckets(spark, warehouse):
    store = SatelliteStore(warehouse)
    for satellite_id in ("SAT-1", "SAT-2"):
        store.write(
            curation.readings(
                create_bronze_df(spark, [bronze_row(satellite_id=satellite_id)])
            )
        )
    assert collect_as_tuples(
        store.lookup(["SAT-1", "SAT-2"]).select("satellite_id")
    ) == [("SAT-2",)]


def test_satellite_lookup_returns_all_readings_and_prunes_partitions(
    spark, awkward_dir, capsys
):
    result_df = maintenance.satellite_partitioned_store(spark, awkward_dir)
    expected_sql = "SELECT payload.*, event_ts FROM readings WHERE satellite_id IN ('SAT-1', 'SAT-LATE')"
    assert_same_rows(result_df, query(awkward_dir, expected_sql))
    result_df.explain("formatted")
    assert "PartitionFilters: [bucket" in capsys.readouterr().out


def test_incremental_archiving_preserves_existing_files_in_same_hour(
    spark, warehouse, tmp_path
):
    archive = LandingArchive(warehouse)
    schema = "file_path string, line_no long, landed_at timestamp, raw_line string"
    for names in ("a", "bc", "b"):
        archive.pack(
            spark.createDataFrame(
                [(f"{name}.json", 1, START, name) for name in names], schema
            )
        )
    assert archive.verify().count() == 3
    archive.restore(str(tmp_path / "restored"))
    assert [(tmp_path / "restored" / f"{name}.json").read_text() for name in "abc"] == [
        "a\n",
        "b\n",
        "c\n",
    ]


@pytest.fixture
def grow_and_run(spark, warehouse, tmp_path):
    """Return a function that appends bronze rows and runs a job, persisting its tables between runs."""

    def append_and_run(job, *rows: dict) -> list[tuple]:
        create_bronze_df(spark, list(rows)).write.mode("append").parquet(
            str(tmp_path / "bronze_telemetry.parquet")
        )
        with overridden(
            spark,
            {TABLES_SETTING: warehouse.folder, NAMESPACE_SETTING: warehouse.namespace},
        ):
            return collect_as_tuples(job(spark, str(tmp_path)))

    return append_and_run


def test_resumed_replay_processes_new_rows(grow_and_run, warehouse):
    null_timestamp_row = bronze_row(event_timestamp=None)
    null_voltage_row = bronze_row(volts=None)
    assert [
        row[-1]
        for row in grow_and_run(
            maintenance.quarantine_replay, null_timestamp_row, null_voltage_row
        )
    ] == [1]
    assert [
        row[-1]
        for row in grow_and_run(
            maintenance.quarantine_replay, null_timestamp_row, null_voltage_row
        )
    ] == [2]
    assert warehouse.read("dead_letters").count() == 2


def test_resumed_rollback_matches_fresh_run(grow_and_run, warehouse):
    grow_and_run(
        maintenance.source_file_rollback, bronze_row(dbm=-1.0), bronze_row(volts=None)
    )
    assert warehouse.read("curated_with_lineage").isEmpty()
    grow_and_run(
        maintenance.source_file_rollback, bronze_row(dbm=-2.0), bronze_row(dbm=-1.0)
    )
    assert_same_rows(
        warehouse.read("curated_with_lineage").select("signal_dbm", "copies"),
        [(-1.0, 2), (-2.0, 1)],
    )


def test_resumed_retention_adds_new_rows_without_restoring_expired_rows(grow_and_run):
    now = maintenance.RETENTION_RUN_TIME
    valid_row = bronze_row(now)
    invalid_row = bronze_row(now, volts=None)
    grow_and_run(
        maintenance.retention_expiry,
        bronze_row(now - timedelta(days=91)),
        valid_row,
        invalid_row,
    )
    counts = grow_and_run(
        maintenance.retention_expiry, valid_row, invalid_row, bronze_row(now, dbm=-1.0)
    )
    expected = [("bronze", 5), ("quarantine", 2), ("curated", 2)]
    assert_same_rows(
        counts,
        [(layer, now.date(), row_count, row_count, 0) for layer, row_count in expected],
    )
