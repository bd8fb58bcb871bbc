"""Tests for small-file compaction during concurrent reads and writes."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.plans import maintenance
from skyledger.session import overridden
from skyledger.sources.compacting import CompactingTable
from skyledger.sources.dataset import stream_folder
from skyledger.sources.files import OwnFolder
from skyledger.streaming.hourly import HourlyReadings
from skyledger.streaming.runner import await_query
from skyledger.telemetry import BRONZE_SCHEMA
from tests.awkward_fleet import START, TICK, bronze_row
from tests.support import (
    assert_same_rows,
    create_bronze_df,
    crash_after,
    get_parquet_mtimes,
    query,
)


def _append_batch(table: CompactingTable, batch_id: int, hours: int = 2) -> None:
    """Append 60 new IDs, distributed round-robin across hourly partitions starting at -1."""
    batch_df = table.spark.range(60 * batch_id, 60 * batch_id + 60).selectExpr(
        "id", f"int(id % {hours} - 1) AS event_hour"
    )
    table.append(
        batch_id,
        range(-1, hours - 1),
        lambda existing_df: batch_df.join(existing_df, "id", "left_anti"),
    )


def _assert_contains_batches(table: CompactingTable, num_batches: int) -> None:
    assert_same_rows(table.read().select("id"), zip(range(60 * num_batches)))


@pytest.fixture
def table(warehouse) -> CompactingTable:
    table = CompactingTable(warehouse, "numbers", "id long", rows_per_file=50)
    for batch_id, hours in enumerate([3, 2, 2, 2, 2]):
        _append_batch(table, batch_id, hours)
    return table


def test_compaction_job_preserves_readings_and_writes_one_file_per_hour(
    spark, awkward_dir
):
    compacted_df = maintenance.stored_table_compaction(spark, awkward_dir)
    expected = query(
        awkward_dir,
        "SELECT payload.*, event_ts, ingestion_timestamp, _source_file FROM readings",
    )
    assert_same_rows(compacted_df.drop("stored_file"), expected)
    hours, file_names = zip(
        *compacted_df.select(epoch_hour("event_ts"), "stored_file")
        .distinct()
        .collect(),
        strict=True,
    )
    assert len(set(hours)) == len(set(file_names)) == len(file_names)
    assert not spark.streams.active


def test_compaction_sizes_files_by_row_count_and_skips_compacted_partitions(table):
    (untouched_file,), snapshot_df = table.read([1]).inputFiles(), table.read()
    assert table.compact() == [-1, 0]
    assert snapshot_df.count() == 300
    table.release_replaced()

    _assert_contains_batches(table, 5)
    file_row_counts_df = table.read().groupBy("event_hour", "stored_file").count()
    for _, file_count, max_rows in (
        file_row_counts_df.groupBy("event_hour")
        .agg(F.count("*"), F.max("count"))
        .collect()
    ):
        assert file_count <= 3 and max_rows <= 100
    assert table.read([1]).inputFiles() == [untouched_file]
    assert len(get_parquet_mtimes(table.folder)) == file_row_counts_df.count()
    assert table.compact() == table.replaced_folders() == []


def test_compacts_small_files_from_single_batch(spark, warehouse):
    table = CompactingTable(warehouse, "numbers", "id long")
    assert table.compact() == [] and table.read().isEmpty()
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}):
        _append_batch(table, 0, hours=1)
    assert table.compact() == [-1]
    assert len(table.read().inputFiles()) == 1
    _assert_contains_batches(table, 1)


def test_no_data_loss_on_interrupted_compaction_or_concurrent_append(table, warehouse):
    with crash_after(OwnFolder, "move_out"):
        table.compact()
    _assert_contains_batches(table, 5)

    restarted_table = CompactingTable(warehouse, "numbers", "id long", rows_per_file=50)
    original_write = restarted_table._write
    with mock.patch.object(
        restarted_table,
        "_write",
        lambda df: _append_batch(table, 5) or original_write(df),
    ):
        assert restarted_table.compact() == [0]
    restarted_table.release_replaced()
    _assert_contains_batches(restarted_table, 6)
    assert len(restarted_table.replaced_folders()) == 10


def test_compaction_does_not_commit_mismatched_rows(table):
    mtimes_before = get_parquet_mtimes(table.folder)
    original_write = table._write
    with mock.patch.object(
        table, "_write", lambda df: original_write(df.replace(60, 61, "id"))
    ):
        with pytest.raises(RuntimeError, match="differ"):
            table.compact()
    table.release_replaced()
    assert get_parquet_mtimes(table.folder) == mtimes_before


def test_stream_resumes_after_partial_commit_and_compaction(spark, warehouse, tmp_path):
    def ingest_batch(*signals: float) -> HourlyReadings:
        rows = [
            bronze_row(START + ticks * TICK, dbm=dbm)
            for dbm in signals
            for ticks in (0, 120)
        ]
        create_bronze_df(spark, rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        readings = HourlyReadings(warehouse)
        await_query(
            readings.start(stream_folder(spark, str(tmp_path / "inbox"), BRONZE_SCHEMA))
        )
        return readings

    table = ingest_batch(-70.0).table
    with crash_after(OwnFolder, "move_out"):
        ingest_batch(-71.0)
    assert len(table.compact()) == 1
    table.release_replaced()
    assert_same_rows(
        ingest_batch(-70.0, -72.0).table.read().select("signal_dbm"),
        zip([-70.0, -71.0, -72.0] * 2),
    )
