"""Tests for warehouse tables: overwrite protection, idempotent writes and failure recovery."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.sources import files
from skyledger.sources.appending import AppendTable, BatchCommitLog
from skyledger.sources.mutable import MutableTable
from skyledger.sources.scratch import IterationStager, scratch_folder, scratch_scope
from skyledger.sources.warehouse import Table, Warehouse, scratch_namespace
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_after,
    get_parquet_mtimes,
)

SCHEMA = "key string, amount long, part int"


def _totals(warehouse: Warehouse) -> MutableTable:
    return MutableTable(
        warehouse, "totals", SCHEMA, "Sums by key.", partition_by=["part"]
    )


def _add(table: MutableTable, change_id: int, *rows: tuple) -> None:
    updates_df = table.spark.createDataFrame(rows, SCHEMA)
    total = F.sum("amount").alias("amount")
    table.upsert(
        change_id, updates_df, ["key"], lambda df: df.groupBy("key", "part").agg(total)
    )


def test_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(ValueError, match="holds other files"):
        Warehouse(spark, str(tmp_path), scratch_namespace())


def test_rejects_catalog_table_with_different_owner(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.full_name("totals"))
    with pytest.raises(ValueError, match="belongs to something else"):
        _totals(warehouse)
    assert warehouse.read("totals").count() == 3


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(warehouse):
    table = _totals(warehouse)
    _add(table, 0, ("a", 1, 1), (None, 1, 2))
    mtimes_before = get_parquet_mtimes(f"{table.folder}/part=1")
    for _ in range(2):
        _add(table, 1, (None, 10, 2), ("c", 10, 3))
    assert_same_rows(table.read(), [("a", 1, 1), (None, 11, 2), ("c", 10, 3)])
    assert get_parquet_mtimes(f"{table.folder}/part=1") == mtimes_before


def test_upsert_retry_after_post_write_failure_does_not_double_count(warehouse):
    table = _totals(warehouse)
    for change_id in range(2):
        with crash_after(Table, "write"):
            _add(table, change_id, ("a", 1, 1))
        _add(table, change_id, ("a", 1, 1))
    assert_same_rows(table.read(), [("a", 2, 1)])


def test_recovers_partition_lost_during_overwrite(warehouse):
    table = _totals(warehouse)
    _add(table, 0, ("a", 1, 1), ("b", 1, 1))
    with mock.patch.object(Table, "write", side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        _add(table, 1, ("a", 5, 1))
    table.clear_partition(1)

    assert table.next_change() == 2
    assert_same_rows(table.read(), [("a", 6, 1), ("b", 1, 1)])


def test_deleting_all_rows_of_a_partition_empties_it(spark, warehouse):
    table = _totals(warehouse)
    _add(table, 0, ("a", 1, 1), ("b", 1, -2))
    table.merge(
        1,
        lambda target_df: (
            target_df.where("key = 'b'").select("key", "part"),
            target_df.limit(0),
        ),
    )
    assert_same_rows(table.read(), [("a", 1, 1)])


def test_new_catalog_discovers_existing_partitions(spark, warehouse):
    _add(_totals(warehouse), 0, ("a", 1, 1))
    reopened_table = _totals(Warehouse(spark, warehouse.folder, scratch_namespace()))
    _add(reopened_table, reopened_table.next_change(), ("a", 1, 1))
    assert_same_rows(reopened_table.read(), [("a", 2, 1)])


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(folder).parent == Path(files.qualify_path(spark, checkpoint_dir))


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_folder = scratch_folder(spark, "test")
    with scratch_scope():
        inner_folder = scratch_folder(spark, "test")
    assert files.exists(spark, outer_folder) and not files.exists(spark, inner_folder)


def test_iteration_stager_keeps_only_latest_result(spark):
    stager = IterationStager(spark)
    first_df = stager.stage(spark.range, 3)
    first_files = first_df.inputFiles()
    second_df = stager.stage(first_df.where, "id > 0")
    assert second_df.count() == 2 and not any(
        files.exists(spark, path) for path in first_files
    )


def test_append_retry_is_idempotent_after_failure_at_any_step(spark, warehouse):
    table = AppendTable(
        warehouse, "log", SCHEMA, "Rows by batch.", partition_by=["part"]
    )
    failure_points = [
        (AppendTable, "arranged"),
        (BatchCommitLog, "write"),
        (files, "move_into"),
        (AppendTable, "add_partitions"),
    ]
    for batch_id, failure_point in enumerate(failure_points):
        batch_df = spark.createDataFrame(
            [("a", batch_id, part) for part in (None, 0, batch_id + 1)], SCHEMA
        )
        with crash_after(*failure_point):
            table.append(batch_id, batch_df)
        table.append(batch_id, batch_df)
        assert table.next_batch() == batch_id + 1
    assert_same_rows(
        table.read(),
        [
            ("a", batch_id, part)
            for batch_id in range(4)
            for part in (None, 0, batch_id + 1)
        ],
    )


def test_compaction_preserves_every_row_exactly_once(spark, warehouse):
    table = AppendTable(
        warehouse, "log", SCHEMA, "Rows by batch.", partition_by=["part"], merge_every=3
    )
    batches = [
        spark.createDataFrame([("a", batch_id, 1)], SCHEMA) for batch_id in range(3)
    ]
    table.append(0, batches[0])
    table.append(1, batches[1])
    with crash_after(Table, "write"):
        table.append(2, batches[2])
    table.append(2, batches[2])
    assert_same_rows(table.read(), [("a", batch_id, 1) for batch_id in range(3)])
    assert len(get_parquet_mtimes(table.folder)) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "test")
