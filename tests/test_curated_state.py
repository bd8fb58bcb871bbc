"""Tests for the curated stream's checkpointed deduplication state."""

from datetime import timedelta

import pytest

from skyledger.sources.dataset import stream_folder
from skyledger.streaming.silver import curated_stream
from skyledger.telemetry import BRONZE_SCHEMA
from tests.awkward_fleet import START, bronze_row
from tests.support import create_bronze_df


@pytest.fixture
def curate(spark, warehouse, tmp_path):
    def ingest_batch(num_rows: int):
        rows = [
            bronze_row(START + timedelta(milliseconds=offset_ms))
            for offset_ms in range(num_rows)
        ]
        create_bronze_df(spark, rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream = curated_stream(
            warehouse, stream_folder(spark, str(tmp_path / "inbox"), BRONZE_SCHEMA)
        )
        stream.catch_up()
        return stream.table.read()

    return ingest_batch


def test_state_size_per_record_is_smaller_than_digest(curate, tmp_path):
    assert (
        curate(5000)
        .where("length(record_hash) = 64")
        .select("record_hash")
        .distinct()
        .count()
        == 5000
    )
    state_dir = tmp_path / "tables" / "progress" / "telemetry_curated" / "state"
    assert (
        0
        < sum(path.stat().st_size for path in state_dir.rglob("*") if path.is_file())
        < 32 * 5000
    )


def test_deduplicates_with_digest_based_state(curate, warehouse):
    warehouse.pinned("state_holds_texts", 0)
    assert [curate(num_rows).count() for num_rows in (2, 3)] == [2, 3]
