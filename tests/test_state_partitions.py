"""Tests that the state store count does not grow with the shuffle partition count."""

from skyledger.session import overridden
from skyledger.sources.dataset import stream_folder
from skyledger.streaming.silver import curated_stream
from skyledger.telemetry import BRONZE_SCHEMA
from tests.awkward_fleet import START, bronze_row
from tests.support import create_bronze_df


def test_uses_one_state_store_per_core_despite_many_shuffle_partitions(
    spark, warehouse, tmp_path
):
    create_bronze_df(spark, [bronze_row(START)] * 2).write.parquet(
        str(tmp_path / "inbox")
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "20"}):
        stream = curated_stream(
            warehouse, stream_folder(spark, str(tmp_path / "inbox"), BRONZE_SCHEMA)
        )
        stream.catch_up()
    state_store_dirs = list(
        tmp_path.glob("tables/progress/telemetry_curated/state/[0-9]*/[0-9]*")
    )
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert stream.table.read().count() == 1
