"""Tests that jobs avoid unnecessary shuffles and copies of their readings."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame
from skyledger.maintenance import rollback
from skyledger.maintenance.backfill import MonitorStore
from skyledger.operators.bloom import bloom_filtered_join
from skyledger.operators.joins import BROADCAST_BYTES_SETTING
from skyledger.session import overridden
from skyledger.sources import warehouse as tables
from skyledger.sources.dataset import read_table
from skyledger.streaming.ledger import LateAcceptingCuration
from skyledger.streaming.upserts import LiveVolume
from tests.support import assert_same_rows

NUM_READINGS = 24_000


@pytest.fixture
def busy_hour(spark) -> DataFrame:
    """Return bronze rows for two satellites, all in event hour 5."""
    return spark.range(NUM_READINGS).selectExpr(
        "concat('SAT-', id % 2) AS satellite_id",
        "format_string('1970-01-01T05:00:00.%06dZ', id) AS event_timestamp",
        "'POWER' AS subsystem",
        "'GS-1' AS ground_station_id",
        "named_struct('battery_voltage', 30D, 'signal_dbm', -70D) AS metrics",
        "timestamp'1970-01-01 05:01:00Z' AS ingestion_timestamp",
        "'a.json' AS _source_file",
    )


@pytest.fixture
def unshuffled_hours():
    """Yield a function that lists the partitions of each write so far that skipped the shuffle."""
    with mock.patch.object(tables, "packed", wraps=tables.packed) as packed_spy:
        yield lambda: [call.args[2] for call in packed_spy.call_args_list]


def test_live_volume_writes_hot_partition_without_shuffle(
    warehouse, busy_hour, unshuffled_hours
):
    volume = LiveVolume(warehouse)
    volume.apply(busy_hour.limit(10), 0)
    volume.apply(busy_hour, 1)
    assert unshuffled_hours() == [[5]]
    assert_same_rows(volume.read().select("record_count"), [(NUM_READINGS // 2,)] * 2)


def test_monitor_backfill_writes_hot_partition_without_shuffle(
    warehouse, busy_hour, unshuffled_hours
):
    store = MonitorStore(warehouse)
    is_first = busy_hour.event_timestamp.endswith(".000000Z")
    store.add(busy_hour.where(~is_first))
    assert store.add(busy_hour.where(is_first)).count() == 50
    assert unshuffled_hours() == [[5]] * 3
    assert store.table.read().count() == NUM_READINGS


def test_late_accepting_curation_writes_hot_partition_without_shuffle(
    warehouse, busy_hour, unshuffled_hours
):
    curation = LateAcceptingCuration(warehouse)
    curation.apply(busy_hour, 0)
    assert unshuffled_hours() == [[5]]
    assert curation.read().count() == NUM_READINGS


def test_curated_with_lineage_writes_hot_partition_without_shuffle(
    warehouse, busy_hour, unshuffled_hours
):
    assert (
        rollback.curated_with_lineage(warehouse, busy_hour).read().count()
        == NUM_READINGS
    )
    assert unshuffled_hours() == [[5]]


def test_bloom_filtered_join_returns_exact_results(spark):
    facts_df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    lookup_df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    with overridden(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert_same_rows(
            bloom_filtered_join(facts_df, lookup_df, ["key"], "left_semi").drop("key"),
            zip(range(1000)),
        )
        assert_same_rows(
            bloom_filtered_join(facts_df, lookup_df, ["key"], "left_anti").drop("key"),
            zip(range(1000, 20_000)),
        )
