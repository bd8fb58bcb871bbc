"""Live tables with a few rows per satellite, partitioned by a hash bucket of the satellite ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.reports import pool_volume, build_volume_aggregates
from skyledger.functions.times import HOUR, floor_time, to_micros, micros_between
from skyledger.functions.values import hash_bucket
from skyledger.operators import curation
from skyledger.sources.mutable import MutableTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ledger import Ledger
from skyledger.streaming.runner import LiveTable
from skyledger.telemetry import CLOCK_TOLERANCE, LINK

BUCKETS_SETTING = "spark.skyledger.satelliteBuckets"
_BUCKETS = 16


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, str(_BUCKETS)))


def satellite_bucket(warehouse: Warehouse) -> Column:
    """Return the hash bucket of `satellite_id`.

    Upserts rewrite whole buckets, so a large fleet needs many. The count is fixed per warehouse on first use.
    """
    num_buckets = warehouse.pinned("satellite_buckets", bucket_count(warehouse.spark))
    return hash_bucket("satellite_id", num_buckets).alias("bucket")


class LatestState(LiveTable):
    """The latest reading for each satellite and subsystem.

    The max aggregate is unaffected by duplicates or row order, so no deduplication is needed. Future
    timestamps beyond the clock tolerance are ignored, because they would mask subsequent readings.
    """

    KEY = ("satellite_id", "subsystem")

    def __init__(self, warehouse: Warehouse):
        self._bucket = satellite_bucket(warehouse)
        self.table = MutableTable(
            warehouse,
            "latest_state",
            "satellite_id string, subsystem string, event_ts timestamp, battery_voltage double, "
            "signal_dbm double, ground_station_id string, bucket int",
            "The newest reading of each satellite and subsystem.",
            partition_by=["bucket"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_within_tolerance = micros_between(
            "ingestion_timestamp", "event_ts"
        ) <= to_micros(CLOCK_TOLERANCE)
        latest_df = self._newest(
            curation.valid_rows(batch_df).where(is_within_tolerance)
        )
        self.table.upsert(batch_id, latest_df, self.KEY, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_reading = F.max(
            F.struct("event_ts", "battery_voltage", "signal_dbm", "ground_station_id")
        )
        latest_df = df.groupBy(*self.KEY).agg(latest_reading.alias("newest"))
        return latest_df.select(*self.KEY, "newest.*", self._bucket)


class LiveVolume(LiveTable):
    """The volume report, updated incrementally from each batch's new readings."""

    def __init__(self, warehouse: Warehouse):
        self._bucket = satellite_bucket(warehouse)
        self.ledger = Ledger(warehouse, "live_volume_readings")
        self.table = MutableTable(
            warehouse,
            "live_volume",
            "satellite_id string, ground_station_id string, record_count bigint, first_seen timestamp, "
            "last_seen timestamp, last_changed timestamp, bucket int",
            "Readings per satellite and station, and the ingestion hour that last added one.",
            partition_by=["bucket"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_changed = floor_time(F.max("ingestion_timestamp"), HOUR).alias(
            "last_changed"
        )
        new_readings_df = self.ledger.admit(batch_df, batch_id)
        increments_df = new_readings_df.groupBy(*LINK).agg(
            *build_volume_aggregates(), last_changed, self._bucket
        )
        self.table.upsert(batch_id, increments_df, LINK, self._add_up)

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        return pool_volume(partials_df, F.max("last_changed").alias("last_changed"))
