"""Live tables of windowed aggregates, partitioned by hour so a batch rewrites only the affected partitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour, floor_time, shift_timestamp
from skyledger.operators import curation
from skyledger.operators.joins import distinct_values
from skyledger.sources.mutable import MutableTable
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.streaming.ledger import Ledger
from skyledger.streaming.runner import LiveTable
from skyledger.telemetry import CRITICAL_VOLTS

_STATION_WINDOW = ("ground_station_id", "window_start")
_SATELLITE_WINDOW = ("satellite_id", "window_start")


class QuarantineRate(LiveTable):
    """Total and invalid row counts per station and five-minute ingestion window, with an alarm on error spikes."""

    WINDOW = timedelta(minutes=5)
    ALARM_MIN_ROWS = 10
    ALARM_SHARE = 0.25

    def __init__(self, warehouse: Warehouse):
        self.table = MutableTable(
            warehouse,
            "quarantine_rate",
            "ground_station_id string, window_start timestamp, row_count bigint, invalid_rows bigint, "
            "alarm boolean, window_hour int",
            "Throughput and invalid rows of each station in five-minute windows.",
            partition_by=["window_hour"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = curation.parse_bronze(batch_df).select(
            "ground_station_id",
            floor_time("ingestion_timestamp", self.WINDOW).alias("window_start"),
            F.lit(1).alias("row_count"),
            (~curation.is_valid()).cast("int").alias("invalid_rows"),
        )
        self.table.upsert(
            batch_id, self._add_up(counts_df), _STATION_WINDOW, self._add_up
        )

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        row_count = F.sum("row_count")
        invalid_count = F.sum("invalid_rows")
        return counts_df.groupBy(*_STATION_WINDOW).agg(
            row_count.alias("row_count"),
            invalid_count.alias("invalid_rows"),
            (
                (row_count >= self.ALARM_MIN_ROWS)
                & (invalid_count > row_count * self.ALARM_SHARE)
            ).alias("alarm"),
            epoch_hour("window_start").alias("window_hour"),
        )


class SlidingSignal(LiveTable):
    """Signal statistics per satellite over 15-minute event-time windows that slide every five minutes."""

    WINDOW = timedelta(minutes=15)
    SLIDE = timedelta(minutes=5)

    def __init__(self, warehouse: Warehouse):
        self.ledger = Ledger(warehouse, "sliding_signal_readings")
        self.table = MutableTable(
            warehouse,
            "sliding_signal",
            "satellite_id string, window_start timestamp, signal_count bigint, min_signal_dbm double, "
            "avg_signal_dbm double, signal_sum double, window_hour int",
            "Signal statistics of each satellite over sliding windows.",
            partition_by=["window_hour"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into panes to avoid exploding every reading into its overlapping windows.
        panes_df = (
            self.ledger.admit(batch_df, batch_id)
            .where(F.col("signal_dbm").isNotNull())
            .groupBy("satellite_id", floor_time("event_ts", self.SLIDE).alias("pane"))
            .agg(
                F.count("*").alias("signal_count"),
                F.min("signal_dbm").alias("min_signal_dbm"),
                F.sum("signal_dbm").alias("signal_sum"),
            )
        )
        window_starts = F.array(
            *[
                shift_timestamp("pane", -i * self.SLIDE)
                for i in range(self.WINDOW // self.SLIDE)
            ]
        )
        windows_df = self._add_up(
            panes_df.withColumn("window_start", F.explode(window_starts))
        )
        self.table.upsert(batch_id, windows_df, _SATELLITE_WINDOW, self._add_up)

    def read(self) -> DataFrame:
        return super().read().drop("signal_sum")

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*_SATELLITE_WINDOW).agg(
            F.sum("signal_count").alias("signal_count"),
            F.min("min_signal_dbm").alias("min_signal_dbm"),
            (F.sum("signal_sum") / F.sum("signal_count")).alias("avg_signal_dbm"),
            F.sum("signal_sum").alias("signal_sum"),
            epoch_hour("window_start").alias("window_hour"),
        )


class PlaneHealth(LiveTable):
    """Battery metrics per orbit plane and 15-minute event-time window.

    Distinct satellite counts are not additive, so the state holds one row per satellite and window.
    """

    WINDOW = timedelta(minutes=15)

    def __init__(self, warehouse: Warehouse, satellites: DataFrame):
        self.planes = satellites.select("satellite_id", "orbit_plane")
        self.ledger = Ledger(warehouse, "plane_health_readings")
        self.members = MutableTable(
            warehouse,
            "plane_health_members",
            "satellite_id string, window_start timestamp, readings bigint, volts double, lowest double, "
            "window_hour int",
            "Voltage totals of each satellite per quarter hour.",
            quality="silver",
            partition_by=["window_hour"],
        )
        self.table = Table(
            warehouse,
            "plane_health",
            "orbit_plane string, window_start timestamp, readings bigint, satellites bigint, "
            "low_satellites bigint, avg_voltage double, window_hour int",
            "Battery figures of each orbit plane per quarter hour.",
            partition_by=["window_hour"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings_df = self.ledger.admit(batch_df, batch_id)
        partials_df = new_readings_df.select(
            "satellite_id",
            floor_time("event_ts", self.WINDOW).alias("window_start"),
            F.lit(1).alias("readings"),
            F.col("battery_voltage").alias("volts"),
            F.col("battery_voltage").alias("lowest"),
        )
        self.members.upsert(
            batch_id, self._add_up(partials_df), _SATELLITE_WINDOW, self._add_up
        )
        self.table.write(
            self.members.read()
            .where(
                F.col("window_hour").isin(
                    distinct_values(new_readings_df, "event_hour")
                )
            )
            .join(self.planes, "satellite_id", "left")
            .groupBy("orbit_plane", "window_start", "window_hour")
            .agg(
                F.sum("readings").alias("readings"),
                F.count("*").alias("satellites"),
                F.count_if(F.col("lowest") < CRITICAL_VOLTS).alias("low_satellites"),
                (F.sum("volts") / F.sum("readings")).alias("avg_voltage"),
            )
        )

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*_SATELLITE_WINDOW).agg(
            F.sum("readings").alias("readings"),
            F.sum("volts").alias("volts"),
            F.min("lowest").alias("lowest"),
            epoch_hour("window_start").alias("window_hour"),
        )
