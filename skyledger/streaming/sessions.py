"""Sessionized live tables, where a late row can extend or merge sessions at any time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour, shift_timestamp
from skyledger.functions.values import is_blank
from skyledger.operators.joins import join_nulls_equal
from skyledger.operators.timeline import merge_spans, spans
from skyledger.sources.mutable import MutableTable
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ledger import Ledger
from skyledger.streaming.runner import LiveTable
from skyledger.telemetry import LINK


def _extend_sessions(
    table: MutableTable,
    batch_id: int,
    new_spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    *aggs: Column
) -> None:
    """Merge new spans with the stored sessions within `max_gap` of them, replacing those sessions."""

    def compute_changes(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        new_df = stage(new_spans)
        bounds = new_df.groupBy(*keys).agg(
            shift_timestamp(F.min("span_start"), -max_gap).alias("reach_start"),
            shift_timestamp(F.max("span_end"), max_gap).alias("reach_end"),
        )
        candidates = existing_df.where(
            F.col("end_hour") >= bounds.agg(epoch_hour(F.min("reach_start"))).scalar()
        )
        superseded = join_nulls_equal(candidates, bounds, keys).where(
            (F.col("span_end") >= F.col("reach_start"))
            & (F.col("span_start") <= F.col("reach_end"))
        )
        sessions = merge_spans(
            new_df.unionByName(superseded.select(*new_df.columns)), keys, max_gap, *aggs
        )
        sessions = stage(sessions.withColumn("end_hour", epoch_hour("span_end")))
        merge_keys = [*keys, "span_start", "end_hour"]
        return (
            superseded.select(*merge_keys).union(sessions.select(*merge_keys)),
            sessions,
        )

    table.merge(batch_id, compute_changes)


class ContactSessions(LiveTable):
    """Sessionizes readings into periods of continuous contact between a satellite and a ground station."""

    MAX_GAP = timedelta(minutes=5)

    def __init__(self, warehouse: Warehouse):
        self.ledger = Ledger(warehouse, "contact_readings")
        self.table = MutableTable(
            warehouse,
            "contact_sessions",
            "satellite_id string, ground_station_id string, span_start timestamp, span_end timestamp, "
            "readings bigint, peak_signal_dbm double, end_hour int",
            "Runs of readings of one satellite at one station without a gap of over five minutes.",
            partition_by=["end_hour"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        readings = self.ledger.admit(batch, batch_id).where(
            F.col("ground_station_id").isNotNull()
        )
        readings = readings.withColumns(
            {"readings": F.lit(1), "peak_signal_dbm": F.col("signal_dbm")}
        )
        aggs = [
            F.sum("readings").alias("readings"),
            F.max("peak_signal_dbm").alias("peak_signal_dbm"),
        ]
        new_spans = spans(readings, LINK, "event_ts", self.MAX_GAP, *aggs)
        _extend_sessions(self.table, batch_id, new_spans, LINK, self.MAX_GAP, *aggs)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumnsRenamed(
                {"span_start": "session_start", "span_end": "session_end"}
            )
        )


class SilenceAlerts(LiveTable):
    """Records an alert each time a satellite exceeds the inactivity timeout, measured in ingestion time.

    State consists of each satellite's activity spans, roughly one row per alert. Alerts correspond to the
    gaps between spans, and to the gap between the last span and the latest ingestion time overall.
    """

    PATIENCE = timedelta(minutes=10)

    def __init__(self, warehouse: Warehouse):
        self.heard = MutableTable(
            warehouse,
            "heard_spans",
            "satellite_id string, span_start timestamp, span_end timestamp, end_hour int",
            "When each satellite was heard. Rows without an id are kept under null, for the clock.",
            quality="silver",
            partition_by=["end_hour"],
        )
        self.table = MutableTable(
            warehouse,
            "silence_alerts",
            "satellite_id string, last_heard timestamp, alert_at timestamp, resumed_at timestamp, end_hour int",
            "Silences of over ten minutes; an alert is open while resumed_at is null.",
            partition_by=["end_hour"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        normalized_df = batch.withColumn(
            "satellite_id", F.when(~is_blank("satellite_id"), F.col("satellite_id"))
        )
        new_spans = spans(
            normalized_df, ["satellite_id"], "ingestion_timestamp", self.PATIENCE
        )
        _extend_sessions(
            self.heard, batch_id, new_spans, ["satellite_id"], self.PATIENCE
        )

        latest_ingestion_ts = self.heard.read().agg(F.max("span_end")).scalar()
        gaps = (
            self.heard.read()
            .where(F.col("satellite_id").isNotNull())
            .select(
                "satellite_id",
                F.col("span_end").alias("last_heard"),
                shift_timestamp("span_end", self.PATIENCE).alias("alert_at"),
                F.lead("span_start")
                .over(Window.partitionBy("satellite_id").orderBy("span_start"))
                .alias("resumed_at"),
                "end_hour",
            )
        )
        self.table.level_with(gaps.where(F.col("alert_at") < latest_ingestion_ts))
