"""Silver to gold: incremental updates of the four reports, with cost proportional to new rows, not history."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics import reports
from skyledger.analytics.reports import (
    ALERT_REPORT,
    SIGNAL_MOMENTS,
    SIGNAL_REPORT,
    VOLTAGE_REPORT,
    VOLUME_REPORT,
)
from skyledger.functions.times import epoch_hour
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series
from skyledger.session import run_concurrently
from skyledger.sources.mutable import MutableTable, PartitionRewrite
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.streaming.intake import IngestConfig
from skyledger.streaming.runner import LiveTable
from skyledger.streaming.upserts import satellite_bucket
from skyledger.telemetry import LINK, READING_ORDER, ROLLING_READINGS

# Bookkeeping columns stored alongside the public report columns.
INTERNAL_COLUMNS = ("bucket", "event_hour", "tie_break", *SIGNAL_MOMENTS)

_VOLTAGE_COLUMNS = ("satellite_id", *READING_ORDER)
# Successive lookback ranges for finding the readings that fill a window frame. The last covers all history.
_LOOK_BACK_HOURS = (2, 72, 2**30)


class ReadingReports(LiveTable):
    """Maintains the volume, signal and voltage reports from a stream of curated rows."""

    def __init__(self, warehouse: Warehouse, intake: IngestConfig):
        def create_table(
            report: reports.Report, columns: str, partition: str, **layout
        ) -> MutableTable:
            schema = f"satellite_id string, {columns}, {partition} int"
            return MutableTable(
                warehouse,
                report.name,
                schema,
                report.comment,
                partition_by=[partition],
                **layout,
            )

        self._bucket = satellite_bucket(warehouse)
        self.volume = create_table(
            VOLUME_REPORT,
            "ground_station_id string, record_count bigint, first_seen timestamp, last_seen timestamp",
            "bucket",
        )
        self.signal = create_table(
            SIGNAL_REPORT,
            "min_signal_dbm double, avg_signal_dbm double, max_signal_dbm double, reading_count bigint, "
            "window_start timestamp, window_end timestamp, signal_stddev double, signal_quality string, "
            "signal_count bigint, signal_mean double, signal_squares double",
            "bucket",
        )
        self.table = create_table(
            VOLTAGE_REPORT,
            "event_ts timestamp, battery_voltage double, rolling_avg_voltage double, health_status string, "
            "ground_station_id string, tie_break int",
            "event_hour",
            **intake.satellite_layout,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        volume, signal = self._totals(batch)
        updates = [
            partial(self.volume.upsert, batch_id, volume, LINK, reports.pool_volume),
            partial(
                self.signal.upsert, batch_id, signal, ["satellite_id"], self._pooled
            ),
        ]
        if batch_id == 0:
            updates.append(
                lambda: self.table.load(
                    _compute_rolling_voltage(batch.select(*_VOLTAGE_COLUMNS))
                )
            )
        else:
            self.signal.finish_pending()
            known = stage(
                self.signal.read().select(
                    "satellite_id", epoch_hour("window_start").alias("first_heard")
                )
            )
            updates.append(
                partial(
                    self.table.rewrite,
                    batch_id,
                    partial(_recompute_monitor_hours, batch, known),
                )
            )
        run_concurrently(batch.sparkSession, call, updates)

    def rebuild(self, label: str, curated: DataFrame) -> None:
        """Recompute the reports after deletes, since rows cannot be retracted from min/max or rolling aggregates."""
        volume, signal = self._totals(curated)
        corrections = [
            partial(self.volume.correct, label, volume),
            partial(self.signal.correct, label, signal, SIGNAL_MOMENTS),
            lambda: self.table.correct(
                label,
                _compute_rolling_voltage(curated.select(*_VOLTAGE_COLUMNS)),
                ["tie_break"],
            ),
        ]
        run_concurrently(curated.sparkSession, call, corrections)

    def _totals(self, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
        volume = reports.volume_by_station(readings).withColumn("bucket", self._bucket)
        return volume, self._presented(reports.compute_signal_moments(readings))

    def _presented(self, moments: DataFrame) -> DataFrame:
        return reports.format_signal_report(moments, *SIGNAL_MOMENTS).withColumn(
            "bucket", self._bucket
        )

    def _pooled(self, partial_moments: DataFrame) -> DataFrame:
        return self._presented(reports.pool_signal_moments(partial_moments))


def _recompute_monitor_hours(
    batch: DataFrame, known: DataFrame, monitor: DataFrame
) -> PartitionRewrite:
    """Recompute the voltage monitor from the batch's earliest hour onward. The watermark keeps that hour recent.

    Window frames are filled from earlier partitions. The lookback widens only for satellites that still need
    readings and have older ones, according to their `first_heard` hour in `known`.
    """
    hour = F.col("event_hour")
    min_event_ts = F.min("event_ts")
    first_hour, first_event_micros = batch.agg(
        epoch_hour(min_event_ts), F.unix_micros(min_event_ts)
    ).first()
    if first_hour is None:
        return PartitionRewrite(monitor.limit(0))
    readings = (
        monitor.where(hour >= first_hour)
        .select(*_VOLTAGE_COLUMNS)
        .union(batch.select(*_VOLTAGE_COLUMNS))
    )
    pending = known.join(readings.select("satellite_id").distinct(), "satellite_id")
    newest_first = Window.partitionBy("satellite_id").orderBy(
        *map(F.desc, READING_ORDER)
    )
    end_hour = first_hour
    for lookback_hours in _LOOK_BACK_HOURS:
        pending = stage(pending.where(F.col("first_heard") < end_hour))
        if pending.isEmpty():
            break
        history = monitor.where(hour.between(first_hour - lookback_hours, end_hour - 1))
        ranked = lookup_join(history, pending, ["satellite_id"], "left_semi").select(
            *_VOLTAGE_COLUMNS, F.row_number().over(newest_first).alias("place")
        )
        preceding = ranked.where(F.col("place") < ROLLING_READINGS)
        readings = readings.union(preceding.drop("place"))
        end_hour = first_hour - lookback_hours
        pending = pending.join(
            preceding.where(F.col("place") == ROLLING_READINGS - 1),
            "satellite_id",
            "left_anti",
        )
    # The window is trailing, so averages before the batch's earliest reading cannot change.
    may_differ = F.unix_micros("event_ts") >= first_event_micros
    return PartitionRewrite(
        _compute_rolling_voltage(stage(readings)).where(hour >= first_hour),
        may_differ=may_differ,
    )


def _compute_rolling_voltage(readings: DataFrame) -> DataFrame:
    series = Series.of(readings, ["satellite_id"], READING_ORDER)
    return reports.with_rolling_voltage(series).rows.withColumn(
        "event_hour", epoch_hour("event_ts")
    )


class AlertReport(LiveTable):
    """Maintains the alert report from a stream of quarantined rows.

    Distinct satellite counts are not additive, so alerts are stored per satellite and then rolled up.
    """

    _KEY = ("subsystem", "error_code", "satellite_id")

    def __init__(self, warehouse: Warehouse):
        columns = "subsystem string, error_code string, alert_count bigint, first_alert timestamp, last_alert timestamp"
        self._bucket = satellite_bucket(warehouse)
        self.table = Table(
            warehouse,
            ALERT_REPORT.name,
            f"{columns}, affected_satellites bigint",
            ALERT_REPORT.comment,
        )
        self.by_satellite = MutableTable(
            warehouse,
            "alerts_by_satellite",
            f"{columns}, satellite_id string, bucket int",
            "Rejected rows of each subsystem, by error code and satellite.",
            partition_by=["bucket"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.by_satellite.upsert(
            batch_id, self._alerts(batch), self._KEY, self._per_satellite
        )
        self._sum_up(batch_id)

    def rebuild(self, label: str, quarantine: DataFrame) -> None:
        """Recompute the report after rows are deleted from the quarantine table."""
        self.by_satellite.correct(label, self._alerts(quarantine))
        self._sum_up(label)

    def _alerts(self, quarantine: DataFrame) -> DataFrame:
        alert_ts = F.col("quarantine_timestamp")
        alerts = quarantine.withColumns(
            {"alert_count": F.lit(1), "first_alert": alert_ts, "last_alert": alert_ts}
        )
        return self._per_satellite(alerts)

    def _sum_up(self, change_id: int | str) -> None:
        affected_count = F.count("satellite_id").alias("affected_satellites")
        report = (
            self.by_satellite.read()
            .groupBy("subsystem", "error_code")
            .agg(*self._sums(), affected_count)
        )
        if self.table.before_change:
            self.table.before_change(
                self.table.name, change_id, self.table.read(), report
            )
        self.table.write(report)

    def _per_satellite(self, alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*self._KEY).agg(*self._sums(), self._bucket)

    @staticmethod
    def _sums() -> list:
        aggregations = {"alert_count": F.sum, "first_alert": F.min, "last_alert": F.max}
        return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
