"""The four gold reports: telemetry volume, battery health, signal quality and data quality."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.values import (
    to_fixed_point,
    fixed_point_mean,
    round_half_up,
    assign_tier,
)
from skyledger.operators.series import Series
from skyledger.sources.warehouse import Warehouse, publish
from skyledger.telemetry import (
    HEALTH_TIERS,
    LINK,
    READING_ORDER,
    ROLLING_READINGS,
    SIGNAL_TIERS,
)

VOLTAGE_PLACES = 3
SIGNAL_PLACES = 2
SIGNAL_MOMENTS = ("signal_count", "signal_mean", "signal_squares")
MONITOR_COLUMNS = (
    "satellite_id",
    "event_ts",
    "battery_voltage",
    "rolling_avg_voltage",
    "health_status",
    "ground_station_id",
)


def volume_by_station(readings: DataFrame) -> DataFrame:
    """Count readings per satellite and station, with the first and last event time."""
    return readings.groupBy(*LINK).agg(*build_volume_aggregates())


def build_volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("record_count"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    ]


def pool_volume(parts: DataFrame, *further: Column) -> DataFrame:
    """Merge partial volume aggregates per satellite-station link in a table stored by `bucket`."""
    return parts.groupBy(*LINK, "bucket").agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *further,
    )


def build_voltage_series(readings: DataFrame) -> Series:
    """Build a per-satellite series of stored readings, in the order used by all rolling metrics."""
    return Series.of(
        readings.select("satellite_id", *READING_ORDER), ["satellite_id"], READING_ORDER
    )


def with_rolling_voltage(series: Series, **extra_aggregates: Column) -> Series:
    """Add `rolling_avg_voltage`, `health_status` and any extra aggregates over the same window frame.

    `tie_break` records the order assigned to readings that tie on every sort column.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - ROLLING_READINGS, 0)
        row_number = F.row_number().over(window)
        total = F.sum(to_fixed_point("battery_voltage")).over(frame)
        mean = fixed_point_mean(
            total, F.least(row_number, F.lit(ROLLING_READINGS)), VOLTAGE_PLACES
        )
        extra_columns = {
            name: aggregate.over(frame) for name, aggregate in extra_aggregates.items()
        }
        return {"rolling_avg_voltage": mean, "tie_break": row_number, **extra_columns}

    rolling_series = series.look_back(
        ROLLING_READINGS - 1, build_window_columns
    ).then_by("tie_break")
    return rolling_series.with_columns(
        health_status=assign_tier("rolling_avg_voltage", HEALTH_TIERS)
    )


def voltage_monitor(readings: DataFrame) -> DataFrame:
    """Return each reading with its satellite's 50-reading rolling mean voltage and that mean's health tier."""
    return with_rolling_voltage(build_voltage_series(readings)).rows.select(
        *MONITOR_COLUMNS
    )


def compute_signal_moments(readings: DataFrame) -> DataFrame:
    """Compute unrounded signal statistics per satellite that can be merged across batches."""
    signal_count = F.count("signal_dbm")
    return readings.groupBy("satellite_id").agg(
        signal_count.alias("signal_count"),
        F.avg("signal_dbm").alias("signal_mean"),
        (F.var_pop("signal_dbm") * signal_count).alias("signal_squares"),
        F.min("signal_dbm").alias("min_signal_dbm"),
        F.max("signal_dbm").alias("max_signal_dbm"),
        F.count("*").alias("reading_count"),
        F.min("event_ts").alias("window_start"),
        F.max("event_ts").alias("window_end"),
    )


def pool_signal_moments(parts: DataFrame, *further: Column) -> DataFrame:
    """Merge up to two `compute_signal_moments` rows per satellite using the Chan-Golub-LeVeque formula."""
    count = F.col("signal_count")
    mean = F.col("signal_mean")
    mean_delta = F.max(mean) - F.min(mean)
    between_sum_of_squares = (
        F.try_divide(F.min(count), F.sum(count))
        * F.max(count)
        * mean_delta
        * mean_delta
    )
    return parts.groupBy("satellite_id").agg(
        F.sum(count).alias("signal_count"),
        F.try_divide(F.sum(count * mean), F.sum(count)).alias("signal_mean"),
        (F.sum("signal_squares") + between_sum_of_squares).alias("signal_squares"),
        *[F.min(name).alias(name) for name in ("min_signal_dbm", "window_start")],
        *[F.max(name).alias(name) for name in ("max_signal_dbm", "window_end")],
        F.sum("reading_count").alias("reading_count"),
        *further,
    )


def format_signal_report(moments: DataFrame, *further: str) -> DataFrame:
    """Format the output of `compute_signal_moments` as report rows, keeping any `further` columns."""
    mean = round_half_up(F.col("signal_mean"), SIGNAL_PLACES)
    stddev = F.sqrt(F.try_divide("signal_squares", F.col("signal_count") - 1))
    return moments.select(
        "satellite_id",
        "min_signal_dbm",
        mean.alias("avg_signal_dbm"),
        "max_signal_dbm",
        "reading_count",
        "window_start",
        "window_end",
        round_half_up(stddev, SIGNAL_PLACES).alias("signal_stddev"),
        assign_tier(mean, SIGNAL_TIERS).alias("signal_quality"),
        *further,
    )


def signal_report(readings: DataFrame) -> DataFrame:
    """Return each satellite's lifetime signal statistics and the quality tier of its mean."""
    return format_signal_report(compute_signal_moments(readings))


def alert_report(
    quarantine: DataFrame, clock: str = "quarantine_timestamp"
) -> DataFrame:
    """Count quarantined rows and satellites per subsystem and full error code, with the min and max of `clock`."""
    return quarantine.groupBy("subsystem", "error_code").agg(
        F.count("*").alias("alert_count"),
        F.min(clock).alias("first_alert"),
        F.max(clock).alias("last_alert"),
        F.count_distinct("satellite_id").alias("affected_satellites"),
    )


def get_source_row_count(report: DataFrame) -> Column:
    """Return an expression for the number of silver rows that each report row represents."""
    count_columns = [
        name
        for name in ("record_count", "reading_count", "alert_count")
        if name in report.columns
    ]
    return F.col(count_columns[0]) if count_columns else F.lit(1)


@dataclass(frozen=True)
class Report:
    """A gold table definition: its transformation from one silver table and its sort order on read."""

    name: str
    comment: str
    build: Callable[..., DataFrame]
    order_by: str | None = None
    ascending: bool = True

    def refresh(
        self, warehouse: Warehouse, silver: DataFrame, **options: str
    ) -> DataFrame:
        """Overwrite the stored report and return it. Stored files are unordered, so sorting happens on read."""
        published = publish(
            warehouse, self.name, self.build(silver, **options), self.comment
        )
        return (
            published.orderBy(self.order_by, ascending=self.ascending)
            if self.order_by
            else published
        )


VOLUME_REPORT = Report(
    "telemetry_volume_by_station",
    "Readings that each satellite delivered through each station.",
    volume_by_station,
    order_by="record_count",
    ascending=False,
)
VOLTAGE_REPORT = Report(
    "voltage_degradation_monitor",
    "Each reading with its 50-reading mean voltage and health tier.",
    voltage_monitor,
)
SIGNAL_REPORT = Report(
    "signal_strength_report",
    "Lifetime signal statistics and quality tier of each satellite.",
    signal_report,
    order_by="min_signal_dbm",
)
ALERT_REPORT = Report(
    "subsystem_alert_correlation",
    "Rejected rows of each subsystem, by error code.",
    alert_report,
    order_by="alert_count",
    ascending=False,
)
REPORTS = (VOLUME_REPORT, VOLTAGE_REPORT, SIGNAL_REPORT, ALERT_REPORT)
