"""Time series analytics for each satellite's battery voltage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.analytics.reports import build_voltage_series, with_rolling_voltage
from skyledger.functions.kernels import TIE_TOLERANCE
from skyledger.functions.times import (
    HOUR,
    MINUTE,
    time_between,
    floor_time,
    to_micros,
    micros_between,
)
from skyledger.operators.curation import has_plausible_event_time
from skyledger.operators.series import Series, lowest, total
from skyledger.operators.timeline import spans, trailing_window
from skyledger.sources.scratch import stage
from skyledger.telemetry import CRITICAL_VOLTS, ROLLING_READINGS


def _add_run_numbers(series: Series, column: str) -> DataFrame:
    """Add `run_no`, which starts at 1 and increments whenever `column` changes."""
    change_flag = (~F.col(column).eqNullSafe(F.col("_previous"))).cast("long")
    return (
        series.with_previous(_previous=column)
        .running({"run_no": total(change_flag)})
        .rows
    )


def compute_health_periods(readings: DataFrame) -> DataFrame:
    """Return the validity range of each run of equal health status; a satellite's last run has a null `valid_to`."""
    monitor = with_rolling_voltage(build_voltage_series(readings))
    periods = stage(
        _add_run_numbers(monitor, "health_status")
        .groupBy("satellite_id", F.col("run_no").alias("period_no"), "health_status")
        .agg(
            F.min("event_ts").alias("valid_from"),
            F.count("*").alias("readings"),
            F.min("rolling_avg_voltage").alias("lowest_rolling_voltage"),
        )
    )
    period_ends = periods.select(
        "satellite_id",
        (F.col("period_no") - 1).alias("period_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["satellite_id", "period_no"], "left").select(
        "satellite_id",
        "period_no",
        "health_status",
        "valid_from",
        "valid_to",
        "readings",
        "lowest_rolling_voltage",
    )


def detect_stuck_voltage(
    readings: DataFrame,
    min_points: int = 10,
    min_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find long runs of exactly constant voltage, using the minimum when readings share a timestamp.

    Most runs contain a single point. When `min_points` excludes those, only points that repeat the previous
    voltage are aggregated, and each run's first point is accounted for through its second.
    """
    points = readings.groupBy("satellite_id", "event_ts").agg(
        F.min("battery_voltage").alias("battery_voltage")
    )
    voltage = F.col("battery_voltage")
    skipped_points = int(min_points > 1)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "repeats": voltage == F.lag(voltage, skipped_points).over(window),
            "opens": (
                ~voltage.eqNullSafe(F.lag(voltage, skipped_points + 1).over(window))
            ).cast("long"),
            "since": F.lag("event_ts", skipped_points).over(window),
        }

    lagged = Series.of(stage(points), ["satellite_id"], ["event_ts"]).look_back(
        skipped_points + 1, build_lag_columns
    )
    runs = (
        lagged.where(F.col("repeats"))
        .running({"run_no": total("opens")})
        .rows.groupBy("satellite_id", "run_no")
        .agg(
            F.min("since").alias("run_start"),
            F.max("event_ts").alias("run_end"),
            F.min("battery_voltage").alias("battery_voltage"),
            (F.count("*") + skipped_points).alias("points"),
        )
    )
    is_long = (F.col("points") >= min_points) & (
        micros_between("run_start", "run_end") >= to_micros(min_duration)
    )
    return runs.where(is_long).drop("run_no")


def compute_windowed_voltage_stats(
    readings: DataFrame, duration: timedelta = timedelta(minutes=50)
) -> DataFrame:
    """Compute the voltage count, mean and minimum over a trailing time window, per satellite and timestamp."""
    points = readings.groupBy("satellite_id", "event_ts").agg(
        F.count("*").alias("readings"),
        F.sum("battery_voltage").alias("volts"),
        F.min("battery_voltage").alias("least"),
    )
    aggs = {
        "window_readings": total("readings"),
        "window_volts": total("volts"),
        "window_least": lowest("least"),
    }
    return trailing_window(points, ["satellite_id"], "event_ts", duration, aggs).select(
        "satellite_id",
        "event_ts",
        "window_readings",
        (F.col("window_volts") / F.col("window_readings")).alias("window_avg_voltage"),
        F.col("window_least").alias("window_min_voltage"),
    )


def resample_voltage(
    readings: DataFrame,
    step: timedelta = MINUTE,
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Resample voltage to a regular grid, interpolating linearly between points at most `max_gap` apart.

    Only the first and last points of each time bucket affect the grid, so the rest are dropped up front.
    """
    points = readings.groupBy("satellite_id", "event_ts").agg(
        F.avg("battery_voltage").alias("voltage")
    )
    buckets = spans(
        points,
        ["satellite_id"],
        "event_ts",
        step,
        F.min_by("voltage", "event_ts").alias("to_voltage"),
        F.max_by("voltage", "event_ts").alias("last_voltage"),
    )
    window = Window.partitionBy("satellite_id").orderBy("span_start")
    segments = buckets.select(
        "satellite_id",
        F.lag("span_end").over(window).alias("from_ts"),
        F.lag("last_voltage").over(window).alias("from_voltage"),
        F.col("span_start").alias("to_ts"),
        "to_voltage",
    )

    last_tick = F.unix_micros(floor_time("to_ts", step))
    can_interpolate = micros_between("from_ts", "to_ts") <= to_micros(max_gap)
    first_tick = F.when(
        can_interpolate, F.unix_micros(floor_time("from_ts", step)) + to_micros(step)
    ).when(last_tick == F.unix_micros("to_ts"), last_tick)
    grid = segments.withColumn(
        "tick", F.explode(F.sequence(first_tick, last_tick, F.lit(to_micros(step))))
    )

    grid_ts = F.timestamp_micros("tick")
    is_observed = grid_ts == F.col("to_ts")
    fraction = F.try_divide(
        micros_between("from_ts", grid_ts), micros_between("from_ts", "to_ts")
    )
    interpolated = (
        F.col("from_voltage") + (F.col("to_voltage") - F.col("from_voltage")) * fraction
    )
    return grid.select(
        "satellite_id",
        grid_ts.alias("grid_ts"),
        F.when(is_observed, F.col("to_voltage"))
        .otherwise(interpolated)
        .alias("voltage"),
        F.when(is_observed, 0.0)
        .otherwise(time_between("from_ts", "to_ts"))
        .alias("bridged_seconds"),
    )


def detect_voltage_spikes(
    readings: DataFrame,
    min_baseline_readings: int = 20,
    margin_volts: float = 1.0,
    num_stddevs: float = 4.0,
) -> DataFrame:
    """Find voltage outliers using the rolling mean and standard deviation of the satellite's preceding readings."""
    lookback_rows = ROLLING_READINGS - 1

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-lookback_rows, -1)
        return {
            "preceding": F.row_number().over(window) - 1,
            "baseline_voltage": F.avg("battery_voltage").over(frame),
            "spread": F.stddev_samp("battery_voltage").over(frame),
        }

    deviation = F.col("battery_voltage") - F.col("baseline_voltage")
    is_outlier = (
        F.abs(deviation) > margin_volts + num_stddevs * F.col("spread") + TIE_TOLERANCE
    )
    with_baseline = (
        build_voltage_series(readings)
        .look_back(lookback_rows, build_baseline_columns)
        .rows
    )
    return with_baseline.where(
        (F.col("preceding") >= min_baseline_readings) & is_outlier
    ).select(
        "satellite_id",
        "event_ts",
        "ground_station_id",
        "battery_voltage",
        "baseline_voltage",
        deviation.alias("jump_volts"),
    )


def estimate_time_to_critical(
    readings: DataFrame, min_timestamps: int = 10, min_drop_rate: float = 0.01
) -> DataFrame:
    """Fit a least-squares voltage trend per satellite and estimate the hours until it reaches the critical level.

    A trend that drops by at most `min_drop_rate` volts per hour is treated as flat and is not extrapolated.
    """
    # Epoch microseconds are exactly representable as doubles; fractional epoch hours are not.
    event_micros = F.unix_micros("event_ts").cast("double")
    trends = (
        readings.where(has_plausible_event_time())
        .groupBy("satellite_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("event_ts").alias("instants"),
            F.max("event_ts").alias("last_ts"),
            (F.regr_slope("battery_voltage", event_micros) * to_micros(HOUR)).alias(
                "slope_v_per_hour"
            ),
            F.avg(F.unix_micros("event_ts").cast("decimal(20, 0)")).alias(
                "mean_instant"
            ),
            F.avg("battery_voltage").alias("mean_voltage"),
        )
        .where(F.col("instants") >= min_timestamps)
    )
    slope = F.col("slope_v_per_hour")
    hours_from_mean = (F.unix_micros("last_ts") - F.col("mean_instant")).cast(
        "double"
    ) / to_micros(HOUR)
    fitted = F.col("mean_voltage") + slope * hours_from_mean
    hours_left = F.when(fitted < CRITICAL_VOLTS, 0.0).when(
        slope < -min_drop_rate, (CRITICAL_VOLTS - fitted) / slope
    )
    return trends.select(
        "satellite_id",
        "readings",
        "last_ts",
        "slope_v_per_hour",
        fitted.alias("fitted_voltage"),
        hours_left.alias("hours_to_critical"),
    )
