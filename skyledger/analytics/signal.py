"""Signal strength statistics by hour and station, and attribution of signal bias to satellites and stations."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.reports import SIGNAL_PLACES
from skyledger.functions.times import HOUR, floor_time, shift_timestamp
from skyledger.functions.values import round_half_up, sum_if, assign_tier
from skyledger.operators.joins import distinct_values, lookup_join
from skyledger.operators.series import Series, total
from skyledger.sources.scratch import stage
from skyledger.telemetry import LINK, SIGNAL_TIERS

# The station offset solver converges when the residual falls to this fraction of its initial value.
_RELATIVE_RESIDUAL_TOLERANCE = 1e-13
# Percentile estimates have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def build_signal_sort_keys() -> list[Column]:
    """Return ascending sort keys that order signals from strongest to weakest, with NaN first and nulls last."""
    signal = F.col("signal_dbm")
    return [signal.isNull(), ~F.isnan(signal), -signal]


def _bucket_signals_by_hour(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("signal_dbm").isNotNull()).withColumn(
        "hour_start", floor_time("event_ts", HOUR)
    )


def find_weakest_signal_per_hour(readings: DataFrame) -> DataFrame:
    """Return the weakest signal per satellite and hour, with its station, event time and the hourly mean's tier."""
    hourly_stats = (
        _bucket_signals_by_hour(readings)
        .groupBy("hour_start", "satellite_id")
        .agg(
            F.count("*").alias("signal_count"),
            F.min(F.struct("signal_dbm", "event_ts", "ground_station_id")).alias(
                "weakest"
            ),
            round_half_up(F.avg("signal_dbm"), SIGNAL_PLACES).alias("avg_signal_dbm"),
        )
    )
    return hourly_stats.select(
        "satellite_id",
        F.col("hour_start").alias("window_start"),
        "signal_count",
        F.col("weakest.signal_dbm").alias("min_signal_dbm"),
        F.col("weakest.event_ts").alias("weakest_ts"),
        F.col("weakest.ground_station_id").alias("weakest_station"),
        "avg_signal_dbm",
        assign_tier("avg_signal_dbm", SIGNAL_TIERS).alias("signal_quality"),
    )


def estimate_hourly_percentiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (5, 50, 95)
) -> DataFrame:
    """Estimate signal percentiles per station and hour using mergeable quantile sketches."""
    # The sketch cannot order NaN, so replace it with infinity and restore it afterwards based on rank.
    orderable_signal = F.nanvl("signal_dbm", F.lit(float("inf")))
    quantiles = [percentile / 100 for percentile in percentiles]
    hourly_stats = (
        _bucket_signals_by_hour(readings)
        .groupBy("ground_station_id", "hour_start")
        .agg(
            F.count("*").alias("signal_count"),
            F.count_if(~F.isnan("signal_dbm")).alias("numbers"),
            F.percentile_approx(
                orderable_signal, quantiles, _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    estimates = [
        F.when(
            F.col("signal_count") * percentile > F.col("numbers") * 100, float("nan")
        )
        .otherwise(F.col("estimates")[index])
        .alias(f"p{percentile:02d}_dbm")
        for index, percentile in enumerate(percentiles)
    ]
    return hourly_stats.select(
        "ground_station_id", "hour_start", "signal_count", *estimates
    )


def compute_hourly_drift(readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each station's signals in consecutive hours."""
    keys = ["ground_station_id", "hour_start"]
    counts = (
        _bucket_signals_by_hour(readings)
        .where(F.col("ground_station_id").isNotNull())
        .groupBy(*keys, "signal_dbm")
        .count()
        .withColumn("is_previous", F.explode(F.array(F.lit(False), F.lit(True))))
    )
    is_previous = F.col("is_previous")
    comparison_hour = F.when(
        is_previous, shift_timestamp("hour_start", HOUR)
    ).otherwise(F.col("hour_start"))
    histogram = stage(
        counts.groupBy(
            "ground_station_id", comparison_hour.alias("hour_start"), "signal_dbm"
        ).agg(
            sum_if("count", ~is_previous).alias("now"),
            sum_if("count", is_previous).alias("before"),
        )
    )
    sample_sizes = (
        histogram.groupBy(*keys)
        .agg(F.sum("now").alias("signals"), F.sum("before").alias("previous_signals"))
        .where((F.col("signals") > 0) & (F.col("previous_signals") > 0))
    )
    cumulative = Series.of(histogram, keys, ["signal_dbm"]).running(
        {"now_so_far": total("now"), "before_so_far": total("before")}
    )

    def weighted_mean(count_column: str) -> Column:
        return F.sum(
            F.when(F.col(count_column) > 0, F.col(count_column) * F.col("signal_dbm"))
        ) / F.sum(count_column)

    cdf_difference = F.col("now_so_far") / F.col("signals") - F.col(
        "before_so_far"
    ) / F.col("previous_signals")
    return (
        lookup_join(cumulative.rows, stage(sample_sizes), keys)
        .groupBy(*keys, "signals", "previous_signals")
        .agg(
            weighted_mean("now").alias("mean_dbm"),
            weighted_mean("before").alias("previous_mean_dbm"),
            F.max(F.abs(cdf_difference)).alias("ks_distance"),
        )
    )


def decompose_signal_bias(readings: DataFrame, ground_stations: DataFrame) -> DataFrame:
    """Decompose signal strength into a level per satellite and an offset per station using least squares.

    Satellites far outnumber stations, so the satellite levels are eliminated from the normal equations in Spark.
    That leaves one sparse equation for each station in `ground_stations` that has signal readings.
    """
    known_station_readings = lookup_join(
        readings,
        ground_stations.select("ground_station_id"),
        ["ground_station_id"],
        "left_semi",
    )
    links = stage(
        known_station_readings.where(F.col("signal_dbm").isNotNull())
        .groupBy(*LINK)
        .agg(F.count("*").alias("heard"), F.avg("signal_dbm").alias("mean"))
    )
    stations = sorted(distinct_values(links, "ground_station_id"))
    station_index = (
        F.array_position(
            F.lit(stations).cast("array<string>"), F.col("ground_station_id")
        )
        - 1
    ).cast("int")
    satellites = stage(
        links.groupBy("satellite_id").agg(
            F.sum("heard").alias("readings"),
            (F.sum(F.col("heard") * F.col("mean")) / F.sum("heard")).alias(
                "satellite_mean"
            ),
            F.collect_list(
                F.struct(station_index.alias("station"), "heard", "mean")
            ).alias("links"),
        )
    )
    offsets = F.lit(_solve_station_offsets(satellites, len(stations))).cast(
        "array<double>"
    )

    total_offset = F.aggregate(
        "links", F.lit(0.0), lambda acc, link: acc + link.heard * offsets[link.station]
    )
    levels = satellites.select(
        F.lit("satellite").alias("kind"),
        F.col("satellite_id").alias("entity_id"),
        "readings",
        (F.col("satellite_mean") - total_offset / F.col("readings")).alias("effect_db"),
    )
    station_counts = (
        satellites.select(F.inline("links"))
        .groupBy("station")
        .agg(F.sum("heard").alias("readings"))
    )
    station_ids = F.lit(stations).cast("array<string>")
    return levels.union(
        station_counts.select(
            F.lit("station"),
            station_ids[F.col("station")],
            "readings",
            offsets[F.col("station")],
        )
    )


def _solve_station_offsets(satellites: DataFrame, num_stations: int) -> list[float]:
    """Solve for the offsets in each connected component of stations linked by shared satellites.

    A satellite has at most one link per known station, so only one term per pair of stations that
    share a satellite is aggregated and collected to the driver, regardless of data volume.
    """
    terms = (
        satellites.select("readings", "satellite_mean", F.inline("links"), "links")
        .withColumn("other", F.explode("links"))
        .groupBy("station", F.col("other.station").alias("other"))
        .agg(
            F.sum(F.col("heard") / F.col("readings") * F.col("other.heard")).alias(
                "coupling"
            ),
            F.sum("heard").alias("heard"),
            F.sum(F.col("heard") * (F.col("mean") - F.col("satellite_mean"))).alias(
                "excess"
            ),
        )
    )
    terms_table = terms.orderBy("station", "other").toArrow()
    station, neighbor, coupling = (
        terms_table[name].to_numpy() for name in ("station", "other", "coupling")
    )
    weights, rhs = (
        terms_table[name].to_numpy()[station == neighbor]
        for name in ("heard", "excess")
    )
    components = np.arange(num_stations)
    while (components[station] != components[neighbor]).any():
        np.minimum.at(components, station, components[components[neighbor]])

    offsets = np.zeros(num_stations)
    for component in np.unique(components):
        members = np.flatnonzero(components == component)
        in_component = components[station] == component
        pairs = np.searchsorted(
            members, [station[in_component], neighbor[in_component]]
        )
        offsets[members] = _solve_group(
            pairs, coupling[in_component], weights[members], rhs[members]
        )
    return offsets.tolist()


def _solve_group(
    pairs: np.ndarray, coupling: np.ndarray, weights: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Run conjugate gradient, preconditioned by station reading counts. Return NaNs if any signal is non-finite."""
    if not np.isfinite(rhs).all():
        return np.full(len(weights), np.nan)

    def matvec(vector: np.ndarray) -> np.ndarray:
        # The last term constrains the weighted offsets to sum to zero, which makes the solution unique.
        coupled = np.bincount(pairs[0], coupling * vector[pairs[1]])
        return weights * vector - coupled + weights * (weights @ vector) / weights.sum()

    offsets = np.zeros(len(weights))
    residual = rhs
    direction = rhs / weights
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _RELATIVE_RESIDUAL_TOLERANCE**2 * initial_norm_sq:
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        offsets = offsets + step * direction
        residual = residual - step * product
        previous_norm_sq = norm_sq
        norm_sq = residual @ (residual / weights)
        direction = residual / weights + norm_sq / previous_norm_sq * direction
    return offsets
