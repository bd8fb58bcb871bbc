"""Baseline voltage estimation using iterative sigma clipping and binary segmentation.

Both algorithms first aggregate each satellite's readings, to a histogram or to per-minute means. Small
groups are then processed in a single task. Large groups are processed with one Spark job per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import kernels
from skyledger.functions.kernels import TIE_TOLERANCE
from skyledger.functions.times import MINUTE, period_number, period_start
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series, slice_rows, total
from skyledger.sources.scratch import stage

_BAND_SCHEMA = (
    "satellite_id string, kept bigint, rounds int, "
    "baseline_voltage double, low_voltage double, high_voltage double"
)
_SEGMENT_SCHEMA = "satellite_id string, first_minute bigint, last_minute bigint, points bigint, mean_voltage double"
# A segment is keyed by its satellite and the last minute before it starts.
_SEGMENT_KEYS = ["satellite_id", "after"]


def compute_sigma_clipped_baseline(
    readings: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each satellite's baseline voltage and range by removing outliers until convergence."""
    histogram = stage(
        readings.groupBy("satellite_id", "battery_voltage").agg(
            F.count("*").alias("readings")
        )
    )
    sizes = histogram.groupBy("satellite_id").agg(
        F.sum("readings").alias("readings"), F.count("*").alias("bars")
    )
    large_satellites = sizes.where(F.col("bars") > slice_rows(readings)).select(
        "satellite_id"
    )
    clip = kernels.clip_outliers

    def clip_with_arrow(bins: DataFrame) -> DataFrame:
        return bins.groupBy("satellite_id").applyInArrow(
            lambda table: clip(table, num_stddevs), _BAND_SCHEMA
        )

    if large_satellites.isEmpty():
        bands = clip_with_arrow(histogram)
    else:
        large_satellites = stage(large_satellites)
        bands = clip_with_arrow(
            lookup_join(histogram, large_satellites, ["satellite_id"], "left_anti")
        ).unionByName(
            _sigma_clip_iteratively(
                stage(lookup_join(histogram, large_satellites, ["satellite_id"])),
                num_stddevs,
            )
        )
    return sizes.drop("bars").join(bands, "satellite_id")


def _sigma_clip_iteratively(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Run sigma clipping with one state row per satellite, since the inliers always form a voltage range."""
    voltage = F.col("battery_voltage")
    weight = F.col("readings")
    # Center the sums on the previous mean to avoid catastrophic cancellation.
    offset = voltage - F.col("baseline_voltage")

    def compute_band_stats(bins: DataFrame) -> DataFrame:
        count = F.sum(weight)
        offset_sum = F.sum(weight * offset)
        sum_of_squares = F.greatest(
            F.sum(weight * offset * offset) - offset_sum * offset_sum / count,
            F.lit(0.0),
        )
        return stage(
            bins.groupBy("satellite_id").agg(
                count.alias("kept"),
                (F.first("rounds") + (count < F.first("kept")).cast("int")).alias(
                    "rounds"
                ),
                (F.first("baseline_voltage") + offset_sum / count).alias(
                    "baseline_voltage"
                ),
                F.min(voltage).alias("low_voltage"),
                F.max(voltage).alias("high_voltage"),
                F.sqrt(sum_of_squares / F.greatest(count - 1, F.lit(1))).alias(
                    "spread"
                ),
                (count == F.first("kept")).alias("settled"),
            )
        )

    is_inlier = voltage.between(F.col("low_voltage"), F.col("high_voltage")) & (
        F.abs(offset) <= num_stddevs * F.col("spread") + TIE_TOLERANCE
    )
    initial_state = histogram.groupBy("satellite_id").agg(
        F.avg(voltage).alias("baseline_voltage"),
        F.lit(0).alias("kept"),
        F.lit(0).alias("rounds"),
    )
    bands = all_iterations = compute_band_stats(
        lookup_join(histogram, stage(initial_state), ["satellite_id"])
    )
    while not (unconverged := bands.where(~F.col("settled"))).isEmpty():
        bands = compute_band_stats(
            lookup_join(histogram, unconverged, ["satellite_id"]).where(is_inlier)
        )
        all_iterations = all_iterations.unionByName(bands)
    return all_iterations.where("settled").drop("spread", "settled")


def find_steady_segments(
    readings: DataFrame, min_points: int = 10, min_gain: float = 60.0
) -> DataFrame:
    """Split each satellite's per-minute voltage series wherever the squared error drops by more than `min_gain`."""
    points = stage(
        readings.groupBy(
            "satellite_id", period_number("event_ts", MINUTE).alias("minute")
        )
        .agg(F.avg("battery_voltage").alias("voltage"))
        .withColumns({"after": F.lit(None).cast("long"), "is_final": F.lit(False)})
    )
    while not (large_segments := _find_large_segments(points)).isEmpty():
        points = stage(
            _split_segments_once(points, stage(large_segments), min_points, min_gain)
        )

    split = kernels.split_levels
    small_segments = (
        points.where(~F.col("is_final"))
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(lambda table: split(table, min_points, min_gain), _SEGMENT_SCHEMA)
    )
    unsplittable_segments = (
        points.where("is_final")
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.count("*").alias("points"),
            F.avg("voltage").alias("mean_voltage"),
        )
    )
    segments = small_segments.unionByName(unsplittable_segments.drop("after"))
    return segments.withColumns(
        {name: period_start(name, MINUTE) for name in ("first_minute", "last_minute")}
    )


def _find_large_segments(points: DataFrame) -> DataFrame:
    return (
        points.where(~F.col("is_final"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.count("*").alias("size"), F.avg("voltage").alias("mean"))
        .where(F.col("size") > slice_rows(points))
    )


def _split_segments_once(
    points: DataFrame, segments: DataFrame, min_points: int, min_gain: float
) -> DataFrame:
    """Split each segment at its highest-gain point, or mark it as final if no split exceeds `min_gain`."""
    prefix_sums = Series.of(
        lookup_join(points, segments, _SEGMENT_KEYS), _SEGMENT_KEYS, ["minute"]
    ).running(
        {"left": total(F.lit(1)), "excess": total(F.col("voltage") - F.col("mean"))}
    )
    n_left = F.col("left")
    n_right = F.col("size") - F.col("left")
    gain = F.when(
        F.least(n_left, n_right) >= min_points,
        F.col("excess") ** 2 * F.col("size") / (n_left * n_right),
    )
    gains = stage(prefix_sums.rows.select(*_SEGMENT_KEYS, "minute", gain.alias("gain")))
    max_gains = stage(gains.groupBy(*_SEGMENT_KEYS).agg(F.max("gain").alias("peak")))
    best_split = F.min(
        F.when(
            (F.col("peak") > min_gain + TIE_TOLERANCE)
            & (F.col("gain") >= F.col("peak") - TIE_TOLERANCE),
            F.col("minute"),
        )
    )
    gains_by_segment = lookup_join(gains, max_gains, _SEGMENT_KEYS).groupBy(
        *_SEGMENT_KEYS
    )
    splits = gains_by_segment.agg(
        best_split.alias("cut"), best_split.isNull().alias("stays_whole")
    )
    return lookup_join(points, stage(splits), _SEGMENT_KEYS, "left").select(
        "satellite_id",
        "minute",
        "voltage",
        F.when(F.col("minute") > F.col("cut"), F.col("cut"))
        .otherwise(F.col("after"))
        .alias("after"),
        F.coalesce("stays_whole", "is_final").alias("is_final"),
    )
