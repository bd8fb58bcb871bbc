"""Time series operators: gap detection, sessionization and trailing time windows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    floor_time,
    to_micros,
    micros_between,
    shift_timestamp,
)
from skyledger.operators.series import PartialAggregate, Series
from skyledger.sources.scratch import stage


def spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: timedelta,
    *measures: Column,
) -> DataFrame:
    """Aggregate to one row per key and period, covering `span_start` to `span_end`.

    The output per key scales with the time range rather than the event volume, so even a hot key
    then fits an ordinary window. A span cannot contain a gap longer than `period`.
    """
    return (
        df.groupBy(*keys, floor_time(time_col, period).alias("_period"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *measures,
        )
        .drop("_period")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Return each key's consecutive timestamps, `gap_start` and `gap_end`, that are more than `threshold` apart."""
    previous_end = F.lag("span_end").over(
        Window.partitionBy(*keys).orderBy("span_start")
    )
    return (
        spans(df, keys, time_col, threshold)
        .select(
            *keys, previous_end.alias("gap_start"), F.col("span_start").alias("gap_end")
        )
        .where(micros_between("gap_start", "gap_end") > to_micros(threshold))
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge each key's `spans` into sessions where they overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_opens",
            micros_between(max_previous_end, "span_start") > to_micros(max_gap),
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *measures,
        )
        .drop("_session")
    )


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    aggregates: Mapping[str, PartialAggregate],
) -> DataFrame:
    """Add aggregates of named columns over each row's trailing window (t - duration, t].

    `df` must have one row per key and timestamp. A RANGE frame would cost O(rows x window size).
    Instead, time is bucketed into blocks of `duration`, so each window is a prefix of its own block
    plus a suffix of the previous one: two cumulative aggregates, in linear time at any data density.
    """
    expanded_df = df.withColumn("_own", F.explode(F.array(F.lit(False), F.lit(True))))
    expanded_df = expanded_df.withColumn(
        "_at",
        F.when(F.col("_own"), F.col(time_col)).otherwise(
            shift_timestamp(time_col, duration)
        ),
    )
    blocks_df = stage(expanded_df.withColumn("_block", floor_time("_at", duration)))

    def filter_aggregate(condition: Column, agg: PartialAggregate) -> PartialAggregate:
        return replace(agg, value=F.when(condition, F.col(agg.value)))

    partials = Series.of(blocks_df, [*keys, "_block"], ["_at", "_own"]).running(
        before={
            f"_newer_{name}": filter_aggregate(F.col("_own"), agg)
            for name, agg in aggregates.items()
        },
        after={
            f"_older_{name}": filter_aggregate(~F.col("_own"), agg)
            for name, agg in aggregates.items()
        },
    )
    combined = [
        agg.combine(F.col(f"_newer_{name}"), F.col(f"_older_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return partials.rows.where("_own").select(*df.columns, *combined)
