"""Datasets for the dashboard's fleet, battery, communications and data quality pages."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import floor_time
from skyledger.functions.values import sum_if
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series, total
from skyledger.sources.scratch import stage
from skyledger.telemetry import HEALTH_TIERS, READING_ORDER


def build_volume_heatmap(volume: DataFrame, stations: Sequence[str]) -> DataFrame:
    """Pivot the volume report into one column per listed station, one for all other stations, and a total."""
    station = F.col("ground_station_id")
    return volume.groupBy("satellite_id").agg(
        *[
            sum_if("record_count", station == name).alias(
                re.sub(r"\W", "_", name.lower())
            )
            for name in stations
        ],
        sum_if("record_count", station.isNull() | ~station.isin(*stations)).alias(
            "other_stations"
        ),
        F.sum("record_count").alias("total"),
    )


def fleet_counters(volume: DataFrame) -> DataFrame:
    """Aggregate the volume report into one row with total readings and distinct satellite and station counts."""
    return volume.agg(
        F.zeroifnull(F.sum("record_count")).alias("total_records"),
        F.count_distinct("satellite_id").alias("satellites"),
        F.count_distinct("ground_station_id").alias("stations"),
    )


def get_top_satellites(volume: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each station's top satellites by record count. Spark applies the limit per task before the shuffle."""
    by_volume = Window.partitionBy("ground_station_id").orderBy(
        F.desc("record_count"), "satellite_id"
    )
    top_satellites = volume.withColumn("place", F.row_number().over(by_volume)).where(
        F.col("place") <= top_n
    )
    totals = volume.groupBy("ground_station_id").agg(
        F.sum("record_count").alias("station_records")
    )
    return lookup_join(top_satellites, totals, ["ground_station_id"]).select(
        "ground_station_id",
        "place",
        "satellite_id",
        "record_count",
        (F.col("record_count") / F.col("station_records")).alias("station_share"),
    )


def downsample_voltage(
    monitor: DataFrame, resolution: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the min, max and last rolling voltage per satellite and time bucket. Requires a `tie_break` column."""
    last_voltage = F.max(F.struct(*READING_ORDER, "tie_break", "rolling_avg_voltage"))[
        "rolling_avg_voltage"
    ]
    return monitor.groupBy(
        "satellite_id", floor_time("event_ts", resolution).alias("bucket_start")
    ).agg(
        F.count("*").alias("readings"),
        F.min("rolling_avg_voltage").alias("min_rolling_voltage"),
        F.max("rolling_avg_voltage").alias("max_rolling_voltage"),
        last_voltage.alias("last_rolling_voltage"),
    )


def count_by_health_status(monitor: DataFrame) -> DataFrame:
    """Aggregate the voltage monitor into one row with a reading count for each health tier."""
    return monitor.agg(
        *[
            F.count_if(F.col("health_status") == tier).alias(f"{tier.lower()}_readings")
            for tier in HEALTH_TIERS
        ]
    )


def critical_readings(monitor: DataFrame) -> DataFrame:
    """Return monitor rows whose rolling average voltage is critical, even if the individual reading is not."""
    return monitor.where(F.col("health_status") == "CRITICAL").drop("health_status")


def rank_by_weakest_signal(signal_report: DataFrame) -> DataFrame:
    """Rank the materialized signal report by minimum signal strength, avoiding a single-partition sort."""
    histogram = signal_report.groupBy("min_signal_dbm").agg(
        F.count("*").alias("satellites")
    )
    cumulative = Series.of(histogram, [], ["min_signal_dbm"]).running(
        {"weaker": total("satellites")}, inclusive=False
    )
    ranked = lookup_join(
        signal_report, stage(cumulative.rows), ["min_signal_dbm"]
    ).select(
        "satellite_id",
        (F.zeroifnull("weaker") + 1).alias("weakness_rank"),
        "min_signal_dbm",
        "avg_signal_dbm",
        "reading_count",
        "signal_quality",
    )
    return ranked.orderBy("weakness_rank", "satellite_id")


def compute_error_breakdown(alerts: DataFrame) -> DataFrame:
    """Compute each error code's share and rank within its subsystem, which has one row per rule combination."""
    by_subsystem = Window.partitionBy("subsystem")
    subsystem_alerts = F.sum("alert_count").over(by_subsystem)
    return alerts.select(
        "subsystem",
        "error_code",
        "alert_count",
        subsystem_alerts.alias("subsystem_alerts"),
        (F.col("alert_count") / subsystem_alerts).alias("share"),
        F.rank().over(by_subsystem.orderBy(F.desc("alert_count"))).alias("code_rank"),
    )


def quality_counters(alerts_by_satellite: DataFrame) -> DataFrame:
    """Compute data quality totals from alert counts per subsystem, error code and satellite.

    The alert report cannot be used as input because its distinct satellite counts are not additive.
    """
    return alerts_by_satellite.agg(
        F.zeroifnull(F.sum("alert_count")).alias("total_alerts"),
        F.count_distinct("subsystem").alias("subsystems"),
        F.count_distinct("error_code").alias("error_codes"),
        F.count_distinct("satellite_id").alias("affected_satellites"),
    )
