"""Fleet-wide summary reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.reports import VOLTAGE_PLACES
from skyledger.functions.times import HOUR, floor_time
from skyledger.functions.values import (
    to_fixed_point,
    fixed_point_mean,
    is_blank,
    assign_tier,
)
from skyledger.operators import curation
from skyledger.sources.scratch import stage
from skyledger.telemetry import HEALTH_TIERS, READING_ORDER, ROLLING_READINGS


def build_scorecard(bronze: DataFrame, satellites: DataFrame) -> DataFrame:
    """Summarize volume, alerts, battery health and signal for each satellite in the roster or the telemetry."""
    payloads = stage(
        curation.aggregate_by_payload(
            bronze.where(~is_blank("satellite_id")), F.count("*").alias("copies")
        ).select(
            "satellite_id",
            *READING_ORDER,
            "signal_dbm",
            "copies",
            curation.is_valid().alias("is_valid"),
        )
    )
    is_valid = F.col("is_valid")
    traffic = payloads.groupBy("satellite_id").agg(
        F.count_if(is_valid).alias("readings"),
        F.count_distinct(F.when(is_valid, F.col("ground_station_id"))).alias(
            "stations"
        ),
        F.sum(F.when(~is_valid, F.col("copies"))).alias("alerts"),
        F.avg(F.when(is_valid, F.col("signal_dbm"))).alias("avg_signal_dbm"),
    )

    # Only the latest rolling window is needed, and Spark applies the row limit per task before the shuffle.
    newest_first = Window.partitionBy("satellite_id").orderBy(
        *map(F.desc, READING_ORDER)
    )
    avg_voltage = fixed_point_mean(
        F.sum(to_fixed_point("battery_voltage")), F.count("*"), VOLTAGE_PLACES
    )
    battery = (
        payloads.where(is_valid)
        .withColumn("age", F.row_number().over(newest_first))
        .where(F.col("age") <= ROLLING_READINGS)
        .groupBy("satellite_id")
        .agg(
            F.max("event_ts").alias("last_seen"),
            avg_voltage.alias("rolling_avg_voltage"),
        )
        .withColumn("health_status", assign_tier("rolling_avg_voltage", HEALTH_TIERS))
    )

    roster = satellites.select(
        "satellite_id", "orbit_plane", F.lit(True).alias("listed")
    )
    return roster.join(
        traffic.join(battery, "satellite_id", "left"), "satellite_id", "full"
    ).select(
        "satellite_id",
        F.col("listed").isNotNull().alias("in_roster"),
        "orbit_plane",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("readings", "stations", "alerts")
        ],
        "last_seen",
        "rolling_avg_voltage",
        "health_status",
        "avg_signal_dbm",
    )


def build_traffic_cube(readings: DataFrame) -> DataFrame:
    """Cube readings by station, subsystem and hour; `rolled_up` is a bitmask of the dimensions aggregated away."""
    dimensions = ["ground_station_id", "subsystem", "hour_start"]
    # Pre-aggregate the readings because the cube expands each input row into eight grouping sets.
    preaggregated = (
        readings.withColumn("hour_start", floor_time("event_ts", HOUR))
        .groupBy(*dimensions, "satellite_id")
        .agg(
            F.count("*").alias("heard"),
            F.sum("battery_voltage").alias("volts"),
            F.count("signal_dbm").alias("signals"),
            F.sum("signal_dbm").alias("dbm"),
        )
    )
    measures = {
        "readings": F.sum("heard"),
        "satellites": F.count_distinct("satellite_id"),
        "avg_voltage": F.sum("volts") / F.sum("heard"),
        "avg_signal_dbm": F.try_divide(F.sum("dbm"), F.sum("signals")),
    }
    cube = preaggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    return cube.select("rolled_up", *dimensions, *measures)
