"""Telemetry gap detection: satellite dropouts, incidents across orbit plane neighbours, and station outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    MINUTE,
    time_between,
    to_micros,
    micros_between,
    period_number,
)
from skyledger.functions.values import is_blank
from skyledger.operators import curation
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series, max_aggregate, lowest
from skyledger.operators.timeline import find_gaps
from skyledger.sources.scratch import stage
from skyledger.telemetry import CLOCK_FAULT

# Three missed one-minute reports plus a 30-second margin.
DROPOUT_THRESHOLD = timedelta(seconds=210)


def find_satellite_gaps(
    bronze: DataFrame, gap_threshold: timedelta = DROPOUT_THRESHOLD
) -> DataFrame:
    """Find event-time gaps in each satellite's telemetry. Rows with an invalid voltage still count as activity."""
    events = curation.with_event_time(bronze).where(
        ~is_blank("satellite_id") & F.col("event_ts").isNotNull()
    )
    gaps = find_gaps(events, ["satellite_id"], "event_ts", gap_threshold)
    return gaps.withColumn("gap_seconds", time_between("gap_start", "gap_end"))


def group_dropouts_into_incidents(
    dropouts: DataFrame, satellites: DataFrame
) -> DataFrame:
    """Group dropouts into incidents: connected components of overlaps between adjacent slots in an orbit plane."""
    plausible = dropouts.where(
        micros_between("gap_start", "gap_end") <= to_micros(CLOCK_FAULT)
    )
    orbit_slots = satellites.select(
        "satellite_id", "orbit_plane", F.col("plane_slot").cast("long")
    )
    enriched = lookup_join(stage(plausible), orbit_slots, ["satellite_id"], "left")
    nodes = enriched.withColumn("node", F.struct("gap_start", "satellite_id"))
    members = stage(
        nodes.join(
            connected_components(_build_overlap_edges(nodes)), "node", "left"
        ).select(
            "satellite_id",
            "gap_start",
            "gap_end",
            F.coalesce("root.gap_start", "gap_start").alias("incident_start"),
            F.coalesce("root.satellite_id", "satellite_id").alias("first_satellite"),
        )
    )
    incident_keys = ["incident_start", "first_satellite"]
    incident_stats = members.groupBy(*incident_keys).agg(
        F.max("gap_end").alias("incident_end"), F.count("*").alias("incident_dropouts")
    )
    return lookup_join(members, incident_stats, incident_keys)


def _build_overlap_edges(nodes: DataFrame) -> DataFrame:
    """Build at most four edges per dropout, preserving the connected components of the full overlap graph.

    A sweep line visits the dropouts at each boundary between two slots in start-time order. Those on the
    opposite side that start during a given dropout are consecutive, so it is enough to link that dropout
    to the first of them, and each of them to the next.
    """
    sides = (
        nodes.where(F.col("orbit_plane").isNotNull() & F.col("plane_slot").isNotNull())
        .withColumn("side", F.explode(F.lit([0, 1])))
        .select(
            "orbit_plane",
            (F.col("plane_slot") - F.col("side")).alias("border"),
            "side",
            "node",
            "gap_end",
        )
    )

    def mask_by_side(side: int, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    def get_side_column(side: Column, prefix: str) -> Column:
        return F.when(side == 0, F.col(f"{prefix}_0")).otherwise(F.col(f"{prefix}_1"))

    sweep = Series.of(sides, ["orbit_plane", "border"], ["node"]).running(
        before={
            f"silent_until_{side}": max_aggregate(mask_by_side(side, "gap_end"))
            for side in (0, 1)
        },
        after={f"next_{side}": lowest(mask_by_side(side, "node")) for side in (0, 1)},
        inclusive=False,
    )
    same_side = F.col("side")
    opposite_side = 1 - F.col("side")
    next_same_side = get_side_column(same_side, "next")
    next_opposite_side = get_side_column(opposite_side, "next")
    neighbours = F.array(
        F.when(next_opposite_side["gap_start"] < F.col("gap_end"), next_opposite_side),
        F.when(
            next_same_side["gap_start"]
            < get_side_column(opposite_side, "silent_until"),
            next_same_side,
        ),
    )
    return sweep.rows.select(
        "node", F.explode(F.array_compact(neighbours)).alias("partner")
    )


def compute_availability(bronze: DataFrame, satellites: DataFrame) -> DataFrame:
    """Count each listed satellite's good, faulty and silent minutes over the bronze ingestion time range."""
    ingestion_minute = period_number("ingestion_timestamp", MINUTE)
    first_minute, last_minute = bronze.agg(
        F.min(ingestion_minute), F.max(ingestion_minute)
    ).first()
    total_minutes = 0 if first_minute is None else last_minute - first_minute + 1
    # One row per satellite and minute, so each window partition below is bounded by the length of the period.
    active_minutes = (
        curation.parse_bronze(bronze)
        .withColumn("minute", period_number("event_ts", MINUTE) - (first_minute or 0))
        .where(F.col("minute").between(0, total_minutes - 1))
        .groupBy("satellite_id", "minute")
        .agg(F.bool_or(curation.is_valid()).alias("is_good"))
    )
    previous_minute = F.lag("minute", 1, -1).over(
        Window.partitionBy("satellite_id").orderBy("minute")
    )
    counts = (
        active_minutes.withColumn("silence", F.col("minute") - previous_minute - 1)
        .groupBy("satellite_id")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("faulty"),
            F.greatest(F.max("silence"), total_minutes - 1 - F.max("minute")).alias(
                "longest"
            ),
        )
    )
    good_minutes = F.zeroifnull("good")
    faulty_minutes = F.zeroifnull("faulty")
    return satellites.join(counts, "satellite_id", "left").select(
        "satellite_id",
        good_minutes.alias("good_minutes"),
        faulty_minutes.alias("faulty_minutes"),
        (total_minutes - good_minutes - faulty_minutes).alias("silent_minutes"),
        F.try_divide(good_minutes, F.lit(total_minutes)).alias("availability"),
        F.coalesce("longest", F.lit(total_minutes)).alias("longest_silence_minutes"),
    )


def detect_station_outages(
    bronze: DataFrame,
    retransmits: DataFrame,
    ground_stations: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=10),
    max_lag: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Find periods with no fresh data from a listed station, and count their delayed and retransmitted rows."""
    station = "ground_station_id"
    events = curation.with_event_time(bronze)
    fresh = events.where(
        F.abs(micros_between("event_ts", "ingestion_timestamp")) <= to_micros(max_lag)
    )
    gaps = find_gaps(fresh, [station], "ingestion_timestamp", gap_threshold).toDF(
        station, "outage_start", "outage_end"
    )
    outages = stage(gaps.join(ground_stations, station, "left_semi"))

    # Bin the range join by hour. A station's outages never overlap, so each row has only a few candidate matches.
    hours = F.sequence(
        period_number("outage_start", HOUR), period_number("outage_end", HOUR)
    )
    columns = [
        station,
        "event_ts",
        "ingestion_timestamp",
        period_number("event_ts", HOUR).alias("hour"),
    ]
    all_events = events.select(*columns, F.lit(False).alias("resent")).unionByName(
        curation.with_event_time(retransmits).select(
            *columns, F.lit(True).alias("resent")
        )
    )
    is_delayed = ~F.col("resent") & (
        F.col("ingestion_timestamp") >= F.col("outage_end")
    )
    backfill_counts = (
        lookup_join(
            all_events, outages.withColumn("hour", F.explode(hours)), [station, "hour"]
        )
        .where(
            (F.col("outage_start") < F.col("event_ts"))
            & (F.col("event_ts") < F.col("outage_end"))
        )
        .groupBy(*outages.columns)
        .agg(
            F.count_if(is_delayed).alias("delayed_rows"),
            F.count_if("resent").alias("retransmitted_rows"),
        )
    )
    return outages.join(backfill_counts, outages.columns, "left").fillna(0)
