"""Diagnostics for late-arriving data and watermark behaviour."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    MINUTE,
    time_between,
    floor_time,
    to_micros,
    shift_timestamp,
    compute_watermark,
)
from skyledger.functions.values import sum_if
from skyledger.operators import curation
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series, max_aggregate, total
from skyledger.sources.scratch import stage
from skyledger.telemetry import PAYLOAD, WATERMARK_DELAY

_EVICTION_GRANULARITY = timedelta(milliseconds=100)


def compute_arrival_lag(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact event-to-ingestion lag percentiles and count out-of-order readings for each station."""
    arrivals = stage(
        readings.select(
            "satellite_id", "ground_station_id", "ingestion_timestamp", "event_ts"
        )
    )
    in_arrival_order = Series.of(
        arrivals, ["satellite_id"], ["ingestion_timestamp", "event_ts"]
    )
    lag_counts = stage(
        in_arrival_order.running({"newest": max_aggregate("event_ts")})
        .rows.groupBy(
            "ground_station_id",
            time_between("event_ts", "ingestion_timestamp").alias("lag"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("newest") > F.col("event_ts")).alias("overtaken"),
        )
    )
    station_totals = stage(
        lag_counts.groupBy("ground_station_id").agg(F.sum("copies").alias("readings"))
    )
    ranked = (
        Series.of(lag_counts, ["ground_station_id"], ["lag"])
        .running({"rank": total("copies")})
        .rows
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("readings") * percent, F.col("lag"))
        )

    return (
        lookup_join(ranked, station_totals, ["ground_station_id"])
        .groupBy("ground_station_id", "readings")
        .agg(
            *[
                compute_percentile(percent).alias(f"p{percent}_lag_s")
                for percent in percentiles
            ],
            F.max("lag").alias("max_lag_s"),
            sum_if("copies", F.col("lag") > (10 * MINUTE).total_seconds()).alias(
                "over_10_minutes"
            ),
            F.sum("overtaken").alias("out_of_order"),
        )
    )


def _with_prior_max_event_time(batches: DataFrame, order_column: str) -> DataFrame:
    """Add `newest_before`, the maximum `newest` event time across all earlier batches."""
    series = Series.of(batches, [], [order_column])
    return stage(
        series.running({"newest_before": max_aggregate("newest")}, inclusive=False).rows
    )


def reconcile_deliveries(
    bronze: DataFrame, period: timedelta = HOUR, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count each delivery's quarantined, late, duplicate and curated rows under the given watermark delay.

    The watermark never decreases, so a payload is curated if and only if its first delivery was on time.
    """
    delivery = floor_time("ingestion_timestamp", period).alias("delivery")
    payloads = stage(
        curation.aggregate_by_payload(
            bronze, F.count("*").alias("copies"), by=[delivery]
        )
    )
    deliveries = payloads.groupBy("delivery").agg(
        F.sum("copies").alias("bronze_rows"),
        sum_if("copies", curation.is_valid()).alias("valid_rows"),
        F.max(F.when(curation.is_valid(), F.col("event_ts"))).alias("newest"),
    )
    deliveries = _with_prior_max_event_time(deliveries, "delivery").withColumn(
        "watermark", compute_watermark("newest_before", delay)
    )

    with_watermark = lookup_join(
        payloads.where(curation.is_valid()), deliveries, ["delivery"]
    )
    on_time = with_watermark.where(
        F.col("watermark").isNull() | (F.col("event_ts") > F.col("watermark"))
    )
    accepted = on_time.groupBy("delivery").agg(F.sum("copies").alias("accepted"))
    first_seen = on_time.groupBy(*PAYLOAD).agg(F.min("delivery").alias("delivery"))
    curated = first_seen.groupBy("delivery").agg(F.count("*").alias("curated"))
    counts = (
        deliveries.join(accepted, "delivery", "left")
        .join(curated, "delivery", "left")
        .fillna(0)
    )
    return counts.select(
        "delivery",
        "watermark",
        "bronze_rows",
        (F.col("bronze_rows") - F.col("valid_rows")).alias("quarantined_rows"),
        (F.col("valid_rows") - F.col("accepted")).alias("late_rows"),
        (F.col("accepted") - F.col("curated")).alias("duplicate_rows"),
        F.col("curated").alias("curated_rows"),
    )


def _count_valid_arrivals(bronze: DataFrame) -> DataFrame:
    """Count the `copies` of each valid payload per ingestion timestamp and materialize the result."""
    arrivals = curation.aggregate_by_payload(
        bronze, F.count("*").alias("copies"), by=["ingestion_timestamp"]
    )
    return stage(arrivals.where(curation.is_valid()))


def simulate_watermark_delays(
    bronze: DataFrame, delay_minutes: Sequence[int] = (1, 5, 10, 30, 60)
) -> DataFrame:
    """Replay recorded traffic under several watermark delays at once, with one batch per ingestion timestamp."""
    payloads = stage(_count_late_copies(_count_valid_arrivals(bronze), delay_minutes))
    delay_metrics = [
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.zeroifnull(F.sum(f"late_{minutes}")).alias("late_rows"),
            (F.count("copies") - _count_retained_payloads(minutes)).alias(
                "lost_readings"
            ),
            _count_retained_payloads(minutes).alias("kept_readings"),
            F.zeroifnull(F.max(f"held_{minutes}")).alias("peak_remembered"),
        )
        for minutes in delay_minutes
    ]
    combined = payloads.unionByName(
        _compute_state_size(payloads, delay_minutes), allowMissingColumns=True
    )
    return combined.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _count_late_copies(arrivals: DataFrame, delay_minutes: Sequence[int]) -> DataFrame:
    """Return each payload's `copies` and `late_<delay>` counts, and the fleet's max event time at its first arrival."""
    batches = arrivals.groupBy("ingestion_timestamp").agg(
        F.max("event_ts").alias("newest")
    )

    def is_late(minutes: int) -> Column:
        return F.col("event_ts") <= shift_timestamp("newest_before", -minutes * MINUTE)

    return (
        lookup_join(
            arrivals,
            _with_prior_max_event_time(batches, "ingestion_timestamp"),
            ["ingestion_timestamp"],
        )
        .groupBy(*PAYLOAD, "event_ts")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.greatest("newest_before", "newest")).alias("newest_on_arrival"),
            *[
                sum_if("copies", is_late(minutes)).alias(f"late_{minutes}")
                for minutes in delay_minutes
            ],
        )
        .drop(*PAYLOAD)
    )


def _count_retained_payloads(minutes: int) -> Column:
    """Return an aggregate expression counting payloads with at least one on-time copy under the given delay."""
    return F.count_if(F.col(f"late_{minutes}") < F.col("copies"))


def _compute_state_size(payloads: DataFrame, delay_minutes: Sequence[int]) -> DataFrame:
    """Compute `held_<delay>`, the number of payloads in deduplication state as the watermark advances.

    State size is a running sum: a retained payload is inserted at the watermark following its batch, and evicted
    when the watermark reaches its event time. The sum peaks only at insertions, so evictions in a time bucket
    with no insertions are merged into a single delta.
    """
    insertions = stage(
        payloads.groupBy("newest_on_arrival")
        .agg(
            *[
                _count_retained_payloads(minutes).alias(f"step_{minutes}")
                for minutes in delay_minutes
            ]
        )
        .withColumn("delay", F.explode(F.lit(list(delay_minutes)).cast("array<long>")))
        .select(
            (
                F.unix_micros("newest_on_arrival") - F.col("delay") * to_micros(MINUTE)
            ).alias("at"),
            F.lit(True).alias("enters"),
            *[
                F.when(F.col("delay") == minutes, F.col(f"step_{minutes}")).alias(
                    f"step_{minutes}"
                )
                for minutes in delay_minutes
            ],
        )
    )
    insertion_buckets = insertions.select(
        floor_time(F.timestamp_micros("at"), _EVICTION_GRANULARITY).alias("grain"),
        "enters",
    ).distinct()
    bucketed_payloads = payloads.withColumn(
        "grain", floor_time("event_ts", _EVICTION_GRANULARITY)
    )
    evicted_at = F.unix_micros(
        F.when(F.col("enters"), F.col("event_ts")).otherwise(F.col("grain"))
    )
    evictions = (
        lookup_join(bucketed_payloads, insertion_buckets, ["grain"], "left")
        .groupBy(evicted_at.alias("at"), F.lit(False).alias("enters"))
        .agg(
            *[
                (-_count_retained_payloads(minutes)).alias(f"step_{minutes}")
                for minutes in delay_minutes
            ]
        )
    )
    deltas = Series.of(stage(evictions.union(insertions)), [], ["at", "enters"])
    return deltas.running(
        {f"held_{minutes}": total(f"step_{minutes}") for minutes in delay_minutes}
    ).rows


def compute_duplicate_delays(
    bronze: DataFrame, horizon_minutes: Sequence[int] = (0, 1, 10, 60)
) -> DataFrame:
    """Count valid duplicate rows per station, in total and within each horizon of the payload's first arrival."""
    arrivals = _count_valid_arrivals(bronze)
    duplicated_payloads = stage(
        arrivals.groupBy(*PAYLOAD)
        .agg(
            F.min("ingestion_timestamp").alias("first_arrival"),
            F.sum("copies").alias("all_copies"),
        )
        .where(F.col("all_copies") > 1)
    )
    delay = time_between("first_arrival", "ingestion_timestamp")
    duplicates = lookup_join(arrivals, duplicated_payloads, PAYLOAD).withColumn(
        "duplicates", F.col("copies") - (delay == 0).cast("int")
    )
    return duplicates.groupBy("ground_station_id").agg(
        F.sum("duplicates").alias("duplicate_rows"),
        *[
            sum_if("duplicates", delay <= minutes * 60).alias(f"within_{minutes}_min")
            for minutes in horizon_minutes
        ],
        F.max(delay).alias("max_delay_s"),
    )


def estimate_clock_offsets(
    readings: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Estimate how far each satellite's clock runs ahead of the fleet median, using its minimum ingestion lag.

    Delivery delays only increase event-to-ingestion lag, so the minimum is the least noisy measure of
    clock skew. A fast clock also affects other satellites because it advances the shared watermark.
    """
    lag = F.when(
        curation.has_plausible_event_time(),
        time_between("event_ts", "ingestion_timestamp"),
    )
    satellite_stats = stage(
        readings.groupBy("satellite_id").agg(
            F.count("*").alias("readings"),
            F.count_if(lag.isNull()).alias("clock_faults"),
            F.min(lag).alias("min_lag_s"),
        )
    )
    # Bucket lags by second, so the median is computed over at most two days' worth of one-second buckets.
    lag_histogram = satellite_stats.groupBy(F.floor("min_lag_s").alias("lag")).count()
    median_lag = lag_histogram.agg(F.percentile("lag", 0.5, F.col("count"))).first()[0]
    offset = F.lit(median_lag) - F.col("min_lag_s")
    limit = tolerance.total_seconds()
    status = (
        F.when(offset > limit, "FAST")
        .when(offset < -limit, "SLOW_OR_DELAYED")
        .when(offset.isNotNull(), "OK")
    )
    return satellite_stats.withColumns({"offset_s": offset, "verdict": status})


def detect_watermark_poisoning(
    readings: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count readings dropped only because a future-dated event advanced the watermark, by that event's satellite.

    Each ingestion timestamp is a batch. The watermark is compared with a baseline that caps each event time
    at its ingestion time. Ties on event time are attributed to the highest satellite id.
    """
    arrivals = stage(readings.select("satellite_id", "event_ts", "ingestion_timestamp"))
    batches = arrivals.groupBy("ingestion_timestamp").agg(
        F.max(F.struct("event_ts", "satellite_id", "ingestion_timestamp")).alias(
            "newest"
        ),
        F.max(F.least("event_ts", "ingestion_timestamp")).alias("newest_honest"),
    )
    prior_maxima = Series.of(stage(batches), [], ["ingestion_timestamp"]).running(
        {"setter": max_aggregate("newest"), "honest": max_aggregate("newest_honest")},
        inclusive=False,
    )
    deadline = shift_timestamp("event_ts", delay)
    return (
        lookup_join(arrivals, stage(prior_maxima.rows), ["ingestion_timestamp"])
        .where((deadline <= F.col("setter.event_ts")) & (deadline > F.col("honest")))
        .groupBy(F.col("setter.satellite_id").alias("culprit_id"))
        .agg(
            F.count("*").alias("lost_readings"),
            F.count_distinct("satellite_id").alias("affected_satellites"),
            F.min("ingestion_timestamp").alias("first_loss"),
            F.max("ingestion_timestamp").alias("last_loss"),
            F.max(time_between("setter.ingestion_timestamp", "setter.event_ts")).alias(
                "max_lead_s"
            ),
        )
    )
