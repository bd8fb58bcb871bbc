"""Approximate analytics using sketches whose size does not depend on the raw row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, floor_time
from skyledger.functions.values import is_blank
from skyledger.operators import curation
from skyledger.operators.bloom import build_filter, probe_filter
from skyledger.sources.scratch import stage
from skyledger.telemetry import PAYLOAD

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14


def build_satellite_sketches(invalid_rows: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the satellites with invalid rows, per subsystem and ingestion hour."""
    # Ids are hashed first because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("satellite_id"), _HLL_BITS)
    return (
        invalid_rows.where(F.col("satellite_id").isNotNull())
        .groupBy(
            "subsystem", floor_time("ingestion_timestamp", HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("alert_count"), sketch.alias("satellites"))
    )


def affected_satellites(sketches: DataFrame) -> DataFrame:
    """Roll up `build_satellite_sketches` output into approximate distinct counts by hour, subsystem and fleet."""
    level = F.when(F.grouping("subsystem") == 1, "fleet").when(
        F.grouping("hour_start") == 1, "subsystem"
    )
    estimates = sketches.rollup("subsystem", "hour_start").agg(
        level.otherwise("hour").alias("level"),
        F.sum("alert_count").alias("alert_count"),
        F.hll_sketch_estimate(F.hll_union_agg("satellites")).alias("approx_satellites"),
    )
    return estimates.select(
        "level", "subsystem", "hour_start", "alert_count", "approx_satellites"
    )


def find_heavy_hitter_satellites(
    invalid_rows: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return satellites that account for at least `min_support` of the invalid rows with a non-blank satellite id.

    A frequent-items sketch with 2 / min_support counters finds every candidate; a second pass counts
    only those candidates.
    """
    satellite_ids = stage(
        invalid_rows.where(~is_blank("satellite_id")).select("satellite_id")
    )
    total_alerts = satellite_ids.count()
    candidates = satellite_ids.freqItems(["satellite_id"], min_support / 2).first()[0]
    return (
        satellite_ids.where(F.col("satellite_id").isin(candidates))
        .groupBy("satellite_id")
        .agg(
            F.count("*").alias("approx_alerts"),
            F.lit(total_alerts).cast("long").alias("total_alerts"),
        )
        .where(F.col("approx_alerts") >= min_support * total_alerts)
    )


def _hash_payload() -> Column:
    """Hash the payload columns together with their null flags, because xxhash64 skips nulls."""
    return F.xxhash64(*PAYLOAD, *[F.col(name).isNull() for name in PAYLOAD])


def build_payload_bloom_filter(bronze: DataFrame) -> DataFrame:
    """Build a Bloom filter of all valid payloads. Duplicates set the same bits, so no deduplication is needed."""
    expected_items = (
        curation.flatten_metrics(bronze)
        .agg(F.approx_count_distinct(_hash_payload()))
        .first()[0]
    )
    return build_filter(curation.valid_rows(bronze), _hash_payload(), expected_items)


def probe_payload_bloom_filter(
    readings: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Flag Bloom filter matches as `maybe_known`. Rare false positives are possible, but no false negatives."""
    return probe_filter(
        readings.select(*PAYLOAD), _hash_payload(), bloom_filter, "maybe_known"
    )
