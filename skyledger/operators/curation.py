"""Parse, validate and deduplicate bronze rows into readings.

A *reading* is a distinct valid payload. The row-wise steps support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import to_micros, micros_between, parse_iso_timestamp
from skyledger.functions.values import fingerprint, is_blank, evaluate_once, quoted
from skyledger.operators.joins import fits_broadcast, join_nulls_equal, lookup_join
from skyledger.operators.rules import Rule, failed_codes, fails_any, in_range, required
from skyledger.sources.scratch import stage
from skyledger.telemetry import (
    CLOCK_FAULT,
    LINEAGE,
    METRICS,
    PAYLOAD,
    RECORD_SCHEMA,
    VOLTAGE_RANGE,
)

# Error codes, in the order in which they are concatenated.
MISSING_SATELLITE_ID = "MISSING_SATELLITE_ID"
MISSING_TIMESTAMP = "MISSING_TIMESTAMP"
OOB_BATTERY_VOLTAGE = "OOB_BATTERY_VOLTAGE"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"

# JSON options for serialising quarantined records so that they can be read back without loss.
RAW_PAYLOAD_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def validation_rules() -> list[Rule]:
    """Return the standard rules for rows from `parse_bronze`. Subsystem, station and signal are not validated."""
    return [
        required(MISSING_SATELLITE_ID, "satellite_id"),
        required(MISSING_TIMESTAMP, "event_timestamp"),
        in_range(OOB_BATTERY_VOLTAGE, "battery_voltage", *VOLTAGE_RANGE),
        Rule(
            INVALID_TIMESTAMP, ~is_blank("event_timestamp") & F.col("event_ts").isNull()
        ),
    ]


def is_valid() -> Column:
    """Return whether a row from `parse_bronze` passes every rule. Never null."""
    return ~fails_any(validation_rules())


def has_plausible_event_time() -> Column:
    """Return whether a row's event time is within `CLOCK_FAULT` of its ingestion time."""
    return F.abs(micros_between("event_ts", "ingestion_timestamp")) <= to_micros(
        CLOCK_FAULT
    )


def flatten_metrics(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({name: F.col("metrics")[name] for name in METRICS})


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "event_ts", evaluate_once(parse_iso_timestamp("event_timestamp"))
    )


def parse_bronze(bronze: DataFrame) -> DataFrame:
    """Add `event_ts` (null if unparseable) to every bronze row and flatten the metrics into columns."""
    return flatten_metrics(with_event_time(bronze))


def valid_rows(bronze: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the parsed rows that pass the standard rules and `extra_rules`, including duplicates."""
    return parse_bronze(bronze).where(~fails_any([*validation_rules(), *extra_rules]))


def invalid_rows(bronze: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the rows that `valid_rows` rejects, with the codes of all failed rules in `error_code`."""
    rules = [*validation_rules(), *extra_rules]
    return (
        parse_bronze(bronze)
        .where(fails_any(rules))
        .withColumn("error_code", failed_codes(rules))
    )


def to_quarantine_records(
    bronze: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return invalid rows as dead-letter records: original columns, error codes, raw JSON and quarantine time."""
    columns = [quoted(name) for name in bronze.columns]
    return invalid_rows(bronze, extra_rules).select(
        *columns,
        "error_code",
        F.to_json(F.struct(*columns), RAW_PAYLOAD_OPTIONS).alias("raw_payload"),
        F.current_timestamp().alias("quarantine_timestamp"),
    )


def with_record_hash(
    df: DataFrame, columns: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Add `record_hash`, which is equal for duplicates regardless of their lineage and extra fields."""
    return df.withColumn("record_hash", fingerprint(columns))


def aggregate_by_payload(
    bronze: DataFrame, *aggregations: Column, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate to one parsed row per payload and `by` columns, including invalid payloads.

    Duplicates are combined before the shuffle, and the timestamp is parsed after it, once per group.
    """
    return with_event_time(
        flatten_metrics(bronze).groupBy(*PAYLOAD, *by).agg(*aggregations)
    )


def readings(bronze: DataFrame) -> DataFrame:
    """Return the deduplicated valid payloads with their `event_ts`."""
    return with_event_time(flatten_metrics(bronze).select(*PAYLOAD).distinct()).where(
        is_valid()
    )


def readings_with_ingestion_time(bronze: DataFrame) -> DataFrame:
    """`readings`, with the `ingestion_timestamp` at which each first arrived."""
    return aggregate_by_payload(
        bronze, F.min("ingestion_timestamp").alias("ingestion_timestamp")
    ).where(is_valid())


def readings_with_lineage(bronze: DataFrame) -> DataFrame:
    """Return `readings` with the lineage of each one's first occurrence and its occurrence count in `copies`."""
    # Taking the minimum of a struct forces a sort-based aggregation. Putting the timestamp first keeps comparisons
    # short and leaves the rows in an order that compresses well.
    grouped = (
        valid_rows(bronze)
        .groupBy("event_ts", *PAYLOAD)
        .agg(F.min(F.struct(*LINEAGE)).alias("first"), F.count("*").alias("copies"))
    )
    return grouped.select(*PAYLOAD, "event_ts", "first.*", "copies")


def unseen(arrivals: DataFrame, known: DataFrame) -> DataFrame:
    """Return the rows of `arrivals` whose payload is not in `known`. Both inputs must be materialised.

    When `known` is large, only its hashes are shuffled. They identify a small set of candidate duplicates, which
    are then compared on the full payload.
    """
    digest = F.xxhash64("satellite_id", "event_ts", "battery_voltage").alias("_digest")
    if fits_broadcast(known.select(digest)):
        return join_nulls_equal(arrivals, known.select(*PAYLOAD), PAYLOAD, "left_anti")
    matching_digests = stage(
        known.select(digest)
        .join(arrivals.select(digest), "_digest", "left_semi")
        .distinct()
    )
    candidates = lookup_join(
        known.select(*PAYLOAD, digest), matching_digests, ["_digest"], "left_semi"
    )
    return lookup_join(
        arrivals, stage(candidates.select(*PAYLOAD)), PAYLOAD, "left_anti"
    )
