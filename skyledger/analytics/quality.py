"""Data quality audits of the bronze layer: failure types, sources and rates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.signal import build_signal_sort_keys
from skyledger.functions.times import HOUR, floor_time, to_micros, micros_between
from skyledger.functions.values import is_blank, sum_if
from skyledger.operators import curation
from skyledger.operators.joins import lookup_join, repeat_rows
from skyledger.operators.rules import Rule, failed_codes, fails_any, in_range
from skyledger.operators.series import Series, max_aggregate, lowest
from skyledger.sources.scratch import stage
from skyledger.telemetry import (
    CLOCK_TOLERANCE,
    LINEAGE,
    METRICS,
    PAYLOAD,
    SIGNAL_RANGE,
    SUBSYSTEMS,
    TEXT_FIELDS,
)

_AUDIT_COLUMNS = {
    curation.MISSING_SATELLITE_ID: "missing_id",
    curation.MISSING_TIMESTAMP: "missing_timestamp",
    curation.OOB_BATTERY_VOLTAGE: "oob_voltage",
    curation.INVALID_TIMESTAMP: "invalid_timestamp",
}


def count_rule_failures(bronze: DataFrame, by: str = "_source_file") -> DataFrame:
    """Count rows, failures per rule and duplicate payloads for each value of `by`."""
    payloads = curation.aggregate_by_payload(
        bronze, F.count("*").alias("copies"), by=[by, F.col("metrics").isNull()]
    )
    return payloads.groupBy(by).agg(
        F.sum("copies").alias("row_count"),
        *[
            sum_if("copies", rule.fails).alias(_AUDIT_COLUMNS[rule.code])
            for rule in curation.validation_rules()
        ],
        sum_if("copies", ~curation.is_valid()).alias("invalid_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
    )


def get_warning_rules() -> list[Rule]:
    """Return checks not covered by validation, for use with `find_rule_warnings`."""
    subsystem = F.col("subsystem")
    return [
        Rule("UNKNOWN_SATELLITE", F.col("listed_satellite").isNull()),
        Rule("UNKNOWN_STATION", F.col("listed_station").isNull()),
        Rule("UNKNOWN_SUBSYSTEM", subsystem.isNull() | ~subsystem.isin(*SUBSYSTEMS)),
        in_range("OOB_SIGNAL", "signal_dbm", *SIGNAL_RANGE),
        Rule(
            "FUTURE_TIMESTAMP",
            micros_between("ingestion_timestamp", "event_ts")
            > to_micros(CLOCK_TOLERANCE),
        ),
    ]


def find_rule_warnings(
    bronze: DataFrame,
    satellites: DataFrame,
    ground_stations: DataFrame,
    rules: Sequence[Rule],
) -> DataFrame:
    """Return valid rows that fail any of the additional `rules`, with the codes of the failed rules.

    Rules may also reference `listed_satellite` and `listed_station`, which are true or null.
    """
    known_satellites = satellites.select(
        "satellite_id", F.lit(True).alias("listed_satellite")
    )
    known_stations = ground_stations.select(
        "ground_station_id", F.lit(True).alias("listed_station")
    )
    enriched = lookup_join(bronze, known_satellites, ["satellite_id"], "left")
    enriched = lookup_join(enriched, known_stations, ["ground_station_id"], "left")
    failing_rows = curation.valid_rows(enriched).where(fails_any(rules))
    return failing_rows.select(
        "satellite_id",
        "event_ts",
        "subsystem",
        "ground_station_id",
        "signal_dbm",
        "_source_file",
        failed_codes(rules).alias("warning_code"),
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew, lengths and ranges of each payload field per ingestion hour."""
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    stack_args = [
        arg for name in TEXT_FIELDS for arg in (F.lit(name), F.col(name), null_number)
    ]
    stack_args += [
        arg for name in METRICS for arg in (F.lit(name), null_text, F.col(name))
    ]
    unpivoted = curation.flatten_metrics(bronze).select(
        floor_time("ingestion_timestamp", HOUR).alias("hour_start"),
        F.stack(F.lit(len(PAYLOAD)), *stack_args).alias(
            "column_name", "text", "number"
        ),
    )
    text, number = F.col("text"), F.col("number")
    is_text = F.col("column_name").isin(*TEXT_FIELDS)
    has_value = text.isNotNull() | number.isNotNull()
    non_nan_number = F.when(~F.isnan(number), number)
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("hour_start", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            sum_if("copies", ~has_value).alias("null_rows"),
            F.count_if(has_value).alias("distinct_values"),
            F.max(F.when(has_value, F.col("copies")).otherwise(0)).alias(
                "top_value_rows"
            ),
            F.when(is_text, sum_if("copies", has_value & is_blank(text))).alias(
                "blank_rows"
            ),
            F.max(F.length(text)).alias("max_length"),
            F.min(non_nan_number).alias("min_value"),
            F.max(non_nan_number).alias("max_value"),
        )
    )


def compute_rule_association(bronze: DataFrame) -> DataFrame:
    """Compute the failure rate, lift over the fleet-wide rate and phi coefficient per subsystem and rule."""
    rules = curation.validation_rules()
    counts = stage(
        curation.parse_bronze(bronze)
        .groupBy("subsystem")
        .agg(
            F.count("*").alias("subsystem_rows"),
            *[F.count_if(rule.fails).alias(rule.code) for rule in rules],
        )
    )
    totals = counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]]
    ).first()
    stack_args = [
        arg
        for rule in rules
        for arg in (F.lit(rule.code), F.col(rule.code), F.lit(float(totals[rule.code])))
    ]
    unpivoted = counts.select(
        "subsystem",
        "subsystem_rows",
        F.stack(F.lit(len(rules)), *stack_args).alias(
            "rule_code", "failures", "all_failures"
        ),
    )

    row_count = F.col("subsystem_rows")
    failures = F.col("failures")
    total_rows = F.lit(float(totals.subsystem_rows))
    total_failures = F.col("all_failures")
    phi_denominator = F.sqrt(
        row_count
        * (total_rows - row_count)
        * total_failures
        * (total_rows - total_failures)
    )
    return unpivoted.select(
        "subsystem",
        "rule_code",
        "subsystem_rows",
        "failures",
        (failures / row_count).alias("failure_rate"),
        F.try_divide(failures * total_rows, row_count * total_failures).alias("lift"),
        F.try_divide(
            failures * total_rows - row_count * total_failures, phi_denominator
        ).alias("phi"),
    )


def find_nearest_valid_readings(
    bronze: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Match rows that fail only the voltage rule to their satellite's previous and next valid readings.

    This is a backward and forward as-of join, done in one ordered scan over both valid and invalid rows.
    """
    error_codes = failed_codes(curation.validation_rules())
    reading_counts = stage(
        curation.parse_bronze(bronze)
        .where(error_codes.isin("", curation.OOB_BATTERY_VOLTAGE))
        .groupBy(
            "satellite_id",
            "event_ts",
            (~curation.is_valid()).alias("is_bad"),
            "battery_voltage",
        )
        .agg(F.count("*").alias("copies"))
    )

    def reading_if_valid(voltage: Column) -> Column:
        return F.when(~F.col("is_bad"), F.struct("event_ts", voltage.alias("voltage")))

    def if_within_tolerance(side: str, value: Column) -> Column:
        return F.when(
            F.abs(micros_between("event_ts", f"{side}.event_ts"))
            <= to_micros(tolerance),
            value,
        )

    # Negate the voltage for the max aggregate so that ties resolve to the lowest voltage in both directions.
    with_neighbors = Series.of(
        reading_counts, ["satellite_id"], ["event_ts", "is_bad", "battery_voltage"]
    ).running(
        before={"before": max_aggregate(reading_if_valid(-F.col("battery_voltage")))},
        after={"after": lowest(reading_if_valid(F.col("battery_voltage")))},
    )
    invalid_rows = with_neighbors.rows.where("is_bad").select(
        "satellite_id",
        "event_ts",
        F.col("battery_voltage").alias("bad_voltage"),
        if_within_tolerance("before", F.col("before.event_ts")).alias("before_ts"),
        if_within_tolerance("before", -F.col("before.voltage")).alias("before_voltage"),
        if_within_tolerance("after", F.col("after.event_ts")).alias("after_ts"),
        if_within_tolerance("after", F.col("after.voltage")).alias("after_voltage"),
        "copies",
    )
    return repeat_rows(invalid_rows, "copies").drop("copy_no")


def deduplicate_by_strongest_signal(readings: DataFrame) -> DataFrame:
    """Deduplicate by satellite, event time and subsystem, keeping the version with the strongest signal."""
    event_keys = ["event_ts", "satellite_id", "subsystem"]
    station = F.col("ground_station_id")
    sort_key = F.struct(
        *build_signal_sort_keys(),
        station.isNull(),
        station,
        "battery_voltage",
        "signal_dbm",
    )
    events = readings.groupBy(*event_keys).agg(
        F.min(sort_key).alias("best"),
        F.count("*").alias("versions"),
        F.count_distinct(station).alias("stations"),
        (F.min("battery_voltage") != F.max("battery_voltage")).alias(
            "voltage_conflict"
        ),
    )
    return events.select(
        "satellite_id",
        "event_ts",
        "subsystem",
        "best.ground_station_id",
        "best.battery_voltage",
        "best.signal_dbm",
        "versions",
        "stations",
        "voltage_conflict",
    )


def sample_by_error_code(
    invalid_rows: DataFrame, per_code: int = 50, seed: int = 0
) -> DataFrame:
    """Sample rows uniformly within each error code, independently of the input partitioning.

    Each row is hashed on its content and copy number, and the rows with the smallest hashes are selected.
    Spark applies the limit within each task before the shuffle.
    """
    columns = [*PAYLOAD, *LINEAGE]
    distinct_rows = stage(
        invalid_rows.groupBy("error_code", *columns).agg(F.count("*").alias("copies"))
    )
    code_counts = distinct_rows.groupBy("error_code").agg(
        F.sum("copies").alias("code_rows")
    )
    hash_window = Window.partitionBy("error_code").orderBy(
        F.xxhash64(F.lit(seed), *columns, "copy_no"), *columns
    )
    sampled_rows = (
        repeat_rows(distinct_rows, "copies")
        .withColumn("sample_no", F.row_number().over(hash_window))
        .where(F.col("sample_no") <= per_code)
    )
    return sampled_rows.join(code_counts, "error_code").select(
        "error_code", "sample_no", "code_rows", *columns
    )
