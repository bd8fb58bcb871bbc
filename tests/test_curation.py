"""Tests for parsing, validation and deduplication on hand-written rows. Corrupt values are synthetic."""

import hashlib
import json
import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from skyledger.functions.times import floor_time, parse_iso_timestamp
from skyledger.operators import curation
from skyledger.operators.rules import Rule
from tests.awkward_fleet import START, bronze_row
from tests.support import (
    assert_same_rows,
    create_bronze_df,
    collect_as_dicts,
    collect_as_tuples,
)

NOON = datetime(2024, 2, 29, 12, tzinfo=UTC)


def test_parses_only_valid_iso_timestamps(spark):
    expected = {
        "2024-02-29T12:00:00Z": NOON,
        "2024-02-29 12:00:00": NOON,
        "  2024-02-29T17:30:00+05:30 ": NOON,
        "2024-02-29T08:30:00-03:30": NOON,
        "2024-02-29T12:00:00.5": NOON + timedelta(milliseconds=500),
        "2024-02-29T12:00:00.123456999999Z": NOON + timedelta(microseconds=123456),
        "1969-12-31T23:59:59.9999999": datetime(
            1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC
        ),
    }
    invalid_timestamps = [
        "2023-02-29T12:00:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T12:00:60Z",
        "2024-02-29T12:00:00+05:60",
        "2024-02-29T12:00:00+0530",
        "2024-02-29T12:00:00.",
        "2024-02-29T12:00:00 UTC",
        "2024-02-29T12:00:00Z\n",
        "\t2024-02-29T12:00:00Z",
        "2024-02-29T12:00",
        "2024-2-29T12:00:00",
        "2024-02-29",
        "1709208000",
        "now",
        None,
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_as_tuples(input_df.select("text", parse_iso_timestamp("text"))))
        == expected
    )


def test_floor_time_rounds_down_before_epoch(spark):
    timestamp = F.lit(datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))
    floored_df = spark.range(1).select(floor_time(timestamp, timedelta(hours=1)))
    assert collect_as_tuples(floored_df) == [(datetime(1969, 12, 31, 23, tzinfo=UTC),)]


def test_assigns_expected_error_codes_to_invalid_rows_only(spark):
    cases = [
        (bronze_row(volts=0.0), None),
        (bronze_row(volts=50.0), None),
        (bronze_row(satellite_id="\t"), None),
        (bronze_row(dbm=None, subsystem=None, ground_station_id=None), None),
        *[
            (bronze_row(volts=volts), "OOB_BATTERY_VOLTAGE")
            for volts in (-0.01, 50.01, math.nan, None)
        ],
        (bronze_row(metrics=None), "OOB_BATTERY_VOLTAGE"),
        *[
            (bronze_row(satellite_id=blank), "MISSING_SATELLITE_ID")
            for blank in (None, "", "  ")
        ],
        *[
            (bronze_row(event_timestamp=blank), "MISSING_TIMESTAMP")
            for blank in (None, "", "  ")
        ],
        (
            bronze_row(event_timestamp="junk", volts=99.0),
            "OOB_BATTERY_VOLTAGE|INVALID_TIMESTAMP",
        ),
        (
            bronze_row(satellite_id=None, event_timestamp=None, volts=999.0),
            "MISSING_SATELLITE_ID|MISSING_TIMESTAMP|OOB_BATTERY_VOLTAGE",
        ),
    ]
    bronze_df = create_bronze_df(
        spark,
        [row | {"_source_file": str(index)} for index, (row, _) in enumerate(cases)],
    )
    valid_df = curation.valid_rows(bronze_df).select(
        "_source_file", F.lit(None).cast("string")
    )
    invalid_df = curation.invalid_rows(bronze_df).select("_source_file", "error_code")
    assert_same_rows(
        valid_df.union(invalid_df),
        [(str(index), code) for index, (_, code) in enumerate(cases)],
    )


def test_rule_evaluating_to_null_does_not_drop_rows(spark):
    rules = [Rule("WEAK", F.col("signal_dbm") < -100)]
    bronze_df = create_bronze_df(
        spark,
        [
            bronze_row(dbm=None),
            bronze_row(dbm=-110.0),
            bronze_row(dbm=-110.0, volts=None),
        ],
    )
    assert curation.valid_rows(bronze_df, rules).count() == 1
    error_codes_df = curation.invalid_rows(bronze_df, rules).select("error_code")
    assert_same_rows(error_codes_df, [("WEAK",), ("OOB_BATTERY_VOLTAGE|WEAK",)])


def test_record_hash_includes_payload_and_excludes_lineage(spark):
    rows = [
        bronze_row(volts=30.0, dbm=None, subsystem=None),
        bronze_row(volts=0.0001, _source_file="other.json"),
    ]
    serialized_payloads = [
        "SAT-1||2025-03-31T22:30:00+00:00||__null__||GS-ARVENNOC||{30.0, null}",
        "SAT-1||2025-03-31T22:30:00+00:00||POWER||GS-ARVENNOC||{1.0E-4, -70.0}",
    ]
    hashes_df = curation.with_record_hash(create_bronze_df(spark, rows)).select(
        "record_hash"
    )
    assert_same_rows(
        hashes_df,
        [
            (hashlib.sha256(payload.encode()).hexdigest(),)
            for payload in serialized_payloads
        ],
    )


def test_quarantine_record_stores_row_as_json_without_nulls(spark):
    row = bronze_row(
        satellite_id=None,
        dbm=None,
        ingestion_timestamp=START + timedelta(microseconds=7),
    )
    (quarantine_record,) = collect_as_dicts(
        curation.to_quarantine_records(create_bronze_df(spark, [row]))
    )
    assert json.loads(quarantine_record["raw_payload"]) == {
        "event_timestamp": "2025-03-31T22:30:00+00:00",
        "subsystem": "POWER",
        "ground_station_id": "GS-ARVENNOC",
        "metrics": {"battery_voltage": 30.5},
        "ingestion_timestamp": "2025-03-31T22:30:00.000007Z",
        "_source_file": "first.json",
    }


def test_deduplication_keeps_first_arrival_and_distinguishes_timestamp_formats(spark):
    rows = [
        bronze_row(
            _source_file="a.json", ingestion_timestamp=START + timedelta(days=9)
        ),
        bronze_row(_source_file="c.json"),
        bronze_row(_source_file="b.json"),
        bronze_row(_source_file="z.json", event_timestamp="2025-03-31T22:30:00Z"),
    ]
    deduplicated_df = curation.readings_with_lineage(create_bronze_df(spark, rows))
    assert_same_rows(
        deduplicated_df.select("_source_file", "copies"), [("b.json", 3), ("z.json", 1)]
    )
