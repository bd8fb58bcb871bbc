"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter

import pytest

from skyledger.analytics.quality import sample_by_error_code
from skyledger.operators import curation
from skyledger.plans import quality, signal
from tests.awkward_fleet import bronze_row
from tests.support import assert_same_rows, create_bronze_df, query, collect_as_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimates_affected_satellites_at_every_rollup_level(spark, data_dir):
    reference_sql = """
        SELECT ['hour', 'subsystem', '', 'fleet'][grouping(subsystem, delivery) + 1], subsystem, delivery,
            count(*), count(DISTINCT satellite_id)
        FROM invalid_rows WHERE satellite_id IS NOT NULL GROUP BY ROLLUP (subsystem, delivery)"""
    expected = {
        row[:4]: row[4] for row in collect_as_tuples(query(data_dir, reference_sql))
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_as_tuples(
            quality.approx_affected_satellites(spark, data_dir)
        )
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    reference_sql = """
        SELECT ground_station_id, time_bucket(INTERVAL 1 HOUR, event_ts), count(*), list(signal_dbm ORDER BY signal_dbm)
        FROM readings WHERE signal_dbm IS NOT NULL GROUP BY ALL"""
    signals = {
        row[:3]: row[3] for row in collect_as_tuples(query(data_dir, reference_sql))
    }
    estimates = {
        row[:3]: row[3:]
        for row in collect_as_tuples(signal.approx_signal_quantiles(spark, data_dir))
    }
    assert estimates.keys() == signals.keys()
    for key, values in signals.items():
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates[key], strict=True):
            min_rank = max(math.floor((quantile - 0.01) * len(values)), 1)
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert repr(estimate) in map(repr, values[min_rank - 1 : max_rank])


def test_finds_heavy_hitters_when_satellites_exceed_sketch_capacity(spark, large_dir):
    reference_sql = """
        SELECT satellite_id, count(*) AS alerts, sum(count(*)) OVER ()::BIGINT AS total
        FROM invalid_rows WHERE NOT missing_id GROUP BY satellite_id QUALIFY alerts >= 0.002 * total"""
    expected = query(large_dir, reference_sql)
    assert expected.num_rows > 1
    assert_same_rows(quality.approx_noisy_satellites(spark, large_dir), expected)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    reference_sql = """
        SELECT DISTINCT payload.*, EXISTS (FROM readings WHERE readings.payload IS NOT DISTINCT FROM resent.payload)
        FROM resent_rows AS resent WHERE is_valid"""
    exact_flags = {
        repr(row[:-1]): row[-1]
        for row in collect_as_tuples(query(data_dir, reference_sql))
    }
    approx_flags = {
        repr(row[:-1]): row[-1]
        for row in collect_as_tuples(quality.retransmit_prefilter(spark, data_dir))
    }
    confusion_matrix = Counter(
        (exact_flags[payload], flag) for payload, flag in approx_flags.items()
    )
    assert approx_flags.keys() == exact_flags.keys()
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_review_sample_is_deterministic_subset_of_expected_size(spark, data_dir):
    reference_sql = "SELECT error_code, payload.*, epoch_us(ingestion_timestamp), _source_file FROM invalid_rows"
    invalid_rows = collect_as_tuples(query(data_dir, reference_sql))
    sample_df = quality.quarantine_review_sample(spark, data_dir)
    stratum_sizes = Counter(row[0] for row in invalid_rows)
    expected = [
        (code, index + 1, size)
        for code, size in stratum_sizes.items()
        for index in range(min(size, 50))
    ]
    assert_same_rows(sample_df.select("error_code", "sample_no", "code_rows"), expected)
    sampled_rows = [
        (row[0], *row[3:-2], round(row[-2].timestamp() * 1e6), row[-1])
        for row in collect_as_tuples(sample_df)
    ]
    assert Counter(map(repr, sampled_rows)) <= Counter(map(repr, invalid_rows))
    repartitioned_df = spark.read.parquet(
        f"{data_dir}/bronze_telemetry.parquet"
    ).repartition(5)
    assert_same_rows(
        sample_by_error_code(curation.invalid_rows(repartitioned_df)), sample_df
    )


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [bronze_row(volts=99.0)] * 500 + [
        bronze_row(volts=100.0 + index) for index in range(500)
    ]
    sample_df = sample_by_error_code(
        curation.invalid_rows(create_bronze_df(spark, rows)), per_code=200
    )
    assert 75 <= sample_df.where("battery_voltage = 99").count() <= 125
