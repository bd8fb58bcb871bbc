"""Tests that the watermark delay sweep pre-aggregates its running sum and still finds the exact peak state size."""

from datetime import timedelta
from unittest import mock

from skyledger.analytics.lateness import simulate_watermark_delays
from skyledger.functions.times import MINUTE
from skyledger.operators.series import Series
from tests.awkward_fleet import START, bronze_row
from tests.support import assert_same_rows, create_bronze_df


def test_state_evictions_are_aggregated_unless_split_by_watermark(spark):
    def make_batch(start, offsets_ms):
        return [
            bronze_row(
                start + timedelta(milliseconds=offset), ingestion_timestamp=start
            )
            for offset in offsets_ms
        ]

    # After the second batch, the watermark is at 250 ms and 749 readings from the first batch are newer than it.
    bronze_df = create_bronze_df(
        spark,
        make_batch(START, range(1000)) + make_batch(START + MINUTE, range(-249, 251)),
    )
    with mock.patch.object(
        Series, "running", autospec=True, side_effect=Series.running
    ) as running_spy:
        assert_same_rows(
            simulate_watermark_delays(bronze_df, [1]), [(1, 0, 0, 1500, 749 + 500)]
        )
    assert running_spy.call_args.args[0].rows.count() < 150
