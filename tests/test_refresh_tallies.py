"""Tests that the refresh log diffs the monitor only over the time range where old and new readings overlap."""

from unittest import mock

from skyledger.functions.times import HOUR
from skyledger.operators.joins import net_rows
from skyledger.sources.replay import ReplayClock
from skyledger.streaming import deliveries
from skyledger.streaming.intake import IngestConfig
from tests.awkward_fleet import START
from tests.landing_files import write_landing_file, voltage_line
from tests.support import assert_same_rows


def test_refresh_log_diffs_only_overlapping_time_range(open_medallion, landing):
    clock, compared_counts = ReplayClock(START), []
    medallion = open_medallion(by_delivery=True, intake=IngestConfig(clock))

    def spy_on_net_rows(old_df, new_df):
        if "event_ts" in old_df.columns:
            compared_counts.append((old_df.count(), new_df.count()))
        return net_rows(old_df, new_df)

    with mock.patch.object(deliveries, "net_rows", spy_on_net_rows):
        for voltage, minutes in [(30.0, (1, 2, 3, 5)), (20.0, (4, 6, 7))]:
            write_landing_file(
                landing,
                f"{voltage}.json",
                *(voltage_line(minute, voltage) for minute in minutes),
            )
            medallion.run_once()
            clock.now += HOUR
    log_df = medallion.refresh_log().where("table_name = 'voltage_degradation_monitor'")
    assert_same_rows(
        log_df.select("row_count", "rows_added", "rows_removed"), [(4, 4, 0), (7, 4, 1)]
    )
    assert compared_counts == [(0, 0), (1, 2)]
