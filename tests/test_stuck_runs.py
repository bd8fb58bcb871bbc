"""Tests that constant-voltage runs are detected without grouping non-repeating readings."""

from datetime import timedelta
from unittest import mock

import pytest

from skyledger.analytics.battery import detect_stuck_voltage
from skyledger.operators.series import Series
from tests.awkward_fleet import START, TICK
from tests.support import assert_same_rows


def _create_readings_df(spark, voltages):
    rows = [
        ("SAT-1", START + step * TICK, float(voltage))
        for step, voltage in enumerate(voltages)
    ]
    return spark.createDataFrame(
        rows, "satellite_id string, event_ts timestamp, battery_voltage double"
    )


def _make_expected_run(first_step: int, last_step: int, voltage: float) -> tuple:
    return (
        "SAT-1",
        START + first_step * TICK,
        START + last_step * TICK,
        voltage,
        last_step - first_step + 1,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_run_ids_are_assigned_only_to_repeated_voltages(spark):
    readings_df = _create_readings_df(
        spark, [45] * 2 + [46] * 70 + [*range(40)] + [46] * 3
    )
    with mock.patch.object(
        Series, "running", autospec=True, side_effect=Series.running
    ) as running_spy:
        runs_df = detect_stuck_voltage(readings_df, 2, timedelta(0))
    assert_same_rows(
        runs_df,
        [
            _make_expected_run(0, 1, 45.0),
            _make_expected_run(2, 71, 46.0),
            _make_expected_run(112, 114, 46.0),
        ],
    )
    assert running_spy.call_args.args[0].rows.count() == 1 + 69 + 2


def test_min_run_length_of_one_includes_single_readings(spark):
    runs_df = detect_stuck_voltage(
        _create_readings_df(spark, [30, 31, 31, 30]), 1, timedelta(0)
    )
    assert_same_rows(
        runs_df,
        [
            _make_expected_run(0, 0, 30.0),
            _make_expected_run(1, 2, 31.0),
            _make_expected_run(3, 3, 30.0),
        ],
    )
