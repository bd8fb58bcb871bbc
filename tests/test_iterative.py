"""Tests comparing iterative and least-squares jobs with brute-force reference implementations."""

import statistics
from fractions import Fraction

import numpy as np
import pytest

from skyledger.analytics import levels
from skyledger.analytics.signal import decompose_signal_bias
from skyledger.operators.series import SLICE_ROWS_SETTING
from skyledger.plans import battery, signal
from skyledger.session import overridden
from tests.support import assert_same_rows, query, collect_as_tuples


def _sigma_clip_reference(satellite_id: str, volts: list[float]) -> tuple:
    retained, iterations = [Fraction(str(value)) for value in volts], 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        satellite_id,
        len(volts),
        len(retained),
        iterations,
        float(statistics.mean(retained)),
        float(min(retained)),
        float(max(retained)),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sigma_clipping_matches_exact_arithmetic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    histories = collect_as_tuples(
        query(
            data_dir,
            "SELECT satellite_id, list(battery_voltage) FROM readings GROUP BY ALL",
        )
    )
    assert_same_rows(
        battery.voltage_clipped_baseline(spark, data_dir),
        [_sigma_clip_reference(*history) for history in histories],
    )


@pytest.mark.parametrize("bars_per_task", [1, 1000])
def test_sigma_clipping_removes_outliers_iteratively_and_keeps_boundary_values(
    spark, bars_per_task
):
    histories = {
        "layers": [30.0, 30.01] * 20 + [30.2, 32.0, 50.0],
        "to a constant": [31.35] * 30 + [0.0],
        "on the limit": [30.1] * 17 + [29.8, 30.4],
        "single": [0.1],
    }
    rows = [(name, value) for name, values in histories.items() for value in values]
    with overridden(spark, {SLICE_ROWS_SETTING: str(bars_per_task)}):
        baseline_df = levels.compute_sigma_clipped_baseline(
            spark.createDataFrame(rows, "satellite_id string, battery_voltage double")
        )
    assert_same_rows(
        baseline_df, [_sigma_clip_reference(*history) for history in histories.items()]
    )


def _segment_series_reference(
    satellite_id: str, minutes: list, volts: list[float]
) -> list[tuple]:
    def cost(values: list[float]) -> float:
        return np.var(values) * len(values)

    gains = {
        split: round(cost(volts) - cost(volts[:split]) - cost(volts[split:]), 8)
        for split in range(10, len(volts) - 9)
    }
    split = max(gains, key=gains.get, default=None)
    if split is None or gains[split] <= 60:
        return [
            (satellite_id, minutes[0], minutes[-1], len(volts), statistics.fmean(volts))
        ]
    return _segment_series_reference(
        satellite_id, minutes[:split], volts[:split]
    ) + _segment_series_reference(satellite_id, minutes[split:], volts[split:])


@pytest.mark.parametrize(
    ("tables", "points_per_task"),
    [("small_dir", 1000), ("awkward_dir", 1000), ("awkward_dir", 25)],
)
def test_change_points_match_exhaustive_search(spark, request, tables, points_per_task):
    data_dir = request.getfixturevalue(tables)
    series_sql = """
        SELECT satellite_id, list(tick ORDER BY tick), list(volts ORDER BY tick)
        FROM (
            SELECT satellite_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS tick, avg(battery_voltage) AS volts
            FROM readings GROUP BY ALL
        )
        GROUP BY satellite_id"""
    histories = collect_as_tuples(query(data_dir, series_sql))
    expected = [
        segment
        for history in histories
        for segment in _segment_series_reference(*history)
    ]
    assert len(expected) > len(histories)
    with overridden(spark, {SLICE_ROWS_SETTING: str(points_per_task)}):
        assert_same_rows(battery.voltage_change_points(spark, data_dir), expected)


def test_bias_decomposition_matches_dense_least_squares_fit(spark, small_dir):
    readings_sql = "SELECT satellite_id, ground_station_id, signal_dbm FROM readings NATURAL JOIN ground_stations"
    rows = [
        row
        for row in collect_as_tuples(query(small_dir, readings_sql))
        if row[2] is not None
    ]
    entities = sorted(
        {("satellite", row[0]) for row in rows} | {("station", row[1]) for row in rows}
    )
    design_matrix = np.array(
        [[name == row[kind == "station"] for kind, name in entities] for row in rows],
        dtype=float,
    )
    counts = design_matrix.sum(axis=0)
    zero_sum_constraint = counts * [kind == "station" for kind, _ in entities]
    effects = np.linalg.lstsq(
        np.vstack([design_matrix, zero_sum_constraint]), [*(row[2] for row in rows), 0]
    )[0]
    expected = [
        (*entity, int(count), float(db))
        for entity, count, db in zip(entities, counts, effects, strict=True)
    ]
    assert_same_rows(signal.signal_bias_split(spark, small_dir), expected)


def test_bias_decomposition_centers_each_connected_component_independently(spark):
    rows = [
        ("a", "X", -60.0),
        ("a", "Y", -70.0),
        ("b", "Z", -90.0),
        ("b", "unlisted", 0.0),
        ("c", "Z", None),
    ]
    rows += [("d", "W", float("nan"))]
    readings_df = spark.createDataFrame(
        rows, "satellite_id string, ground_station_id string, signal_dbm double"
    )
    stations_df = spark.createDataFrame(
        [(name,) for name in "VWXYZ"], "ground_station_id string"
    )
    expected = {
        "a": -65.0,
        "b": -90.0,
        "d": float("nan"),
        "W": float("nan"),
        "X": 5.0,
        "Y": -5.0,
        "Z": 0.0,
    }
    assert_same_rows(
        decompose_signal_bias(readings_df, stations_df).select(
            "entity_id", "effect_db"
        ),
        expected.items(),
    )
