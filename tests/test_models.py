"""Tests that evaluate models on held-out data. Injected faults are synthetic."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.models.failure_risk import FailureRisk, voltage_features
from skyledger.models.forecast import forecast_voltage
from skyledger.plans.inputs import load_readings, load_timed_readings
from skyledger.sources.dataset import read_table
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse, scratch_namespace
from tests.awkward_fleet import write_tables
from tests.support import assert_same_rows, collect_as_tuples

CUTOFF = datetime(2025, 4, 1, 2, tzinfo=UTC)


def _compute_roc_auc(
    positive_scores: list[float], negative_scores: list[float]
) -> float:
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def _write_modified_tables(data_dir: str, output_dir: Path, mutate_row) -> str:
    """Copy the bronze and visibility tables, applying `mutate_row` to a sample of valid bronze rows."""
    bronze_rows = pq.read_table(f"{data_dir}/bronze_telemetry.parquet").to_pylist()
    complete_rows = [
        row
        for row in bronze_rows
        if row["metrics"] and None not in row["metrics"].values()
    ]
    in_range_rows = [
        row for row in complete_rows if 20 < row["metrics"]["battery_voltage"] < 40
    ]
    valid_rows = [
        row
        for row in in_range_rows
        if (row["satellite_id"] or "").strip() and "." in (row["event_timestamp"] or "")
    ]
    for row in random.Random(4).sample(valid_rows, 300):
        mutate_row(row)
    windows = pq.read_table(f"{data_dir}/visibility_windows.parquet").to_pylist()
    return write_tables(
        output_dir, bronze_telemetry=bronze_rows, visibility_windows=windows
    )


def test_persisted_risk_model_has_no_label_leakage(spark, medium_dir, warehouse):
    features_df = stage(voltage_features(load_timed_readings(spark, medium_dir)))
    outcomes_df = read_table(spark, medium_dir, "battery_outcomes").dropna()
    satellite_id = (
        features_df.join(outcomes_df, "satellite_id")
        .agg(F.min("satellite_id"))
        .first()[0]
    )
    risk_scores = []
    for label in (True, False):
        label_col = F.when(F.col("satellite_id") == satellite_id, label).otherwise(
            F.col("failed")
        )
        FailureRisk(warehouse).train(
            features_df, outcomes_df.withColumn("failed", label_col)
        )
        reloaded_model = FailureRisk(
            Warehouse(spark, warehouse.folder, scratch_namespace())
        )
        risk_scores.append(
            dict(
                collect_as_tuples(
                    reloaded_model.score(features_df).select("satellite_id", "risk")
                )
            )
        )
    assert (
        risk_scores[0][satellite_id] == risk_scores[1][satellite_id]
        and risk_scores[0] != risk_scores[1]
    )
    assert reloaded_model.quality.read().first().roc_area > 0.7


def test_forecast_ignores_readings_after_cutoff(spark, small_dir):
    readings_df = stage(load_readings(spark, small_dir))
    with_future_df, without_future_df = (
        forecast_voltage(df, F.lit(CUTOFF)).drop("actual_voltage")
        for df in (readings_df, readings_df.where(F.col("event_ts") < CUTOFF))
    )
    assert_same_rows(with_future_df, without_future_df)


def _compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()
