"""Battery failure risk model, trained on satellites with known outcomes."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, to_micros
from skyledger.functions.values import clamp, dot_product, hash_bucket
from skyledger.operators.curation import has_plausible_event_time
from skyledger.session import run_concurrently
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.telemetry import CRITICAL_VOLTS

_FOLDS = 5
_FEATURES = 4
# Added to the event time variance (hours squared) to suppress trends fitted on a short history.
_TREND_DAMPING = 0.25
# The optimiser's summation order is non-deterministic, so further decimal places could differ between runs.
_RISK_PLACES = 6


def voltage_features(readings: DataFrame) -> DataFrame:
    """Compute per-satellite voltage features from the output of `readings_with_ingestion_time`.

    The features are the trend's slope (capped at zero), its final fitted voltage, that value's
    shortfall below the critical voltage, and the residual standard deviation.
    """
    hours = F.when(
        has_plausible_event_time(), F.unix_micros("event_ts") / to_micros(HOUR)
    )
    voltage = F.col("battery_voltage")
    covariance = F.zeroifnull(F.covar_pop(hours, voltage))
    slope = covariance / (F.zeroifnull(F.var_pop(hours)) + _TREND_DAMPING)
    final_voltage = F.avg(voltage) + slope * F.zeroifnull(F.max(hours) - F.avg(hours))
    features = F.array(
        F.least(slope, F.lit(0.0)),
        final_voltage,
        F.greatest(CRITICAL_VOLTS - final_voltage, F.lit(0.0)),
        F.sqrt(F.greatest(F.var_pop(voltage) - slope * covariance, F.lit(0.0))),
    )
    return readings.groupBy("satellite_id").agg(features.alias("features"))


class FailureRisk:
    """Cross-fitted logistic regression.

    Satellites are assigned to folds by a hash of their id, and each fold is scored by a model trained on
    the others. All predictions are out-of-fold, so every label can be used for evaluation without leakage.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.weights = Table(
            warehouse,
            "failure_risk_model",
            "fold int, intercept double, weights array<double>",
            "One logistic model per fold of satellites, trained on the other folds.",
        )
        self.quality = Table(
            warehouse,
            "failure_risk_quality",
            "labels bigint, failures bigint, squared_error double, constant_squared_error double, roc_area double",
            "How well the risks predict labels that their models did not see.",
        )

    def train(self, features: DataFrame, outcomes: DataFrame) -> None:
        """Fit the models on materialised `voltage_features`, and save them with their out-of-fold metrics."""
        labels = outcomes.where(F.col("failed").isNotNull()).select(
            "satellite_id", F.col("failed").cast("double").alias("label")
        )
        examples = stage(features.join(labels, "satellite_id"))
        fold = hash_bucket("satellite_id", _FOLDS)
        label_counts = examples.groupBy(fold.alias("fold"), "label").count().collect()

        def fit_fold(held_out: int) -> tuple[int, float, list[float]]:
            num_healthy, num_failed = (
                sum(
                    row["count"]
                    for row in label_counts
                    if row.fold != held_out and row.label == label
                )
                for label in (0, 1)
            )
            if min(num_healthy, num_failed) == 0:
                return (
                    held_out,
                    math.log((num_failed + 1) / (num_healthy + 1)),
                    [0.0] * _FEATURES,
                )
            training = examples.where(fold != held_out).withColumn(
                "features", array_to_vector("features")
            )
            model = LogisticRegression(regParam=1 / (num_healthy + num_failed)).fit(
                training
            )
            return held_out, model.intercept, model.coefficients.toArray().tolist()

        fold_models = run_concurrently(self.spark, fit_fold, range(_FOLDS))
        self.weights.write(self.spark.createDataFrame(fold_models, self.weights.schema))
        self._assess(
            stage(self.score(examples)),
            has_both_outcomes=len({row.label for row in label_counts}) == 2,
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add the `risk` column using the saved models."""
        # One row per fold, so the broadcast has a fixed size.
        joined = features.join(
            F.broadcast(self.weights.read()),
            hash_bucket("satellite_id", _FOLDS) == F.col("fold"),
        )
        log_odds = clamp(
            F.col("intercept") + dot_product("features", "weights"), -30.0, 30.0
        )
        return joined.select(
            *features.columns,
            F.round(1 / (1 + F.exp(-log_odds)), _RISK_PLACES).alias("risk")
        )

    def _assess(self, scored: DataFrame, has_both_outcomes: bool) -> None:
        roc_auc = (
            BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
            if has_both_outcomes
            else None
        )
        self.quality.write(
            scored.agg(
                F.count("*").alias("labels"),
                F.count_if(F.col("label") == 1).alias("failures"),
                F.avg((F.col("risk") - F.col("label")) ** 2).alias("squared_error"),
                F.var_pop("label").alias("constant_squared_error"),
                F.lit(roc_auc).cast("double").alias("roc_area"),
            )
        )
