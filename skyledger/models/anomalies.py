"""Per-satellite anomaly detection on the joint distribution of voltage and signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.contacts import with_open_window
from skyledger.functions.times import HOUR, to_micros
from skyledger.functions.values import clamp
from skyledger.models.link_budget import LinkBudget, is_measured
from skyledger.operators.curation import has_plausible_event_time
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.telemetry import METRICS, PAYLOAD

# Prior standard deviations for each satellite, weighted as this many readings.
_PRIOR_READINGS = 5
_PRIOR_VOLTS = 0.5
_PRIOR_DB = 3.0
# Added to the event time variance (hours squared) to suppress trends fitted on only a few minutes of data.
_TREND_DAMPING = 0.01
_MAX_CORRELATION = 0.95

# Mahalanobis distances that a bivariate normal exceeds with probability 1% and 0.01% respectively.
_TRIM_DISTANCE = 3.035
ANOMALY_DISTANCE = 4.292


def with_signal_residual(
    readings: DataFrame, windows: DataFrame, link_budget: LinkBudget
) -> DataFrame:
    """Add `signal_residual`: the measured signal minus the prediction for its satellite, station and elevation.

    Expects the materialised output of `readings_with_ingestion_time`.
    """
    predictions = link_budget.predict(
        with_open_window(readings, windows, *METRICS, stored=True)
    )
    residual = F.when(
        is_measured("signal_dbm"), F.col("signal_dbm") - F.col("predicted_dbm")
    )
    return predictions.select(*readings.columns, residual.alias("signal_residual"))


class BaselineModel:
    """A per-satellite voltage trend, with a bivariate normal over the voltage and signal residuals.

    The model is refitted without the first fit's outliers, so that anomalies do not inflate the
    variance used to score them. Scores are Mahalanobis distances.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = Table(
            warehouse,
            "normal_behaviour",
            "satellite_id string, first_hour double, last_hour double, mid_hour double, mid_volts double, "
            "slope double, volts_spread double, signal_bias double, signal_spread double, correlation double",
            "Each satellite's usual voltage and signal, and how they vary together.",
        )

    def train(self, residuals: DataFrame) -> None:
        """Fit the model on the materialised output of `with_signal_residual`."""
        initial_model = stage(_fit(residuals))
        inliers = _score(residuals, initial_model).where(
            F.col("anomaly_score") <= _TRIM_DISTANCE
        )
        self.table.write(_fit(inliers))

    def score(self, residuals: DataFrame) -> DataFrame:
        """Score every row. Satellites not seen in training get null scores."""
        is_anomaly = F.col("anomaly_score") > ANOMALY_DISTANCE
        cause = F.when(F.abs("signal_z") > F.abs("voltage_z"), "signal").otherwise(
            "voltage"
        )
        return _score(residuals, self.table.read()).select(
            *PAYLOAD,
            "event_ts",
            "voltage_z",
            "signal_z",
            "anomaly_score",
            is_anomaly.alias("is_anomaly"),
            F.when(is_anomaly, cause).alias("main_cause"),
        )


def _fit(residuals: DataFrame) -> DataFrame:
    hour = F.when(
        has_plausible_event_time(), F.unix_micros("event_ts") / to_micros(HOUR)
    )
    voltage = F.col("battery_voltage")
    signal = F.col("signal_residual")
    time_voltage_cov = F.zeroifnull(F.covar_pop(hour, voltage))
    slope = time_voltage_cov / (F.zeroifnull(F.var_pop(hour)) + _TREND_DAMPING)

    def estimate_stddev(variance: Column, count: Column, prior_stddev: float) -> Column:
        sum_of_squares = (
            count * F.greatest(variance, F.lit(0.0)) + _PRIOR_READINGS * prior_stddev**2
        )
        return F.sqrt(sum_of_squares / (count + _PRIOR_READINGS))

    voltage_stddev = estimate_stddev(
        F.var_pop(voltage) - slope * time_voltage_cov, F.count(voltage), _PRIOR_VOLTS
    )
    signal_stddev = estimate_stddev(F.var_pop(signal), F.count(signal), _PRIOR_DB)
    residual_cov = F.zeroifnull(
        F.covar_pop(voltage, signal) - slope * F.covar_pop(hour, signal)
    )
    return residuals.groupBy("satellite_id").agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        F.avg(hour).alias("mid_hour"),
        F.avg(voltage).alias("mid_volts"),
        slope.alias("slope"),
        voltage_stddev.alias("volts_spread"),
        F.zeroifnull(F.avg(signal)).alias("signal_bias"),
        signal_stddev.alias("signal_spread"),
        clamp(
            residual_cov / voltage_stddev / signal_stddev,
            -_MAX_CORRELATION,
            _MAX_CORRELATION,
        ).alias("correlation"),
    )


def _score(residuals: DataFrame, model: DataFrame) -> DataFrame:
    """Add anomaly scores without extrapolating the trend. Readings with no signal are scored on voltage only."""
    hour = clamp(
        F.unix_micros("event_ts") / to_micros(HOUR),
        F.col("first_hour"),
        F.col("last_hour"),
    )
    expected_voltage = F.col("mid_volts") + F.zeroifnull(
        F.col("slope") * (hour - F.col("mid_hour"))
    )
    z_scores = {
        "voltage_z": (F.col("battery_voltage") - expected_voltage)
        / F.col("volts_spread"),
        "signal_z": (F.col("signal_residual") - F.col("signal_bias"))
        / F.col("signal_spread"),
    }
    voltage_z = F.col("voltage_z")
    correlation = F.col("correlation")
    conditional_signal_z = (F.col("signal_z") - correlation * voltage_z) / F.sqrt(
        1 - correlation * correlation
    )
    return (
        lookup_join(residuals, model, ["satellite_id"], "left")
        .withColumns(z_scores)
        .withColumn(
            "anomaly_score", F.hypot(voltage_z, F.zeroifnull(conditional_signal_z))
        )
    )
