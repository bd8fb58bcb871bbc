"""Forecast the next hour's mean battery voltage with a single fleet-wide autoregressive model.

Each satellite's last four hours are averaged in 20-minute steps and mean-centred. Shared weights
then extrapolate every satellite's trend and orbital cycle. The weights are fitted only on hours
before the cutoff, so data at or after the cutoff cannot leak into a forecast.
"""

from datetime import timedelta
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, floor_time, to_micros, micros_between
from skyledger.functions.values import clamp, dot_product
from skyledger.sources.scratch import stage
from skyledger.telemetry import VOLTAGE_RANGE

_STEP = timedelta(minutes=20)
_STEPS_AHEAD = HOUR // _STEP
_STEPS_BACK = 12
# Forecast origins used for training, in steps before the cutoff.
_TRAINING_ORIGINS = range(_STEPS_AHEAD, _STEPS_AHEAD + 4)
_RIDGE = 0.01


def start_of_last_hour(bronze: DataFrame) -> Column:
    """Return the start of the latest ingestion hour as a literal, for use as the forecast cutoff."""
    start_micros = bronze.agg(
        F.unix_micros(floor_time(F.max("ingestion_timestamp"), HOUR))
    ).first()[0]
    return F.timestamp_micros(F.lit(start_micros).cast("long"))


def forecast_voltage(
    readings: DataFrame, cutoff: Column, min_history: int = 50
) -> DataFrame:
    """Return each satellite's mean voltage before the cutoff, and its actual and forecast means for the next hour."""
    voltage = F.col("battery_voltage")
    # Step 0 is the last one before the cutoff; steps in the forecast horizon are negative.
    step = F.floor((micros_between("event_ts", cutoff) - 1) / to_micros(_STEP))
    step_means = [
        F.avg(F.when(step == lag, voltage))
        for lag in range(max(_TRAINING_ORIGINS) + _STEPS_BACK)
    ]
    satellites = stage(
        readings.groupBy("satellite_id")
        .agg(
            F.count_if(step >= 0).alias("history_readings"),
            F.avg(F.when(step >= 0, voltage)).alias("history_voltage"),
            F.avg(F.when(step.between(-_STEPS_AHEAD, -1), voltage)).alias(
                "actual_voltage"
            ),
            F.array(*step_means).alias("steps"),
        )
        .where(F.col("history_readings") >= min_history)
    )

    weights = _fit_weights(satellites.select("steps"))
    forecast = F.coalesce(
        F.col("level") + dot_product("shape", F.lit(weights)), F.col("history_voltage")
    )
    return _with_lag_features(satellites.withColumn("origin", F.lit(0))).select(
        "satellite_id",
        "history_voltage",
        "actual_voltage",
        F.round(clamp(forecast, *VOLTAGE_RANGE), 6).alias("forecast_voltage"),
    )


def _with_lag_features(satellites: DataFrame) -> DataFrame:
    """Add the mean (`level`) and mean-centred values (`shape`) of the steps before `origin`.

    Missing steps are imputed from an adjacent step, falling back to the mean.
    """
    lags = F.col("past")
    non_null_lags = F.array_compact(lags)
    lag_mean = F.try_divide(
        F.aggregate(non_null_lags, F.lit(0.0), lambda acc, x: acc + x),
        F.array_size(non_null_lags),
    )
    centred_lags = F.transform(
        lags,
        lambda x, i: F.zeroifnull(
            F.coalesce(x, F.get(lags, i + 1), F.get(lags, i - 1)) - F.col("level")
        ),
    )
    return (
        satellites.withColumn(
            "past", F.slice("steps", F.col("origin") + 1, _STEPS_BACK)
        )
        .withColumn("level", lag_mean)
        .withColumn("shape", centred_lags)
    )


def _fit_weights(histories: DataFrame) -> list[float]:
    """Fit ridge regression weights. Fall back to a last-value forecast only if there are no training examples."""
    target_steps = [
        F.get("steps", F.col("origin") - lead) for lead in range(1, _STEPS_AHEAD + 1)
    ]
    examples = (
        _with_lag_features(
            histories.withColumn("origin", F.explode(F.lit(list(_TRAINING_ORIGINS))))
        )
        .select(
            "shape",
            (reduce(add, target_steps) / _STEPS_AHEAD - F.col("level")).alias("label"),
        )
        .where(F.col("label").isNotNull())
    )
    # The normal equations need only the mean pairwise products of the features and label.
    values = examples.select(F.array_append("shape", F.col("label")).alias("values"))
    pairs = values.select("values", F.posexplode("values").alias("row", "one"))
    pairs = pairs.select("row", "one", F.posexplode("values").alias("column", "other"))
    mean_products = sorted(
        pairs.groupBy("row", "column")
        .agg(F.avg(F.col("one") * F.col("other")))
        .collect()
    )
    if not mean_products:
        return [1.0] + [0.0] * (_STEPS_BACK - 1)
    moments = np.reshape([mean for _, _, mean in mean_products], (_STEPS_BACK + 1, -1))[
        :-1
    ]
    regularised_gram = moments[:, :-1] + _RIDGE * np.diag(moments.diagonal())
    return np.linalg.lstsq(regularised_gram, moments[:, -1])[0].tolist()
