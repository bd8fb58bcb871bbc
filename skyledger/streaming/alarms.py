"""Battery alarms based on the rolling average voltage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.reports import with_rolling_voltage
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series, total
from skyledger.sources.mutable import MutableTable
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ledger import RollingLedger
from skyledger.streaming.runner import LiveTable
from skyledger.telemetry import CRITICAL_VOLTS, READING_ORDER


class BatteryAlarms(LiveTable):
    """Raises an alarm when the rolling voltage turns critical and clears it at a higher threshold (hysteresis).

    Each satellite in a batch is recomputed from the hour of its earliest new reading, seeded with the
    alarm state and window of readings from before that hour. In-order data therefore reprocesses
    only the latest readings, while a late reading corrects every subsequent alert.
    """

    CLEAR_VOLTS = 25.5

    def __init__(self, warehouse: Warehouse):
        self.ledger = RollingLedger(warehouse, "alarm_readings")
        self.table = MutableTable(
            warehouse,
            "battery_alarms",
            "satellite_id string, alert_no bigint, action string, event_ts timestamp, "
            "rolling_avg_voltage double, event_hour int",
            "Each raising and clearing of a satellite's battery alarm.",
            partition_by=["event_hour"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.admit(batch_df, batch_id)

        def compute_diff(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            hours_df, readings_df = self.ledger.around(batch_id, to_the_end=True)
            satellite_alerts_df = lookup_join(
                existing_df,
                hours_df.select("satellite_id").distinct(),
                ["satellite_id"],
                "left_semi",
            )
            retained_df = lookup_join(
                satellite_alerts_df, hours_df, hours_df.columns, "left_anti"
            )
            prior_counts_df = stage(
                retained_df.groupBy("satellite_id").agg(
                    F.max("alert_no").alias("earlier_alerts")
                )
            )
            return hours_df, self._walk(
                lookup_join(readings_df, prior_counts_df, ["satellite_id"], "left")
            )

        self.table.merge(batch_id, compute_diff)

    def _walk(self, readings_df: DataFrame) -> DataFrame:
        """Return an alert for each alarm state transition, ignoring averages within the hysteresis band."""
        avg_voltage = F.col("rolling_avg_voltage")
        prior_alert_count = F.zeroifnull("earlier_alerts")
        action = F.when(avg_voltage < CRITICAL_VOLTS, "RAISED").when(
            avg_voltage >= self.CLEAR_VOLTS, "CLEARED"
        )
        # Actions alternate starting with RAISED, so the parity of the prior alert count gives the alarm state.
        initial_state = F.when(
            prior_alert_count.bitwiseAND(1) == 1, "RAISED"
        ).otherwise("CLEARED")
        alerts = (
            with_rolling_voltage(
                Series.of(stage(readings_df), ["satellite_id"], READING_ORDER)
            )
            .with_columns(action=action)
            .where(~F.col("is_lead_in") & F.col("action").isNotNull())
            .with_previous(previous_action="action")
            .where(F.col("action") != F.coalesce("previous_action", initial_state))
            .running({"new_alerts": total(F.lit(1))})
        )
        return alerts.rows.withColumn(
            "alert_no", prior_alert_count + F.col("new_alerts")
        )
