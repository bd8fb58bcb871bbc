"""Retention cleanup for the tables that streaming jobs append to."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.times import period_number
from skyledger.session import run_concurrently
from skyledger.sources.appending import BatchCommitLog
from skyledger.sources.scratch import scratch_scope
from skyledger.streaming.flow import Flow
from skyledger.streaming.intake import PERIOD


class RetentionCleanup:
    """Deletes rows from bronze, quarantine and curated by ingestion time, and removes them from the reports.

    The deletion plan is persisted first, so an interrupted cleanup can be resumed. Checkpoints are not modified:
    the streams keep their progress, schema, watermark and deduplication state.
    """

    def __init__(self, flow: Flow):
        self._flow = flow
        self._spark = flow.warehouse.spark
        self._planned = BatchCommitLog(flow.warehouse, "expiry")
        self._done = BatchCommitLog(flow.warehouse, "expired")

    def run(self, cutoffs: Mapping[str, datetime]) -> dict[str, int]:
        """Delete rows ingested strictly before each layer's cutoff and return the deleted row count per layer."""
        self.finish_pending()
        self._flow.settle()
        plan = dict(
            zip(
                cutoffs,
                run_concurrently(self._spark, self._survey, cutoffs.items()),
                strict=True,
            )
        )
        if pending_deletes := {
            layer: layer_plan
            for layer, layer_plan in plan.items()
            if layer_plan["rows"]
        }:
            self._planned.write(self._done.count(), pending_deletes)
            self.finish_pending()
        return {layer: layer_plan["rows"] for layer, layer_plan in plan.items()}

    def finish_pending(self) -> None:
        """Run the cleanup that was planned but not completed, if there is one."""
        cleanup_id = self._done.count()
        if (plan := self._planned.read(cleanup_id)) is None:
            return
        with scratch_scope():
            run_concurrently(
                self._spark,
                lambda layer: self._remove(layer, plan[layer], f"expiry-{cleanup_id}"),
                plan,
            )
        self._done.write(cleanup_id, {})

    def _survey(self, layer_and_cutoff: tuple[str, datetime]) -> dict:
        """Count a layer's expired rows and identify its fully and partially expired partitions."""
        layer, cutoff = layer_and_cutoff
        cutoff_period = period_number(F.lit(cutoff), self._flow.intake.period)
        candidates_df = (
            self._flow.layers()[layer].read().where(F.col(PERIOD) <= cutoff_period)
        )
        counts = (
            candidates_df.groupBy(PERIOD)
            .agg(F.count_if(~_is_retained(cutoff)), F.count_if(_is_retained(cutoff)))
            .collect()
        )
        return {
            "cutoff": cutoff.isoformat(),
            "rows": sum(expired for _, expired, _ in counts),
            "emptied": [period for period, _, retained in counts if not retained],
            "trimmed": [
                period for period, expired, retained in counts if expired and retained
            ],
        }

    def _remove(self, layer: str, layer_plan: dict, label: str) -> None:
        table = self._flow.layers()[layer]
        for period in layer_plan["emptied"]:
            table.clear_partition(period)
        for period in layer_plan["trimmed"]:
            table.trim_partition(
                label,
                period,
                _is_retained(datetime.fromisoformat(layer_plan["cutoff"])),
            )
        for silver, gold in self._flow.branches():
            if silver.table is table:
                gold.rebuild(label, table.read())


def _is_retained(cutoff: datetime) -> Column:
    return F.col("ingestion_timestamp") >= F.lit(cutoff)
