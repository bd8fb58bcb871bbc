"""Cross-batch deduplication that retains late readings.

Duplicates of a payload share its event time, so readings are partitioned by event hour and each batch
is compared only with the partitions it touches. Replaying a batch is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour, compute_watermark
from skyledger.operators import curation
from skyledger.operators.joins import partition_pruning_filter, lookup_join
from skyledger.sources.appending import AppendTable
from skyledger.sources.layout import find_bulk_partitions
from skyledger.sources.mutable import MutableTable
from skyledger.sources.scratch import scratch_scope, stage, stage_compressed
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import LiveTable
from skyledger.telemetry import (
    READING_COLUMNS,
    READING_ORDER,
    ROLLING_READINGS,
    WATERMARK_DELAY,
)

# Each batch reads the partitions it touches, so their files are compacted after this many batches.
MERGE_EVERY = 30


def _deduplicate_batch(bronze: DataFrame, batch_id: int) -> DataFrame:
    return curation.readings_with_lineage(bronze).withColumns(
        {"batch_id": F.lit(batch_id).cast("long"), "event_hour": epoch_hour("event_ts")}
    )


class Ledger:
    """A curated table that stores each valid payload exactly once, no matter how late its duplicates arrive."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = AppendTable(
            warehouse,
            name,
            f"{READING_COLUMNS}, origin string, batch_id bigint, event_hour int",
            "Each valid payload once, under the batch that first brought it.",
            quality="silver",
            compression="zstd",
            partition_by=["event_hour"],
            merge_every=MERGE_EVERY,
        )

    def admit(
        self, bronze: DataFrame, batch_id: int, origin: str = "live"
    ) -> DataFrame:
        """Append the readings in `bronze` not seen in earlier batches, and return the inserted rows."""
        with scratch_scope():
            new_df = stage_compressed(_deduplicate_batch(bronze, batch_id))
            bulk_partitions = find_bulk_partitions(new_df, "event_hour")
            if batch_id:
                new_df = curation.unseen(
                    new_df,
                    self.table.read().where(
                        partition_pruning_filter(new_df, "event_hour")
                    ),
                )
            self.table.append(
                batch_id,
                new_df.withColumn("origin", F.lit(origin)),
                bulk=bulk_partitions,
            )
        return self.brought_by(batch_id)

    def brought_by(self, batch_id: int) -> DataFrame:
        return self.table.read_touched(batch_id).where(F.col("batch_id") == batch_id)


class RollingLedger(Ledger):
    """A ledger that can look up the stored readings that share a rolling window with a batch's new readings."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.hours = MutableTable(
            warehouse,
            f"{name}_hours",
            "satellite_id string, event_hour int, readings bigint, batch_id bigint",
            "The readings of each satellite and hour, and the last batch that added one.",
            quality="silver",
            partition_by=["event_hour"],
        )

    def admit(
        self, bronze: DataFrame, batch_id: int, origin: str = "live"
    ) -> DataFrame:
        new_df = super().admit(bronze, batch_id, origin)
        keys = ["satellite_id", "event_hour"]

        def aggregate_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(keys).agg(
                F.sum("readings").alias("readings"), F.max("batch_id").alias("batch_id")
            )

        self.hours.upsert(
            batch_id,
            aggregate_counts(new_df.withColumn("readings", F.lit(1))),
            keys,
            aggregate_counts,
        )
        return new_df

    def around(self, batch_id: int, to_the_end: bool) -> tuple[DataFrame, DataFrame]:
        """Return the (satellite, hour) pairs whose rolling means the latest batch may affect, and their readings.

        The range starts at a satellite's first new reading and ends one window frame after its last, or is
        open-ended if `to_the_end` is set. The readings also include enough earlier hours to fill a frame,
        flagged with `is_lead_in`.
        """
        is_new = F.col("batch_id") == batch_id
        satellites = stage(self.brought_by(batch_id).select("satellite_id").distinct())
        hours = lookup_join(
            self.hours.read(), satellites, ["satellite_id"], "left_semi"
        ).withColumn("gained", is_new)
        satellite_window = Window.partitionBy("satellite_id")
        hour = F.col("event_hour")
        updated_hour = F.when(F.col("gained"), hour)
        hours = hours.withColumns(
            {
                "is_lead_in": hour < F.min(updated_hour).over(satellite_window),
                "is_later": hour > F.max(updated_hour).over(satellite_window),
            }
        )

        preceding_window = satellite_window.rowsBetween(Window.unboundedPreceding, -1)
        count_before = F.sum(F.when(F.col("is_lead_in"), F.col("readings"))).over(
            preceding_window.orderBy(hour.desc())
        )
        count_after = F.sum(F.when(F.col("is_later"), F.col("readings"))).over(
            preceding_window.orderBy(hour)
        )
        count_between = F.zeroifnull(
            count_before if to_the_end else F.coalesce(count_before, count_after)
        )
        required_hours = stage(
            hours.withColumn("in_between", count_between)
            .where(
                F.col("is_lead_in").isNotNull()
                & (F.col("in_between") < ROLLING_READINGS - 1)
            )
            .select("satellite_id", "event_hour", "is_lead_in")
        )

        existing_df = self.table.read().where(
            partition_pruning_filter(required_hours, "event_hour")
        )
        voltages = existing_df.select(
            "satellite_id", *READING_ORDER, "event_hour", is_new.alias("is_new")
        )
        readings = lookup_join(voltages, required_hours, ["satellite_id", "event_hour"])
        return required_hours.where(~F.col("is_lead_in")).drop("is_lead_in"), readings


class LateAcceptingCuration(LiveTable):
    """A curated table that accepts late rows but deduplicates only against stored rows newer than the watermark.

    A duplicate that arrives after the watermark has reached its event time is inserted again, flagged `is_late`.
    """

    def __init__(
        self, warehouse: Warehouse, watermark_delay: timedelta = WATERMARK_DELAY
    ):
        self.horizon = watermark_delay
        self.table = AppendTable(
            warehouse,
            "telemetry_accepted",
            f"{READING_COLUMNS}, is_late boolean, batch_id bigint, event_hour int",
            "Valid payloads, deduplicated within the horizon; later ones are kept and marked.",
            quality="silver",
            compression="zstd",
            partition_by=["event_hour"],
            merge_every=MERGE_EVERY,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_df = stage_compressed(_deduplicate_batch(batch, batch_id))
        bulk_partitions = find_bulk_partitions(new_df, "event_hour")
        # Each batch's commit metadata stores the maximum event time so far, in microseconds.
        previous_max_micros = F.lit(
            self.table.notes.read(batch_id - 1)["newest"] if batch_id else None
        ).cast("long")
        max_micros = new_df.agg(
            F.greatest(F.max(F.unix_micros("event_ts")), previous_max_micros)
        ).first()[0]
        watermark = compute_watermark(
            F.timestamp_micros(previous_max_micros), self.horizon
        )
        seen = self.table.read().where(
            (F.col("event_hour") >= epoch_hour(watermark))
            & (F.col("event_ts") > watermark)
        )
        new_df = curation.unseen(new_df, seen)
        is_late = F.coalesce(F.col("event_ts") <= watermark, F.lit(False))
        self.table.append(
            batch_id,
            new_df.withColumn("is_late", is_late),
            bulk=bulk_partitions,
            newest=max_micros,
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")
