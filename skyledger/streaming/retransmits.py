"""Match retransmitted rows against the live stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.operators import curation
from skyledger.operators.joins import lookup_join, repeat_rows
from skyledger.operators.series import lowest, total
from skyledger.operators.timeline import trailing_window
from skyledger.sources.appending import AppendTable
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.streaming.ledger import MERGE_EVERY
from skyledger.streaming.runner import LiveTable
from skyledger.telemetry import PAYLOAD, PAYLOAD_COLUMNS


def union_live_and_resent(live: DataFrame, resent: DataFrame) -> DataFrame:
    """Union both streams with an `is_resent` flag, so `RetransmitMatches` can read them with one checkpoint."""
    return live.withColumn("is_resent", F.lit(False)).unionByName(
        resent.withColumn("is_resent", F.lit(True)), allowMissingColumns=True
    )


class RetransmitMatches(LiveTable):
    """Matches each resent row to live rows with the same payload that were ingested in the preceding hour.

    Spark's stream-stream join would pair every resend with every live duplicate and delay unmatched rows
    until the watermark advances. Instead, both sides are counted per payload and ingestion time, and matches
    are recomputed for the event hours each batch touches, so either stream can run arbitrarily far ahead.
    """

    LOOK_BACK = timedelta(minutes=60)

    def __init__(self, warehouse: Warehouse):
        self.arrivals = AppendTable(
            warehouse,
            "payload_arrivals",
            f"{PAYLOAD_COLUMNS}, ingestion_timestamp timestamp, live bigint, resends bigint, event_hour int",
            "How often each valid payload arrived live and resent at each ingestion time.",
            quality="silver",
            partition_by=["event_hour"],
            merge_every=MERGE_EVERY,
        )
        self.table = Table(
            warehouse,
            "retransmit_matches",
            f"{PAYLOAD_COLUMNS}, resent_at timestamp, live_copies bigint, first_live_at timestamp, event_hour int",
            "Each resent row, and whether it had already arrived live within the past hour.",
            partition_by=["event_hour"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = curation.aggregate_by_payload(
            batch,
            F.count_if(~F.col("is_resent")).alias("live"),
            F.count_if("is_resent").alias("resends"),
            by=["ingestion_timestamp"],
        )
        valid_df = counts.where(curation.is_valid())
        self.arrivals.append(
            batch_id, valid_df.withColumn("event_hour", epoch_hour("event_ts"))
        )

        affected_df = self.arrivals.read_touched(batch_id)
        resent_payloads = stage(
            affected_df.where(F.col("resends") > 0).select(*PAYLOAD).distinct()
        )
        arrivals = (
            lookup_join(affected_df, resent_payloads, PAYLOAD, "left_semi")
            .groupBy(*PAYLOAD, "event_hour", "ingestion_timestamp")
            .agg(F.sum("live").alias("live"), F.sum("resends").alias("resends"))
            .withColumn(
                "live_at", F.when(F.col("live") > 0, F.col("ingestion_timestamp"))
            )
        )
        # Add one microsecond to make both window bounds inclusive.
        duration = self.LOOK_BACK + timedelta(microseconds=1)
        aggs = {"live_copies": total("live"), "first_live_at": lowest("live_at")}
        matches = trailing_window(
            arrivals, PAYLOAD, "ingestion_timestamp", duration, aggs
        ).where(F.col("resends") > 0)
        self.table.write(
            repeat_rows(matches, "resends").withColumnRenamed(
                "ingestion_timestamp", "resent_at"
            )
        )
