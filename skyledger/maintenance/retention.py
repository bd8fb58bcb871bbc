"""Data retention based on ingestion time."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.operators import curation
from skyledger.operators.joins import distinct_values
from skyledger.sources import files
from skyledger.sources.mutable import MutableTable, PartitionRewrite
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse
from skyledger.telemetry import PAYLOAD, RETENTION

_REJECTION_TIME_COLUMN = "quarantine_timestamp"


def store_layers_by_date(warehouse: Warehouse, bronze: DataFrame) -> list[MutableTable]:
    """Load new, unexpired rows into the bronze, quarantine and curated tables, partitioned by ingestion date."""

    def prepare_layer(
        name: str, quality: str, df: DataFrame, in_order: bool
    ) -> tuple[MutableTable, DataFrame]:
        dated = df.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
        comment = f"The {name} layer by ingestion date."
        table = MutableTable(
            warehouse,
            name,
            dated.schema,
            comment,
            quality,
            partition_by=["ingestion_date"],
            arrives_in_order=in_order,
        )
        cutoff = max(
            map(
                datetime.fromisoformat,
                files.list_children(table.spark, _get_cutoff_marker_dir(table)),
            ),
            default=None,
        )
        return table, (
            dated.where(F.col("ingestion_timestamp") >= F.lit(cutoff))
            if cutoff
            else dated
        )

    append_layers = [prepare_layer("bronze", "bronze", bronze, in_order=True)]
    append_layers.append(
        prepare_layer(
            "quarantine",
            "silver_quarantine",
            curation.to_quarantine_records(bronze),
            in_order=True,
        )
    )
    for table, df in append_layers:
        if change_id := table.next_change():
            new_rows = df.drop(_REJECTION_TIME_COLUMN).exceptAll(
                table.read().drop(_REJECTION_TIME_COLUMN)
            )
            df = new_rows.withColumn(
                _REJECTION_TIME_COLUMN, F.current_timestamp()
            ).select(*df.columns)
        table.append(change_id, df)

    curated, readings = prepare_layer(
        "curated",
        "silver",
        curation.readings_with_ingestion_time(bronze),
        in_order=False,
    )
    if curated.next_change():
        first_ingestion = [
            F.min(name).alias(name)
            for name in ("ingestion_timestamp", "ingestion_date")
        ]
        readings = (
            readings.unionByName(curated.read())
            .groupBy(*PAYLOAD, "event_ts")
            .agg(*first_ingestion)
        )
    curated.level_with(readings)
    return [*(table for table, _ in append_layers), curated]


def _get_cutoff_marker_dir(table: MutableTable) -> str:
    """Return the directory that holds an empty marker file named after each cutoff applied to the table."""
    return table.warehouse.progress(f"{table.name}_cutoffs")


def expire(table: MutableTable, before: datetime) -> None:
    """Delete rows ingested before the cutoff. Older partitions are emptied; only the cutoff date's is rewritten."""
    if before.tzinfo is None:
        raise ValueError("the expiry time needs a time zone")
    date = F.col("ingestion_date")
    cutoff = F.lit(before)
    is_expired = F.col("ingestion_timestamp") < cutoff

    def plan_rewrite(existing: DataFrame) -> PartitionRewrite:
        dates = distinct_values(
            existing.where((date <= utc_date(cutoff)) & is_expired), "ingestion_date"
        )
        return PartitionRewrite(
            existing.where((date == utc_date(cutoff)) & date.isin(dates) & ~is_expired),
            may_empty=dates,
        )

    table.rewrite(table.next_change(), plan_rewrite)
    marker_path = (
        f"{_get_cutoff_marker_dir(table)}/{before.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"
    )
    if not files.exists(table.spark, marker_path):
        files.write_text(table.spark, marker_path)


def apply_retention(
    tables: list[MutableTable],
    now: datetime,
    retention: Mapping[str, timedelta] = RETENTION,
) -> DataFrame:
    """Apply each table's retention period and return its row counts per ingestion date, before and after."""

    def count_rows_by_date(alias: str) -> DataFrame:
        dates = [
            table.read().select(F.lit(table.name).alias("table_name"), "ingestion_date")
            for table in tables
        ]
        return (
            reduce(DataFrame.union, dates)
            .groupBy("table_name", "ingestion_date")
            .agg(F.count("*").alias(alias))
        )

    counts_before = stage(count_rows_by_date("rows_before"))
    for table in tables:
        expire(table, now - retention[table.name])
    counts = counts_before.join(
        count_rows_by_date("rows_kept"), ["table_name", "ingestion_date"], "left"
    ).fillna(0)
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_kept"))
