"""Lineage-based rollback of corrupt source files from the curated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.operators import curation
from skyledger.operators.bloom import bloom_filtered_join
from skyledger.operators.joins import join_nulls_equal, lookup_join
from skyledger.sources.mutable import MutableTable
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse, publish
from skyledger.telemetry import PAYLOAD, READING_COLUMNS


def curated_with_lineage(warehouse: Warehouse, bronze: DataFrame) -> MutableTable:
    """Return the curated table used by `roll_back_corrupt_files`, synced with the current bronze data."""
    table = MutableTable(
        warehouse,
        "curated_with_lineage",
        f"{READING_COLUMNS}, copies bigint, event_hour int",
        "Each valid payload once, with the lineage of its first copy and the number of copies.",
        quality="silver",
        partition_by=["event_hour"],
        compression="zstd",
    )
    table.level_with(_with_event_hour(curation.readings_with_lineage(bronze)))
    return table


def find_corrupt_files(bronze: DataFrame, max_invalid_percent: int) -> DataFrame:
    """Return the source files whose percentage of invalid rows, including duplicates, exceeds the threshold."""
    by_file = curation.parse_bronze(bronze).groupBy("_source_file")
    counts = by_file.agg(
        F.count("*").alias("row_count"),
        F.count_if(~curation.is_valid()).alias("invalid_rows"),
    )
    return counts.where(
        F.col("invalid_rows") * 100 > F.col("row_count") * max_invalid_percent
    )


def roll_back_corrupt_files(
    curated: MutableTable, bronze: DataFrame, max_invalid_percent: int = 40
) -> DataFrame:
    """Update `curated` as if the corrupt files were never ingested, and return each affected reading's outcome."""
    corrupt_files = publish(
        curated.warehouse,
        "withdrawn_files",
        find_corrupt_files(bronze, max_invalid_percent),
        "Source files with too many invalid rows for the rest to be trusted.",
    ).select("_source_file")
    affected = stage(
        _with_event_hour(
            curation.readings(
                lookup_join(bronze, corrupt_files, ["_source_file"], "left_semi")
            )
        )
    )
    trusted_rows = curation.flatten_metrics(
        lookup_join(bronze, corrupt_files, ["_source_file"], "left_anti")
    )
    trusted_duplicates = bloom_filtered_join(
        trusted_rows, affected.select(*PAYLOAD), PAYLOAD, "left_semi"
    )
    retained = stage(
        _with_event_hour(curation.readings_with_lineage(trusted_duplicates))
    )
    curated.merge(curated.next_change(), lambda _: (affected, retained))

    outcomes = join_nulls_equal(
        affected, retained.select(*PAYLOAD, "_source_file"), PAYLOAD, "left"
    )
    return outcomes.select(
        *PAYLOAD,
        F.when(F.col("_source_file").isNull(), "deleted")
        .otherwise("kept")
        .alias("outcome"),
        F.col("_source_file").alias("surviving_file"),
    )


def _with_event_hour(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_hour", epoch_hour("event_ts"))
