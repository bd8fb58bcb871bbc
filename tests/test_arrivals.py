"""Test that large incoming batches are deduplicated against history and written without shuffling payloads."""

import re

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import curation
from skyledger.operators.joins import BROADCAST_BYTES_SETTING
from skyledger.session import overridden
from skyledger.sources.layout import find_bulk_partitions, packed
from skyledger.sources.scratch import stage
from tests.support import assert_same_rows


def _generate_bronze_df(
    spark: SparkSession, start: int, end: int, subsystem: str = "NULL"
) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "concat('SAT-', id) AS satellite_id",
        "'2025-04-01T00:00:00Z' AS event_timestamp",
        f"string({subsystem}) AS subsystem",
        "'GS-1' AS ground_station_id",
        "named_struct('battery_voltage', 30D, 'signal_dbm', double('nan')) AS metrics",
        "timestamp'2025-04-01 00:01:00Z' AS ingestion_timestamp",
        "'a.json' AS _source_file",
    )


def test_deduplicates_exactly_against_large_history_without_shuffling_payloads(
    spark, capsys
):
    history_df = stage(
        curation.readings_with_lineage(_generate_bronze_df(spark, 0, 1000))
    )
    incoming_df = stage(
        curation.readings_with_lineage(
            _generate_bronze_df(spark, 995, 1002).union(
                _generate_bronze_df(spark, 7, 8, "'POWER'")
            )
        )
    )
    with overridden(
        spark,
        {
            BROADCAST_BYTES_SETTING: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        new_df = curation.unseen(incoming_df, history_df)
        new_df.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)
    assert_same_rows(
        new_df.select("satellite_id"), zip(["SAT-7", "SAT-1000", "SAT-1001"])
    )


def test_compacts_only_small_partitions(spark):
    partition_expr = "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE 2 END AS part"
    df = stage(spark.range(0, 30_000, numPartitions=2).selectExpr("id", partition_expr))
    assert find_bulk_partitions(df, "part") == [2]
    rows_per_file_df = (
        stage(packed(df, "part", [2])).groupBy("part", "_metadata.file_path").count()
    )
    assert_same_rows(
        rows_per_file_df.select("part", "count"),
        [(None, 300), (1, 300), (2, 14_700), (2, 14_700)],
    )
