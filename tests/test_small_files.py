"""Tests that ingestion task and output file counts scale with input size, not input file count."""

from skyledger.streaming.bronze import BronzeIngest
from tests.landing_files import json_line, write_landing_file
from tests.support import assert_same_rows, get_parquet_mtimes


def test_many_small_files_are_ingested_by_one_task_per_core(spark, warehouse, landing):
    file_names = [*(f"gs/{i}.json" for i in range(200)), "a+b.json", "a+b 100%.json"]
    for i, file_name in enumerate(file_names):
        write_landing_file(landing, file_name, json_line(frame=i))
    ingest = BronzeIngest(warehouse, str(landing))
    assert_same_rows(
        ingest.catch_up().select("frame", "_source_file"), enumerate(file_names)
    )
    assert (
        len(get_parquet_mtimes(ingest.table.folder))
        <= spark.sparkContext.defaultParallelism + 1
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
