"""Test the CLI using the shared test SparkSession."""

import json

import pytest

from skyledger import __main__ as command_line
from skyledger.telemetry import RECORD_SCHEMA
from tests.awkward_fleet import bronze_row
from tests.support import create_bronze_df, get_parquet_mtimes


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    def invoke_cli(*args: object) -> str:
        command_line.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_list_shows_job_descriptions(run):
    assert "Find every silence" in run("list")


def test_run_with_tables_dir_resumes_incrementally(spark, run, tmp_path):
    def ingest_and_count(batch_id: int, *signals: float) -> int:
        bronze_df = create_bronze_df(spark, [bronze_row(dbm=dbm) for dbm in signals])
        bronze_df.write.mode("append").parquet(
            str(tmp_path / "bronze_telemetry.parquet")
        )
        output_path = tmp_path / f"result {batch_id}"
        run(
            "run",
            "stream_signal_sliding",
            "--data",
            tmp_path,
            "--tables",
            tmp_path / "tables",
            "--output",
            output_path,
        )
        return spark.read.parquet(str(output_path)).first().signal_count

    assert ingest_and_count(1, -70.0, -71.0) == 2
    initial_mtimes = get_parquet_mtimes(tmp_path / "tables" / "sliding_signal_readings")
    assert ingest_and_count(2, -71.0, -72.0) == 3
    assert (
        initial_mtimes
        and initial_mtimes.items() < get_parquet_mtimes(tmp_path / "tables").items()
    )


def test_update_populates_namespace_tables(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.json").write_text(
        json.dumps({name: bronze_row()[name] for name in RECORD_SCHEMA.names})
    )
    stdout = run(
        "update",
        "--landing",
        tmp_path / "landing",
        "--tables",
        tmp_path / "tables",
        "--namespace",
        "fleet",
    )
    assert stdout == "0 rows were dropped as late\n"
    assert (
        spark.table("fleet.voltage_degradation_monitor").first().health_status
        == "NOMINAL"
    )
    assert (
        spark.table("fleet.telemetry_curated").count()
        == spark.table("fleet.bronze_telemetry").count()
        == 1
    )
