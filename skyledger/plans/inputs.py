"""Shared job inputs: silver views over bronze, and the warehouse for job tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import curation
from skyledger.sources.dataset import read_bronze
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse
from skyledger.telemetry import READING_ORDER

TABLES_SETTING = "spark.skyledger.tables"
NAMESPACE_SETTING = "spark.skyledger.namespace"


def job_warehouse(spark: SparkSession) -> Warehouse:
    """Return the session's configured warehouse, which lets jobs resume, or a scratch one if none is set."""
    tables_dir = spark.conf.get(TABLES_SETTING, None)
    if tables_dir is None:
        return Warehouse.scratch(spark)
    return Warehouse(
        spark, tables_dir, spark.conf.get(NAMESPACE_SETTING, "telemetry_jobs")
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.readings(read_bronze(spark, data_dir))


def load_timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.readings_with_ingestion_time(read_bronze(spark, data_dir))


def load_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.invalid_rows(read_bronze(spark, data_dir))


def load_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the columns needed for rolling voltages, materialized because `Series` scans them more than once."""
    return stage(load_readings(spark, data_dir).select("satellite_id", *READING_ORDER))
