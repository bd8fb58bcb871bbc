"""Datasets for the four dashboard pages, built from the stored reports in a catalog namespace."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.analytics import dashboard
from skyledger.analytics.reports import MONITOR_COLUMNS, REPORTS
from skyledger.sources.warehouse import read_current


def build_page_datasets(
    spark: SparkSession, namespace: str, stations: Sequence[str]
) -> dict[str, dict[str, DataFrame]]:
    """Build each page's named datasets from the current reports, with a heatmap column for each of `stations`.

    Means and tiers are served as stored, and no table is modified. Besides the reports, only the quarantine's
    satellite ids are read, because the alert report's distinct satellite counts are not additive.
    """
    read_table = partial(read_current, spark, namespace)
    volume, monitor, signal, alerts = (read_table(report.name) for report in REPORTS)
    quarantined_ids = read_table("telemetry_quarantine").select("satellite_id")
    return {
        "Fleet Overview": {
            "fleet_heatmap": dashboard.build_volume_heatmap(volume, stations),
            "fleet_counters": dashboard.fleet_counters(volume),
        },
        "Battery Health": {
            "battery_trend": dashboard.downsample_voltage(monitor),
            "battery_counters": dashboard.count_by_health_status(monitor),
            "battery_critical": dashboard.critical_readings(
                monitor.select(*MONITOR_COLUMNS)
            ),
        },
        "Comms Quality": {"signal_ranking": dashboard.rank_by_weakest_signal(signal)},
        "Data Quality": {
            "quality_breakdown": dashboard.compute_error_breakdown(alerts),
            "quality_counters": dashboard.quality_counters(
                alerts.unionByName(quarantined_ids, allowMissingColumns=True)
            ),
        },
    }


def unpivot_pages(pages: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Unpivot all datasets into one long-format table for charting, with a row per numeric value, including nulls."""
    return reduce(
        DataFrame.union,
        (
            _unpivot_dataset(page, name, df)
            for page, datasets in pages.items()
            for name, df in datasets.items()
        ),
    )


def _unpivot_dataset(page: str, name: str, df: DataFrame) -> DataFrame:
    def first_existing_column(*columns: str) -> Column:
        return next(
            (F.col(column) for column in columns if column in df.columns), F.lit(None)
        )

    dimensions = {
        "page": F.lit(page),
        "dataset": F.lit(name),
        "entity": first_existing_column("satellite_id", "subsystem").cast("string"),
        "label": first_existing_column(
            "ground_station_id", "signal_quality", "error_code"
        ).cast("string"),
        "point_ts": first_existing_column("bucket_start", "event_ts").cast("timestamp"),
    }
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    measures = {column: F.col(column).cast("double") for column in numeric_columns}
    return df.withColumns(dimensions | measures).unpivot(
        list(dimensions), numeric_columns, "measure", "value"
    )
