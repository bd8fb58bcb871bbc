"""Configuration for ingestion timestamps and table layout."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from skyledger.functions.times import DAY, period_number

PERIOD = "ingestion_period"


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class IngestConfig:
    """Clock and partitioning settings for ingestion.

    `clock` supplies each batch's ingestion and quarantine timestamps, and each partition spans one `period`.

    If `satellite_ranges` is set, each write to curated or the voltage monitor is range-partitioned into that many
    satellite ID ranges, so single-satellite reads can skip data using Parquet statistics. This adds a shuffle.
    """

    clock: Callable[[], datetime] = utc_now
    period: timedelta = DAY
    satellite_ranges: int | None = None

    def now(self) -> datetime:
        if (now := self.clock()).tzinfo is None:
            raise ValueError("the clock's time needs a time zone")
        return now

    def with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PERIOD, period_number("ingestion_timestamp", self.period))

    @property
    def satellite_layout(self) -> dict:
        """Table options for range partitioning. Sorting by time as well lets a skewed satellite span ranges."""
        if self.satellite_ranges is None:
            return {}
        return {
            "sort_by": ("satellite_id", "event_ts"),
            "ranges": self.satellite_ranges,
        }
