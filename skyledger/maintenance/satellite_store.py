"""Storage layout optimised for looking up readings by satellite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import hash_bucket
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.telemetry import PAYLOAD_COLUMNS


class SatelliteStore:
    """Readings partitioned by a hash bucket of the satellite id, sorted by satellite and time within each file.

    Partitioning by satellite would create many small files for a large fleet. With buckets, a lookup
    scans one partition and uses Parquet statistics to skip the other satellites' row groups.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = 32):
        self.buckets = buckets
        self.table = Table(
            warehouse,
            f"readings_in_{buckets}_buckets",
            f"{PAYLOAD_COLUMNS}, event_ts timestamp, bucket int",
            "All readings, organised by satellite.",
            quality="silver",
            partition_by=["bucket"],
            sort_by=["satellite_id", "event_ts"],
            replaced_whole=True,
        )

    def write(self, readings: DataFrame) -> None:
        """Overwrite the table with the full history of readings."""
        self.table.write(
            readings.withColumn("bucket", hash_bucket("satellite_id", self.buckets))
        )

    def lookup(self, satellite_ids: Sequence[str]) -> DataFrame:
        """Return all readings for a small set of satellites, scanning only their buckets."""
        buckets = [
            hash_bucket(F.lit(satellite_id), self.buckets)
            for satellite_id in satellite_ids
        ]
        predicate = F.col("bucket").isin(buckets) & F.col("satellite_id").isin(
            list(satellite_ids)
        )
        return self.table.read().where(predicate).drop("bucket")

    def busiest_and_quietest(self) -> list[str]:
        """Return the satellites with the most and the fewest readings, breaking ties by the smallest id."""
        counts = self.table.read().groupBy("satellite_id").count()
        extremes = [
            F.min(F.struct(sign * F.col("count"), "satellite_id"))["satellite_id"]
            for sign in (-1, 1)
        ]
        return [
            satellite_id
            for satellite_id in counts.agg(*extremes).first()
            if satellite_id is not None
        ]
