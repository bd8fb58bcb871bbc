"""A compact audit archive of the landing directory that can restore each file byte for byte."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import kernels
from skyledger.functions.times import HOUR, epoch_hour, period_start
from skyledger.operators.joins import lookup_join
from skyledger.sources.mutable import MutableTable
from skyledger.sources.replay import file_contents, restore_files
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse


class LandingArchive:
    """Stores raw lines in a few large, compressed files per landing hour, with a manifest of the original files."""

    def __init__(self, warehouse: Warehouse):
        self.lines = MutableTable(
            warehouse,
            "landing_archive",
            "file_path string, line_no bigint, landed_at timestamp, raw_line string, hour_no int",
            "Every landed line, untouched, with its file and position.",
            quality="bronze",
            partition_by=["hour_no"],
            sort_by=["file_path", "line_no"],
            compression="zstd",
        )
        self.manifest = MutableTable(
            warehouse,
            "landing_manifest",
            "file_path string, landed_hour timestamp, line_count bigint, byte_count bigint, "
            "content_sha256 string, hour_no int",
            "Size and checksum of each landed file, taken before it was archived.",
            quality="bronze",
            partition_by=["hour_no"],
        )

    def pack(self, lines: DataFrame) -> None:
        """Upsert complete files into the archive, replacing earlier copies and leaving other files unchanged.

        After a failure, retry with the same files.
        """
        file_hours = stage(
            lines.groupBy("file_path").agg(
                epoch_hour(F.min("landed_at")).alias("hour_no")
            )
        )
        lines_with_hour = lookup_join(lines, file_hours, ["file_path"])
        already_archived = (
            self.manifest.read()
            .select(*file_hours.columns)
            .join(file_hours, "file_path", "left_semi")
        )
        keys_to_replace = stage(file_hours.union(already_archived).distinct())
        self.lines.merge(
            self.lines.next_change(), lambda _: (keys_to_replace, lines_with_hour)
        )
        self.manifest.merge(
            self.manifest.next_change(),
            lambda _: (keys_to_replace, _build_manifest(lines_with_hour)),
        )

    def verify(self) -> DataFrame:
        """Rebuild the manifest from the archived lines, and raise ValueError if it differs from the stored one."""
        stored = self.manifest.read()
        rebuilt = stage(_build_manifest(self.lines.read()).select(*stored.columns))
        mismatch = (
            stored.union(rebuilt)
            .groupBy(*stored.columns)
            .count()
            .where(F.col("count") != 2)
            .first()
        )
        if mismatch:
            raise ValueError(
                f"the archive and its manifest disagree about {mismatch.file_path}"
            )
        return rebuilt.drop("hour_no")

    def restore(self, output_dir: str) -> None:
        """Restore every archived file to `output_dir` with its original contents."""
        restore_files(self.lines.read(), output_dir)


def _build_manifest(lines: DataFrame) -> DataFrame:
    sizes = lines.groupBy("file_path", "hour_no").agg(
        period_start("hour_no", HOUR).alias("landed_hour"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("raw_line") + 1).alias("byte_count"),
    )
    checksums = file_contents(lines).mapInArrow(
        kernels.hash_files, "file_path string, content_sha256 string"
    )
    return sizes.join(checksums, "file_path")
