"""External Parquet tables, registered in a namespace of the session catalog.

Tables are modified only through Spark's INSERT OVERWRITE, and only inside a folder initialized by this
library. Folders and catalog tables that it does not own are rejected, never overwritten.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.values import quoted
from skyledger.sources import files
from skyledger.sources.layout import packed
from skyledger.sources.scratch import scratch_folder

_OWNER_MARKER = "_skyledger"
_DEFINITION = "skyledger.definition"
_FOLDER = "skyledger.folder"


def _sql_string_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog namespace and the root folder for its tables, checkpoints and job state."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.namespace = namespace
        if files.is_empty(spark, self.folder):
            files.write_text(spark, f"{self.folder}/{_OWNER_MARKER}")
        elif not files.exists(spark, f"{self.folder}/{_OWNER_MARKER}"):
            raise ValueError(
                f"{folder} holds other files; give the tables a folder of their own"
            )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {_sql_string_literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts as long as its scratch folder."""
        return cls(spark, scratch_folder(spark, "tables"), scratch_namespace())

    def progress(self, name: str) -> str:
        """Return the path for a job's checkpoint or metadata."""
        return f"{self.folder}/progress/{name}"

    def pinned(self, name: str, initial_value: int) -> int:
        """Return a setting that the storage layout depends on, persisting `initial_value` on first use."""
        path = self.progress(name)
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, str(initial_value))
        return int(files.read_text(self.spark, path))

    def full_name(self, table: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(table)}"

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the catalog and belongs to this warehouse's folder."""
        exists = self.spark.catalog.tableExists(self.full_name(table))
        return exists and self.properties(table).get(_FOLDER) == self.folder

    def read(self, table: str) -> DataFrame:
        return read_current(self.spark, self.namespace, table)

    def properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}").collect()
        )


def read_current(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Refresh and read a table. Streams write through their own sessions, so cached file listings may be stale."""
    name = f"{quoted(namespace)}.{quoted(table)}"
    spark.catalog.refreshTable(name)
    return spark.table(name)


def scratch_namespace() -> str:
    return f"skyledger_{uuid.uuid4().hex}"


@dataclass
class Table:
    """An external Parquet table. Construction registers it in the catalog and recovers data from earlier runs."""

    warehouse: Warehouse
    name: str
    schema: StructType | str
    comment: str
    quality: str = "gold"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compression: str = "snappy"
    # Whether rows arrive roughly in partition order, so that writes can skip the shuffle.
    arrives_in_order: bool = False
    # Whether every write replaces all partitions (static overwrite), not just those in the input (dynamic).
    replaced_whole: bool = False
    # Number of range partitions on `sort_by` per write, so that each file holds rows from a single range.
    ranges: int | None = None
    # Hook called with the table name, change ID or label, and old and new rows before a change is applied.
    before_change: Callable[[str, int | str, DataFrame, DataFrame], None] | None = None

    def __post_init__(self) -> None:
        self.spark = self.warehouse.spark
        self.folder = f"{self.warehouse.folder}/{self.name}"
        self.full_name = self.warehouse.full_name(self.name)
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self._declare()

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def partitions(self) -> list[str]:
        """List partition values from the catalog without scanning the table."""
        return [
            name.partition("=")[2]
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        ]

    def add_partitions(self, values: Sequence[object]) -> None:
        if values:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {' '.join(map(self._spec, values))}"
            )

    def arranged(self, rows: DataFrame, bulk: Sequence = ()) -> DataFrame:
        """Repartition and sort rows for writing. Rebalancing splits large partitions and coalesces small ones.

        The `bulk` partitions, identified by `layout.find_bulk_partitions`, need no rebalancing.
        """
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        rows = rows.select(*map(quoted, [*data_columns, *self.partition_by]))
        if self.ranges:
            rows = rows.repartitionByRange(self.ranges, *self.sort_by)
        elif bulk:
            rows = packed(rows, self.partition_by[0], bulk)
        elif self.partition_by and not self.arrives_in_order:
            rows = rows.hint("rebalance", *self.partition_by)
        return (
            rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else rows
        )

    def write(self, rows: DataFrame, bulk: Sequence = ()) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if unpartitioned or `replaced_whole`."""
        self.arranged(rows, bulk).write.insertInto(self.full_name, overwrite=True)

    def write_partition(self, value: object, rows: DataFrame) -> None:
        """Overwrite a single partition with `rows`, without a shuffle."""
        rows = rows.select(
            *[
                quoted(name)
                for name in self.schema.names
                if name not in self.partition_by
            ]
        )
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {self.full_name} {self._spec(value)} TABLE {{rows}}",
            rows=rows,
        )

    def clear_partition(self, value: object) -> None:
        self.write_partition(
            value, self.spark.createDataFrame([], self.schema).limit(0)
        )
        self.spark.sql(
            f"ALTER TABLE {self.full_name} DROP IF EXISTS {self._spec(value)}"
        )

    def _spec(self, value: object) -> str:
        (partition_column,) = self.partition_by
        return f"PARTITION ({partition_column} = {_sql_string_literal(value)})"

    def _declare(self) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        overwrite_mode = "static" if self.replaced_whole else "dynamic"
        ddl = (
            f"CREATE TABLE {self.full_name} ({self.schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode '{overwrite_mode}', compression {_sql_string_literal(self.compression)}) "
            f"{partition_clause} LOCATION {_sql_string_literal(self.folder)} COMMENT {_sql_string_literal(self.comment)}"
        )
        digest = hashlib.sha256(f"{ddl} {self.quality}".encode()).hexdigest()
        if self.spark.catalog.tableExists(self.full_name):
            existing_digest = self.warehouse.properties(self.name).get(_DEFINITION)
            if existing_digest == digest:
                return
            if existing_digest is None:
                raise ValueError(
                    f"{self.full_name} exists and belongs to something else"
                )
            # The table is external, so this drops only its catalog entry and keeps the data files.
            self.spark.sql(f"DROP TABLE {self.full_name}")
        folder_existed = files.exists(self.spark, self.folder)
        files.make_folder(self.spark, self.folder)
        properties = {
            "quality": self.quality,
            _DEFINITION: digest,
            _FOLDER: self.warehouse.folder,
        }
        properties_sql = ", ".join(
            f"'{key}' = {_sql_string_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(f"{ddl} TBLPROPERTIES ({properties_sql})")
        if self.partition_by and folder_existed:
            self.spark.catalog.recoverPartitions(self.full_name)


def publish(
    warehouse: Warehouse, name: str, rows: DataFrame, comment: str
) -> DataFrame:
    """Create or overwrite a table with `rows` and read it back."""
    table = Table(warehouse, name, rows.schema, comment)
    table.write(rows)
    return table.read()
