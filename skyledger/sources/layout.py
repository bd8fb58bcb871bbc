"""Data layout for partitioned writes, minimizing small files and shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task with this many rows for one partition can write them directly, without a shuffle.
_MIN_ROWS_PER_FILE = 10_000
_MAX_BULK_VALUES = 100


def find_bulk_partitions(stored_df: DataFrame, column: str) -> list:
    """Return the partition values that have enough rows to be written without a shuffle."""
    counts_df = stored_df.where(F.col(column).isNotNull()).groupBy(column).count()
    frequent_df = counts_df.where(
        F.col("count") >= _MIN_ROWS_PER_FILE * len(stored_df.inputFiles())
    )
    return [
        value
        for value, _ in frequent_df.orderBy(F.desc("count")).take(_MAX_BULK_VALUES)
    ]


def packed(rows: DataFrame, column: str, bulk: Sequence = ()) -> DataFrame:
    """Rebalance rows by `column`, skipping the shuffle for the partition values in `bulk`."""
    if not bulk:
        return rows.hint("rebalance", column)
    is_bulk = F.col(column).isin(list(bulk))
    return rows.where(is_bulk).union(
        rows.where(~is_bulk | F.col(column).isNull()).hint("rebalance", column)
    )
