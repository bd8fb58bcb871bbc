"""Skew-resistant joins and row expansion."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from skyledger.functions.values import quoted

BROADCAST_BYTES_SETTING = "spark.skyledger.broadcastBytes"
_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32

# The most frequent keys in a sample of the fact table are salted. Any other key has under 0.1% of the rows.
_HOT_KEYS = 1_000
_HOT_SAMPLE = 0.01

_MAX_DISTINCT_VALUES = 1_000_000
_MAX_LISTED_VALUES = 1_000
_REPEAT_BLOCK = 10_000


def distinct_values(
    df: DataFrame, column: str, at_most: int = _MAX_DISTINCT_VALUES
) -> list:
    """Collect the distinct values of a low-cardinality column, such as a partition column.

    Raises ValueError if there are more than `at_most`.
    """
    values = [
        row[0] for row in df.select(column).distinct().limit(at_most + 1).collect()
    ]
    if len(values) > at_most:
        raise ValueError(f"{column} has more than {at_most} distinct values")
    return values


def partition_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build a partition-pruning predicate covering the column's values: an IN list if few, otherwise their range."""
    values = [
        row[0]
        for row in df.select(column).distinct().limit(_MAX_LISTED_VALUES + 1).collect()
    ]
    if len(values) <= _MAX_LISTED_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + 8
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return F.zeroifnull(F.octet_length(F.to_json(value))) + 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated uncompressed size is within the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    row_bytes = reduce(
        add, map(_estimate_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe equi-join, keeping the join key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def net_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a null-safe multiset diff over the columns of `old`: each differing row with its `net` count change."""
    signed = old.withColumn("net", F.lit(-1)).union(
        new.select(*map(quoted, old.columns), F.lit(1))
    )
    return (
        signed.groupBy(*map(quoted, old.columns))
        .agg(F.sum("net").alias("net"))
        .where(F.col("net") != 0)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup with few rows per key, using null-safe equality.

    The lookup is broadcast if it fits the threshold; pass `small` if its size has already been checked.
    Otherwise hot keys are salted and their lookup rows are replicated for every salt value. Either
    side may be read twice, so pass materialised inputs. `how` must be an inner or left join type.
    """
    if fits_broadcast(lookup) if small is None else small:
        return join_nulls_equal(facts, F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        facts.sample(_HOT_SAMPLE, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
        .where(F.col("count") > 1)
    )
    is_hot_key = key_hash.isin(
        [row.key for row in key_counts.orderBy(F.desc("count")).take(_HOT_KEYS)]
    )
    num_salts = _shuffle_partitions(facts)
    # Salt by input partition id: it is stable across task retries and distributes identical rows.
    salt = F.when(
        is_hot_key, F.pmod(F.spark_partition_id(), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    salted = join_nulls_equal(
        facts.withColumn("_salt", salt),
        lookup.withColumn("_salt", all_salts),
        [*keys, "_salt"],
        how,
    )
    return salted.drop("_salt")


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row `count_col` times, indexed from 0, distributing large counts across tasks."""
    last_index = F.col(count_col) - 1
    blocks = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), last_index, F.lit(_REPEAT_BLOCK)))
    )
    # Set the partition count explicitly, because Spark sees only the blocks' small size before they are exploded.
    repartitioned = blocks.repartition(_shuffle_partitions(df), *blocks.columns)
    indices = F.sequence(
        "_from", F.least(F.col("_from") + (_REPEAT_BLOCK - 1), last_index)
    )
    return repartitioned.withColumn(index_col, F.explode(indices)).drop(
        "_from", count_col
    )
