"""Helpers for adding result columns to DataFrames that may have arbitrary column names and duplicate rows.

A result column replaces an input column of the same name. All other input columns pass through unchanged.
"""

import gc
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.functions.values import evaluate_once, quoted
from skyledger.operators.joins import lookup_join, repeat_rows
from skyledger.sources.scratch import stage

# Maximum number of values converted to Python objects at once, regardless of Spark's batch size.
_SLICE_ROWS = 256
# Each batch is copied several times off-heap, so Spark's 64 MB default would use hundreds of MB per task.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return F.col(quoted(name))


def clean_text_col(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def create_lookup_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a lookup table of settings through Arrow, so that reading it needs no Python workers."""
    schema = DataType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(schema))), schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_array_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split arrays into slices small enough to convert to Python objects."""
    return (
        array.slice(start, _SLICE_ROWS)
        for array in arrays
        for start in range(0, len(array), _SLICE_ROWS)
    )


def map_values(
    column: Column, func: Callable[[Iterator], Iterator], result_type: str
) -> Column:
    """Apply a generator that yields one result per value as an Arrow UDF. Its state persists for the whole task."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused and would otherwise accumulate models and buffers from earlier tasks.
        gc.collect()
        pending_sizes = deque()

        def iter_values() -> Iterator:
            for array_slice in iter_array_slices(arrays):
                pending_sizes.append(len(array_slice))
                yield from array_slice.to_pylist()

        # Emit one output array per input slice, so that Spark's batch size limit also bounds the output.
        for first in (results := func(iter_values())):
            yield pa.array(
                [first, *islice(results, pending_sizes.popleft() - 1)], arrow_type
            )
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, spark_type)(column)


def with_working_columns(
    df: DataFrame, working_cols: Mapping[str, Column]
) -> DataFrame:
    """Add working columns, renaming the input columns by position to avoid name collisions."""
    input_cols = (
        quoted_col(name).alias(f"input_{index}")
        for index, name in enumerate(df.columns)
    )
    return df.select(
        *input_cols, *(value.alias(name) for name, value in working_cols.items())
    )


def restore_columns(df: DataFrame, result_cols: Mapping[str, Column]) -> list[Column]:
    """Return the input columns under their original names, followed by the result columns."""
    replaced = {name.lower() for name in result_cols}
    input_cols = {
        name: F.col(f"input_{index}")
        for index, name in enumerate(df.columns)
        if name.lower() not in replaced
    }
    return [value.alias(name) for name, value in {**input_cols, **result_cols}.items()]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column. The struct is evaluated once, even if a later filter references it."""
    with_struct = with_working_columns(df, {"record": evaluate_once(struct_col)})
    fields = {
        name: F.col("record")[name]
        for name in with_struct.schema["record"].dataType.names
    }
    return with_struct.select(restore_columns(df, fields))


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame
) -> DataFrame:
    """Add the non-key columns of a materialised lookup table with a null-safe left join. Its keys must be unique."""
    joined = lookup_join(
        with_working_columns(df, join_keys), lookup, list(join_keys), "left"
    )
    return joined.select(
        restore_columns(
            df,
            {
                name: quoted_col(name)
                for name in lookup.columns
                if name not in join_keys
            },
        )
    )


def resample(df: DataFrame, keys: Mapping[str, Column], plan: DataFrame) -> DataFrame:
    """Resample each key from its `present` row count to its `wanted` row count, as given in `plan`.

    Only keys whose count changes are looked up, and only rows with duplicate keys are grouped.
    """
    changes = stage(
        plan.where(F.col("present") != F.col("wanted")).select(
            *keys, "present", "wanted"
        )
    )
    joined = lookup_join(
        with_working_columns(df, keys), changes, list(keys), "left"
    ).fillna(1, ["present", "wanted"])
    can_explode, needs_dedup = (
        (F.col("wanted") > 0) & condition
        for condition in (F.col("present") == 1, F.col("present") > 1)
    )
    result = joined.where(can_explode).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "wanted"))
    )
    if changes.where(needs_dedup).isEmpty():
        return result.select(restore_columns(df, {}))
    deduplicated = stage(joined.where(needs_dedup).dropDuplicates(list(keys)))
    replicated = lookup_join(
        repeat_rows(changes.where(needs_dedup), "wanted"), deduplicated, list(keys)
    )
    return result.select(restore_columns(df, {})).union(
        replicated.select(restore_columns(df, {}))
    )
