"""Column expression helpers for numbers, strings and whole rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurements are decimal values; digits beyond this scale are floating-point noise.
_FIXED_POINT_PLACES = 9

# Used to serialise a row to a string before fingerprinting.
_FIELD_SEPARATOR = "||"
_NULL_PLACEHOLDER = "__null__"


def quoted(name: str) -> str:
    """Quote an identifier so that Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. The result must be selected as its own column.

    Catalyst inlines a projected expression into every filter that references it, and pushes those
    filters below aggregates. It does neither with the output of a generator.
    """
    return F.explode(F.array(expr))


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only spaces. Never returns null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def concat_as_string(columns: Sequence[str]) -> Column:
    """Concatenate the columns into a delimited string, with a placeholder for nulls."""
    string_values = F.array(*[F.col(name).cast("string") for name in columns])
    return F.array_join(string_values, _FIELD_SEPARATOR, _NULL_PLACEHOLDER)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the concatenated columns."""
    return F.sha2(concat_as_string(columns), 256)


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def sum_if(count_col: str, condition: Column) -> Column:
    """Sum `count_col` over rows matching the condition, like `count_if` for pre-aggregated rows."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is NaN or infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def round_half_up(value: Column, scale: int) -> Column:
    """Round half away from zero, removing floating-point noise first so summation order cannot affect a mean."""
    return F.round(F.round(value, _FIXED_POINT_PLACES), scale)


def to_fixed_point(value: Column | str) -> Column:
    """Convert a measurement to a fixed-point integer scaled by 10^9, for fast, exact sums."""
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * 10**_FIXED_POINT_PLACES).cast("long")


def fixed_point_mean(total: Column, count: Column, scale: int) -> Column:
    """Return the mean of `count` non-negative `to_fixed_point` values, rounded half up in integer arithmetic."""
    divisor = count.cast("long") * 10 ** (_FIXED_POINT_PLACES - scale)
    return F.call_function("div", total * 2 + divisor, divisor * 2) / 10**scale


def assign_tier(
    value: Column | str, tiers: Mapping[str, float | None], if_null: str | None = None
) -> Column:
    """Return the first tier whose upper bound exceeds the value, defaulting to the last tier.

    Null values get the `if_null` label if one is given, and the last tier otherwise.
    """
    value = F.col(value) if isinstance(value, str) else value
    *bounded_tiers, default_tier = tiers
    label = F.when(value.isNull(), if_null or default_tier)
    for name in bounded_tiers:
        label = label.when(value < tiers[name], name)
    return label.otherwise(default_tier)
