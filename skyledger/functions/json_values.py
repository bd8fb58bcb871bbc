"""Strictly typed access to JSON values stored as Spark variants."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Field metadata entry that stores the original JSON key when it cannot be used as the column name.
JSON_KEY = "json_key"

# Maps the prefix of a Spark variant type name to its JSON type.
_JSON_TYPES_BY_PREFIX = {
    "STR": "string",
    "BOO": "boolean",
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "ARR": "array",
    "OBJ": "struct",
}


def get_json_key(field: StructField) -> str:
    return field.metadata.get(JSON_KEY, field.name)


def with_json_keys(data_type: DataType) -> DataType:
    """Return the data type with every field recursively renamed to its JSON key."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_json_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(get_json_key(field), with_json_keys(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def infer_json_type(value: Column) -> Column:
    """Infer the type as string, boolean, bigint, double, array or struct; null for a missing value or JSON null."""
    type_map = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPES_BY_PREFIX.items() for text in pair]
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def to_json_type(data_type: DataType) -> str:
    """Return the JSON type that corresponds to a Spark data type."""
    if isinstance(data_type, (StructType, MapType)):
        return "struct"
    return "array" if isinstance(data_type, ArrayType) else data_type.simpleString()


def find_common_json_type(json_type: Column) -> Column:
    """Aggregate a group's JSON types to a common type. Incompatible or all-null groups fall back to string."""
    all_numeric = F.bool_and(json_type.isin("bigint", "double"))
    return (
        F.when(F.min(json_type) == F.max(json_type), F.min(json_type))
        .when(all_numeric, "double")
        .otherwise("string")
    )


def is_compatible_type(json_type: Column, expected_type: Column) -> Column:
    """Check whether `json_type` matches `expected_type`, allowing integers to widen to doubles."""
    return expected_type.isin(
        json_type, F.when(json_type == "bigint", "double").otherwise(json_type)
    )


def members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def get_json_member(value: Column, key: str) -> Column:
    """Return a JSON object member by key. A JSON path is faster than a map lookup, but cannot express every key."""
    if re.fullmatch(r"\w+", key):
        return F.try_variant_get(value, f"$.{key}", "variant")
    return F.try_element_at(members(value), F.lit(key))


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to `data_type`. Type mismatches become null at any depth; any value can be cast to string."""
    if isinstance(data_type, StringType):
        return F.try_variant_get(value, "$", "string")
    if isinstance(data_type, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(
            items, lambda item: cast_json_value(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        converted = F.struct(
            *[
                cast_json_value(
                    get_json_member(value, get_json_key(field)), field.dataType
                ).alias(field.name)
                for field in data_type
            ]
        )
    else:
        converted = F.try_variant_get(value, "$", data_type.simpleString())
    return F.when(
        is_compatible_type(infer_json_type(value), F.lit(to_json_type(data_type))),
        converted,
    )
