"""Field profiling and schema validation for raw, untyped landing lines."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.json_values import (
    find_common_json_type,
    is_compatible_type,
    to_json_type,
    infer_json_type,
    get_json_member,
    members,
)
from skyledger.functions.values import evaluate_once, sum_if
from skyledger.operators.rules import Rule, failed_codes
from skyledger.sources.landing import is_blank_line, with_json_object
from skyledger.telemetry import RECORD_SCHEMA


def _iter_schema_paths() -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield the path and JSON type of each field in `RECORD_SCHEMA`, parents before their nested fields."""
    for field in RECORD_SCHEMA:
        yield (field.name,), to_json_type(field.dataType)
        if isinstance(field.dataType, StructType):
            for nested_field in field.dataType:
                yield (field.name, nested_field.name), to_json_type(
                    nested_field.dataType
                )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile JSON fields up to two levels deep: their type and counts of present, null and mismatched values."""

    def flatten_field(key: Column, value: Column) -> Column:
        parent = F.create_map(key, value)
        nested = F.transform_keys(
            members(value), lambda nested_key, _: F.concat_ws(".", key, nested_key)
        )
        return F.map_entries(F.coalesce(F.map_concat(parent, nested), parent))

    entries = F.flatten(
        F.map_values(F.transform_values(members(F.col("json")), flatten_field))
    )
    fields = with_json_object(lines, "raw_line").select(
        evaluate_once(entries).alias("entries")
    )
    fields = fields.select(
        F.col("entries.key").alias("paths"),
        F.posexplode("entries").alias("place", "entry"),
    )
    # A key containing a dot can collide with a nested field's path, so count each path only once per line.
    is_first = F.array_position("paths", F.col("entry.key")) == F.col("place") + 1
    type_counts = fields.groupBy(
        F.col("entry.key").alias("field_path"),
        infer_json_type(F.col("entry.value")).alias("kind"),
    )
    type_counts = type_counts.agg(F.count_if(is_first).alias("count"))

    map_args = [
        F.lit(text)
        for path, json_type in _iter_schema_paths()
        for text in (".".join(path), json_type)
    ]
    expected_type = F.try_element_at(F.create_map(*map_args), F.col("field_path"))
    json_type = F.col("kind")
    return type_counts.groupBy("field_path").agg(
        expected_type.isNotNull().alias("hinted"),
        F.coalesce(expected_type, find_common_json_type(json_type)).alias("kind"),
        F.sum("count").alias("present_lines"),
        sum_if("count", json_type.isNull()).alias("null_lines"),
        sum_if("count", ~is_compatible_type(json_type, expected_type)).alias(
            "misfit_lines"
        ),
    )


def find_schema_violations(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that are not JSON objects or have a field whose type conflicts with the schema."""
    type_rules = []
    for path, expected_type in _iter_schema_paths():
        value = F.col("json")
        for key in path:
            value = get_json_member(value, key)
        type_rules.append(
            Rule(
                ".".join(path),
                ~is_compatible_type(infer_json_type(value), F.lit(expected_type)),
            )
        )

    is_object = F.col("json").isNotNull()
    checked_lines = with_json_object(
        lines.where(~is_blank_line("raw_line")), "raw_line"
    ).withColumn(
        "bad_fields", evaluate_once(F.when(is_object, failed_codes(type_rules)))
    )
    return checked_lines.where(~F.col("bad_fields").eqNullSafe("")).select(
        "file_path",
        "line_no",
        F.when(is_object, "WRONG_TYPE").otherwise("NOT_AN_OBJECT").alias("problem"),
        "bad_fields",
        "raw_line",
    )
