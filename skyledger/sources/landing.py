"""Ingestion of JSON Lines files from the landing folder, with additive schema evolution.

Spark's JSON source fixes its schema when a stream starts, and accepts some invalid JSON.
Lines are therefore streamed as text, scanned for new fields, and only then parsed. Spark's parsers
ignore anything after the first value, so each line is wrapped and followed by a *sentinel*: its own hash,
which it cannot contain. The sentinel is parsed at the expected position only if the line is one complete value.
"""

import logging
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.json_values import (
    JSON_KEY,
    find_common_json_type,
    get_json_key,
    infer_json_type,
    get_json_member,
    members,
    cast_json_value,
    with_json_keys,
)
from skyledger.functions.values import evaluate_once
from skyledger.session import overridden
from skyledger.sources import files
from skyledger.telemetry import LINEAGE

_log = logging.getLogger(__name__)

# Wider tables make Spark's planner and Parquet's writers unusable. Extra fields go to a JSON overflow column.
MAX_COLUMNS = 2_000
OVERFLOW = "_overflow"
# Spark stops tracking files older than this, and skips new files whose modification time is that old.
FILE_AGE_SETTING = "spark.skyledger.landingFileAge"

# Column names reserved by the bronze and silver tables. A field whose name collides with one gets a suffix.
_RESERVED_NAMES = (
    "ingestion_period",
    "battery_voltage",
    "signal_dbm",
    "event_ts",
    "record_hash",
    "error_code",
    "raw_payload",
    "quarantine_timestamp",
    "_metadata",
    "_clock",
    "_salt",
    OVERFLOW,
)
_SCHEME = r"^[^/]*/+"
# Spark's file sources skip hidden path components unless they are escaped as in the second pattern.
_HIDDEN_PART = r"(?<![^/])((?:[_.]|unhidden~|delivery~)[^/]*|[^/]*\._COPYING_)(?![^/])"
_UNHIDDEN_PART = r"(?<![^/])unhidden~([^/]*)~(?![^/])"
# Files land atomically when their folder is renamed to match this pattern. The folder is excluded from their lineage.
_DELIVERY_FOLDER = r"delivery~[^/]*/"
_NESTED_KINDS = ("array", "struct")
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes a landing stream's task count scale with data size, not file count.

    By default Spark lists each new file in a separate task and assigns at most 32 files to a read task, however
    small they are. Each task then writes another small file. Keep the context open while the stream runs, because
    a file stream rereads the session settings for every batch.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return overridden(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-blank lines of every file in the folder, recursively, each with its `file_uri`."""
    max_file_age = spark.conf.get(FILE_AGE_SETTING, "36500d")
    reader = spark.readStream.option("recursiveFileLookup", "true").option(
        "maxFileAge", max_file_age
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lines_df = reader.text(files.qualify_path(spark, folder)).select(
        "value", "_metadata.file_path"
    )
    return lines_df.toDF("raw_line", "file_uri").where(~is_blank_line("raw_line"))


def with_source_file(df: DataFrame, folder: str) -> DataFrame:
    """Convert the `file_uri` from `stream_lines` into `_source_file`, the path relative to the folder.

    This runs for every line, so a path is decoded or unescaped only when a cheap substring check matches.
    """
    uri = F.col("file_uri")
    # A plus sign is literal in a URI, so escape it to stop `url_decode` from turning it into a space.
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    root_length = len(
        re.sub(_SCHEME, "", files.qualify_path(df.sparkSession, folder)).rstrip("/")
        + "/"
    )
    relative = F.regexp_extract(
        path, f"(?s){_SCHEME}.{{{root_length}}}(?:{_DELIVERY_FOLDER})?(.*)", 1
    )
    unescaped = F.when(
        uri.contains("unhidden"), F.regexp_replace(relative, _UNHIDDEN_PART, "$1")
    ).otherwise(relative)
    return df.select("raw_line", unescaped.alias("_source_file"))


def unhidden(path: Column) -> Column:
    """Escape a landing path so that Spark reads the file even if a component starts with `_` or a dot."""
    # Cheap substring checks avoid running the regex on nearly every line.
    rooted = F.concat(F.lit("/"), path)
    may_be_hidden = (
        rooted.contains("/_")
        | rooted.contains("/.")
        | rooted.contains("._")
        | rooted.contains("~")
    )
    return F.when(
        may_be_hidden, F.regexp_replace(path, _HIDDEN_PART, "unhidden~$1~")
    ).otherwise(path)


def land_atomically(spark: SparkSession, prepared: str, folder: str, name: str) -> None:
    """Land a prepared folder with a single rename, so that a running stream reads all its files in one batch."""
    files.move(spark, prepared, f"{folder}/delivery~{name}")


def is_blank_line(line: str) -> Column:
    return F.ltrim(line, F.lit(" \t")) == ""


def with_json_object(df: DataFrame, line: Column | str) -> DataFrame:
    """Add a `json` column with the line parsed as a variant, or null unless it is exactly one valid JSON object.

    Duplicate keys resolve to their last value, which Spark allows only through a session setting.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(line)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    starts_with_brace = F.ltrim(line, F.lit(" \t\r\n")).startswith("{")
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    json = F.when(
        starts_with_brace & is_single_value,
        F.try_variant_get("_sealed", "$[0]", "variant"),
    )
    return (
        df.withColumn("_sealed", evaluate_once(wrapped))
        .withColumn("json", evaluate_once(json))
        .drop("_sealed")
    )


def parse_lines(
    df: DataFrame, schema: StructType, ingested_at: datetime | None = None
) -> DataFrame:
    """Parse each line into one column per schema field and add the lineage columns.

    Lines that conform to the schema need a single pass of the JSON parser. It discards an entire array or object
    when one value is invalid, so nonconforming lines are reparsed as variants and cast value by value.
    """
    records_df = _with_conforming_record(
        df, StructType([field for field in schema if field.name != OVERFLOW])
    )
    needs_fallback = F.col("record").isNull()
    if OVERFLOW in schema.names:
        needs_fallback |= F.array_size(_unknown_keys(schema)) > 0
    parsed_df = with_json_object(records_df, F.when(needs_fallback, F.col("raw_line")))

    def extract_field(field: StructField) -> Column:
        key = get_json_key(field)
        if field.name == OVERFLOW:
            known_keys = _known_keys(schema)
            overflow = F.map_filter(
                members(F.col("json")),
                lambda k, v: ~k.isin(known_keys) & ~F.is_variant_null(v),
            )
            return F.nullif(F.to_json(overflow), F.lit("{}"))
        if isinstance(field.dataType, StringType):
            # Variants do not preserve the original formatting of numbers and objects.
            fallback = F.from_json("raw_line", StructType().add(key, "string"))[key]
        else:
            fallback = cast_json_value(
                get_json_member(F.col("json"), key), field.dataType
            )
        return F.when(F.col("json").isNull(), F.col("record")[field.name]).otherwise(
            fallback
        )

    return parsed_df.select(
        *[extract_field(field).alias(field.name) for field in schema],
        (F.lit(ingested_at) if ingested_at else F.current_timestamp()).alias(
            "ingestion_timestamp"
        ),
        "_source_file",
    )


def _with_conforming_record(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a `record` struct column, which is null unless the line is exactly one object conforming to the schema."""
    sentinel = F.xxhash64("raw_line")
    wrapped = F.concat(
        F.lit('{"items":['),
        "raw_line",
        F.lit('],"seal":'),
        sentinel.cast("string"),
        F.lit("}"),
    )
    items_type = ArrayType(with_json_keys(schema))
    envelope_schema = (
        StructType().add("items", items_type).add("seal", "long").add("error", "string")
    )
    parsed = F.col("_read")
    is_valid = (
        parsed["error"].isNull()
        & (parsed["seal"] == sentinel)
        & (F.array_size(parsed["items"]) == 1)
    )
    return (
        df.withColumn(
            "_read", evaluate_once(F.from_json(wrapped, envelope_schema, _STRICT_JSON))
        )
        .withColumn("record", F.when(is_valid, F.get(parsed["items"], 0).cast(schema)))
        .drop("_read")
    )


def _known_keys(schema: StructType) -> list[str]:
    return [
        *(get_json_key(field) for field in schema if field.name != OVERFLOW),
        *LINEAGE,
    ]


def _unknown_keys(schema: StructType) -> Column:
    """Return each line's unknown keys. Most lines have none, and listing keys is far cheaper than building variants."""
    return F.array_except(F.json_object_keys("raw_line"), F.lit(_known_keys(schema)))


def evolve_schema(df: DataFrame, schema: StructType) -> StructType:
    """Extend the schema with a column for each new top-level field that has a non-null value in these lines.

    If that would exceed `MAX_COLUMNS`, the most frequent fields get columns and the rest go to the overflow column.
    A line with more new fields than the remaining capacity adds no columns, so it cannot crowd out later fields.
    """
    known_keys = _known_keys(schema)
    capacity = max(0, MAX_COLUMNS - len(schema))
    drift_df = df.withColumn(
        "unknown", evaluate_once(F.array_size(_unknown_keys(schema)))
    ).where(F.col("unknown") > 0)
    fields_df = with_json_object(drift_df, "raw_line").select(
        "unknown", F.explode(members(F.col("json")))
    )
    value, json_type = F.col("value"), F.col("kind")
    within_capacity = F.col("unknown") <= capacity
    candidates = (
        fields_df.where(~F.col("key").isin(known_keys))
        .withColumn("kind", evaluate_once(infer_json_type(value)))
        .where(json_type.isNotNull())
        .groupBy(F.when(within_capacity, F.col("key")).alias("key"))
        .agg(
            F.count("*").alias("lines"),
            find_common_json_type(json_type).alias("kind"),
            F.schema_of_variant_agg(
                F.when(within_capacity & json_type.isin(*_NESTED_KINDS), value)
            ).alias("shape"),
        )
        .orderBy(F.desc("lines"), "key")
        .take(capacity + 1)
    )
    selected = sorted([row for row in candidates if row.key is not None][:capacity])
    types = [
        (row.key, _column_type(row.shape if row.kind in _NESTED_KINDS else row.kind))
        for row in selected
    ]
    evolved_schema = StructType(
        [
            *schema,
            *_to_unique_fields(types, [*schema.names, *known_keys, *_RESERVED_NAMES]),
        ]
    )
    if len(selected) == len(candidates):
        return evolved_schema
    _log.warning(
        "some landing fields get no column of their own and are kept in %s", OVERFLOW
    )
    return (
        evolved_schema
        if OVERFLOW in schema.names
        else evolved_schema.add(OVERFLOW, StringType())
    )


def _column_type(variant_type: str) -> DataType:
    """Parse and widen a variant type string, which differs from SQL DDL only in using OBJECT for STRUCT."""
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_type
    )
    return _widen_type(DataType.fromDDL(ddl))


def _widen_type(data_type: DataType) -> DataType:
    """Widen an inferred type to one that later values are likely to fit and that Parquet can store."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_widen_type(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = _to_unique_fields(
            [(field.name, _widen_type(field.dataType)) for field in data_type], []
        )
        if len(fields) > MAX_COLUMNS:
            _log.warning(
                "an object with %d different members is kept as a map of texts",
                len(fields),
            )
        return (
            StructType(fields)
            if 0 < len(fields) <= MAX_COLUMNS
            else MapType(StringType(), StringType())
        )
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()


def _to_unique_fields(
    types: Iterable[tuple[str, DataType]], reserved_names: Iterable[str]
) -> list[StructField]:
    """Build a field for each JSON key, appending underscores to names that collide. Spark ignores case in names."""
    used_names = {"", *(name.lower() for name in reserved_names)}
    fields = []
    for key, data_type in types:
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(
            StructField(
                name, data_type, metadata={} if name == key else {JSON_KEY: key}
            )
        )
    return fields
