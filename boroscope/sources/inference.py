"""Infer schemas and build caches for landed feeds that have no declared schema.

A single aggregation over all feeds finds every field and a type compatible with all of its values.
Unlike schema inference in ``spark.read.json``, it ignores lines that are not exactly one JSON
object, and preserves fields that are always empty or whose names differ only in case.

A feed can have more fields than a table can have columns. The most frequently populated fields
become columns, and the rest are stored as strings in the ``other_fields`` map.
"""

import logging
import re
from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_entries,
    map_filter,
    map_keys,
    schema_of_variant_agg,
    size,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from boroscope.functions.strict_json import escape_numbers, unescape_numbers
from boroscope.session import use_default_settings
from boroscope.sources import files
from boroscope.sources.landing import (
    CORRUPT_RECORD_COLUMN,
    RAW_LINE_COLUMN,
    RECORD_COLUMN,
    SHIELDED_COLUMN,
    parse_shielded_fields,
    string_schema,
    with_parsed_record,
)
from boroscope.sources.store import Table
from boroscope.workspace import ObservedMetrics, run_concurrently, materialize

log = logging.getLogger(__name__)

MAX_COLUMNS = 1_000
OTHER_FIELDS = "other_fields"
# Nested fields whose schema string exceeds this length are stored as JSON strings.
_MAX_SHAPE_LENGTH = 50_000
# Label for caches built with an inferred schema.
INFERRED_LABEL = "inferred"

# Maps variant schema type names to Parquet-compatible column types.
_COLUMN_TYPES = {
    "OBJECT<>": "STRING",
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
    "DECIMAL": "DOUBLE",
}
_NAME_OR_TYPE = re.compile(
    rf"`(?:[^`]|``)*`|\w+:|({'|'.join(_COLUMN_TYPES)})(?:\(\d+,\d+\))?"
)


def parse_with_inferred_schema(lines: DataFrame) -> DataFrame:
    """Parse one feed's lines like ``parse_lines``, inferring the schema from the data."""
    return _parse_typed_records(
        lines, _materialize_profile(lines.withColumn("feed", lit("")))
    )


def cache_with_inferred_schemas(lines: DataFrame, cache_dir: str) -> DataFrame:
    """Cache each feed in ``lines`` with all of its fields, and return the field profile.

    A ``FeedCache`` with ``infer_schemas`` enabled can read these caches from ``cache_dir``.
    """
    spark = lines.sparkSession
    profile = _materialize_profile(lines)

    def cache_feed(feed_name: str) -> None:
        feed_filter = col("feed") == feed_name
        records = _parse_typed_records(
            lines.filter(feed_filter).select(RAW_LINE_COLUMN),
            profile.filter(feed_filter),
        )
        metrics = ObservedMetrics(
            records.filter(isnull(CORRUPT_RECORD_COLUMN)), records=count("*")
        )
        Table(spark, files.join(cache_dir, _safe_folder_name(feed_name))).replace(
            metrics.rows, INFERRED_LABEL
        )
        log.info("%s: cached %d records", feed_name, metrics.result()["records"])

    run_concurrently(
        spark,
        cache_feed,
        [feed for (feed,) in profile.select("feed").distinct().collect()],
    )
    return profile.drop("shape")


def _materialize_profile(lines: DataFrame) -> DataFrame:
    with use_default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(_profile_fields(lines))


def _choose_columns(profile: DataFrame) -> tuple[StructType, bool]:
    """Return the schema for one feed's profile, and whether its fields exceed ``MAX_COLUMNS``."""
    capped_schema = when(length("shape") <= _MAX_SHAPE_LENGTH, col("shape")).otherwise(
        "STRING"
    )
    ranked_fields = profile.orderBy(desc("filled_rows"), "field_name").select(
        "field_name", capped_schema
    )
    fields = ranked_fields.take(MAX_COLUMNS + 1)
    schema = StructType()
    for name, variant_schema in sorted(fields[:MAX_COLUMNS]):
        schema.add(name, _infer_column_type(variant_schema))
    return schema, len(fields) > MAX_COLUMNS


def _profile_fields(lines: DataFrame) -> DataFrame:
    """Compute ``field_type``, ``filled_rows`` and ``shape`` per ``feed`` and ``field_name``.

    Only top-level fields are profiled. ``shape`` is the full type, including nested types, in
    ``schema_of_variant`` notation.
    """
    variant_schema = col("shape")
    field_type = (
        when(variant_schema.isin("BIGINT", "DOUBLE", "BOOLEAN"), lower(variant_schema))
        .when(variant_schema.startswith("DECIMAL"), "double")
        .when(variant_schema.startswith("OBJECT"), "struct")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("string")
    )
    return (
        with_parsed_record(lines, MapType(StringType(), VariantType()))
        .select(
            "feed",
            inline(_deduplicate_keys(col(RECORD_COLUMN))).alias("field_name", "value"),
        )
        .groupBy("feed", "field_name")
        .agg(
            schema_of_variant_agg("value").alias("shape"),
            count_if(isnotnull("value") & ~is_variant_null("value")).alias(
                "filled_rows"
            ),
        )
        .select(
            "feed", "field_name", field_type.alias("field_type"), "filled_rows", "shape"
        )
    )


def _deduplicate_keys(record: Column) -> Column:
    """Return a parsed JSON object's entries, keeping the last value of any duplicate key."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _parse_typed_records(lines: DataFrame, profile: DataFrame) -> DataFrame:
    """Parse fields as strings and cast each separately, so a bad value cannot corrupt its row."""
    schema, has_other_fields = _choose_columns(profile)
    if has_other_fields:
        lines = lines.withColumn(OTHER_FIELDS, _extract_other_fields(schema.names))
    lines = lines.withColumn(
        SHIELDED_COLUMN, parse_shielded_fields(col(RAW_LINE_COLUMN), schema.names)
    )
    parsed_df = with_parsed_record(lines, string_schema(schema.names))
    # Struct casts are positional, so they can disambiguate names that differ only in case.
    storage_schema = _deduplicate_field_names(
        parsed_df.schema[RECORD_COLUMN].dataType, taken=parsed_df.columns
    )
    record = col(RECORD_COLUMN).cast(storage_schema)
    escaped_record = col(SHIELDED_COLUMN).cast(storage_schema[: len(schema)])
    renamed_df = parsed_df.withColumns(
        {
            RECORD_COLUMN: record,
            SHIELDED_COLUMN: when(isnull(CORRUPT_RECORD_COLUMN), escaped_record),
        }
    )

    def get_field_text(name: str) -> Column:
        return coalesce(
            unescape_numbers(col(SHIELDED_COLUMN)[name]), col(RECORD_COLUMN)[name]
        )

    fields = (
        _cast_text(get_field_text(name), field.dataType).alias(name)
        for name, field in zip(storage_schema.names, schema)
    )
    return renamed_df.select(*fields, "*").drop(RECORD_COLUMN, SHIELDED_COLUMN)


def _extract_other_fields(column_names: Collection[str]) -> Column:
    fields = from_json(escape_numbers(col(RAW_LINE_COLUMN)), "map<string, string>")
    other_fields = map_filter(fields, lambda name, _: ~name.isin(*column_names))
    return transform_values(other_fields, lambda _, value: unescape_numbers(value))


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType | ArrayType):
        return from_json(text, data_type).cast(_deduplicate_field_names(data_type))
    return text.try_cast(data_type)


def _infer_column_type(variant_schema: str) -> DataType:
    """Convert a variant schema string to a Spark data type.

    Decimals become doubles; mixed types, empty objects and always-null values become strings.
    """
    ddl = _NAME_OR_TYPE.sub(
        lambda match: _COLUMN_TYPES.get(match[1], match[0]), variant_schema
    )
    return DataType.fromDDL(ddl)


def _deduplicate_field_names(
    data_type: DataType, taken: Collection[str] = ()
) -> DataType:
    """Append ``_`` to names that collide, ignoring case, with ``taken`` or an earlier field."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields: dict[str, StructField] = {}
    for field in data_type:
        name = field.name
        while name.lower() in fields or name.lower() in taken:
            name += "_"
        fields[name.lower()] = StructField(
            name, _deduplicate_field_names(field.dataType)
        )
    return StructType(list(fields.values()))


def _safe_folder_name(feed_name: str) -> str:
    """Percent-encode a feed name to prevent path traversal, since names come from the data."""
    return quote(feed_name, safe="").replace(".", "%2E") or "%"
