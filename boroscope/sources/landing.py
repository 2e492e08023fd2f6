"""Read JSON lines from a landing zone and parse them against a declared schema."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from boroscope.functions.parsing import is_blank
from boroscope.functions.strict_json import (
    StrictJsonParser,
    has_lossy_number,
    escape_numbers,
    unescape_numbers,
)
from boroscope.operators.columns import (
    normalise_column_names,
    union_by_name,
    with_non_null_columns,
)
from boroscope.operators.dedupe import VERSION_COLUMN
from boroscope.sources import files
from boroscope.sources.feeds import FEEDS

RAW_LINE_COLUMN = "raw_line"
LINE_NUMBER_COLUMN = "_line_number"
RECORD_COLUMN = "_record"
SHIELDED_COLUMN = "_shielded"
CORRUPT_RECORD_COLUMN = "corrupt_record"

_FIRST_LINE_NUMBER = -(2**63)
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


class LandingZone(Protocol):
    """A source of raw JSON lines for feeds."""

    def lines(self, feed_name: str) -> DataFrame:
        """Return all lines of a feed in the ``raw_line`` column."""


class LandingFolder:
    """JSON-lines files, plain or compressed: ``<feed>.jsonl``, ``<feed>/`` or ``feed=<feed>/``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)

    def lines(self, feed_name: str) -> DataFrame:
        """Return all lines of a feed in the ``raw_line`` column."""
        if not files.glob_paths(self._spark, self._pattern(feed_name)):
            raise FileNotFoundError(
                f"No landing files of feed {feed_name!r} in {self._path}"
            )
        return self._spark.read.text(self._pattern(feed_name), **_TEXT_OPTIONS).toDF(
            RAW_LINE_COLUMN
        )

    def arrivals(self, files_per_batch: int = 1_000) -> DataFrame:
        """Stream ``feed``, ``file_name`` and ``raw_line`` from files as they arrive.

        Each file is read once, so it must be complete when it appears. Names starting with ``.`` or
        ``_`` are ignored: write the file under such a name, then rename it.
        """
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return union_by_name(
            reader.text(self._pattern(name), **_TEXT_OPTIONS).select(
                lit(name).alias("feed"),
                "_metadata.file_name",
                col("value").alias(RAW_LINE_COLUMN),
            )
            for name in FEEDS
        )

    def restore(self, archive: DataFrame, *feed_names: str) -> None:
        """Populate a new folder in one pass over an archive with ``feed`` and ``raw_line``."""
        lines = archive.filter(col("feed").isin(*feed_names)).select(
            "feed", RAW_LINE_COLUMN
        )
        # Add a blank line per feed so its partition exists even if the archive has no rows for it.
        blank_lines = self._spark.range(1, numPartitions=1).select(
            explode(lit(list(feed_names))), lit("")
        )
        lines.union(blank_lines).write.partitionBy("feed").text(self._path)

    def _pattern(self, feed_name: str) -> str:
        name_glob = f"{{{feed_name},{feed_name}.jsonl,feed={feed_name}}}"
        return files.join(files.escape_glob(self._path), name_glob)


def with_parsed_record(lines: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Replace ``raw_line`` with a ``_record`` parsed using ``schema``, skipping blank lines.

    Lines that are not exactly one JSON object get a null record and are kept in ``corrupt_record``.
    """
    parser = StrictJsonParser(schema)
    parsed = col("_parsed")
    return (
        with_non_null_columns(
            lines.filter(~is_blank(col(RAW_LINE_COLUMN))),
            _parsed=parser.parse(RAW_LINE_COLUMN),
        )
        .withColumn(RECORD_COLUMN, when(parser.is_valid(parsed), parser.value(parsed)))
        .select(
            RECORD_COLUMN,
            when(isnull(RECORD_COLUMN), col(RAW_LINE_COLUMN)).alias(
                CORRUPT_RECORD_COLUMN
            ),
            *lines.drop(RAW_LINE_COLUMN).columns,
        )
    )


def parse_shielded_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct of strings, with numbers escaped to preserve their exact text.

    Returns null if the line has no lossy numbers. Restore the values with ``unescape_numbers``.
    """
    return when(
        has_lossy_number(line),
        from_json(escape_numbers(line), string_schema(field_names)),
    )


def string_schema(field_names: Sequence[str]) -> StructType:
    """Build an all-string schema, whose fields accept any value as its JSON text."""
    return StructType([StructField(name, StringType()) for name in field_names])


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``raw_line`` with the fields of ``schema`` and ``corrupt_record``; skip blank lines.

    A line is corrupt unless it is exactly one JSON object. Corrupt lines are preserved verbatim,
    with all fields null. A type mismatch does not make a line corrupt: string fields accept any
    value as its JSON text, preserving numbers exactly as written; integer fields accept only
    integers; and other fields accept any value that can be cast to their type.
    """
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    permissive_schema = StructType()
    for name in schema.names:
        permissive_schema.add(
            name, StringType() if name in string_fields else VariantType()
        )

    def get_field_value(name: str) -> Column:
        if name not in string_fields:
            return col(RECORD_COLUMN)[name]
        original_text = when(
            isnull(CORRUPT_RECORD_COLUMN), unescape_numbers(col(SHIELDED_COLUMN)[name])
        )
        return coalesce(original_text, col(RECORD_COLUMN)[name])

    parsed_df = with_parsed_record(
        lines.withColumn(
            SHIELDED_COLUMN, parse_shielded_fields(col(RAW_LINE_COLUMN), string_fields)
        ),
        permissive_schema,
    )
    fields = (_declared(get_field_value(field.name), field) for field in schema)
    return parsed_df.select(*fields, "*").drop(RECORD_COLUMN, SHIELDED_COLUMN)


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Filter out corrupt rows and drop the ``corrupt_record`` column."""
    return parsed_df.filter(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)


def with_line_numbers(lines: DataFrame, offset: int = 0) -> DataFrame:
    """Assign each ``LandingZone`` line a unique negative number, increasing in read order.

    The lines are read directly from files, so the numbers are deterministic across task retries.
    Numbering starts ``offset`` above the lowest line number.
    """
    start = _FIRST_LINE_NUMBER + offset
    return lines.withColumn(
        LINE_NUMBER_COLUMN, monotonically_increasing_id() + lit(start)
    )


def get_line_number_offset(numbered_df: DataFrame) -> int:
    """Return the offset that makes later line numbers sort after all those in ``numbered_df``."""
    max_line_number = numbered_df.agg(F.max(LINE_NUMBER_COLUMN)).first()[0]
    return 0 if max_line_number is None else max_line_number + 1 - _FIRST_LINE_NUMBER


def get_versioned_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, falling back to the line number where ``row_id`` is missing.

    Most open-data sources do not version their records. The fallback lets a record from a later
    download supersede an earlier one, while a record with an explicit version takes precedence
    over both.
    """
    records = filter_valid_records(parsed_df)
    if LINE_NUMBER_COLUMN not in records.columns:
        return records
    records = normalise_column_names(records)
    source_version = (
        col(VERSION_COLUMN).try_cast("long")
        if VERSION_COLUMN in records.columns
        else lit(None)
    )
    return records.withColumn(
        VERSION_COLUMN, coalesce(source_version, LINE_NUMBER_COLUMN)
    ).drop(LINE_NUMBER_COLUMN)


def _declared(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        value = when(schema_of_variant(value) == "BIGINT", value)
    return value.try_cast(field.dataType).alias(field.name)
