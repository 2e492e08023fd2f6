"""Audits of a raw batch against its cleaner's rules. Each result includes a ``feed`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, when

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.operators.cleaning import Cleaner
from boroscope.operators.columns import named_struct, with_non_null_columns


def reconcile_row_counts(cleaner: Cleaner, raw: DataFrame) -> DataFrame:
    """Return one row of raw, rejected, duplicate and clean row counts, using a single scan."""
    conformed_df = cleaner.conform(raw)
    is_valid = col("is_valid")
    count = col("count")
    key_counts_df = conformed_df.groupBy(
        cleaner.first_failure().isNull().alias("is_valid"),
        *cleaner.identity(conformed_df.columns)
    ).count()
    return key_counts_df.agg(
        lit(cleaner.feed_name).alias("feed"),
        sum_or_zero(count).alias("raw_rows"),
        sum_or_zero(when(~is_valid, count)).alias("rejected_rows"),
        sum_or_zero(when(is_valid, count - 1)).alias("duplicate_rows"),
        count_if(is_valid).alias("clean_rows"),
    )


def rejected_rows(cleaner: Cleaner, raw: DataFrame) -> DataFrame:
    """Return the full rows that fail validation, with a ``rejection``: field, raw value, reason."""
    rejected_df = with_non_null_columns(
        cleaner.conform(raw), rejection=cleaner.first_failure()
    )
    return rejected_df.withColumn("feed", lit(cleaner.feed_name))


def profile_typed_fields(cleaner: Cleaner, raw: DataFrame) -> DataFrame:
    """Count the null, parseable and unparseable values of each typed field in a single scan."""
    profiles = []
    for field in cleaner.typed:
        non_null_count = F.count(field)
        parsed_count = F.count(cleaner.value_of(field))
        profiles.append(
            named_struct(
                feed=cleaner.feed_name,
                field_name=field,
                null_rows=F.count("*") - non_null_count,
                readable_rows=parsed_count,
                unreadable_rows=non_null_count - parsed_count,
            )
        )
    return (
        cleaner.conform(raw)
        .agg(array(*profiles).alias("fields"))
        .select(inline("fields"))
    )


def audit_borough_spellings(cleaner: Cleaner, raw: DataFrame) -> DataFrame:
    """Return the row count, validation result and cleaned name of each raw borough spelling."""
    raw_borough = col("raw_borough")
    is_valid = lit(True)
    for check in cleaner.checks:
        if check.field == cleaner.borough_field:
            is_valid &= check.allows(raw_borough).eqNullSafe(True)
    return (
        cleaner.conform(raw)
        .groupBy(col(cleaner.borough_field).alias("raw_borough"))
        .agg(F.count("*").alias("raw_rows"))
        .select(
            lit(cleaner.feed_name).alias("feed"),
            "raw_borough",
            "raw_rows",
            is_valid.alias("kept"),
            when(is_valid, cleaner.borough(raw_borough)).alias("borough"),
        )
    )


def with_population_match(
    spellings_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Add ``has_population``: whether per-capita rates will include the cleaned borough."""
    lookup_df = population_df.select("borough", lit(True).alias("has_population"))
    joined_df = spellings_df.join(lookup_df, "borough", "left").fillna(
        False, "has_population"
    )
    return joined_df.select(*spellings_df.columns, "has_population")
