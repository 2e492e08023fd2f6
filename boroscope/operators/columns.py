"""Helpers for conforming input columns to the schema a job expects."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """Raised when the input schema is invalid."""


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalise_column_names(rows: DataFrame) -> DataFrame:
    """Convert headers to snake case, e.g. ``Unique Key`` to ``unique_key``."""
    names = [header.lower().replace(" ", "_") for header in rows.columns]
    name_counts = Counter(names)
    collisions = [
        header for header, name in zip(rows.columns, names) if name_counts[name] > 1
    ]
    if collisions:
        raise SchemaError(f"Columns {collisions} cannot be told apart once normalised")
    return rows if names == rows.columns else rows.toDF(*names)


def require_columns(rows: DataFrame, required: Sequence[str], source: str) -> None:
    """Raise ``SchemaError`` if any required column is missing."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise SchemaError(f"{source} lacks mandatory columns: {', '.join(missing)}")


def select_available_columns(
    rows: DataFrame, columns: Sequence[str], source: str
) -> DataFrame:
    """Select the requested columns that exist, in order, and warn about any that are missing."""
    available = set(rows.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        log.warning("%s lacks optional columns: %s", source, ", ".join(missing))
    return rows.select(*(name for name in columns if name in available))


def with_non_null_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, and drop the rows in which any of them is null.

    With a plain projection, Catalyst would inline each expression into this filter and every later
    one, parsing the same text repeatedly. Using a generator ensures it is evaluated only once.
    """
    exploded_df = rows.withColumn("_required", explode(array(named_struct(**columns))))
    return (
        exploded_df.withColumns({name: F.col("_required")[name] for name in columns})
        .drop("_required")
        .dropna(subset=list(columns))
    )


def named_struct(**fields: object) -> Column:
    """Build a struct with the given field names from columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so it can prune joins and unions with it."""
    nulls = (
        lit(None).cast(col.dataType).alias(col.name)
        for col in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*nulls).limit(0)
