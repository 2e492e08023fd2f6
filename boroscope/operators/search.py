"""Binary search as a chain of projections."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from boroscope.operators.columns import with_non_null_columns


def with_search_index(
    df: DataFrame, name: str, predicate: Callable[[Column], Column], max_length: int
) -> DataFrame:
    """Add column ``name``, counting the leading elements of a sorted array that match a predicate.

    The array has at most ``max_length`` elements. ``predicate`` takes a 0-based index and must not
    be true for out-of-bounds indices. The search is unrolled because a loop inside an expression
    would be interpreted rather than compiled.
    """
    index = col(name)
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        next_index = when(predicate(index + (2**bit - 1)), index + 2**bit)
        df = df.withColumn(name, next_index.otherwise(index))
    return with_non_null_columns(df, **{name: index})
