"""Add group-level aggregates to each row, using a salted join to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALTS = 4_096


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates grouped by the non-null ``keys`` to each row. ``df`` is read twice.

    A window function would send each group to a single task. Instead, aggregates are combined
    map-side and joined back on the keys plus a salt derived from the ``spread_by`` column.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregates_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, explode(collect_set("salt")).alias("salt")
    )
    return salted_df.join(aggregates_df, [*keys, "salt"]).drop("salt")
