"""Deduplication operators.

Both operators deduplicate map-side before the shuffle, so a hot key with millions of duplicates
reaches its reducer as one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, struct, to_json, xxhash64

VERSION_COLUMN = "row_id"


def get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``row_id`` for each key.

    Null keys form one group, and a null ``row_id`` is the lowest version. Input without ``row_id``
    has no ordering, so the row is chosen by content hash to keep task retries deterministic.

    Spark plans this as a partial and a final ``WindowGroupLimit``. Unlike an aggregate over a
    struct of the row, this still allows downstream column pruning.
    """
    if VERSION_COLUMN in df.columns:
        sort_order = desc_nulls_last(VERSION_COLUMN)
    else:
        sort_order = xxhash64(to_json(struct("*")))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(sort_order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Unlike ``distinct``, this supports map columns.

    Packing a row into one struct lets Spark hash and copy it as a block rather than field by field.
    """
    return df.select(struct("*").alias("row")).groupBy("row").count().select("row.*")
