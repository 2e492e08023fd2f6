"""Backfill the borough of collisions that cleaning drops for a missing or unknown borough."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, struct, when

from boroscope.collisions.cleaning import COLLISION_CLEANER
from boroscope.functions.geo import has_valid_coordinates
from boroscope.functions.text import is_known_borough
from boroscope.operators.columns import union_by_name
from boroscope.operators.polygons import join_containing_areas
from boroscope.workspace import materialize


def backfill_boroughs(raw_df: DataFrame, zip_areas_df: DataFrame) -> DataFrame:
    """Look up the ZIP code and borough of collisions with a point-in-polygon join.

    Only collisions with a valid date and no dated version with a known borough are included.
    ``outcome`` is ``matched``, ``outside`` if no ZIP area contains the collision, or ``unlocated``
    if it has no valid coordinates. Ties on a shared boundary resolve to the lowest ZIP code.
    """
    cleaner = COLLISION_CLEANER
    missing_borough_df = materialize(
        cleaner.conform(raw_df)
        .filter(cleaner.value_of("crash_date").isNotNull())
        .groupBy("collision_id")
        .agg(
            F.max(struct("row_id", "latitude", "longitude")).alias("latest"),
            count_if(is_known_borough("borough")).alias("clean_versions"),
        )
        .filter(col("clean_versions") == 0)
        .select("collision_id", "latest.*")
        .withColumns(cleaner.read("latitude", "longitude"))
        .withColumn("located", has_valid_coordinates())
    )
    areas_df = zip_areas_df.select(
        struct("zip_code", "borough").alias("area"), "boundary"
    )
    matched_df = join_containing_areas(missing_borough_df.filter("located"), areas_df)
    outcome = (
        when(isnotnull("area"), "matched")
        .when(col("located"), "outside")
        .otherwise("unlocated")
    )
    return (
        union_by_name([missing_borough_df, matched_df])
        .groupBy("row_id", "collision_id", "located")
        .agg(F.min("area").alias("area"))
        .select("row_id", "collision_id", outcome.alias("outcome"), "area.*")
    )
