"""Validate each row's reported postal code against the area that contains its coordinates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.text import normalize_zip_code
from boroscope.operators.columns import named_struct, union_by_name
from boroscope.operators.places import filter_valid_coordinates
from boroscope.operators.polygons import join_containing_areas
from boroscope.workspace import materialize


def audit_postal_codes(
    clean_tables: Mapping[str, DataFrame], zip_areas_df: DataFrame
) -> DataFrame:
    """Count geolocated rows per feed and postal area by how their reported code matches the area.

    ``same_code`` matches the containing area, ``other_code`` matches another area, and ``no_code``
    matches none; the last two are missing from the area's rates. Points outside every area have a
    null ``zip_code``. On a shared boundary, ties go to the reported code, then to the smallest.
    Points are deduplicated before the spatial join, so each is looked up once.
    """
    point_cols = ["feed", "latitude", "longitude", "stated"]
    points_df = materialize(
        union_by_name(
            filter_valid_coordinates(df)
            .withColumns({"feed": lit(feed), "stated": normalize_zip_code("zip_code")})
            .select(*point_cols)
            for feed, df in clean_tables.items()
        )
        .groupBy(*point_cols)
        .count()
    )
    area_zip = col("zip_code")
    reported_zip = col("stated")
    matches_df = join_containing_areas(
        points_df, zip_areas_df.select("zip_code", "boundary")
    ).withColumn(
        "choice",
        named_struct(differs=~area_zip.eqNullSafe(reported_zip), zip_code=area_zip),
    )
    pair_counts_df = (
        union_by_name([points_df, matches_df])
        .groupBy(*point_cols, "count")
        .agg(F.min("choice")["zip_code"].alias("zip_code"))
        .groupBy("feed", "zip_code", "stated")
        .agg(F.sum("count").alias("count"))
    )

    known_zip = col("known")
    categories = {
        "same_code": known_zip == area_zip,
        "other_code": known_zip.isNotNull() & ~known_zip.eqNullSafe(area_zip),
        "no_code": known_zip.isNull(),
    }
    return (
        pair_counts_df.join(
            zip_areas_df.select(area_zip.alias("known")),
            reported_zip == known_zip,
            "left",
        )
        .groupBy("feed", "zip_code")
        .agg(
            *(
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in categories.items()
            )
        )
    )
