"""Coordinate validation and distance-based spatial joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from boroscope.functions.geo import (
    AXES,
    great_circle_metres,
    has_valid_coordinates,
    position,
)
from boroscope.operators.columns import with_non_null_columns

# Side length, in search radii, of the grid cells used as join keys.
_CELL_SIZE_RADII = 4


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``latitude`` and ``longitude``, parsing each only once."""
    non_null_df = with_non_null_columns(
        df, latitude=col("latitude"), longitude=col("longitude")
    )
    return non_null_df.filter(has_valid_coordinates())


def join_within_distance(
    left: DataFrame, right: DataFrame, metres: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows that match on ``keys`` and are within ``metres``, adding a ``metres`` column.

    Right rows are replicated to the few grid cells their search radius overlaps, so each pair
    matches at most once. The right side's coordinates are dropped. Pre-aggregate rows with the
    same coordinates on both sides before calling this.
    """
    cell_size = _CELL_SIZE_RADII * metres
    cell_columns = [f"cube_{axis}" for axis in AXES]
    for cell_column, coordinate in zip(cell_columns, position().values()):
        bounds = (
            floor((coordinate + offset) / cell_size) for offset in (-metres, metres)
        )
        right = right.withColumn(cell_column, explode(sequence(*bounds)))
        left = left.withColumn(cell_column, floor(coordinate / cell_size))
    renames = {"latitude": "other_latitude", "longitude": "other_longitude"}
    return (
        left.join(right.withColumnsRenamed(renames), [*keys, *cell_columns])
        .withColumn(
            "metres", great_circle_metres(*map(col, [*renames, *renames.values()]))
        )
        .filter(col("metres") <= metres)
        .drop(*cell_columns, *renames.values())
    )
