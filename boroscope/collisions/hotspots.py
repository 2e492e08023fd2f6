"""Collision hotspots by street, intersection and zone. All functions expect cleaned collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
)

from boroscope.functions.arithmetic import to_exact_decimal, sum_or_zero
from boroscope.functions.geo import map_cell
from boroscope.functions.text import normalize_name
from boroscope.operators.columns import with_non_null_columns
from boroscope.operators.components import connected_components
from boroscope.operators.places import filter_valid_coordinates
from boroscope.operators.ranking import top_n_per_group
from boroscope.workspace import materialize, materialize_with_metrics

# Exceeds the number of cells per grid row, so cell_y * _CELL_ROW_STRIDE + cell_x is a unique ID.
_CELL_ROW_STRIDE = 1_000_000


def rank_corridors(
    collisions: DataFrame, min_collisions: int = 50, n: int = 20
) -> DataFrame:
    """Return the top ``n`` streets by collision count, each with at least ``min_collisions``.

    Street names are not normalized. The result is empty if the street name column is missing.
    """
    street_col = "on_street_name"
    if street_col not in collisions.columns:
        collisions = collisions.withColumn(street_col, lit(None).cast("string"))
    street_counts_df = (
        collisions.dropna(subset=street_col)
        .groupBy("borough", street_col)
        .agg(count("*").alias("collisions"))
    )
    corridors_df = street_counts_df.filter(col("collisions") >= min_collisions)
    return corridors_df.orderBy(desc("collisions"), "borough", street_col).limit(n)


def rank_intersections(collisions: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` intersections per borough, ignoring street order, case and spacing."""
    normalized_df = with_non_null_columns(
        collisions,
        along=normalize_name("on_street_name"),
        across=normalize_name("cross_street_name"),
    )
    intersections_df = (
        normalized_df.filter(col("along") != col("across"))
        .groupBy(
            "borough",
            least("along", "across").alias("street_a"),
            greatest("along", "across").alias("street_b"),
        )
        .agg(
            count("*").alias("collisions"),
            sum_or_zero("persons_injured").alias("injured"),
            sum_or_zero("persons_killed").alias("killed"),
        )
    )
    top_df = top_n_per_group(
        intersections_df, ["borough"], [desc("collisions"), "street_a", "street_b"], n
    )
    return top_df.select(
        "borough", "position", *intersections_df.drop("borough").columns
    )


def find_hotspot_zones(collisions: DataFrame, density_multiplier: int = 2) -> DataFrame:
    """Cluster dense grid cells that share an edge or corner into zones (connected components).

    A cell is dense if its collision count is at least ``density_multiplier`` times the mean over
    non-empty cells. Returns the dense cells, each with its zone's lowest-ID cell, cell count and
    collision count.
    """
    cells_df, metrics = materialize_with_metrics(
        filter_valid_coordinates(collisions)
        .groupBy(*map_cell())
        .agg(count("*").alias("collisions")),
        cells=count("*"),
        collisions=sum_or_zero("collisions"),
    )
    dense_df = cells_df.filter(
        to_exact_decimal("collisions") * metrics["cells"]
        >= density_multiplier * metrics["collisions"]
    ).withColumn("node", col("cell_y").cast("long") * _CELL_ROW_STRIDE + col("cell_x"))

    forward_neighbours = array(
        *(
            col("node") + offset
            for offset in (
                1,
                _CELL_ROW_STRIDE - 1,
                _CELL_ROW_STRIDE,
                _CELL_ROW_STRIDE + 1,
            )
        )
    )
    edges_df = dense_df.select(
        col("node").alias("a"), explode(forward_neighbours).alias("b")
    ).join(dense_df.select(col("node").alias("b")), "b", "left_semi")
    zone_cells_df = dense_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("zone", coalesce("component", "node"))
    zone_totals_df = materialize(
        zone_cells_df.groupBy("zone").agg(
            min_by("cell_y", "node").alias("zone_y"),
            min_by("cell_x", "node").alias("zone_x"),
            count("*").alias("zone_cells"),
            F.sum("collisions").alias("zone_collisions"),
        )
    )
    return zone_cells_df.join(zone_totals_df, "zone").select(
        *cells_df.columns, *zone_totals_df.drop("zone").columns
    )
