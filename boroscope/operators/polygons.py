"""Point-in-polygon spatial join.

Polygons are exploded into grid cells and points are matched by cell, which makes this an equi-join.
Each polygon uses a cell size suited to its extent, a power of two in degrees, so the number of
cells does not grow with polygon size. Each cell stores only the edges that overlap its grid row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    log2,
    sequence,
    size,
    transform,
    when,
)

from boroscope.functions.arithmetic import clamp
from boroscope.operators.columns import named_struct, with_non_null_columns

_CELLS_ACROSS = 8
# Cell sizes range from 2**-16 to 2**6 degrees, so there are at most 23 grid resolutions.
_FINEST_GRID, _COARSEST_GRID = -16, 6


def join_containing_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point to the areas that contain it, using the even-odd rule and including edges.

    ``points`` has ``latitude`` and ``longitude``, treated as planar coordinates. ``areas`` has
    ``boundary``, an array of vertices with the same fields. A boundary with fewer than three
    vertices, or with a null, matches nothing. All other columns of both inputs are preserved.
    """
    polygons = _prepare_polygons(areas)
    grids = polygons.agg(collect_set("grid")).scalar()
    y, x = col("latitude"), col("longitude")
    indexed_points = (
        points.withColumn("grids", grids)
        .withColumn("grid", explode("grids"))
        .withColumns({"grid_row": _cell_index(y), "grid_column": _cell_index(x)})
    )
    return (
        indexed_points.join(
            _explode_to_cells(polygons), ["grid", "grid_row", "grid_column"]
        )
        .filter(_contains_point(col("edges"), y, x))
        .select(*points.columns, *areas.drop("boundary").columns)
    )


def _cell_index(degrees: Column) -> Column:
    return floor(degrees / F.pow(2.0, "grid"))


def _prepare_polygons(areas: DataFrame) -> DataFrame:
    """Keep valid polygons, and add their bounding ``box`` and ``grid`` resolution."""
    infinity = float("inf")
    is_valid = (size("boundary") >= 3) & forall(
        "boundary",
        lambda pt: (F.abs(pt.latitude) < infinity) & (F.abs(pt.longitude) < infinity),
    )
    bbox = named_struct(
        south=clamp(array_min("boundary.latitude"), -90.0, 90.0),
        north=clamp(array_max("boundary.latitude"), -90.0, 90.0),
        west=clamp(array_min("boundary.longitude"), -180.0, 180.0),
        east=clamp(array_max("boundary.longitude"), -180.0, 180.0),
    )
    extent = greatest(
        col("box.north") - col("box.south"), col("box.east") - col("box.west")
    )
    grid = clamp(ceil(log2(extent / _CELLS_ACROSS)), _FINEST_GRID, _COARSEST_GRID)
    return with_non_null_columns(areas, box=when(is_valid, bbox)).withColumn(
        "grid", grid
    )


def _explode_to_cells(polygons: DataFrame) -> DataFrame:
    """Return one row per polygon and bounding box cell, with the ``edges`` in that grid row."""

    def build_edge(vertex: Column, index: Column) -> Column:
        # Orient edges northwards so adjacent polygons compute identical results on a shared edge.
        next_vertex = get("boundary", (index + 1) % size("boundary"))
        endpoints = [
            named_struct(y=pt.latitude, x=pt.longitude) for pt in (vertex, next_vertex)
        ]
        return named_struct(low=least(*endpoints), high=greatest(*endpoints))

    def overlaps_grid_row(edge: Column) -> Column:
        return col("grid_row").between(
            _cell_index(edge.low.y), _cell_index(edge.high.y)
        )

    bbox = col("box")
    return (
        polygons.withColumn("edges", transform("boundary", build_edge))
        .withColumn(
            "grid_row",
            explode(sequence(_cell_index(bbox.south), _cell_index(bbox.north))),
        )
        .withColumn("edges", F.filter("edges", overlaps_grid_row))
        .withColumn(
            "grid_column",
            explode(sequence(_cell_index(bbox.west), _cell_index(bbox.east))),
        )
    )


def _contains_point(edges: Column, y: Column, x: Column) -> Column:
    """Check whether the point is on an edge or an eastward ray crosses an odd number of edges."""

    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point is west of the edge's line, and 0 if collinear."""
        low, high = edge.low, edge.high
        return (high.x - low.x) * (y - low.y) - (high.y - low.y) * (x - low.x)

    def is_on_edge(edge: Column) -> Column:
        west = least(edge.low.x, edge.high.x)
        east = greatest(edge.low.x, edge.high.x)
        return (
            y.between(edge.low.y, edge.high.y)
            & x.between(west, east)
            & (cross_product(edge) == 0)
        )

    def ray_crosses(edge: Column) -> Column:
        return (edge.low.y <= y) & (y < edge.high.y) & (cross_product(edge) > 0)

    return (size(F.filter(edges, ray_crosses)) % 2 == 1) | exists(edges, is_on_edge)
