"""Count the time intervals that are active near each event's location at the event's minute.

Intervals are not joined to events directly. They are first aggregated into a step function over
time per *site* (distinct location), and each event looks up its minute in the function of every
nearby site. The cost for a busy site is therefore the sum of its intervals and nearby events
rather than their product.

Sites can also be dense, e.g. because of GPS jitter around one address. Dense sites are aggregated
into a hierarchical spatial index of *patches*: grid cells that contain smaller patches and, at the
leaves, sites. An event uses a patch's total if the whole patch is within its search radius. It
descends into the patch only if the overlap is partial or the patch may contain its nearest site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.geo import AXES, chord_metres, great_circle_metres, position
from boroscope.functions.utc import MINUTES_PER_DAY, floor_div
from boroscope.operators.columns import named_struct, union_by_name
from boroscope.operators.search import with_search_index
from boroscope.workspace import materialize, materialize_with_metrics

# Site counts above which a cell becomes a patch, at the top level and within a patch respectively.
CROWDED_SITES, PATCH_SITES = 1_000, 16

# Each site has one step function per time block, which bounds its length and splits hot sites.
_BLOCK_MINUTES = 4 * MINUTES_PER_DAY
# Side length, in search radii, of the grid cells used to join events to sites.
_CELL_SIZE_RADII = 4
# Number of subdivisions per axis when a patch is refined.
_REFINEMENT_FACTOR = 4
# Padding on a patch's radius, so that floating-point error cannot exclude one of its sites.
_MARGIN_METRES = 1e-4


def count_nearby_intervals(
    events: DataFrame, intervals: DataFrame, metres: float
) -> DataFrame:
    """Add the matching interval count (``spells``) and ``nearest_metres`` to distinct ``events``.

    Both inputs have ``latitude`` and ``longitude``. An interval matches an event if it is at most
    ``metres`` away and the event's ``minute`` is between its ``first_minute`` and ``last_minute``,
    inclusive. ``nearest_metres`` is null if no interval matches.
    """
    side = _CELL_SIZE_RADII * metres
    top_level, *finer_levels = _build_index_levels(
        materialize(_aggregate_sites(intervals)), side
    )
    if finer_levels:
        events = materialize(events)
    points = events.withColumns(
        {**position(), "counted": lit(False), "reach": lit(metres)}
    )
    matches = [
        _look_up_active_counts(
            _join_on_grid_cells(points, top_level, metres, side), metres
        )
    ]
    for level in finer_levels:
        to_refine = materialize(_get_cells_to_refine(matches[-1], events.columns))
        matches.append(
            _look_up_active_counts(
                to_refine.join(level, "parent").filter(_intersects_search_radius()),
                metres,
            )
        )

    active_in_radius = when(col("is_within"), col("in_force"))
    result_columns = (
        when(~col("counted"), active_in_radius).alias("spells"),
        when(active_in_radius > 0, col("metres")).alias("metres"),
    )
    return (
        union_by_name(df.select(*events.columns, *result_columns) for df in matches)
        .groupBy(*events.columns)
        .agg(
            sum_or_zero("spells").alias("spells"),
            F.min("metres").alias("nearest_metres"),
        )
    )


def _aggregate_sites(intervals: DataFrame) -> DataFrame:
    """Build ``steps`` per ``site`` and ``block``, with the position as a zero-radius ``ball``."""
    first = col("first_minute")
    last = col("last_minute")
    block = col("block")
    blocks = sequence(floor_div(first, _BLOCK_MINUTES), floor_div(last, _BLOCK_MINUTES))
    boundary_deltas = array(
        named_struct(start=greatest(first, block * _BLOCK_MINUTES), rise=1),
        named_struct(start=least(last + 1, (block + 1) * _BLOCK_MINUTES), rise=-1),
    )
    deltas = (
        intervals.filter(first <= last)
        .withColumn("block", explode(blocks))
        .select("latitude", "longitude", "block", inline(boundary_deltas))
    )
    return _build_step_functions(deltas, ["latitude", "longitude", "block"]).select(
        struct("latitude", "longitude").alias("site"),
        named_struct(**position(), radius=0.0).alias("ball"),
        lit(None).alias("parent"),
        "block",
        "steps",
    )


def _build_step_functions(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each group's deltas into a sorted ``steps`` array.

    Each step has a ``start`` minute, a net change (``rise``) and a running total (``level``).
    """
    return (
        deltas.groupBy(*keys, "start")
        .agg(F.sum("rise").alias("rise"))
        .withColumn(
            "level", F.sum("rise").over(Window.partitionBy(*keys).orderBy("start"))
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "rise", "level"))).alias("steps"))
    )


def _build_index_levels(sites: DataFrame, side: float) -> list[DataFrame]:
    """Build the index levels from coarse to fine; ``parent`` references the enclosing ``patch``."""
    levels, max_sites = [], CROWDED_SITES
    while True:
        cell_indices = (floor(col("ball")[axis] / side).alias(axis) for axis in AXES)
        cell_key = struct("block", *cell_indices)
        patches, metrics = materialize_with_metrics(
            _aggregate_dense_cells(sites, cell_key, max_sites), patches=count("*")
        )
        if not metrics["patches"]:
            return [*levels, sites]

        joined = materialize(sites.join(patches, cell_key == col("patch"), "left"))
        dense_sites = joined.filter(isnotnull("patch"))
        keys = ["parent", "patch", "block", "outline"]
        patch_steps = _build_step_functions(
            dense_sites.select(*keys, inline("steps")), keys
        )
        sparse_sites = joined.filter(isnull("patch")).drop("outline")
        levels.append(
            materialize(
                union_by_name(
                    [sparse_sites, patch_steps.withColumnRenamed("outline", "ball")]
                )
            )
        )

        sites = dense_sites.drop("parent", "outline").withColumnRenamed(
            "patch", "parent"
        )
        side, max_sites = side / _REFINEMENT_FACTOR, PATCH_SITES


def _aggregate_dense_cells(sites: DataFrame, cell_key: Column, crowd: int) -> DataFrame:
    """Return cells with more than ``crowd`` sites, with their bounding sphere as ``outline``."""
    bounds = {axis: (F.min(f"ball.{axis}"), F.max(f"ball.{axis}")) for axis in AXES}
    diagonal = sqrt(sum((high - low) * (high - low) for low, high in bounds.values()))
    bounding_sphere = named_struct(
        **{axis: (low + high) / 2 for axis, (low, high) in bounds.items()},
        radius=diagonal / 2 + _MARGIN_METRES,
    )
    return (
        sites.groupBy(cell_key.alias("patch"))
        .agg(bounding_sphere.alias("outline"), count("*").alias("sites"))
        .filter((col("sites") > crowd) & (col("outline.radius") > 2 * _MARGIN_METRES))
        .drop("sites")
    )


def _join_on_grid_cells(
    events: DataFrame, level: DataFrame, metres: float, side: float
) -> DataFrame:
    """Left join events to the sites and patches that intersect their search radius."""
    events = events.withColumn("block", floor_div(col("minute"), _BLOCK_MINUTES))
    radius = col("ball.radius") + metres
    cell_columns = {f"cube_{axis}": axis for axis in AXES}
    for cell_column, axis in cell_columns.items():
        bounds = (
            floor((col("ball")[axis] + offset) / side) for offset in (-radius, radius)
        )
        level = level.withColumn(cell_column, explode(sequence(*bounds)))
        events = events.withColumn(cell_column, floor(col(axis) / side))
    join_conditions = [events[key] == level[key] for key in ("block", *cell_columns)]
    return events.join(level, [*join_conditions, _intersects_search_radius()], "left")


def _distance_to_centre() -> Column:
    """Return the Euclidean distance from an event to the centre of a bounding sphere."""
    offsets = [col(axis) - col("ball")[axis] for axis in AXES]
    return sqrt(sum(offset * offset for offset in offsets))


def _intersects_search_radius() -> Column:
    """Check whether a bounding sphere intersects the event's search radius.

    Euclidean distance is a cheap, safe prefilter: it never exceeds the great-circle distance.
    """
    return _distance_to_centre() - col("ball.radius") <= col("reach") + _MARGIN_METRES


def _look_up_active_counts(candidates: DataFrame, metres: float) -> DataFrame:
    """Add the active interval count (``in_force``), site distance (``metres``) and ``is_within``.

    ``is_within`` is true if the site or entire patch is inside the search radius.
    """

    def has_started(index: Column) -> Column:
        return get("steps", index)["start"] <= col("minute")

    coordinates = map(col, ("latitude", "longitude", "site.latitude", "site.longitude"))
    sphere_in_radius = _distance_to_centre() + col("ball.radius") <= chord_metres(
        metres
    )
    return (
        with_search_index(candidates, "begun", has_started, _BLOCK_MINUTES)
        .withColumn("in_force", get("steps", col("begun") - 1)["level"])
        .withColumn(
            "metres", when(isnotnull("site"), great_circle_metres(*coordinates))
        )
        .withColumn("is_within", coalesce(col("metres") <= metres, sphere_in_radius))
    )


def _get_cells_to_refine(candidates: DataFrame, event_columns: list[str]) -> DataFrame:
    """Return the patches each event must search at the next level, as ``parent``.

    A patch that is already ``counted`` is only searched for the nearest site, so its search radius
    (``reach``) is capped at the far side of the closest patch with an active interval.
    """
    distance = _distance_to_centre()
    radius = col("ball.radius")
    counted = col("counted")
    patches = candidates.filter(isnotnull("patch") & (col("in_force") > 0)).select(
        *event_columns,
        "reach",
        col("patch").alias("parent"),
        (counted | col("is_within")).alias("counted"),
        (distance - radius).alias("near_side"),
        (distance + radius).alias("far_side"),
    )
    nearest_upper_bound = F.min("far_side").over(Window.partitionBy(*event_columns))
    return (
        patches.withColumn("reach", least("reach", when(counted, nearest_upper_bound)))
        .filter(col("near_side") <= col("reach"))
        .drop("near_side", "far_side")
        .withColumns(position())
    )
