"""Cluster events that are close in both space and time, without comparing all pairs.

Space is divided into cubes whose diagonal is the distance threshold, and time into periods as long
as the time threshold. All events in the same cube and period are therefore linked, so each such
*cell* is a single graph node regardless of its event count. Cells are compared by their summaries:

* they are not linked if their bounding boxes or their time ranges are too far apart;
* they are linked if the last event of one is close to the first event of the other;
* otherwise both are subdivided, and the subcells are compared in the same way.

Each cell has a bounded number of neighbours and subcells, so no join grows quadratically with
event density.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from boroscope.functions.geo import AXES, chord_metres, position
from boroscope.functions.utc import floor_div
from boroscope.operators.columns import union_by_name
from boroscope.operators.components import connected_components
from boroscope.workspace import materialize, materialize_with_metrics

# Side length, in cells, of the blocks used to join neighbouring cells.
_BLOCK_SIZE_CELLS = 8
# Number of subdivisions per axis when an unresolved cell is refined.
_REFINEMENT_FACTOR = 4
# If no unresolved cell has more than this many events, compare the events pairwise instead.
_SMALL_CELL_THRESHOLD = 32
# At this resolution the cell size reaches the precision of the coordinates.
_MAX_GRID_RESOLUTION = 2**36


@dataclass(frozen=True)
class _LinkThresholds:
    """The maximum Euclidean distance and time gap between two linked events."""

    metres: float
    micros: int

    def cube(self, coordinate: Column, resolution: float = 1) -> Column:
        cell_size = 0.999 * self.metres / math.sqrt(len(AXES))
        return floor(coordinate / cell_size * resolution)

    def part(self, resolution: int) -> Column:
        """Return an event's cell key (kind, period, grid indices). Resolution 1 is the top level."""
        indices = (self.cube(col(axis), resolution).alias(axis) for axis in AXES)
        return struct(
            "kind", floor_div(col("at"), self.micros).alias("period"), *indices
        )

    def covers(self, offsets: list[Column]) -> Column:
        return sum(offset * offset for offset in offsets) <= self.metres**2


def cluster_events(events: DataFrame, metres: float, micros: int) -> DataFrame:
    """Cluster events of the same kind that are linked directly or transitively.

    ``events`` has a unique bigint ``id``, and non-null ``kind``, ``at`` (epoch microseconds),
    ``latitude`` and ``longitude``; it is read several times, so it should be materialised. Two
    events are linked if they are at most ``metres`` and ``micros`` apart. Returns ``id``,
    ``cluster`` (the cluster's smallest id) and ``size`` for every event.
    """
    thresholds = _LinkThresholds(chord_metres(metres), micros)
    points = events.withColumns(position()).select("id", "kind", "at", *AXES)
    cells = materialize(_summarise_points(points, thresholds.part(1).alias("part")))

    components = connected_components(_find_linked_cells(points, cells, thresholds))
    members = cells.select("part", "node", "events").join(components, "node")
    cluster_stats = members.groupBy("component").agg(
        F.min("node").alias("cluster"), F.sum("events").alias("size")
    )
    # Materialise so that adaptive query execution can split a join skewed by a huge cluster.
    node_clusters = components.join(materialize(cluster_stats), "component")
    clustered_cells = (
        cells.join(node_clusters, "node", "left")
        .select(
            "part",
            coalesce("cluster", "node").alias("cluster"),
            coalesce("size", "events").alias("size"),
        )
        .filter(col("size") > 1)
    )
    return (
        points.select("id", thresholds.part(1).alias("part"))
        .join(clustered_cells, "part", "left")
        .select(
            "id",
            coalesce("cluster", "id").alias("cluster"),
            coalesce("size", lit(1)).alias("size"),
        )
    )


def _summarise_points(points: DataFrame, *keys: Column) -> DataFrame:
    """Compute each group's minimum id, event count, bounding box, and first and last event."""
    event = struct("at", *AXES)
    return points.groupBy(*keys).agg(
        F.min("id").alias("node"),
        count("*").alias("events"),
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )


def _pair_neighbouring_cells(
    cells: DataFrame, thresholds: _LinkThresholds
) -> DataFrame:
    """Return unique nearby cell pairs: nodes ``a`` and ``b``, summaries ``early`` and ``late``."""
    early = cells.select(struct("*").alias("early"), "part.kind", "part.period")
    late = cells.select(
        struct("*").alias("late"),
        "part.kind",
        explode(array(col("part.period") - 1, "part.period")).alias("period"),
    )
    for axis in AXES:
        min_block = thresholds.cube(
            col(f"early.low.{axis}") - thresholds.metres, 1 / _BLOCK_SIZE_CELLS
        )
        max_block = thresholds.cube(
            col(f"early.high.{axis}") + thresholds.metres, 1 / _BLOCK_SIZE_CELLS
        )
        early = early.withColumn(axis, explode(sequence(min_block, max_block)))
        late = late.withColumn(
            axis, thresholds.cube(col(f"late.low.{axis}"), 1 / _BLOCK_SIZE_CELLS)
        )

    a, b = col("early.node"), col("late.node")
    return (
        early.join(late, ["kind", "period", *AXES])
        .filter((col("early.part.period") < col("late.part.period")) | (a < b))
        .select(a.alias("a"), b.alias("b"), "early", "late")
    )


def _prune_candidate_pairs(pairs: DataFrame, thresholds: _LinkThresholds) -> DataFrame:
    """Drop cell pairs that cannot be linked, and flag confirmed links as ``linked``."""
    early, late = col("early"), col("late")
    bbox_gaps = [
        greatest(
            late.low[axis] - early.high[axis],
            early.low[axis] - late.high[axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    event_offsets = [late["first"][axis] - early["last"][axis] for axis in AXES]
    within_time_threshold = (
        late["first"]["at"] - early["last"]["at"] <= thresholds.micros
    )
    return pairs.filter(within_time_threshold & thresholds.covers(bbox_gaps)).select(
        "a",
        "b",
        early["part"].alias("early_part"),
        late["part"].alias("late_part"),
        greatest(early["events"], late["events"]).alias("crowd"),
        thresholds.covers(event_offsets).alias("linked"),
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, thresholds: _LinkThresholds
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) connected by at least one pair of linked events."""
    pairs = _pair_neighbouring_cells(cells, thresholds)
    resolution = 1
    links = []
    while True:
        candidates, metrics = materialize_with_metrics(
            _prune_candidate_pairs(pairs, thresholds),
            crowd=F.max(when(~col("linked"), col("crowd"))),
        )
        linked = candidates.filter("linked").select("a", "b")
        links.append(linked if resolution == 1 else linked.distinct())
        if metrics["crowd"] is None or resolution == _MAX_GRID_RESOLUTION:
            return union_by_name(links)

        unresolved = candidates.filter(~col("linked"))
        if resolution > 1:
            unresolved = unresolved.join(links[-1], ["a", "b"], "left_anti")
        to_refine = unresolved.select(
            explode(array("early_part", "late_part")).alias("part")
        )
        points = materialize(
            points.join(
                to_refine.distinct(),
                thresholds.part(resolution) == col("part"),
                "left_semi",
            )
        )

        next_resolution = (
            _MAX_GRID_RESOLUTION
            if metrics["crowd"] <= _SMALL_CELL_THRESHOLD
            else resolution * _REFINEMENT_FACTOR
        )
        subcells = _summarise_points(
            points,
            thresholds.part(resolution).alias("whole"),
            thresholds.part(next_resolution).alias("part"),
        )
        pairs, resolution = unresolved, next_resolution
        for side in ("early", "late"):
            side_subcells = subcells.select(
                col("whole").alias(f"{side}_part"), struct("*").alias(side)
            )
            pairs = pairs.join(side_subcells, f"{side}_part")
