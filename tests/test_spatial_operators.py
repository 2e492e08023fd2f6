"""Test the graph and spatial operators against brute-force reference implementations."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col, lit, rand

from boroscope.operators import nearby
from boroscope.operators.components import connected_components
from boroscope.operators.nearby import count_nearby_intervals
from boroscope.operators.polygons import join_containing_areas
from boroscope.operators.proximity import cluster_events
from tests.rows import great_circle_metres, random_point_near, collect_sorted_tuples

CENTRES = [(40.7, -73.9), (0.0, 0.0), (-33.0, 180.0), (90.0, 0.0)]
EVENT_SCHEMA = "id long, kind string, at long, latitude double, longitude double"
METRES_PER_DEGREE = math.radians(6_371_000)


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [150, 10**6])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(600)]
    edges += [(-1, -n) for n in range(2, 300)]
    edges += [
        (2**62 + rng.randrange(400), 2**62 + rng.randrange(400)) for _ in range(180)
    ]
    edges += [(1_000, 1_000), *edges[:20]]

    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    nodes_by_component = defaultdict(list)
    for node, component in result_df.collect():
        nodes_by_component[component].append(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def check_clusters(spark, events):
    edges = [
        (a[0], b[0])
        for a, b in combinations(events, 2)
        if a[1] == b[1]
        and abs(a[2] - b[2]) <= 100
        and great_circle_metres(a[3:], b[3:]) <= 100
    ]
    clusters = find_connected_components([event[0] for event in events], edges)
    result_df = cluster_events(
        spark.createDataFrame(events, EVENT_SCHEMA), metres=100, micros=100
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (n, min(cluster), len(cluster)) for cluster in clusters for n in cluster
    )
    return len(clusters)


def test_clusters_sparse_events_including_at_pole_and_antimeridian(spark):
    rng = Random(2)
    events = [
        (
            n,
            rng.choice("ab"),
            rng.randrange(-300, 300, 10),
            *random_point_near(rng, centre, 330),
        )
        for n, centre in enumerate(CENTRES * 250)
    ]
    assert 30 < check_clusters(spark, events) < 500


def test_clusters_dense_groups_near_distance_threshold(spark):
    rng, events = Random(3), []
    for group_index in range(24):
        centre = (40.7 + group_index * 123 / METRES_PER_DEGREE, -73.9)
        for _ in range(70):
            event_time = group_index * 60 + rng.randrange(150)
            events.append(
                (len(events), "a", event_time, *random_point_near(rng, centre, 12))
            )
    assert 3 < check_clusters(spark, events) < 22


def test_clusters_dense_distinct_points_without_pairwise_join(spark):
    events_df = spark.range(200_000).select(
        "id",
        lit("a").alias("kind"),
        lit(0).cast("long").alias("at"),
        (40.7 + col("id") % 2 * 0.003 + rand(1) * 0.002).alias("latitude"),
        (-73.9 + rand(2) * 0.002).alias("longitude"),
    )
    result_df = (
        cluster_events(events_df, metres=100, micros=100)
        .groupBy("cluster", "size")
        .count()
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 100_000, 100_000),
        (1, 100_000, 100_000),
    ]


def test_counts_active_intervals_near_events(spark):
    rng = Random(4)
    sites = [random_point_near(rng, centre, 200) for centre in CENTRES * 15]
    check_spells_near_events(spark, rng, sites)


def test_counts_intervals_when_dense_cells_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(nearby, "CROWDED_SITES", 10)
    monkeypatch.setattr(nearby, "PATCH_SITES", 3)
    rng = Random(6)
    sites = [
        random_point_near(rng, *centre_and_spread)
        for centre_and_spread in product(CENTRES * 25, [3, 20, 200])
    ]
    check_spells_near_events(spark, rng, sites)


def test_subdivision_terminates_for_coincident_sites(spark, monkeypatch):
    monkeypatch.setattr(nearby, "CROWDED_SITES", 10)
    check_spells_near_events(
        spark, Random(7), [(90.0, 1.0 * lon) for lon in range(90)], least=10
    )


def check_spells_near_events(spark, rng, sites, least=100):
    intervals = []
    for _ in range(700):
        start = rng.randrange(-12, 12) * 720
        site = rng.choice(sites)
        intervals.append((*site, start, start + rng.choice([-1, 0, 719, 720, 20_000])))
    events = [
        (
            n,
            *random_point_near(rng, centre, 200),
            rng.randrange(-12, 12) * 720 - rng.randrange(2),
        )
        for n, centre in enumerate(CENTRES * 100)
    ]

    result_df = count_nearby_intervals(
        spark.createDataFrame(
            events, "id long, latitude double, longitude double, minute long"
        ),
        spark.createDataFrame(
            intervals,
            "latitude double, longitude double, first_minute long, last_minute long",
        ),
        metres=100,
    )
    expected = []
    for event_id, *point, minute in events:
        active_distances = [
            great_circle_metres(point, row[:2])
            for row in intervals
            if row[2] <= minute <= row[3]
        ]
        within_radius = [metres for metres in active_distances if metres <= 100]
        expected.append(
            (
                event_id,
                len(within_radius),
                pytest.approx(min(within_radius)) if within_radius else None,
            )
        )
    assert (
        collect_sorted_tuples(result_df, "id", "spells", "nearest_metres") == expected
    )
    assert least < sum(intervals > 0 for _, intervals, _ in expected) < len(events)


def contains(vertices, y, x):
    inside = False
    for (y0, x0), (y1, x1) in zip(vertices, vertices[1:] + vertices[:1]):
        in_bbox = min(y0, y1) <= y <= max(y0, y1) and min(x0, x1) <= x <= max(x0, x1)
        if in_bbox and (x1 - x0) * (y - y0) == (y1 - y0) * (x - x0):
            return True
        if (y0 > y) != (y1 > y) and x < x0 + Fraction((x1 - x0) * (y - y0), y1 - y0):
            inside = not inside
    return inside


def test_point_in_polygon_join_handles_varied_sizes_and_self_intersections(spark):
    rng = Random(5)
    polygons = [
        [
            (rng.randint(-size, size), rng.randint(-size, size))
            for _ in range(num_vertices)
        ]
        for size, num_vertices in product([1, 4, 12, 90], [3, 4, 9])
    ] + [[(2, 2)] * 3]
    invalid_polygons = [
        [],
        [(0, 0), (5, 5)],
        [(0, 0), (9, 0), (None, 9)],
        [(0, 0), (9, 0), None, (0, 9)],
    ]
    points = list(product(range(-13, 14), repeat=2))

    boundary_degrees = col("boundary").cast(
        "array<struct<latitude: double, longitude: double>>"
    )
    areas_df = spark.createDataFrame(
        enumerate(polygons + invalid_polygons),
        "area int, boundary array<struct<y: int, x: int>>",
    ).withColumn("boundary", boundary_degrees)
    points_df = spark.createDataFrame(
        [(float(y), float(x)) for y, x in points], "latitude double, longitude double"
    )
    assert collect_sorted_tuples(join_containing_areas(points_df, areas_df)) == [
        (*point, area)
        for point in points
        for area, vertices in enumerate(polygons)
        if contains(vertices, *point)
    ]
