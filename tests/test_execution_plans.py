"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, count, when

from boroscope import catalog
from boroscope.operators.places import join_within_distance


@pytest.fixture
def final_plan(spark, sample_tables, capsys):
    def get_final_plan(name):
        result = catalog.queries()[name](spark, sample_tables("sf0.01"))
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_query_uses_column_pruning_and_predicate_pushdown(final_plan):
    plan = final_plan("complaint_volume_by_borough")
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\w+", "", scanned_columns) == "row_id,unique_key,created_date,borough"
    )
    assert "PushedFilters: [IsNotNull(borough)]" in plan


def test_partial_deduplication_runs_before_shuffle(final_plan):
    plan = final_plan("monthly_complaint_trend")
    assert re.search(
        r"Exchange hashpartitioning\(unique_key.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize("name", ["top_complaint_types", "hotspot_corridors"])
def test_top_n_queries_avoid_global_sort(final_plan, name):
    plan = final_plan(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "resolution_time_percentiles",
        "request_hotspot_cells",
        "approx_chronic_addresses",
    ],
)
def test_two_passes_share_one_scan_and_deduplication(final_plan, name):
    assert final_plan(name).count("FileScan") == 1


def test_chart_series_scans_each_feed_once(final_plan):
    plan = final_plan("chart_series")
    assert plan.count("FileScan") == 3
    assert "rangepartitioning" not in plan


def test_manifest_does_not_rescan_tables(final_plan):
    assert "FileScan" not in final_plan("city_report_run")


def test_spatial_join_splits_skewed_partitions(spark, settings, capsys):
    offset = when(col("id") % 3 == 0, col("id") * 1e-9).otherwise(col("id") * 1e-4)
    points = (
        spark.range(60_000)
        .select(40 + offset, 9 + offset)
        .toDF("latitude", "longitude")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(skew_join_conf):
        pairs = join_within_distance(
            points, points.sample(0.001, seed=0), metres=10
        ).agg(count("*"))
        pairs.collect()
    pairs.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "borough_safety_index",
        "collision_borough_backfill",
        "collisions_near_open_requests",
        "complaint_demand_forecast",
        "zip_complaint_rates",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(final_plan, settings, name):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(name)
    assert "Join" in plan
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)
