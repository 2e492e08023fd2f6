"""Test that every query with a reference SQL statement returns the same result as that SQL."""

from pathlib import Path

import pytest

from boroscope import catalog
from tests.awkward_city import make_edge_case_tables
from tests.comparison import assert_same_table, run_queries_concurrently, run_sql
from tests.rows import SCHEMAS, write_tables

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalog.load_sql_files()]
ORDERED_QUERIES = {
    "borough_safety_index",
    "collision_severity_by_borough",
    "complaint_heatmap_matrix",
    "complaint_volume_by_borough",
    "hotspot_corridors",
    "hourly_complaint_heatmap",
    "monthly_collision_trend",
    "monthly_complaint_trend",
    "peak_traffic_hours",
    "resolution_time_by_agency",
    "top_complaint_types",
    "traffic_by_borough_hour",
    "yearly_traffic_trend",
}


@pytest.fixture(scope="module")
def awkward_city(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_city(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_tables):
    return run_queries_concurrently(request, QUERIES, spark, sample_tables("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, settings, awkward_city):
    with settings({"spark.sql.session.timeZone": "Australia/Lord_Howe"}):
        return run_queries_concurrently(request, QUERIES, spark, awkward_city)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_city):
    return run_queries_concurrently(request, QUERIES, spark, empty_city)


@pytest.fixture(scope="module")
def on_odd_samples(request, spark, sample_tables):
    if not Path(sample_tables("odd")).is_dir():
        pytest.skip("The samples have no copy with nulls and repeated rows")
    return run_queries_concurrently(request, QUERIES, spark, sample_tables("odd"))


def assert_matches_sql(results, name, data_dir):
    expected = run_sql(data_dir, catalog.build_statement(name))
    assert_same_table(results[name].result(), expected, ordered=name in ORDERED_QUERIES)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(on_samples, sample_tables, name):
    assert assert_matches_sql(on_samples, name, sample_tables("sf0.01")) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_cases_in_non_utc_time_zone(on_awkward_rows, awkward_city, name):
    assert assert_matches_sql(on_awkward_rows, name, awkward_city) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, empty_city, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(on_empty_tables, name, empty_city)
    else:
        assert on_empty_tables[name].result().num_rows == 0


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_handle_edge_cases(on_awkward_rows, name):
    assert on_awkward_rows[name].result().num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_samples_with_nulls_and_duplicate_rows(on_odd_samples, sample_tables, name):
    assert on_odd_samples[name].result().num_rows > 0
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(on_odd_samples, name, sample_tables("odd"))
