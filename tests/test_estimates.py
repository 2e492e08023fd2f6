"""Validate approximate query results against exact values."""

import datetime
import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from boroscope import catalog
from boroscope.service_requests import queries
from boroscope.service_requests.addresses import find_frequent_addresses
from boroscope.traffic.expansion import expand_short_counts
from boroscope.traffic.queries import short_count_expansion
from tests.awkward_city import make_edge_case_tables
from tests.comparison import run_sql
from tests.rows import collect_sorted_tuples, write_tables

READING_SCHEMA = "id string, quarter long, volume int"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_tables, tmp_path_factory):
    if request.param == "sample":
        return sample_tables("sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


def run_reference_sql(data_dir, sql):
    table = run_sql(data_dir, catalog.with_dependencies(sql))
    return [tuple(row.values()) for row in table.to_pylist()]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    hours_by_type = dict(
        run_reference_sql(
            data_dir,
            """-- uses: latest_requests
            SELECT complaint_type, list(resolution_hours ORDER BY resolution_hours)
            FROM latest_requests WHERE resolution_hours BETWEEN 0 AND 720 GROUP BY ALL""",
        )
    )
    actual = queries.approx_resolution_quantiles(spark, data_dir).collect()
    assert len(actual) == len(hours_by_type)
    for complaint_type, n, *estimates in actual:
        assert n == len(hours_by_type[complaint_type])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = math.ceil((quantile + 0.005) * n)
            assert (
                hours_by_type[complaint_type][low - 1]
                <= estimate
                <= hours_by_type[complaint_type][high - 1]
            )


def test_distinct_address_counts_are_within_five_percent(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """-- uses: latest_requests
        SELECT borough, year, month, count(*), count(DISTINCT address)
        FROM latest_requests WHERE address IS NOT NULL
        GROUP BY borough, ROLLUP (year, month) ORDER BY ALL NULLS FIRST""",
    )
    assert collect_sorted_tuples(
        queries.approx_distinct_addresses(spark, data_dir)
    ) == [
        (*group, pytest.approx(distinct_count, rel=0.05, abs=2))
        for *group, distinct_count in expected
    ]


def test_finds_all_frequent_addresses(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """-- uses: latest_requests
        SELECT address, count(*) AS n, sum(count(*)) OVER ()::BIGINT AS total
        FROM latest_requests WHERE address IS NOT NULL
        GROUP BY address QUALIFY 1000 * n > total ORDER BY ALL""",
    )
    assert (
        collect_sorted_tuples(queries.approx_chronic_addresses(spark, data_dir))
        == expected
    )


def test_finds_frequent_address_spread_across_partitions(spark):
    row_id = col("id")
    address = when(row_id % 990 == 0, " thin  spread").otherwise(row_id.cast("string"))
    requests = spark.range(99_000, numPartitions=20).select(
        address.alias("incident_address")
    )
    assert collect_sorted_tuples(find_frequent_addresses(requests)) == [
        ("THIN SPREAD", 100, 99_000)
    ]


def assert_sums_agree(readings, expanded):
    """Assert that the fitted hourly factors average 1 and reproduce each counter's total volume."""
    levels = {row.id: row.daily_volume / 96 for row in expanded}
    volumes = defaultdict(float)
    exposures = defaultdict(float)
    for counter, hour, volume in readings:
        volumes[hour] += volume
        exposures[hour] += levels[counter]
    factors = {
        hour: volume and volume / exposures[hour] for hour, volume in volumes.items()
    }
    assert np.mean(list(factors.values())) == pytest.approx(1)

    counter_totals = defaultdict(lambda: np.zeros(3))
    for counter, hour, volume in readings:
        counter_totals[counter] += (1, volume, levels[counter] * factors[hour])
    assert len(expanded) == len(counter_totals)
    for row in expanded:
        assert counter_totals[row.id] == pytest.approx(
            [row.readings, row.total_volume, row.total_volume]
        )


def test_expanded_counts_fit_every_counter_and_hour(spark, data_dir):
    readings = run_reference_sql(
        data_dir,
        "-- uses: counter_readings\nSELECT id, hour(slot), volume FROM counter_readings",
    )
    assert_sums_agree(readings, short_count_expansion(spark, data_dir).collect())


@pytest.mark.parametrize(
    "readings",
    [
        pytest.param(
            [
                (str(n), n + h, Random(n + 99 * h).randint(1, 500))
                for n in range(23)
                for h in (0, 1)
            ],
            id="hours that overlap only in a chain",
        ),
        pytest.param(
            [
                ("a", 1, 10),
                ("a", 2, 30),
                ("b", 8, 7),
                ("silent", 1, 0),
                ("silent", 20, 0),
            ],
            id="separate groups, a silent counter and a silent hour",
        ),
        pytest.param([("a", 1, 50), ("a", 2, 0), ("b", 2, 9)], id="no exact solution"),
    ],
)
def test_expansion_handles_edge_cases(spark, readings):
    readings_df = spark.createDataFrame(
        [(c, 4 * hour, volume) for c, hour, volume in readings], READING_SCHEMA
    )
    assert_sums_agree(readings, expand_short_counts(readings_df).collect())


def test_expansion_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("boroscope.traffic.expansion._PATIENCE", 2)
    readings = [
        (str(n), 4 * (n + h), 1 + 7 * n + 3 * h) for n in range(9) for h in range(3)
    ]
    with pytest.raises(ArithmeticError, match="still differ"):
        expand_short_counts(
            spark.createDataFrame(readings, READING_SCHEMA), tolerance=1e-30
        )


def test_short_count_is_expanded_using_full_day_profile(spark):
    midnight = (datetime.date(2024, 1, 1) - datetime.date(1970, 1, 1)).days * 96
    profile = [10 + quarter // 4 for quarter in range(96)]
    rows = [
        ("full", midnight + quarter, volume) for quarter, volume in enumerate(profile)
    ]
    rows += [
        ("short", midnight + quarter, 3 * profile[quarter]) for quarter in range(80, 86)
    ]
    expanded = expand_short_counts(spark.createDataFrame(rows, READING_SCHEMA))
    assert dict(collect_sorted_tuples(expanded, "id", "daily_volume")) == pytest.approx(
        {"full": sum(profile), "short": 3 * sum(profile)}
    )
