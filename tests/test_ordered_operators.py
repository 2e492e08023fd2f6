"""Compare operators that split large groups with Python reference results over whole groups."""

import math
from bisect import bisect_right
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from boroscope import catalog
from boroscope.operators import sequences
from boroscope.operators.percentiles import nearest_rank_percentiles
from boroscope.operators.search import with_search_index
from boroscope.operators.sequences import Sequences, with_lookback_columns
from tests.awkward_city import make_edge_case_tables
from tests.comparison import assert_same_table, run_sql
from tests.rows import write_tables


@pytest.fixture
def skewed(spark):
    """Build data where a hot key and null each hold a third of the rows, half with tied times."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["busy", None, f"rare {rng.randrange(400)}"]),
            rng.choice([0, rng.randrange(-(10**15), 10**15)]),
            row_id,
            rng.randrange(-5, 6),
        )
        for row_id in range(3_000)
    ]
    return rows, spark.createDataFrame(
        rows, "key string, at long, number int, amount int"
    )


def test_binary_search(spark):
    arrays = [list(range(0, 2 * size, 2)) for size in range(18)]
    cases = list(product(arrays, range(-1, 36)))
    df = spark.createDataFrame(cases, "ascending array<int>, value int")
    result_df = with_search_index(
        df, "n", lambda index: get("ascending", index) <= col("value"), 17
    )
    assert [row.n for row in result_df.collect()] == [
        bisect_right(*case) for case in cases
    ]


@pytest.mark.parametrize("slice_rows", [1, 100, 10**6])
def test_previous_row_and_running_total(skewed, monkeypatch, slice_rows):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", slice_rows)
    rows, df = skewed
    result_df = (
        Sequences.of(df, ["key"], ["at", "number"], len(rows))
        .with_previous("previous", "number")
        .with_running_total("total", col("amount"))
        .rows
    )

    expected = {}
    last_id_by_key = {}
    totals = defaultdict(int)
    for key, _, row_id, amount in sorted(rows, key=lambda row: row[1:3]):
        totals[key] += amount
        expected[row_id] = (last_id_by_key.get(key), totals[key])
        last_id_by_key[key] = row_id
    assert result_df.columns == [*df.columns, "previous", "total"]
    result_rows = result_df.select("number", "previous.number", "total").collect()
    assert len(result_rows) == len(rows)
    assert {
        row_id: (previous, total) for row_id, previous, total in result_rows
    } == expected


def test_window_partition_size_is_bounded(skewed, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 100)
    rows, df = skewed
    sliced_df = Sequences.of(df, ["key"], ["at", "number"], len(rows)).sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] < 250
    )


@pytest.mark.parametrize(
    "name",
    [
        "agency_handoffs",
        "counter_outages",
        "repeat_complaints",
        "request_load_features",
        "request_status_history",
    ],
)
def test_splitting_groups_preserves_query_results(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 5)
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=1))
    expected = run_sql(data_dir, catalog.build_statement(name))
    assert_same_table(catalog.queries()[name](spark, data_dir), expected)


def test_lookback_includes_rows_across_block_boundaries(spark):
    steps = set(Random(2).sample(range(-1_600, 1_600), 2_500))
    result_df = with_lookback_columns(
        spark.createDataFrame([("a", step) for step in steps], "key string, step long"),
        ["key"],
        "step",
        3,
        lambda window: {"recent": count("*").over(window.rangeBetween(-3, -1))},
    )
    assert sorted((row.step, row.recent) for row in result_df.collect()) == [
        (step, len(steps & {step - 1, step - 2, step - 3})) for step in sorted(steps)
    ]


def test_percentiles_match_nearest_rank_definition(spark):
    rng = Random(3)
    groups = {
        "spread": [rng.uniform(-50, 50) for _ in range(1_001)],
        "repeated": [float(rng.choice([1, 1, 1, 2])) for _ in range(200)],
        "single": [7.0],
        None: [float(value) for value in range(100)],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    result_rows = nearest_rank_percentiles(
        df, ["key"], "x", percentiles, band_width=4.0
    ).collect()
    assert {row[0]: list(row[1:]) for row in result_rows} == {
        key: [
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        ]
        for key, values in groups.items()
    }
