"""Compare Spark results with reference SQL queries run by DuckDB over the same tables."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def run_queries_concurrently(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable],
    spark: SparkSession,
    data_dir: str,
) -> dict[str, Future]:
    """Run the query given by the ``name`` parameter of each selected test that uses this fixture.

    On small tables, query planning dominates, so several at once take little longer than one.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, comparing floats within a small tolerance."""
    actual_table = _normalise_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_table = _normalise_table(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    if not ordered:
        fields_floats_last = sorted(
            actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields_floats_last]
        actual_table = actual_table.sort_by(sort_keys)
        expected_table = expected_table.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual_table.to_pylist(), expected_table.to_pylist()
    ):
        assert all(map(_is_close, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def _normalise_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and make every column nullable."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
