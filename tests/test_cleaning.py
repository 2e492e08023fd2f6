import logging

import pytest
from pyspark.sql.functions import create_map, lit, struct

from boroscope.collisions.cleaning import COLLISION_CLEANER
from boroscope.collisions.hotspots import rank_corridors
from boroscope.operators.columns import SchemaError
from boroscope.plans.clean_tables import write_clean_table
from boroscope.quality.audits import reconcile_row_counts
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.sources.store import Table
from boroscope.traffic.cleaning import TRAFFIC_CLEANER
from tests.rows import (
    count,
    make_collision,
    create_raw_df,
    request,
    collect_sorted_tuples,
)

BOROUGH_VARIANTS = ["brooklyn", "STATEN IS", " QUEENS ", "Unspecified", "", None]


@pytest.fixture
def deliveries(spark):
    """Map each cleaner to a raw DataFrame with one row per borough spelling."""
    indexed_boroughs = list(enumerate(BOROUGH_VARIANTS))
    return {
        REQUEST_CLEANER: create_raw_df(
            spark,
            "service_requests",
            (request(n, borough=b) for n, b in indexed_boroughs),
        ),
        TRAFFIC_CLEANER: create_raw_df(
            spark,
            "traffic_counts",
            (count("2024-01-01", n, boro=b) for n, b in indexed_boroughs),
        ),
        COLLISION_CLEANER: create_raw_df(
            spark,
            "collisions",
            (make_collision(n, borough=b) for n, b in indexed_boroughs),
        ),
    }


@pytest.mark.parametrize(
    ("cleaner", "expected"),
    [
        (REQUEST_CLEANER, ["", " Queens ", "Brooklyn", "Staten Island", "Unspecified"]),
        (TRAFFIC_CLEANER, [None, "", "Brooklyn", "Queens", "Staten Is", "Unspecified"]),
        (COLLISION_CLEANER, ["Brooklyn", "Staten Is"]),
    ],
)
def test_borough_normalization_is_feed_specific(deliveries, cleaner, expected):
    assert collect_sorted_tuples(cleaner.clean(deliveries[cleaner]), "borough") == list(
        zip(expected)
    )


def test_normalizes_column_names(deliveries):
    for cleaner, raw_df in deliveries.items():
        title_case_df = raw_df.toDF(
            *(name.replace("_", " ").title() for name in raw_df.columns)
        )
        assert cleaner.clean(title_case_df).schema == cleaner.clean(raw_df).schema


def test_rejects_duplicate_column_names_after_normalization(deliveries):
    raw_df = deliveries[REQUEST_CLEANER].withColumn("Unique Key", lit("x"))
    with pytest.raises(SchemaError, match="Unique Key"):
        REQUEST_CLEANER.clean(raw_df)


def test_schema_error_names_missing_required_column(deliveries):
    for cleaner, raw_df in deliveries.items():
        for name in cleaner.mandatory:
            with pytest.raises(SchemaError, match=f"columns: {name}$"):
                cleaner.clean(raw_df.drop(name))


def test_missing_optional_columns_are_skipped_and_logged(deliveries, caplog):
    for cleaner, raw_df in deliveries.items():
        assert (
            cleaner.clean(raw_df.select(*cleaner.mandatory)).count()
            == cleaner.clean(raw_df).count()
        )
    assert "requests lacks optional columns: row_id, agency" in caplog.text
    assert (
        "traffic lacks optional columns: id, mm, direction, fromst, tost" in caplog.text
    )


def test_deduplication_keeps_latest_valid_version_and_groups_null_keys(spark):
    rows = [
        request(1, unique_key="a"),
        request(2, unique_key="a"),
        request(3, unique_key="a", created_date="soon"),
        request(4, unique_key="a "),
        request(5, unique_key=None),
        request(6, unique_key=None),
        request(None, unique_key="a"),
    ]
    clean_df = REQUEST_CLEANER.clean(
        create_raw_df(spark, "service_requests", rows + rows)
    )
    assert collect_sorted_tuples(clean_df, "row_id") == [(2,), (4,), (6,)]


def test_deduplication_without_row_id_is_order_independent(spark):
    rows = [request(n, unique_key="a", agency=str(n)) for n in range(20)]
    forward, backward = (
        collect_sorted_tuples(
            REQUEST_CLEANER.clean(
                create_raw_df(spark, "service_requests", ordered_rows).drop("row_id")
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward) == 1
    assert forward == backward


def test_traffic_deduplication_compares_raw_values(spark):
    rows = [count("2024-01-01", "7", street=name) for name in "AB"] + [
        count("2024-01-01", "07")
    ]
    clean_df = TRAFFIC_CLEANER.clean(create_raw_df(spark, "traffic_counts", rows))
    assert collect_sorted_tuples(clean_df, "vol", "volume") == [("07", 7), ("7", 7)]


@pytest.mark.parametrize("dropped", [[], ["row_id", "collision_id"]])
def test_collision_cleaner_preserves_extra_columns(spark, dropped):
    extra_columns = {
        "Location": struct(lit(1).alias("Ring")),
        "tags": create_map(lit("a"), lit([1])),
        "odd.name": lit("x"),
    }
    raw_df = (
        create_raw_df(spark, "collisions", [make_collision(1)] * 2)
        .withColumns(extra_columns)
        .drop(*dropped)
    )
    (row,) = COLLISION_CLEANER.clean(raw_df).collect()
    assert (row["location"].Ring, row["tags"], row["odd.name"]) == (1, {"a": [1]}, "x")


def test_collisions_without_key_are_deduplicated_on_parsed_values(spark):
    rows = [
        make_collision(1),
        make_collision(2, crash_date="2024-01-01", borough="queens", latitude="40.70"),
        make_collision(3, number_of_persons_injured="2"),
    ]
    raw_df = create_raw_df(spark, "collisions", rows).drop("row_id", "collision_id")
    assert collect_sorted_tuples(
        COLLISION_CLEANER.clean(raw_df), "persons_injured"
    ) == [(0,), (2,)]
    assert collect_sorted_tuples(reconcile_row_counts(COLLISION_CLEANER, raw_df)) == [
        ("collisions", 3, 0, 1, 2)
    ]


def test_accepts_numeric_input_columns(spark):
    raw_df = spark.createDataFrame(
        [(12.7, 2024, 1, 2, 3, "Bronx")], TRAFFIC_CLEANER.mandatory
    )
    assert collect_sorted_tuples(
        TRAFFIC_CLEANER.clean(raw_df), "volume", "year", "hour"
    ) == [(12, 2024, 3)]


def test_corridor_ranking_is_empty_without_street_name_column(deliveries):
    clean_df = COLLISION_CLEANER.clean(deliveries[COLLISION_CLEANER])
    corridors_df = rank_corridors(clean_df.drop("on_street_name"), min_collisions=1)
    assert corridors_df.dtypes == rank_corridors(clean_df).dtypes
    assert corridors_df.isEmpty()


@pytest.mark.parametrize(
    ("boroughs", "clean_count"), [(["QUEENS", None, "BRONX"], 2), ([None], 0), ([], 0)]
)
def test_reports_row_counts_before_and_after_cleaning(
    spark, tmp_path, caplog, boroughs, clean_count
):
    rows = [request(n, borough=borough) for n, borough in enumerate(boroughs)] * 2
    with caplog.at_level(logging.INFO, "boroscope"):
        write_result = write_clean_table(
            REQUEST_CLEANER,
            create_raw_df(spark, "service_requests", rows),
            Table(spark, tmp_path),
        )
    assert (write_result.raw_count, write_result.clean_count) == (
        len(rows),
        clean_count,
    )
    assert f"{len(rows)} rows before cleaning, {clean_count} after" in caplog.text
