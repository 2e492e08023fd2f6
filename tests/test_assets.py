import datetime

import pytest

from boroscope.assets import queries
from tests.rows import (
    make_asset,
    make_collision,
    great_circle_metres,
    request,
    collect_sorted_tuples,
    write_tables,
)


def north(metres):
    """Return the latitude ``metres`` north of the default test location, as a string."""
    return str(40.7 + metres / great_circle_metres((0, 0), (1, 0)))


def test_matches_request_to_nearest_in_service_asset(spark, tmp_path):
    assets = [
        make_asset(1, latitude=north(30.002)),
        make_asset(2, latitude=north(-30.0009)),
        make_asset(3, latitude=north(30)),
        make_asset(4, retired_date="2024-01-01"),
        make_asset(5, latitude=north(1), installed_date="2024-01-02"),
        make_asset(6, kind=" signal", latitude=north(99.9), retired_date="never"),
        make_asset(7, kind="Main", latitude=north(100.1)),
    ]
    requests = [
        request(1, complaint_type="lamp  out"),
        request(2, complaint_type="Lamp Out", created_date="2024-01-01T23:00:00-02:00"),
        request(3, complaint_type="Signal Fault"),
        request(4, complaint_type="Burst Pipe"),
        request(5, complaint_type="Burst Pipe", latitude="0", longitude="0"),
        request(6),
    ]
    data_dir = write_tables(
        tmp_path, service_requests=requests, infrastructure_assets=assets
    )
    assert collect_sorted_tuples(queries.request_asset_matching(spark, data_dir)) == [
        (1, "LAMP", "matched", 2, pytest.approx(30.0009)),
        (2, "LAMP", "matched", 5, pytest.approx(1)),
        (3, "SIGNAL", "matched", 6, pytest.approx(99.9)),
        (4, "MAIN", "no_asset", None, None),
        (5, "MAIN", "unlocated", None, None),
    ]


def test_same_day_reports_count_as_one_fault(spark, tmp_path):
    days = enumerate(["2020-01-01", "2020-01-01T20:00", "2023-12-31"])
    requests = [
        request(n, complaint_type="Lamp Out", created_date=day) for n, day in days
    ]
    assets = [
        make_asset(1, installed_date="1979-12-31"),
        make_asset(2, installed_date="2023-01-01", latitude="41"),
        make_asset(3, retired_date="2019-01-01"),
    ]
    data_dir = write_tables(
        tmp_path, service_requests=requests, infrastructure_assets=assets
    )
    assert collect_sorted_tuples(queries.asset_fault_rates(spark, data_dir)) == [
        ("LAMP", 1970, 1, 4, 2, 50),
        ("LAMP", 2020, 1, 365 / 365.25, 0, 0),
    ]


def test_signal_safety_effect_controls_for_background_trend(spark, tmp_path):
    near_dates = ["2022-01-01"] * 4 + ["2023-01-01", "2024-01-01", "2024-01-02"]
    far_dates = ["2022-06-01"] * 2 + ["2023-06-01"] * 5
    dates_and_distances = [(day, 49.9) for day in near_dates] + [
        (day, 50.1) for day in far_dates
    ]
    collisions = [
        make_collision(n, crash_date=day, latitude=north(m))
        for n, (day, m) in enumerate(dates_and_distances)
    ]
    signals = [
        make_asset(1, installed_date="2023-01-01", retired_date="2024-01-02"),
        make_asset(2, installed_date="2023-01-01", retired_date="2024-01-01"),
        make_asset(3, installed_date="2022-12-31"),
        make_asset(4, installed_date="2023-01-02", latitude="41"),
    ]
    assets = [signal | {"kind": "Signal"} for signal in signals]
    data_dir = write_tables(
        tmp_path, collisions=collisions, infrastructure_assets=assets
    )
    assert collect_sorted_tuples(
        queries.signal_safety_effect(spark, data_dir).drop("installed_date")
    ) == [
        (1, 4, 1, 10, 0.1),
        (4, 0, 0, 0, None),
    ]


def test_meter_anomalies_are_relative_to_assets_of_same_kind(spark, tmp_path):
    anomaly_factors = {
        (0, 3): 0,
        (0, 4): 0,
        (1, 9): 3,
        (2, 20): 0.5,
        (3, 5): -1,
        (3, 6): -1,
    }
    readings = [
        {
            "row_id": 100 * asset_id + day,
            "asset_id": asset_id,
            "reading_date": f"2024-01-{day:02}",
            "usage": str(
                100
                * (asset_id + 1)
                * (4 if day == 15 else 1)
                * anomaly_factors.get((asset_id, day), 1)
            ),
        }
        for asset_id in range(7)
        for day in range(1, 29)
    ]
    superseded = readings[0] | {"row_id": -1, "usage": "9999"}
    data_dir = write_tables(
        tmp_path,
        asset_readings=[*readings, superseded],
        infrastructure_assets=map(make_asset, range(7)),
    )
    january = {day: datetime.date(2024, 1, day) for day in range(1, 29)}
    assert collect_sorted_tuples(
        queries.asset_meter_anomalies(spark, data_dir).drop("kind")
    ) == [
        (0, "dead", january[3], january[4], 0, 200),
        (1, "high", january[9], january[9], 600, 200),
        (2, "low", january[20], january[20], 150, 300),
        (3, "silent", january[5], january[6], None, None),
    ]


def test_attributes_report_to_latest_metered_fault(spark, tmp_path):
    outage_days = {3, 4, 8, 20}
    readings = [
        {
            "row_id": day,
            "asset_id": 1,
            "reading_date": f"2024-01-{day:02}",
            "usage": "0" if day in outage_days else "100",
        }
        for day in range(1, 29)
    ]
    requests = [
        request(n, complaint_type="Lamp Out", created_date=f"2024-01-{day:02}")
        for n, day in enumerate([2, 5, 5, 7, 8, 15, 16, 28])
    ]
    tables = {"service_requests": requests, "infrastructure_assets": [make_asset(1)]}
    data_dir = write_tables(tmp_path, asset_readings=readings, **tables)
    actual = collect_sorted_tuples(queries.metered_fault_reports(spark, data_dir))
    assert [
        (start.day, end.day, *report_stats)
        for _, _, start, end, *report_stats in actual
    ] == [
        (3, 4, 3, 2),
        (8, 8, 2, 0),
        (20, 20, 0, None),
    ]
