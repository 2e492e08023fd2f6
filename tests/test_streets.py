import datetime

import pytest

from boroscope import catalog
from boroscope.citywide.queries import infrastructure_usage_anomalies
from tests.comparison import run_sql
from tests.rows import count, records, request, parse_utc, write_tables


def test_detects_injected_anomalies_without_flagging_normal_streets(spark, tmp_path):
    monday = parse_utc("2024-01-01")
    weekly_baselines = {"1 Elm Street": 3, "7A  OAK ROAD": 3, "12-14 Ash Lane": 30}
    requests = []
    for week in range(20):
        citywide_multiplier = 4 if week == 5 else 1
        for address, baseline in weekly_baselines.items():
            surge_count = 30 if week == 9 and "OAK" in address else 0
            for complaint_type in ["Noise"] * baseline * citywide_multiplier + [
                "Burst Pipe"
            ] * surge_count:
                day = str(monday.date() + datetime.timedelta(weeks=week, days=2))
                fields = {
                    "incident_address": address,
                    "complaint_type": complaint_type,
                    "created_date": day,
                }
                requests.append(request(len(requests), **fields))
    requests.append(request(-1, incident_address=None))

    readings = []
    for interval_index in range(7 * 96):
        timestamp = monday + datetime.timedelta(minutes=15 * interval_index)
        volume = (2 if timestamp.hour == 8 else 1) * (
            10 if timestamp.weekday() < 5 else 8
        )
        readings.append(
            count(
                timestamp,
                volume,
                id="sound",
                street="elm street" if interval_index else None,
            )
        )
        readings.append(
            count(
                timestamp, 0 if timestamp.day == 3 else 50, id="stuck", street="FIR WAY"
            )
        )
        readings.append(count(timestamp, 0, id="nowhere", street=None))

    readings += readings[:99]
    data_dir = write_tables(
        tmp_path, service_requests=requests, traffic_counts=readings
    )
    result_df = infrastructure_usage_anomalies(spark, data_dir)
    rows_by_street = {row["street"]: row for row in records(result_df)}

    assert {name: row["findings"] for name, row in rows_by_street.items()} == {
        "ELM STREET": None,
        "ASH LANE": None,
        "OAK ROAD": "request surge",
        "FIR WAY": "counter outages, erratic counts",
        None: "counter outages",
    }
    elm, oak, fir = (
        rows_by_street[name] for name in ("ELM STREET", "OAK ROAD", "FIR WAY")
    )
    assert (elm["counters"], elm["readings"], elm["peak_hour"], elm["requests"]) == (
        1,
        672,
        8,
        69,
    )
    assert (elm["daily_volume"], elm["weekend_ratio"]) == pytest.approx(
        (6_600 / 7, 0.8)
    )
    assert (oak["surge_weeks"], oak["worst_week_requests"], oak["counters"]) == (
        1,
        33,
        0,
    )
    assert oak["worst_week"] == monday.date() + datetime.timedelta(weeks=9)
    assert (fir["outage_hours"], fir["outlier_readings"], fir["requests"]) == (
        24,
        96,
        0,
    )


def test_counts_each_reading_and_request_with_address_once(spark, sample_tables):
    data_dir = sample_tables("sf0.01")
    totals_sql = """-- uses: latest_requests, counter_readings
        SELECT count(address) AS requests, (SELECT count(*) FROM counter_readings) AS readings
        FROM latest_requests"""
    (expected,) = run_sql(data_dir, catalog.with_dependencies(totals_sql)).to_pylist()
    streets_pdf = infrastructure_usage_anomalies(spark, data_dir).toPandas()
    assert not streets_pdf.duplicated(["borough", "street"]).any()
    assert streets_pdf[list(expected)].sum().to_dict() == expected
