"""Test that the statistical analyses detect injected patterns without false positives."""

import datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from boroscope import catalog
from boroscope.collisions.priorities import excess_collisions
from boroscope.plans.clean_tables import read_all_versions
from boroscope.service_requests.nowcast import nowcast_daily_requests
from boroscope.sources.feeds import REQUESTS
from tests.comparison import run_sql
from tests.rows import (
    count,
    make_collision,
    records,
    request,
    collect_sorted_tuples,
    parse_utc,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: catalog.queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def numbered(row_factory, rows):
    return [row_factory(row_id, **fields) for row_id, fields in enumerate(rows)]


def test_survival_curve_right_censors_open_requests(run):
    intervals = [
        ("01", "2024-01-01T18:00"),
        ("01", "2024-01-03"),
        ("01", "2099-12-31"),
        ("09", None),
    ]
    requests = [
        {
            "created_date": f"2024-01-{day}",
            "closed_date": closed_date,
            "published_at": parse_utc("2024-01-10"),
        }
        for day, closed_date in [*intervals, ("05", "1900-01-01")]
    ]
    curve_df = run(
        "resolution_survival_curve", service_requests=numbered(request, requests)
    )
    assert collect_sorted_tuples(
        curve_df, "age_days", "at_risk", "closed", "open_share"
    ) == [
        (0, 4, 1, 0.75),
        (1, 3, 0, 0.75),
        (2, 2, 1, 0.375),
        (9, 1, 0, 0.375),
    ]


def test_midyear_nowcast_approximates_final_counts(spark, sample_tables):
    data_dir = sample_tables("sf0.1")
    versions_df = read_all_versions(spark, data_dir, REQUESTS, "published_at")
    snapshot_df = versions_df.where(col("published_at") < parse_utc("2024-07-01T06:00"))
    last_week = (
        nowcast_daily_requests(snapshot_df).where("day >= '2024-06-24'").toPandas()
    )

    final_count_sql = """-- uses: latest_requests
        SELECT count(*) AS n FROM latest_requests
        WHERE created_date::DATE BETWEEN '2024-06-24' AND '2024-06-30'"""
    final_count = run_sql(data_dir, catalog.with_dependencies(final_count_sql))["n"][
        0
    ].as_py()
    assert last_week.published_requests.sum() < 0.8 * final_count
    assert last_week.estimated_requests.sum() == pytest.approx(final_count, rel=0.1)


def test_nowcast_learns_delays_beyond_window_and_fills_missing_days(run):
    days = [parse_utc("2023-01-01") + datetime.timedelta(n) for n in range(400)]
    requests = [
        {
            "borough": borough,
            "created_date": day.isoformat(),
            "published_at": published_at,
        }
        for borough, step_days in (("QUEENS", 1), ("BRONX", 10))
        for day in days[::step_days]
        for published_at in [day, day + datetime.timedelta(120)] * 5
        if published_at <= days[-1]
    ]
    requests.append({"created_date": "1900-01-01", "published_at": days[9]})
    result_df = run(
        "recent_request_nowcast", service_requests=numbered(request, requests)
    )
    agg_exprs = F.count("*"), F.max("completeness"), F.sum("estimated_requests")
    assert collect_sorted_tuples(result_df.groupBy("borough").agg(*agg_exprs)) == [
        ("Bronx", 90, 0.5, pytest.approx(90, rel=0.05)),
        ("Queens", 90, 0.5, pytest.approx(900, rel=0.05)),
    ]


def test_distinguishes_seasonality_from_linear_trend(run):
    days = [datetime.date(2022, 1, 1) + datetime.timedelta(n) for n in range(730)]
    daily_rates = {
        "Frost": lambda day: day.month == 1,
        "Growing": lambda day: 1 + 12 * (day.year - 2022) + day.month,
    }
    requests = [
        {"complaint_type": complaint_type, "created_date": str(day)}
        for complaint_type, rate in daily_rates.items()
        for day in days
        for _ in range(rate(day))
    ]
    requests.append({"complaint_type": "Frost", "created_date": "1900-01-01"})
    result_df = run(
        "complaint_seasonality", service_requests=numbered(request, requests)
    )
    assert collect_sorted_tuples(
        result_df, "complaint_type", "month", "seasonal_index"
    ) == [
        *(
            ("Frost", month, pytest.approx(12 if month == 1 else 0))
            for month in range(1, 13)
        ),
        *(("Growing", month, pytest.approx(1)) for month in range(1, 13)),
    ]


def test_service_speed_adjusts_for_complaint_mix(run):
    rng = Random(1)
    created_at = parse_utc("2024-01-01T10:00")
    zip_profiles = {f"0000{n}": (1, 100, 100) for n in range(6)} | {
        "roofs": (1, 20, 180)
    }
    requests = [
        {
            "zip_code": code,
            "complaint_type": complaint_type,
            "closed_date": (
                created_at
                + datetime.timedelta(hours=delay_factor * hours * rng.uniform(0.5, 1.5))
            ).isoformat(),
        }
        for code, (delay_factor, noise_count, roof_count) in (
            zip_profiles | {"tardy": (1.3, 180, 20)}
        ).items()
        for complaint_type, hours in [("Noise", 4)] * noise_count
        + [("Roof", 200)] * roof_count
    ]
    areas = [
        {"zip_code": code, "borough": "Queens"} for code in [*zip_profiles, "tardy"]
    ]
    result_df = run(
        "zip_service_speed",
        service_requests=numbered(request, requests),
        zip_areas=areas,
    )
    rows_by_zip = {row["zip_code"]: row for row in records(result_df)}
    assert (
        rows_by_zip["roofs"]["typical_hours"]
        > 10 * rows_by_zip["tardy"]["typical_hours"]
    )
    assert {
        code: row["finding"] for code, row in rows_by_zip.items() if row["finding"]
    } == {"tardy": "slower"}


@pytest.mark.parametrize("ending", ["2024-02-12T02:00", "2099-12-31", None])
def test_area_with_delayed_or_unresolved_requests_is_flagged_slower(run, ending):
    typical_dates = [f"2024-01-0{4 + n % 3}" for n in range(100)]
    closed_dates = {f"{n:05}": typical_dates for n in range(30)}
    closed_dates["stuck"] = [ending] * 80 + ["2024-01-04"] * 20
    requests = [
        {"zip_code": code, "closed_date": date}
        for code in closed_dates
        for date in closed_dates[code]
    ]
    areas = [{"zip_code": code} for code in closed_dates]
    result_df = run(
        "zip_service_speed",
        service_requests=numbered(request, requests),
        zip_areas=areas,
    )
    assert collect_sorted_tuples(
        result_df.dropna(subset="finding"), "zip_code", "total_cases", "finding"
    ) == [("stuck", 100, "slower")]
    rows_by_zip = {row["zip_code"]: row for row in records(result_df)}
    assert rows_by_zip["stuck"]["expected_hours"] == pytest.approx(
        rows_by_zip["00000"]["typical_hours"]
    )


def test_location_backfill_uses_most_frequent_coordinates_for_address(run):
    requests = [
        {"latitude": "0", "longitude": "0", "incident_address": " 1 elm  street"},
        {"latitude": None, "borough": "BRONX"},
        {"latitude": "40.1"},
        *[{"latitude": "40.2"}] * 3,
    ]
    result_df = run(
        "request_location_backfill", service_requests=numbered(request, requests)
    )
    assert collect_sorted_tuples(
        result_df, "row_id", "latitude", "support", "agreement"
    ) == [
        (0, 40.2, 3, 0.75),
        (1, None, None, None),
    ]


def test_counts_each_sentence_once_per_note_regardless_of_position(run):
    notes = [
        "Visit 1: No access. " * 500 + "Mended in 3 days.",
        "mended in 12 days.",
        "",
        None,
    ]
    requests = [
        {"resolution_description": note, "closed_date": "2024-03-01"} for note in notes
    ]
    for open_sentinel in [None, "2099-12-31"] * 3:
        requests.append(
            {"resolution_description": "Still waiting.", "closed_date": open_sentinel}
        )
    result_df = run("resolution_outcomes", service_requests=numbered(request, requests))
    assert collect_sorted_tuples(
        result_df, "position", "sentence", "requests", "share", "avg_hours"
    ) == [
        (1, "MENDED IN # DAYS.", 2, 2 / 3, 1_430),
        (2, "NO ACCESS.", 1, 1 / 3, 1_430),
    ]


def test_handoffs_compare_normalized_agency_names(run):
    def make_version(row_id, agency):
        published_at = parse_utc("2024-01-01") + datetime.timedelta(hours=row_id)
        return request(row_id, unique_key="a", agency=agency, published_at=published_at)

    result_df = run(
        "agency_handoffs",
        service_requests=[
            make_version(1, "PARKS"),
            make_version(2, "parks "),
            make_version(6, "ROADS"),
        ],
        request_updates=[
            *map(make_version, [9, 7, 1, 4], ["ROADS", "PARKS", "PARKS", None])
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        ("PARKS", "ROADS", 2, 1, 3.0),
        ("ROADS", "PARKS", 1, 1, 1.0),
    ]


def test_growth_ignores_new_counters_and_spikes(run):
    def make_counts(segment_id, start_hour, *volumes):
        return [
            count(
                f"{start_hour}:{15 * quarter:02}",
                volume,
                segmentid=segment_id,
                direction="NB",
            )
            for quarter, volume in enumerate(volumes)
        ]

    counts = make_counts("lane", "2023-03-01T08", 100, 100, 100)
    counts += make_counts("lane", "2024-03-01T08", 110, 9_000, 110)
    counts += make_counts("lane", "2024-03-02T08", 5) + make_counts(
        "highway", "2024-03-01T08", 5_000
    )
    result_df = run("matched_traffic_growth", traffic_counts=counts)
    assert collect_sorted_tuples(result_df) == [
        ("Queens", 2024, 1, 1, pytest.approx(0.1))
    ]


def test_segment_is_tidal_when_dominant_direction_reverses(run):
    volumes = {
        "tidal": (70, 30, 40, 60),
        "one-sided": (70, 30, 70, 30),
        "one-way": (70,),
    }
    slots = [(hour, direction) for hour in ("08", "17") for direction in ("EB", "WB")]
    counts = [
        count(
            f"2024-01-02T{hour}:00", volume, segmentid=segment_id, direction=direction
        )
        for segment_id, segment_volumes in volumes.items()
        for (hour, direction), volume in zip(slots, segment_volumes)
    ]
    assert collect_sorted_tuples(
        run("directional_traffic_split", traffic_counts=counts)
    ) == [
        ("Queens", "ONE-SIDED", "EB", 0.7, 0.7, False),
        ("Queens", "TIDAL", "EB", 0.7, 0.4, True),
    ]


def test_high_injury_network_stops_at_half_of_casualties(run):
    crashes = [
        {"on_street_name": street, "number_of_persons_injured": str(injured)}
        for street, injured in zip("AaBCDE", [2, 2, 3, 3, 2, -9])
    ]
    result_df = run("high_injury_network", collisions=numbered(make_collision, crashes))
    assert collect_sorted_tuples(
        result_df, "street", "casualties", "rank", "cumulative_share"
    ) == [
        ("A", 4, 1, 4 / 12),
        ("B", 3, 2, 7 / 12),
    ]


def test_high_injury_network_selects_half_of_tied_streets(run):
    crashes = [
        {"on_street_name": f"{n:02}", "number_of_persons_injured": "1"}
        for n in range(100)
    ]
    crashes.append({"on_street_name": "99"})
    result_df = run("high_injury_network", collisions=numbered(make_collision, crashes))
    assert collect_sorted_tuples(result_df, "rank", "street") == [
        (1, "99"),
        *((n + 2, f"{n:02}") for n in range(49)),
    ]


def test_single_crash_on_low_volume_street_does_not_outrank_high_risk_street(spark):
    streets = [(f"ordinary {n}", 10, 10_000.0) for n in range(30)]
    streets += [
        ("unlucky", 1, 10.0),
        ("dangerous", 60, 10_000.0),
        ("uncounted", 99, None),
    ]
    totals_df = spark.createDataFrame(
        streets, "street string, collisions long, daily_volume double"
    )
    result_df = excess_collisions(totals_df.withColumn("borough", lit("Queens")))
    excess = dict(collect_sorted_tuples(result_df, "street", "excess_collisions"))
    assert "uncounted" not in excess
    assert (
        excess["dangerous"] > 30 > 0.05 > excess["unlucky"] > 0 > excess["ordinary 0"]
    )


def test_only_cells_exceeding_citywide_growth_are_flagged_rising(run):
    crashes = [
        {"crash_date": f"2024-{month:02}-01", "latitude": str(40 + cell / 10)}
        for cell in range(20)
        for month in range(1, 13)
        for _ in range(month if cell else 40 * (month > 10))
    ]
    result_df = run(
        "emerging_collision_hotspots", collisions=numbered(make_collision, crashes)
    )
    assert [
        trend for _, trend in collect_sorted_tuples(result_df, "cell_y", "trend")
    ] == ["rising"] + ["steady"] * 19


def test_hourly_collision_risk_is_normalized_by_traffic_volume(run):
    result_df = run(
        "collision_risk_by_hour",
        traffic_counts=[count("2024-01-01T03:00", 10), count("2024-01-01T08:00", 90)],
        collisions=numbered(
            make_collision,
            [{"crash_time": time} for time in ["3:10", *["8:00"] * 3, "9:00"]],
        ),
    )
    assert collect_sorted_tuples(result_df, "hour", "collisions", "relative_risk") == [
        (3, 1, pytest.approx(2.5)),
        (8, 3, pytest.approx(0.75 / 0.9)),
    ]


def test_request_failing_multiple_consistency_checks_is_counted_once(run):
    states = [
        ("Closed", "2024-01-01T12:00"),
        ("Open", None),
        (None, None),
        ("closed ", "soon"),
        ("Pending", "1900-01-01"),
        ("Closed", "2099-12-31"),
    ]
    requests = numbered(
        request,
        ({"status": s, "closed_date": closed_date} for s, closed_date in states),
    )
    audit_df = run("request_consistency_audit", service_requests=requests)
    assert collect_sorted_tuples(audit_df) == [("ROADS", 6, 1, 1, 1, 1, 3, 0.5)]


def test_surplus_includes_resent_counts_but_not_exact_duplicates(run):
    readings = [
        ("00", "5"),
        ("00", "5"),
        ("15", "7"),
        ("15", "07"),
        ("30", "3"),
        ("30", "18"),
    ]
    counts = [count(f"2024-01-01T08:{minute}", volume) for minute, volume in readings]
    counts += [count("2024-01-01", volume, id=None) for volume in (10, 20)]
    audit_df = run(
        "traffic_correction_audit",
        traffic_counts=[*counts, count("2024-01-01T08:07", 30)],
    )
    assert collect_sorted_tuples(audit_df) == [("Queens", 2024, 3, 2, 1, 100, 10, 0.1)]


def test_vehicle_pairs_are_unordered_and_have_wilson_intervals(run):
    rows = [("Van", "bicycle", "2")] * 5 + [(" BICYCLE", "van", "0")] * 5
    rows += [("Van", "Bicycle", None), (None, "Bus", "0"), (None, None, "1")]
    fields = "vehicle_type_code1", "vehicle_type_code2", "number_of_persons_injured"
    crashes = numbered(make_collision, (dict(zip(fields, values)) for values in rows))
    assert collect_sorted_tuples(run("vehicle_pair_harm", collisions=crashes)) == [
        pytest.approx(("BICYCLE", "VAN", 10, 5, 0.5, 0.2366, 0.7634), abs=1e-4),
        pytest.approx(("BUS", None, 1, 0, 0, 0, 0.7935), abs=1e-4),
    ]


def test_reported_postal_code_is_validated_against_containing_polygon(run):
    def make_square_area(code, south):
        corners = [(south, -74), (south, -73), (south + 1, -73), (south + 1, -74)]
        return {
            "zip_code": code,
            "boundary": [{"latitude": y, "longitude": x} for y, x in corners],
        }

    reported_codes = ["00001", " 00001-0417", "00002", "99999", None]
    result_df = run(
        "postal_code_audit",
        service_requests=numbered(
            request, ({"zip_code": code} for code in reported_codes)
        ),
        collisions=[
            make_collision(1, zip_code="00001", latitude="50"),
            make_collision(2, latitude=None),
        ],
        zip_areas=[make_square_area("00001", 40), make_square_area("00002", 41)],
    )
    assert collect_sorted_tuples(result_df) == [
        ("collisions", None, 0, 1, 0),
        ("requests", "00001", 2, 1, 2),
    ]


def test_source_reliability_counts_recovered_lost_and_inconsistent_pages(run):
    # One response body is intentionally truncated.
    responses = [
        (0, 429, None),
        (0, 200, "[{}]"),
        (2, None, None),
        (2, 200, "[{"),
        (2, 503, "[]"),
    ]
    responses += [(4, 200, "[]"), (4, 200, "[{}]"), (6, 200, "[]"), (6, 200, "[]")]
    pages = [
        {
            "page_id": n,
            "pull_id": 1,
            "page_offset": offset,
            "http_status": status,
            "body": body,
        }
        for n, (offset, status, body) in enumerate(responses)
    ]
    pulls = [{"pull_id": 1, "feed": "traffic"}]
    result_df = run("source_reliability", feed_pulls=pulls, feed_pages=pages)
    assert collect_sorted_tuples(result_df) == [("traffic", 9, 1, 1, 1, 1, 4, 1, 1, 1)]
