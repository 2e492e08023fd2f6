"""A small synthetic city dataset dominated by edge cases.

Values are drawn from short lists, so ties, duplicate keys and boundary timestamps are common.
The malformed JSON is intentional.
"""

import datetime
import json
from random import Random

from tests.rows import make_asset, count, make_collision, request, parse_utc

BOROUGHS = [
    *["QUEENS"] * 5,
    *["bronx"] * 3,
    "STATEN IS",
    "Staten Island",
    " staten is ",
    " QUEENS ",
    "QUEENS\xa0",
    "élm  o'hare-field",
    "",
    None,
]
STREETS = ["ELM STREET"] * 8 + [
    " elm  street ",
    "Éclair Road",
    "ZED LANE",
    "",
    " ",
    None,
]
PLACES = [
    *[(f"{40.7 + 0.0006 * step:.4f}", "-73.9") for step in range(8)] * 3,
    ("40.7", "-73.9011"),
    ("40.7", "-73.9012"),
    ("40.75", "-73.75"),
    ("-10", "179.9998"),
    ("-10", "-179.9998"),
    ("90", "10"),
    ("89.9995", "-170"),
    ("0", "0"),
    ("0", "1e-4"),
    ("91", "0"),
    ("1e300", "NaN"),
    (None, "-73.9"),
]
HOURS = [0, 0, 1, 2, 4, 6, 12, 24, 168, 170, 720, 726, 1440, 8760, 8784]
COUNTS = ["0", "0", "1", "2", "3.9", "-1", " 2 ", "2147483647", "two", "", None]
NOTES = [
    "Mended.",
    "mended.  Mended. Mended.",
    "Visit 1: Nobody home!\r\nVisit 2: Mended at 10:30 for 2.50.",
    "Who knows? " + " ".join(f"Door {letter} was shut." for letter in "ABCDEFGHIJKL"),
    "Nothing amiss. " * 300 + "Café closed",
    " \n ",
    "",
    None,
]
VEHICLES = ["Car", "car ", "Bicycle", "Éco  van", "", None]


def make_edge_case_tables(seed=0):
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    requests = [_make_request(rng, row_id) for row_id in range(900)]
    requests += [
        _make_sparse_series_request(rng, row_id) for row_id in range(900, 1_000)
    ]
    rng.shuffle(requests)
    initial_requests = requests[:800]
    updates = requests[800:]
    crashes = [_make_crash(rng, row_id) for row_id in range(900)]
    counts = _make_traffic_counts(rng) + _make_multi_year_counts(rng)
    pulls, pages = _make_downloads(rng)
    return {
        "service_requests": initial_requests
        + initial_requests[:30]
        + _make_fault_reports(Random(seed)),
        "request_updates": updates + updates[:10] + initial_requests[:40],
        "traffic_counts": counts + counts[:50],
        "collisions": crashes + crashes[:30],
        "infrastructure_assets": _make_assets(Random(seed)),
        "asset_readings": _make_meter_readings(Random(seed)),
        "landing_lines": _make_raw_lines(rng, initial_requests, counts, crashes),
        "feed_pulls": pulls,
        "feed_pages": pages,
        "borough_population": [
            {"borough": name, "population": population}
            for name, population in (
                ("Queens", 1600),
                ("Bronx", 0),
                ("Staten Island", 7),
                ("X", 1),
            )
        ],
        "zip_areas": _make_zip_areas(),
    }


def _random_timestamp(rng, base="2023-01-01T22:00:00"):
    timestamp = parse_utc(base) + datetime.timedelta(hours=rng.choice(HOURS))
    text = timestamp.strftime("%Y-%m-%dT%H:%M:%S")
    suffixes = ["", "", "", "", ".000001", ".9999999", "Z", "+02:00", " "]
    edge_cases = [
        text[:10],
        text[:16],
        "1969-12-31T23:59:59.5",
        "2023-02-30",
        "12:30",
        "",
        None,
    ]
    return (
        text + rng.choice(suffixes) if rng.random() < 0.85 else rng.choice(edge_cases)
    )


def _make_request(rng, row_id):
    latitude, longitude = rng.choice(PLACES)
    closed_dates = [
        _random_timestamp(rng),
        _random_timestamp(rng, "2023-01-02T04:00:00"),
        None,
        "1900-01-01",
        "2099-12-31",
    ]
    return request(
        row_id,
        unique_key=rng.choice([str(row_id)] * 8 + [str(row_id % 40), "busy", "", None]),
        created_date=_random_timestamp(rng),
        closed_date=rng.choices(closed_dates, [4, 4, 2, 1, 1])[0],
        agency=rng.choice(["ROADS", "ROADS", "roads", "PARKS", None]),
        complaint_type=rng.choice(["Pothole"] * 5 + ["pothole ", "Café", "", None]),
        status=rng.choice(["Open", "Open", "Closed", None]),
        borough=rng.choice(BOROUGHS),
        latitude=latitude,
        longitude=longitude,
        zip_code=rng.choice(["00001", "00001", " 00002-0417", "2", "N/A", "", None]),
        incident_address=rng.choice(STREETS),
        resolution_description=rng.choice(NOTES),
        published_at=parse_utc("2023-01-01T22:00:00")
        + datetime.timedelta(hours=rng.choice(HOURS)),
    )


def _make_sparse_series_request(rng, row_id):
    """Build one request in a sparse 16-month series, published early, on time or late."""
    created_at = parse_utc("2024-01-01") - datetime.timedelta(days=5 * (row_id % 100))
    delay = datetime.timedelta(days=rng.choice([-3, 0, 0, 1, 2, 20, 90, 91]))
    return _make_request(rng, row_id) | {
        "created_date": created_at.isoformat(),
        "published_at": min(created_at + delay, parse_utc("2024-01-02")),
    }


def _make_fault_reports(rng):
    fault_types = ["Lamp Out", " lamp  out", "SIGNAL FAULT", "Burst Pipe"]
    return [
        _make_request(rng, row_id) | {"complaint_type": rng.choice(fault_types)}
        for row_id in range(1_000, 1_120)
    ]


def _make_assets(rng):
    dates = [
        "1985-05-05",
        "2022-01-02",
        "2023-01-01",
        "2023-01-02T00:00",
        "2024-01-01",
        "x",
        None,
    ]
    return [
        make_asset(
            asset_id,
            kind=rng.choice(
                ["Lamp", "lamp ", "Signal", " SIGNAL", "Main", "Other", None]
            ),
            installed_date=rng.choice(dates),
            retired_date=rng.choice(dates + [None] * 7),
            **dict(zip(("latitude", "longitude"), rng.choice(PLACES))),
        )
        for asset_id in range(200)
    ]


def _make_meter_readings(rng):
    rows = [
        {
            "row_id": row_id,
            "asset_id": rng.randint(-1, 12),
            "reading_date": rng.choice([f"2024-02-{rng.randint(10, 30)}"] * 9 + [None]),
            "usage": rng.choice(COUNTS + ["10", "11", "15"] * 5),
        }
        for row_id in range(600)
    ]
    return rows + rows[:20]


def _make_crash(rng, row_id):
    latitude, longitude = rng.choice(PLACES)
    contributing_factors = ["Too fast", "TOO  FAST ", "Not stated", "Low sun", "", None]
    return make_collision(
        row_id,
        collision_id=rng.choice([str(row_id)] * 8 + [str(row_id % 40), "", None]),
        crash_date=rng.choice([_random_timestamp(rng)] * 9 + ["2023-01-02 nonsense"]),
        crash_time=rng.choice(
            ["22:00", "22:00", "22:01", "0:00", "4:00", "24:00", "7:5", None]
        ),
        borough=rng.choice(BOROUGHS),
        latitude=latitude,
        longitude=longitude,
        on_street_name=rng.choice(STREETS),
        cross_street_name=rng.choice(STREETS),
        number_of_persons_injured=rng.choice(COUNTS),
        number_of_persons_killed=rng.choice([None, None, None, "1"]),
        contributing_factor_vehicle_1=rng.choice(contributing_factors),
        contributing_factor_vehicle_2=rng.choice(contributing_factors),
        vehicle_type_code1=rng.choice(VEHICLES),
        vehicle_type_code2=rng.choice(VEHICLES),
        zip_code=rng.choice(["00001", "00002", "00009", None]),
    )


def _make_traffic_counts(rng):
    rows = []
    start_dates = {
        "a": "2023-12-30",
        "b": "1969-12-30",
        "07": "2024-02-27",
        "7": "2023-01-01",
    }
    for counter_id, start_date in {**start_dates, None: "2023-01-01"}.items():
        timestamp, zeros_left = parse_utc(start_date), 0
        for _ in range(330):
            step = rng.choices(
                [0, 1, 2, 4, 5, 9, 10, 300], [9, 170, 2, 1, 1, 1, 1, 0.3]
            )[0]
            timestamp += datetime.timedelta(minutes=15 * step)
            zeros_left = (
                zeros_left - 1
                if zeros_left
                else rng.choices([0, 7, 8, 12], [60, 1, 1, 1])[0]
            )
            volume = (
                0 if zeros_left else rng.choices([10, 11, 17, 900], [10, 10, 2, 1])[0]
            )
            row = count(
                timestamp,
                volume,
                id=counter_id,
                boro=rng.choice(BOROUGHS),
                street=rng.choice(STREETS),
            )
            if rng.random() < 0.06:
                field = rng.choice(["vol", "vol", "m", "d", "hh", "mm"])
                row[field] = rng.choice([*COUNTS, "13", "24", "31", "100"])
            rows.append(row)
    return rows + [
        count("2023-01-01", 5, yr=year) for year in ("0", "10000", "n/a", None)
    ]


def _make_multi_year_counts(rng):
    """Generate segment counts in both directions across several years, with a one-year gap."""
    return [
        count(
            f"{rng.choice([2020, 2022, 2023, 2024])}-03-{rng.randint(10, 16)}"
            f"T{rng.choice(['05', '06', '09', '16', '19'])}:{rng.choice(['00', '45'])}",
            rng.choice([0, 9, 11, 30, 2**31 - 1] if segment_id == "2" else [9, 11]),
            id=f"block {segment_id}",
            boro=rng.choice(["Queens", "queens ", "STATEN IS", None]),
            segmentid=segment_id,
            direction=rng.choice(["NB", "nb ", "SB", "SB", "EB", "WB", "up", None]),
        )
        for segment_id in ["1", " 1", "2", "2", "", None] * 70
    ]


def _make_raw_lines(rng, requests, counts, crashes):
    headers = {
        "row_id": "Row ID",
        "created_date": "CREATED DATE",
        "zip_code": "Incident Zip",
    }
    export_rows = [
        {
            headers.get(name, name.replace("_", " ").title()): value
            for name, value in row.items()
        }
        for row in requests
    ]
    feeds = {
        "requests": requests,
        "traffic": counts,
        "collisions": crashes,
        "requests_export": export_rows,
        "Traffic": counts,
    }
    lines = []
    for feed, rows in feeds.items():
        for row in rows[:150]:
            payload = json.dumps(row, default=str, ensure_ascii=rng.random() < 0.5)
            edge_cases = [
                payload[:-9],
                payload + " x",
                payload + payload,
                f"[{payload}]",
                payload.replace('"', "'"),
            ]
            edge_cases += [
                f" {payload}\t",
                "{}",
                '{"row_id": "7", "vol": 12, "yr": 2023}',
            ]
            edge_cases += ["null", "7", "", " "]
            lines.append(
                {
                    "line_id": len(lines),
                    "feed": feed,
                    "file_name": rng.choice(["one.jsonl", "two/é.jsonl"]),
                    "raw_line": (
                        payload if rng.random() < 0.7 else rng.choice(edge_cases)
                    ),
                }
            )
    return lines + [
        {"line_id": -1, "feed": "traffic", "file_name": "blank", "raw_line": " "}
    ]


def _make_downloads(rng):
    pulls, pages = [], []
    for pull_id in range(150):
        page_size = rng.choice([1, 2, 3, 3, 3, 3, 0, -1])
        pulls.append(
            {
                "pull_id": pull_id,
                "feed": rng.choice(
                    ["requests", "traffic", "collisions"] * 3 + ["Traffic"]
                ),
                "row_limit": rng.choice([1, 3, 4, 6, 7, 2**31 - 1, 2**31 - 1, 0]),
                "page_size": page_size,
            }
        )
        offsets = [page_index * page_size for page_index in range(-1, 5)] * 2 + [1]
        for offset in rng.sample(offsets, 10):
            num_records = max(0, page_size + rng.choice([0] * 8 + [1, -1, -3]))
            records = [
                {"unique_key": 5, "id": "o'é\"\n", "collision_id": str(len(pages))},
                {},
            ]
            payload = json.dumps(rng.choices(records, [5, 1], k=num_records), indent=1)
            edge_cases = [
                payload[:-1],
                payload + "]",
                "[1]",
                "[null]",
                '["{}"]',
                "[[]]",
                "{}",
                "",
                None,
            ]
            pages.append(
                {
                    "page_id": len(pages),
                    "pull_id": rng.choice([pull_id] * 20 + [-1]),
                    "page_offset": offset,
                    "http_status": rng.choice([200] * 12 + [503, None]),
                    "body": payload if rng.random() < 0.85 else rng.choice(edge_cases),
                }
            )
    return pulls, pages


def _make_zip_areas():
    polygons = {
        "00002": [(40.69, -73.9), (40.69, -73.8), (40.71, -73.8), (40.71, -73.9)],
        "00001": [
            (40.69, -74.0),
            (40.69, -73.9),
            (40.702, -73.9),
            (40.695, -73.901),
            (40.71, -74),
        ],
        "00003": [(40.75, -73.75), (40.8, -73.75), (40.8, -73.7)],
        "00004": [(-60.0, 0.0), (-60.0, 180.0), (20.0, 180.0)],
        "00000": [(40.0, -73.9), (41.0, -73.9)],
        "0000a": [(80.0, -180.0), (80.0, 180.0), (None, 180.0), (90.0, -180.0)],
        "0000b": [],
    }
    return [
        {
            "zip_code": zip_code,
            "borough": f"Borough {zip_code[-1]}",
            "population": [100, 0, None][i % 3],
            "boundary": [{"latitude": lat, "longitude": lon} for lat, lon in vertices],
        }
        for i, (zip_code, vertices) in enumerate(polygons.items())
    ]
