"""Builders for raw test rows. All names, places and events in the tests are fictional."""

import datetime
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from boroscope.sources.feeds import COLLISIONS, REQUESTS, TRAFFIC

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def _get_raw_fields(feed):
    return [
        (name, pa.int64() if name == "row_id" else pa.string()) for name in feed.fields
    ]


_COORDINATE_TYPE = pa.struct({"latitude": pa.float64(), "longitude": pa.float64()})
SCHEMAS = {
    "service_requests": pa.schema(
        [*_get_raw_fields(REQUESTS), ("published_at", _UTC_TIMESTAMP)]
    ),
    "request_updates": pa.schema(
        [*_get_raw_fields(REQUESTS), ("published_at", _UTC_TIMESTAMP)]
    ),
    "traffic_counts": pa.schema(_get_raw_fields(TRAFFIC)),
    "collisions": pa.schema(_get_raw_fields(COLLISIONS)),
    "landing_lines": pa.schema(
        {
            "line_id": "int64",
            "feed": "string",
            "file_name": "string",
            "raw_line": "string",
        }
    ),
    "feed_pulls": pa.schema(
        {
            "pull_id": "int64",
            "feed": "string",
            "row_limit": "int32",
            "page_size": "int32",
        }
    ),
    "feed_pages": pa.schema(
        {
            "page_id": "int64",
            "pull_id": "int64",
            "page_offset": "int64",
            "http_status": "int32",
            "body": "string",
        }
    ),
    "infrastructure_assets": pa.schema(
        {
            "asset_id": "int64",
            "kind": "string",
            "latitude": "string",
            "longitude": "string",
        }
        | {"installed_date": "string", "retired_date": "string"}
    ),
    "asset_readings": pa.schema(
        {
            "row_id": "int64",
            "asset_id": "int64",
            "reading_date": "string",
            "usage": "string",
        }
    ),
    "borough_population": pa.schema({"borough": "string", "population": "int64"}),
    "zip_areas": pa.schema(
        {
            "zip_code": "string",
            "borough": "string",
            "population": "int64",
            "boundary": pa.list_(_COORDINATE_TYPE),
        }
    ),
}


def parse_utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def request(row_id, **fields):
    return {
        "row_id": row_id,
        "unique_key": f"r{row_id}",
        "created_date": "2024-01-01T10:00:00",
        "agency": "ROADS",
        "complaint_type": "Pothole",
        "borough": "QUEENS",
        "latitude": "40.7",
        "longitude": "-73.9",
        "incident_address": "1 ELM STREET",
        "published_at": parse_utc("2024-01-02"),
        **fields,
    }


def count(slot, vol, **fields):
    ts = parse_utc(slot) if isinstance(slot, str) else slot
    values = {
        "yr": ts.year,
        "m": ts.month,
        "d": ts.day,
        "hh": ts.hour,
        "mm": ts.minute,
        "vol": vol,
    }
    string_values = {name: str(value) for name, value in values.items()}
    return {
        "id": "c1",
        "boro": "Queens",
        "street": "ELM STREET",
        **string_values,
        **fields,
    }


def make_collision(row_id, **fields):
    return {
        "row_id": row_id,
        "collision_id": f"c{row_id}",
        "crash_date": "2024-01-01T00:00:00.000",
        "crash_time": "12:00",
        "borough": "QUEENS",
        "latitude": "40.7",
        "longitude": "-73.9",
        "number_of_persons_injured": "0",
        "number_of_persons_killed": "0",
        **fields,
    }


def make_asset(asset_id, **fields):
    location = {"latitude": "40.7", "longitude": "-73.9"}
    return {"asset_id": asset_id, "kind": "Lamp", **location, **fields}


def create_raw_df(spark, table_name, rows):
    """Create a DataFrame with the given raw table's schema. Omitted fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def write_tables(data_dir, part="part-0", **tables):
    """Write one Parquet part file per table under ``data_dir`` and return that directory."""
    for table_name, rows in tables.items():
        path = Path(data_dir) / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), SCHEMAS[table_name]),
            path / f"{part}.parquet",
        )
    return str(data_dir)


def records(df):
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def great_circle_metres(a, b):
    """Return the haversine distance in metres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def random_point_near(rng, centre, metres):
    """Return a random point within about ``metres`` per axis. Handles poles and the antimeridian."""
    degrees = metres / 111_195
    latitude = centre[0] + rng.uniform(-degrees, degrees)
    if abs(centre[0]) == 90:
        return math.copysign(90 - abs(latitude - centre[0]), latitude), rng.uniform(
            -180, 180
        )
    lon_offset = rng.uniform(-degrees, degrees) / math.cos(math.radians(centre[0]))
    return latitude, (centre[1] + lon_offset + 180) % 360 - 180
