"""Definitions and schemas of a city's open-data feeds."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

from boroscope.operators.dedupe import VERSION_COLUMN


def record_schema(fields: Iterable[str]) -> StructType:
    """Build a raw record schema: the version column is a long and all others are strings."""
    return StructType(
        [
            StructField(name, LongType() if name == VERSION_COLUMN else StringType())
            for name in fields
        ]
    )


@dataclass(frozen=True)
class Feed:
    """A published dataset, with its table name, key column and fields."""

    name: str
    table: str
    key: str
    fields: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The declared schema of the feed's records."""
        return record_schema(self.fields)


REQUESTS = Feed(
    name="requests",
    table="service_requests",
    key="unique_key",
    fields=(
        "row_id",
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "complaint_type",
        "descriptor",
        "status",
        "borough",
        "latitude",
        "longitude",
        "city",
        "zip_code",
        "incident_address",
        "channel",
        "resolution_description",
    ),
)

TRAFFIC = Feed(
    name="traffic",
    table="traffic_counts",
    key="id",
    fields=(
        "id",
        "yr",
        "m",
        "d",
        "hh",
        "mm",
        "vol",
        "boro",
        "direction",
        "fromst",
        "tost",
        "street",
        "segmentid",
    ),
)

COLLISIONS = Feed(
    name="collisions",
    table="collisions",
    key="collision_id",
    fields=(
        "row_id",
        "collision_id",
        "crash_date",
        "crash_time",
        "borough",
        "zip_code",
        "latitude",
        "longitude",
        "on_street_name",
        "cross_street_name",
        "number_of_persons_injured",
        "number_of_persons_killed",
        "contributing_factor_vehicle_1",
        "contributing_factor_vehicle_2",
        "vehicle_type_code1",
        "vehicle_type_code2",
    ),
)

FEEDS = {feed.name: feed for feed in (REQUESTS, TRAFFIC, COLLISIONS)}


def get_feed(name: str) -> Feed:
    """Look up a feed by name."""
    if name not in FEEDS:
        raise ValueError(f"Unknown feed {name!r}; known feeds: {', '.join(FEEDS)}")
    return FEEDS[name]
