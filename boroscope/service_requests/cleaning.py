"""Cleaning rules for service requests."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, month, year
from pyspark.sql.types import LongType, StructField, StructType

from boroscope.functions.parsing import parse_double, parse_timestamp
from boroscope.functions.text import expand_borough_name
from boroscope.functions.utc import elapsed_hours, utc_date, utc_hour
from boroscope.operators.cleaning import FieldCheck, Cleaner, TypedField
from boroscope.sources.feeds import REQUESTS, record_schema

# Schema of a spreadsheet-style requests export, with its original column headers.
EXPORT_SCHEMA = StructType(
    [
        StructField("Row ID", LongType()),
        *record_schema(
            [
                "Unique Key",
                "CREATED DATE",
                "Closed Date",
                "Agency",
                "Complaint Type",
                "Status",
                "Borough",
                "Latitude",
                "Longitude",
            ]
        ),
    ]
)


class RequestCleaner(Cleaner):
    """Drops rows without a borough or creation time, then keeps each request's latest version.

    Adds ``year``, ``month``, ``day_of_week`` (1 is Sunday) and ``hour`` of creation in UTC, and
    ``resolution_hours``, which is null for an open request and negative if its dates are swapped.
    """

    feed_name = REQUESTS.name
    key = REQUESTS.key
    mandatory = (
        "unique_key",
        "created_date",
        "closed_date",
        "borough",
        "latitude",
        "longitude",
    )
    kept = (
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
    )
    typed = {
        "created_date": TypedField("created_date", parse_timestamp),
        "closed_date": TypedField("closed_date", parse_timestamp),
        "latitude": TypedField("latitude", parse_double),
        "longitude": TypedField("longitude", parse_double),
    }
    checks = (FieldCheck("created_date"), FieldCheck("borough"))
    borough_field = "borough"

    def borough(self, raw: Column) -> Column:
        return expand_borough_name(raw)

    def features(self) -> dict[str, Column]:
        created_day = utc_date("created_date")
        return {
            "year": year(created_day),
            "month": month(created_day),
            "day_of_week": dayofweek(created_day),
            "hour": utc_hour("created_date"),
            "resolution_hours": elapsed_hours("created_date", "closed_date"),
        }


REQUEST_CLEANER = RequestCleaner()
