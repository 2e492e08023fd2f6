"""Cluster service requests that report the same incident."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_micros, when

from boroscope.functions.geo import has_valid_coordinates
from boroscope.functions.utc import MICROS_PER_HOUR
from boroscope.operators.proximity import cluster_events
from boroscope.workspace import materialize


def group_incidents(
    requests: DataFrame, max_metres: float = 100, max_hours: int = 6
) -> DataFrame:
    """Assign each clean request an incident ID (the incident's smallest ``row_id``) and size.

    Requests of the same type are linked if they are at most ``max_metres`` and ``max_hours`` apart,
    and each connected component is an incident. A request without valid coordinates or a complaint
    type forms its own incident.
    """
    events = materialize(
        requests.select(
            col("row_id").alias("id"),
            when(has_valid_coordinates(), col("complaint_type")).alias("kind"),
            unix_micros("created_date").alias("at"),
            "latitude",
            "longitude",
        )
    )
    clustered = cluster_events(
        events.filter(isnotnull("kind")), max_metres, max_hours * MICROS_PER_HOUR
    )
    singletons = events.filter(isnull("kind")).select("id", "id", lit(1))
    return clustered.union(singletons).toDF("row_id", "incident_id", "incident_size")
