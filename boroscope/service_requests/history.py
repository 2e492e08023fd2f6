"""Status and agency history of service requests.

All functions take ``deliveries``, DataFrames of raw request versions. If a ``row_id`` appears in
more than one delivery, the row from the first delivery is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from boroscope.functions.text import normalize_name
from boroscope.functions.utc import elapsed_hours
from boroscope.operators.columns import named_struct, union_by_name
from boroscope.operators.ranking import top_n_per_group
from boroscope.operators.sequences import Sequences
from boroscope.workspace import materialize_with_metrics


def build_status_history(*deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status and agency.

    Returns one row per request and ``spell``, a run of consecutive versions with the same status
    and agency. A spell is valid from the publication of its first version until the next one starts.
    """
    is_spell_start = ~col("previous").eqNullSafe(struct("status", "agency"))
    numbered_versions = (
        _get_ordered_versions(deliveries, "status", "agency")
        .with_previous("previous", "status", "agency")
        .with_running_total("number", is_spell_start.cast("int"))
        .rows
    )

    # Also emit the first version of each spell under the previous spell, to supply its valid_to.
    spell_assignments = array(
        named_struct(spell=col("number"), belongs=True),
        named_struct(spell=when(is_spell_start, col("number") - 1), belongs=False),
    )
    is_opening_row = col("belongs") & is_spell_start
    is_closing_row = ~col("belongs")
    return (
        numbered_versions.select("*", inline(spell_assignments))
        .filter(col("spell") > 0)
        .groupBy("unique_key", col("spell").cast("int").alias("spell"))
        .agg(
            F.max(when(is_opening_row, col("status"))).alias("status"),
            F.max(when(is_opening_row, col("agency"))).alias("agency"),
            count_if("belongs").alias("versions"),
            F.max(when(is_opening_row, col("published_at"))).alias("valid_from"),
            F.max(when(is_closing_row, col("published_at"))).alias("valid_to"),
        )
    )


def handoffs(*deliveries: DataFrame) -> DataFrame:
    """Count handoffs between each pair of agencies and compute the mean hours to hand off.

    A handoff is a version whose agency differs from the previous non-null agency, ignoring case and
    whitespace. Frequent handoffs indicate requests that are misrouted when filed.
    """
    return (
        _get_ordered_versions(
            deliveries, "agency", only=normalize_name("agency").isNotNull()
        )
        .with_previous("previous", "agency", "published_at")
        .rows.withColumns(
            {
                "from_agency": normalize_name("previous.agency"),
                "to_agency": normalize_name("agency"),
            }
        )
        .filter(col("from_agency") != col("to_agency"))
        .groupBy("from_agency", "to_agency")
        .agg(
            count("*").alias("handoffs"),
            count_distinct("unique_key").alias("requests"),
            avg(elapsed_hours("previous.published_at", "published_at")).alias(
                "avg_hours"
            ),
        )
    )


def _get_ordered_versions(
    deliveries: Sequence[DataFrame], *columns: str, only: Column | bool = True
) -> Sequences:
    """Return each request's deduplicated versions in order, with ``columns`` and ``published_at``."""
    all_versions = union_by_name(
        raw.filter(isnotnull("unique_key")).select(
            "unique_key",
            "row_id",
            *columns,
            "published_at",
            lit(index).alias("delivery")
        )
        for index, raw in enumerate(deliveries)
    )
    deduplicated = top_n_per_group(all_versions, ["row_id"], ["delivery"], 1).drop(
        "delivery", "position"
    )
    versions, metrics = materialize_with_metrics(
        deduplicated.filter(lit(only)), versions=count("*")
    )
    return Sequences.of(versions, ["unique_key"], ["row_id"], metrics["versions"])
