"""Reliability metrics for the paginated sources."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, xxhash64

from boroscope.sources.paged import with_page_size


def summarise_response_outcomes(
    pulls_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Count response errors and page outcomes per feed.

    A page is *recovered* if its first response was unusable but a retry succeeded, which measures
    the benefit of retries, and *lost* if no response was usable. It is *shifting* if its usable
    responses differ: the source changed during pagination, so a pull can miss or duplicate records.
    Responses to unknown pulls are grouped under a null feed.
    """
    status = col("http_status")
    is_usable = isnotnull("size")
    is_ok = status == HTTPStatus.OK.value
    is_throttled = status == HTTPStatus.TOO_MANY_REQUESTS.value
    body_hash = col("content")
    first_usable_id = F.min(when(is_usable, col("page_id")))
    page_metrics = {
        "answers": count("*"),
        "malformed": count_if(is_ok & ~is_usable),
        "throttled": count_if(is_throttled),
        "timeouts": count_if(status.isNull()),
        "other_errors": count_if(~is_ok & ~is_throttled),
        "pages": lit(1),
        "recovered_pages": when(first_usable_id > F.min("page_id"), 1).otherwise(0),
        "lost_pages": when(first_usable_id.isNull(), 1).otherwise(0),
        "shifting_pages": when(F.min(body_hash) != F.max(body_hash), 1).otherwise(0),
    }
    totals = [F.sum(name).alias(name) for name in page_metrics]
    return (
        with_page_size(responses_df)
        .withColumn("content", when(is_usable, xxhash64("body")))
        .groupBy("pull_id", "page_offset")
        .agg(*(metric.alias(name) for name, metric in page_metrics.items()))
        .groupBy("pull_id")
        .agg(*totals)
        .join(pulls_df.select("pull_id", "feed"), "pull_id", "left")
        .groupBy("feed")
        .agg(*totals)
    )
