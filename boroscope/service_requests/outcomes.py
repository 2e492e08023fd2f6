"""Request outcomes derived from agencies' resolution descriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    avg,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

from boroscope.functions.text import normalize_name
from boroscope.operators.ranking import top_n_per_group
from boroscope.service_requests.resolution import effective_closed_date


def top_resolution_sentences(requests: DataFrame, n: int = 10) -> DataFrame:
    """Return each agency's top ``n`` sentences, with share of descriptions and mean hours to close.

    Descriptions are built from boilerplate sentences, which distinguish repairs from visits that
    found nothing even though both have a closed status. ``requests`` must be clean and include
    ``resolution_description``. Only requests with a non-placeholder closing date are counted, with
    no cap on resolution time; negative durations are excluded from the mean. Descriptions are split
    within their partitions, so only sentence counts are shuffled.
    """
    description = col("resolution_description")
    hours = col("resolution_hours")
    # Prepend a null sentence to every description: its row ranks first and holds the agency total.
    sentences = array_prepend(_extract_sentences(description), lit(None))
    counts = (
        requests.filter(description.isNotNull() & effective_closed_date().isNotNull())
        .withColumn("sentence", explode(sentences))
        .groupBy("agency", "sentence")
        .agg(
            count("*").alias("requests"),
            avg(when(hours >= 0, hours)).alias("avg_hours"),
        )
    )
    share = col("requests") / F.max("requests").over(Window.partitionBy("agency"))
    return (
        top_n_per_group(counts, ["agency"], [desc("requests"), "sentence"], n + 1)
        .select(
            "agency",
            (col("position") - 1).alias("position"),
            "sentence",
            "requests",
            share.alias("share"),
            "avg_hours",
        )
        .filter(isnotnull("sentence"))
    )


def _extract_sentences(description: Column) -> Column:
    """Return distinct normalized sentences, masking numbers as ``#`` and dropping ``Headings:``."""
    segments = split(
        regexp_replace(description, r"\d+", "#"), r"(?<=[.!?:])\s+|[\r\n]+"
    )
    sentences = transform(segments, lambda segment: normalize_name(segment))
    return array_distinct(F.filter(sentences, lambda sentence: ~sentence.endswith(":")))
