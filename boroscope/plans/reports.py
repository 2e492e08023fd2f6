"""City report pipeline: load, clean and analyse the selected feeds, and write every table.

Each table is labelled with a fingerprint of its inputs. A run skips tables whose label already
matches, so an interrupted run resumes where it stopped and changed input always triggers a
rebuild.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from boroscope.collisions import hotspots, severity
from boroscope.functions.arithmetic import sum_or_zero
from boroscope.plans.clean_tables import CLEANERS, clean_table_name, write_clean_table
from boroscope.service_requests import volume as request_volume
from boroscope.sources import files
from boroscope.sources.cache import FeedCache
from boroscope.sources.feeds import COLLISIONS, FEEDS, REQUESTS, TRAFFIC, get_feed
from boroscope.sources.store import Table
from boroscope.sources.tables import create_population_df
from boroscope.traffic import volume as traffic_volume
from boroscope.workspace import ObservedMetrics, run_concurrently

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration.

    A landed feed fails validation if a checked field is missing from every record, since all its
    rows would be rejected. With ``allow_absent_fields`` it produces empty tables instead.
    """

    top_types: int = 15
    min_collisions: int = 50
    population: Mapping[str, int] = field(
        default_factory=severity.CENSUS_POPULATION.copy
    )
    allow_absent_fields: bool = field(default=False, repr=False)


@dataclass(frozen=True)
class StoredTable:
    """A stored table and its row count. For a result table, ``total`` sums its main metric."""

    rows: DataFrame
    row_count: int
    total: int | None = None


@dataclass(frozen=True)
class _ResultSpec:
    """A result derived from a clean table. If ``preview_order`` is set, a preview is logged."""

    name: str
    figure: str
    analyse: Callable[[DataFrame], DataFrame]
    preview_order: tuple = ()


def _get_result_specs(
    spark: SparkSession, feed_name: str, settings: ReportSettings
) -> list[_ResultSpec]:
    def compute_safety_index(df: DataFrame) -> DataFrame:
        return severity.safety_index(
            df, create_population_df(spark, settings.population)
        )

    return {
        REQUESTS.name: [
            _ResultSpec(
                "complaint_volume_by_borough",
                "total_complaints",
                request_volume.volume_by_borough,
            ),
            _ResultSpec(
                "monthly_complaint_trend", "count", request_volume.monthly_trend
            ),
            _ResultSpec(
                "hourly_complaint_heatmap", "count", request_volume.hourly_heatmap
            ),
            _ResultSpec(
                "top_complaint_types",
                "count",
                partial(request_volume.top_types, n=settings.top_types),
                (desc("count"), "complaint_type"),
            ),
        ],
        TRAFFIC.name: [
            _ResultSpec(
                "peak_traffic_hours", "total_volume", traffic_volume.peak_hours
            ),
            _ResultSpec(
                "traffic_by_borough_hour",
                "total_volume",
                traffic_volume.volume_by_borough_and_hour,
                ("borough", "hour"),
            ),
        ],
        COLLISIONS.name: [
            _ResultSpec(
                "collision_severity_by_borough",
                "total_collisions",
                severity.summarize_severity_by_borough,
            ),
            _ResultSpec(
                "borough_safety_index",
                "total_collisions",
                compute_safety_index,
                (desc("collisions_per_100k"), "borough"),
            ),
            _ResultSpec(
                "hotspot_corridors",
                "collisions",
                partial(
                    hotspots.rank_corridors, min_collisions=settings.min_collisions
                ),
                (desc("collisions"), "borough", "on_street_name"),
            ),
        ],
    }[feed_name]


def run_feed_report(
    cache: FeedCache,
    feed_name: str,
    output_dir: str,
    settings: ReportSettings | None = None,
) -> dict[str, StoredTable]:
    """Write a feed's clean table and result tables to ``output_dir`` and return them by name.

    The feed is parsed and deduplicated once, and every result derives from the stored clean table.
    """
    spark, settings = cache.spark, settings or ReportSettings()
    raw_df = cache.load(feed_name)
    fingerprint = cache.fingerprint(feed_name)

    clean_name = clean_table_name(feed_name)
    clean_table = Table(spark, files.join(output_dir, clean_name))
    if clean_table.is_labelled(fingerprint):
        log.info("%s is up to date", clean_name)
        clean_df = clean_table.read()
        stored_clean = StoredTable(clean_df, clean_df.count())
    else:
        if not (settings.allow_absent_fields or cache.is_delivered(feed_name)):
            CLEANERS[feed_name].require_checked_fields(raw_df)
        cleaning_result = write_clean_table(
            CLEANERS[feed_name], raw_df, clean_table, fingerprint
        )
        stored_clean = StoredTable(cleaning_result.rows, cleaning_result.clean_count)

    def load_or_build_result(spec: _ResultSpec) -> tuple[str, StoredTable]:
        table = Table(spark, files.join(output_dir, spec.name))
        label = files.digest(fingerprint, settings)
        metrics = {"row_count": count("*"), "total": sum_or_zero(spec.figure)}
        if table.is_labelled(label):
            existing_df = table.read()
            result = StoredTable(
                existing_df, *existing_df.agg(*metrics.values()).first()
            )
        else:
            observed = ObservedMetrics(spec.analyse(stored_clean.rows), **metrics)
            result = StoredTable(
                table.replace(observed.rows, label), **observed.result()
            )
        if spec.preview_order:
            _log_preview(spec.name, result.rows.orderBy(*spec.preview_order))
        return spec.name, result

    results = run_concurrently(
        spark, load_or_build_result, _get_result_specs(spark, feed_name, settings)
    )
    return {clean_name: stored_clean} | dict(results)


def run_city_report(
    cache: FeedCache,
    output_dir: str,
    feed_names: Iterable[str] = tuple(FEEDS),
    settings: ReportSettings | None = None,
) -> DataFrame:
    """Call ``run_feed_report`` for each feed; return ``feed``, ``table_name`` and ``row_count``."""
    feeds = validate_feed_names(feed_names)
    run_feed = partial(run_feed_report, cache, output_dir=output_dir, settings=settings)
    tables_by_feed = dict(zip(feeds, run_concurrently(cache.spark, run_feed, feeds)))
    return build_manifest(cache.spark, tables_by_feed).drop("total")


def validate_feed_names(feed_names: Iterable[str]) -> list[str]:
    """Return the deduplicated feed names. Raise if there are none or any is unknown."""
    unique_names = [get_feed(name).name for name in dict.fromkeys(feed_names)]
    if not unique_names:
        raise ValueError(f"Choose at least one of the feeds {', '.join(FEEDS)}")
    return unique_names


def build_manifest(
    spark: SparkSession, tables_by_feed: Mapping[str, Mapping[str, StoredTable]]
) -> DataFrame:
    """Return ``feed``, ``table_name`` and the recorded ``row_count`` and ``total`` per table."""
    rows = [
        {
            "feed": feed,
            "table_name": name,
            "row_count": table.row_count,
            "total": table.total,
        }
        for feed, feed_tables in tables_by_feed.items()
        for name, table in feed_tables.items()
    ]
    schema = {
        "feed": "string",
        "table_name": "string",
        "row_count": "int64",
        "total": "int64",
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(schema)))


def _log_preview(name: str, sorted_df: DataFrame) -> None:
    lines = [
        sorted_df.columns,
        *(list(map(str, row)) for row in sorted_df.take(PREVIEW_ROWS)),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    text = "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)
    log.info("%s, first rows:\n%s", name, text)
