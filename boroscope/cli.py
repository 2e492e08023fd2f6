"""City operations analytics: download or ingest the feeds, run the report, or run any query."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from boroscope import catalog
from boroscope.collisions.severity import CENSUS_POPULATION
from boroscope.operators.columns import SchemaError
from boroscope.plans.from_source import run_report_from_source
from boroscope.plans.reports import ReportSettings, validate_feed_names, run_city_report
from boroscope.session import MODE_SETTINGS, get_or_create_session
from boroscope.sources import files
from boroscope.sources.cache import FeedCache
from boroscope.sources.endpoint import PAGE_SIZE, Endpoint, download, create_pulls
from boroscope.sources.feeds import FEEDS
from boroscope.sources.landing import LandingFolder
from boroscope.sources.paged import FAILED, REJECTED, DownloadStore
from boroscope.sources.store import Table
from boroscope.sources.tables import CACHE_FOLDER
from boroscope.streaming.ingest import LandingIngest

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "BOROSCOPE_APP_TOKEN"
_LANDING_HELP = "folder of JSON lines: FEED/ or FEED.jsonl"


class DownloadError(RuntimeError):
    """Raised when a download stops before reaching the end of its source or its row limit."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.run(
            get_or_create_session(options.mode, dict(options.conf)), options
        )
    except (AnalysisException, DownloadError, FileNotFoundError, SchemaError) as exc:
        log.error("%s", exc)
        return 1


def _build_endpoints(options: argparse.Namespace) -> dict[str, Endpoint]:
    return {
        feed: Endpoint(url, os.environ.get(TOKEN_ENV_VAR))
        for feed, url in options.sources
    }


def _plan_downloads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return create_pulls(
        spark,
        _build_endpoints(options),
        options.row_limit,
        options.page_size,
        options.edition,
    )


def _fetch(
    downloads: DownloadStore, options: argparse.Namespace, pulls: DataFrame
) -> None:
    progress_df = download(
        downloads, pulls, _build_endpoints(options), options.connections
    )
    progress_df.show(truncate=False)
    if not progress_df.filter(col("state").isin(FAILED, REJECTED)).isEmpty():
        raise DownloadError(
            "Not every pull has finished; run the same command again to resume"
        )


def _run_download(spark: SparkSession, options: argparse.Namespace) -> int:
    _fetch(
        DownloadStore(spark, options.downloads),
        options,
        _plan_downloads(spark, options),
    )
    return 0


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    job = LandingIngest(spark, options.work)
    job.start(
        LandingFolder(spark, options.landing).arrivals(), options.interval
    ).awaitTermination()
    job.result().orderBy(desc("corrupt_rows"), "feed", "file_name").show(truncate=False)
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.sources and options.landing:
        log.error("The feeds come either from sources or from --landing")
        return 2
    landing = None
    if options.downloads or options.sources:
        landing = DownloadStore(
            spark, options.downloads or files.join(options.output, "downloads")
        )
    elif options.landing:
        landing = LandingFolder(spark, options.landing)
    cache_dir = options.cache or files.join(options.output, CACHE_FOLDER)
    cache = FeedCache(spark, cache_dir, landing, options.data, options.infer_schemas)
    feeds = validate_feed_names(options.feeds or dict(options.sources) or FEEDS)
    fetch = partial(_fetch, landing, options)

    if options.refresh and options.sources:
        fetch(_plan_downloads(spark, options))
    for feed in feeds:
        if options.refresh and not cache.is_delivered(feed):
            cache.refresh(feed)

    population = dict(options.population) or CENSUS_POPULATION
    settings = ReportSettings(options.top_types, options.min_collisions, population)
    run_report = run_city_report
    if options.sources:
        run_report = partial(
            run_report_from_source, _plan_downloads(spark, options), fetch, landing
        )
    run_report(cache, options.output, feeds, settings).show(truncate=False)
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = catalog.queries()[options.name]
    is_stateful = "work_dir" in inspect.signature(query).parameters
    if options.work and not is_stateful:
        log.error("%s keeps nothing between runs, so it takes no --work", options.name)
        return 2
    result_df = query(
        spark, options.data, **({"work_dir": options.work} if options.work else {})
    )
    if options.output:
        result_df = Table(spark, options.output).replace(result_df)
    result_df.show(options.rows, truncate=False)
    return 0


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _parse_source(text: str) -> tuple[str, str]:
    feed, url = _parse_key_value(text)
    if feed not in FEEDS:
        raise argparse.ArgumentTypeError(
            f"unknown feed {feed!r}; known feeds: {', '.join(FEEDS)}"
        )
    return feed, url


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a number above 0, got {text!r}")
    return int(text)


def _parse_population(text: str) -> tuple[str, int]:
    borough, population = _parse_key_value(text)
    return borough, _parse_positive_int(population)


def _add_source_arguments(parser: argparse.ArgumentParser, how_many: str) -> None:
    add = parser.add_argument
    add(
        "sources",
        type=_parse_source,
        nargs=how_many,
        metavar="FEED=URL",
        help="a paged JSON source",
    )
    add(
        "--row-limit",
        type=_parse_positive_int,
        help="most records to take of each feed (default: all)",
    )
    add("--page-size", type=_parse_positive_int, default=PAGE_SIZE)
    add("--connections", type=_parse_positive_int, default=8, help="requests at a time")
    add("--edition", default="", help="any new word orders the feeds afresh")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boroscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--mode", choices=list(MODE_SETTINGS), default="local")
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="SETTING=VALUE",
        )
        return subparser

    download_parser = add_command(
        "download", _run_download, "pull feeds from paged sources; run again to resume"
    )
    _add_source_arguments(download_parser, how_many="+")
    download_parser.add_argument(
        "--downloads", required=True, help="folder for pages, progress and records"
    )

    ingest_parser = add_command(
        "ingest", _run_ingest, "add the landing files that are new to the feeds' caches"
    )
    ingest_parser.add_argument("--landing", required=True, help=_LANDING_HELP)
    ingest_parser.add_argument(
        "--work", required=True, help="folder for caches, quarantine and progress"
    )
    ingest_parser.add_argument(
        "--interval", help="keep running, and look this often, such as '1 minute'"
    )

    report_parser = add_command(
        "report", _report, "load, clean and analyse feeds; run again to resume"
    )
    _add_source_arguments(report_parser, how_many="*")
    report_parser.add_argument(
        "--output", required=True, help="folder for the clean tables and results"
    )
    report_parser.add_argument(
        "--feeds",
        nargs="+",
        choices=list(FEEDS),
        help="default: those with a source, or else all",
    )
    report_parser.add_argument(
        "--data", help="folder of feeds that are delivered as Parquet tables"
    )
    input_group = report_parser.add_mutually_exclusive_group()
    input_group.add_argument("--landing", help=_LANDING_HELP)
    input_group.add_argument(
        "--downloads", help="folder of downloads (with sources: OUTPUT/downloads)"
    )
    report_parser.add_argument(
        "--cache", help="folder for the Parquet caches (default: OUTPUT/cache)"
    )
    report_parser.add_argument(
        "--refresh", action="store_true", help="rebuild the caches first"
    )
    report_parser.add_argument(
        "--infer-schemas",
        action="store_true",
        help="cache all fields, not just the declared ones",
    )
    report_parser.add_argument(
        "--top-types", type=_parse_positive_int, default=ReportSettings.top_types
    )
    report_parser.add_argument(
        "--min-collisions",
        type=_parse_positive_int,
        default=ReportSettings.min_collisions,
    )
    report_parser.add_argument(
        "--population",
        type=_parse_population,
        nargs="+",
        default=[],
        metavar="BOROUGH=RESIDENTS",
        help="for the safety index (default: the 2020 census)",
    )

    query_parser = add_command("query", _run_query, "run one of the ready-made queries")
    query_parser.add_argument("name", choices=list(catalog.queries()), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of raw tables, or a report's output"
    )
    query_parser.add_argument("--output", help="folder in which to store the result")
    query_parser.add_argument(
        "--work", help="folder in which a job keeps its tables, and resumes from"
    )
    query_parser.add_argument(
        "--rows", type=_parse_positive_int, default=20, help="how many rows to show"
    )
    return parser
