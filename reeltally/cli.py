"""Command-line interface with one subcommand per job. Paths and URIs must be reachable by Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas
from reeltally.ingest import delivery, flat
from reeltally.ingest.resumable import FILES_PER_STEP, ResumableIngestJob
from reeltally.maintenance import catalog, erasure, layout, ratings, summaries
from reeltally.maintenance.propagation import EditableDashboard
from reeltally.operators.summary import format_summary
from reeltally.plans import build, end_to_end, publish, rebuild
from reeltally.plans.admission import IncrementalLoader
from reeltally.quality.ratings import source_checks
from reeltally.session import build_session
from reeltally.sources.shards import SHARD_PATTERN, read_mixed_shards
from reeltally.sources.tables import Sources, read_table
from reeltally.sources.text import list_files, read_lines
from reeltally.storage.parquet import read_parquet
from reeltally.storage.warehouse import Warehouse
from reeltally.streaming.base import StreamJob, read_feed
from reeltally.streaming.charts import DailyVotes, TrendingMovies
from reeltally.streaming.files import FileIngest
from reeltally.streaming.recommendations import LiveRecommendations
from reeltally.streaming.revisions import CurrentRatings, MovieScores
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.titles import EnrichedRatings, TitleSummary

QUERY_PACKAGES = (
    "ingest plans reports quality maintenance sketches audiences learning".split()
)

STREAM_JOBS = {
    "enriched-ratings": EnrichedRatings,
    "title-summary": TitleSummary,
    "daily-votes": DailyVotes,
    "trending": TrendingMovies,
    "current-ratings": CurrentRatings,
    "movie-scores": MovieScores,
    "sessions": RatingSessions,
    "recommendations": LiveRecommendations,
}

INPUT_HELP = {
    "raw": "folder of sectioned rating files and catalog files",
    "csv": "folder of flat rating CSV files",
    "shards": "folder of Parquet rating shards and their catalog",
    "data": "folder of Parquet tables",
    "feed": "Parquet file or folder of rating events",
    "changes": "Parquet file or folder of catalog edits",
    "requests": "Parquet file or folder of erasure requests",
}
NAME_PATTERNS = {
    "raw": {"--title-files": delivery.TITLE_FILES},
    "shards": {
        "--ratings-pattern": publish.RATINGS_PATTERN,
        "--titles-pattern": publish.TITLES_PATTERN,
    },
}

Options = argparse.Namespace


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"reeltally.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
    }


def _ingest(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load a raw delivery into typed and day-partitioned tables."""
    return delivery.ingest_delivery(options.raw, warehouse, options.title_files).ratings


def _resume(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load a delivery's rating files that previous runs did not finish."""
    out_dir = warehouse.path("resumable_ratings")
    job = ResumableIngestJob(warehouse.spark, out_dir, options.title_files)
    job.run(options.raw, options.files_per_step)
    return job.report()


def _load_titles(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load only the catalog files of a delivery."""
    return delivery.load_titles(options.raw, warehouse, options.title_files)


def _flatten(warehouse: Warehouse, options: Options) -> DataFrame:
    """Convert sectioned rating files to flat CSV."""
    csv_dir = flat.flatten_sections(options.raw, warehouse, options.title_files)
    csv_files = list_files(warehouse.spark, csv_dir)
    return read_lines(warehouse.spark, csv_files).select("file_name", "line_text")


def _load_csv(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load flat rating CSV files, rejecting any file with an invalid line."""
    return flat.load_csv_strict(options.csv, warehouse)


def _load_shards(warehouse: Warehouse, options: Options) -> DataFrame:
    """Combine old and new Parquet shards into the table `combined_ratings`."""
    shards = read_mixed_shards(warehouse.spark, options.data, options.pattern)
    return warehouse.replace("combined_ratings", shards)


def _check(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write the source data quality results, and exit with an error if a required check fails."""
    sources = Sources.in_folder(warehouse.spark, options.data)
    checks = warehouse.replace(
        "source_checks", source_checks(sources.ratings(), sources.titles())
    )
    passed = {row.check_name for row in checks.filter("passed").collect()}
    if failed := sorted(set(options.require) - passed):
        raise SystemExit(f"required checks did not pass: {', '.join(failed)}")
    return checks


def _build(warehouse: Warehouse, options: Options) -> DataFrame:
    """Build the enriched ratings, the title summary, or both."""
    return build.build(
        Sources.in_folder(warehouse.spark, options.data), warehouse, options.only
    )


def _get_shard_folder(options: Options) -> publish.ShardFolder:
    return publish.ShardFolder(
        options.shards, options.ratings_pattern, options.titles_pattern
    )


def _publish(warehouse: Warehouse, options: Options) -> DataFrame:
    """Summarize Parquet shards into a new table; fail if it exists."""
    return publish.publish_summary(_get_shard_folder(options), warehouse, options.table)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Replace a table with a Spark SQL query over `rating_shards` and `title_catalog`."""
    statement = options.file.read_text(encoding="utf-8")
    result = publish.run_statement(
        warehouse.spark, _get_shard_folder(options), statement
    )
    return warehouse.replace(options.table, result)


def _dashboard(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run all stages from a raw delivery to the summary and the two top-N rankings."""
    return end_to_end.refresh_dashboard(options.raw, warehouse, options.title_files)


def _admit(warehouse: Warehouse, options: Options) -> DataFrame:
    """Incrementally load a delivery if all its expected files are present."""
    loader = IncrementalLoader(warehouse)
    if options.data and not loader.ratings.exists():
        sources = Sources.in_folder(warehouse.spark, options.data)
        loader.load(sources.ratings(), sources.titles())
    loader.admit(options.raw, options.announced, options.title_files, options.name)
    return loader.summary()


def _rebuild(warehouse: Warehouse, options: Options) -> DataFrame:
    """Rebuild the daily, combined and summary tables, retrying each stage once."""
    sources = Sources.in_folder(warehouse.spark, options.data)
    stages = rebuild.rebuild(
        sources.ratings(), sources.titles(), warehouse, options.start_at
    )
    for stage in stages:
        if stage.status == "failed":
            raise SystemExit(
                f"the rebuild stopped; go on with --start-at {stage.table_name}"
            )
    return warehouse.spark.createDataFrame(stages, rebuild.REPORT_SCHEMA)


def _erase(warehouse: Warehouse, options: Options) -> DataFrame:
    """Erase users from the stored rating history and current ratings."""
    requests = read_parquet(warehouse.spark, schemas.ERASURE_REQUESTS, options.requests)
    return erasure.erase_users(warehouse, requests)


def _propagate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Propagate catalog edits to the stored combined table and its summary."""
    spark = warehouse.spark
    dashboard = EditableDashboard(warehouse)
    changes = read_parquet(spark, schemas.TITLE_CHANGES, options.changes)
    dashboard.apply(changes, Sources.in_folder(spark, options.data).ratings())
    return dashboard.summary()


def _backfill(warehouse: Warehouse, _options: Options) -> DataFrame:
    """Backfill the `daily-votes` table with the late-arriving votes saved by its stream."""
    job = DailyVotes(warehouse.spark, warehouse.path("stream-daily-votes"))
    job.backfill()
    return job.with_backfills()


def _read_feed(warehouse: Warehouse, options: Options) -> DataFrame:
    return read_parquet(warehouse.spark, schemas.RATING_FEED, options.feed)


def _append(warehouse: Warehouse, options: Options) -> DataFrame:
    """Append feed events to the day-partitioned rating history."""
    layout.append_feed(layout.rating_history(warehouse), _read_feed(warehouse, options))
    return layout.day_growth(layout.register_history(warehouse))


def _compact(warehouse: Warehouse, _options: Options) -> DataFrame:
    """Compact the fragmented day partitions of the rating history."""
    return layout.compact_days(layout.rating_history(warehouse))


def _merge_feed(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge feed events into the stored current ratings."""
    table = ratings.rating_table(
        warehouse.spark, warehouse.path(ratings.MERGED_RATINGS)
    )
    ratings.merge_feed(table, _read_feed(warehouse, options))
    return table.read()


def _merge_titles(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge catalog edits into the stored catalog."""
    spark = warehouse.spark
    table = catalog.title_table(spark, warehouse.path(catalog.MERGED_TITLES))
    catalog.merge_changes(
        table, read_parquet(spark, schemas.TITLE_CHANGES, options.changes)
    )
    return table.read()


def _refresh(warehouse: Warehouse, options: Options) -> DataFrame:
    """Add one named delivery of feed events to the stored title totals."""
    totals = summaries.totals_table(
        warehouse.spark, warehouse.path(summaries.TITLE_TOTALS)
    )
    titles = read_table(warehouse.spark, options.data, "titles")
    summaries.add_delivery(totals, _read_feed(warehouse, options), titles, options.name)
    return format_summary(totals.read())


def _watch(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load sectioned rating files as they arrive in a directory."""
    out_dir = warehouse.path("stream-files")
    job = FileIngest(warehouse.spark, out_dir, options.raw, options.title_files)
    job.run(job.arrivals(), options.every)
    return job.result()


def _stream(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a streaming job that updates a table as feed files arrive in a directory."""
    job = _create_stream_job(
        warehouse.spark, warehouse.path(f"stream-{options.name}"), options
    )
    job.run(
        read_feed(warehouse.spark, options.feed, options.files_per_batch), options.every
    )
    return job.result()


def _create_stream_job(
    spark: SparkSession, out_dir: str, options: Options
) -> StreamJob:
    def read_required_table(name: str) -> DataFrame:
        if not options.data:
            raise SystemExit(
                f"the stream {options.name} needs --data, for the table {name}"
            )
        return read_table(spark, options.data, name)

    job_class = STREAM_JOBS[options.name]
    if job_class in (EnrichedRatings, TitleSummary):
        return job_class(spark, out_dir, read_required_table("titles"))
    job = job_class(spark, out_dir)
    if isinstance(job, LiveRecommendations) and not job.is_trained():
        job.train(read_required_table("ratings"))
    return job


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a named query on a data directory and write its result to the table `result_NAME`."""
    query = get_named_queries()[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = query(
        warehouse.spark, options.data, *([warehouse.root] if accepts_out_dir else [])
    )
    return warehouse.replace(f"result_{options.name}", result)


def _add_input_arguments(parser: argparse.ArgumentParser, input_type: str) -> None:
    parser.add_argument(f"--{input_type}", required=True, help=INPUT_HELP[input_type])
    for option, pattern in NAME_PATTERNS.get(input_type, {}).items():
        parser.add_argument(
            option, default=pattern, help="a name pattern (default: %(default)s)"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *input_types: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for input_type in input_types:
            _add_input_arguments(subparser, input_type)
        subparser.add_argument(
            "--out", required=True, help="folder for the job's tables"
        )
        subparser.add_argument(
            "--database", help="catalog database in which to register tables"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, "raw")
    subparser = add_command("resume", _resume, "raw")
    subparser.add_argument("--files-per-step", type=int, default=FILES_PER_STEP)
    add_command("load-titles", _load_titles, "raw")
    add_command("flatten", _flatten, "raw")
    add_command("load-csv", _load_csv, "csv")
    add_command("load-shards", _load_shards, "data").add_argument(
        "--pattern", default=SHARD_PATTERN
    )

    subparser = add_command("check", _check, "data")
    subparser.add_argument(
        "--require", nargs="+", default=[], metavar="CHECK", help="such as movie_null"
    )
    add_command("build", _build, "data").add_argument("--only", choices=build.TABLES)
    subparser = add_command("publish", _publish, "shards")
    subparser.add_argument("--table", default=publish.PUBLISHED_SUMMARY_TABLE)
    subparser = add_command("sql", _sql, "shards")
    subparser.add_argument("file", type=Path, help="local file that holds the query")
    subparser.add_argument("--table", required=True)
    add_command("dashboard", _dashboard, "raw")
    subparser = add_command("admit", _admit, "raw")
    subparser.add_argument("--announced", nargs="+", required=True, metavar="FILE")
    subparser.add_argument(
        "--name", help="the delivery's name (default: its files' names and sizes)"
    )
    subparser.add_argument(
        "--data", help="folder of the loaded tables that a first delivery is added to"
    )
    subparser = add_command("rebuild", _rebuild, "data")
    subparser.add_argument("--start-at", choices=rebuild.STAGE_TABLES, default="daily")

    add_command("append", _append, "feed")
    add_command("compact", _compact)
    add_command("merge-feed", _merge_feed, "feed")
    add_command("merge-titles", _merge_titles, "changes")
    add_command("propagate", _propagate, "changes", "data")
    add_command("erase", _erase, "requests")
    subparser = add_command("refresh", _refresh, "feed", "data")
    subparser.add_argument(
        "--name", required=True, help="the delivery's name; each counts only once"
    )

    interval_help = (
        'time between batches, such as "1 minute"; without it, stop when caught up'
    )
    add_command("watch", _watch, "raw").add_argument("--every", help=interval_help)
    subparser = add_command("stream", _stream, "feed")
    subparser.add_argument("name", choices=STREAM_JOBS)
    subparser.add_argument("--data", help=INPUT_HELP["data"])
    subparser.add_argument("--every", help=interval_help)
    subparser.add_argument("--files-per-batch", type=int)
    add_command("backfill", _backfill)

    subparser = add_command("query", _query, "data")
    subparser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="one of those below"
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name:28}{query.__doc__}" for name, query in get_named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = options.run(Warehouse(spark, options.out, options.database), options)
    if options.show:
        result.show(options.show, truncate=60)
