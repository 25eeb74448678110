"""Command-line interface with one subcommand per schedulable job.

A command exits with code 1 if a data quality check or gate fails, so that the scheduler can alert
and block downstream jobs.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.analytics import mart
from gridhouse.feeds import (
    FEEDS,
    GENERATION,
    WIND_SOLAR_FORECAST,
    Feed,
    with_wind_columns_swapped,
)
from gridhouse.functions.time import to_naive_utc
from gridhouse.named_queries import named_queries
from gridhouse.plans import (
    adoption,
    catalog,
    compaction,
    dictionary,
    generation_repair,
    ingest,
    propagation,
    refresh,
    requests,
    wind_repair,
)
from gridhouse.quality import gates, model_rules
from gridhouse.session import build_session, map_concurrently
from gridhouse.sources.dataset import SCHEMAS
from gridhouse.sources.landing import DEFAULT_BUCKETS, Landing
from gridhouse.sources.responses import labelled_generation
from gridhouse.sources.warehouse import Warehouse
from gridhouse.streaming import readings, runner
from gridhouse.streaming.responses import FetchOutagesJob, LandingJob

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]


def _parse_utc_time(text: str) -> datetime:
    return to_naive_utc(
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    )


_STREAMING_JOBS = {
    "outages": FetchOutagesJob,
    "hourly-load": readings.HourlyLoadJob,
    "forecasts": readings.CurrentForecastJob,
    "alerts": readings.ForecastAlertsJob,
}
_FEED_NAMES = [feed.name for feed in FEEDS]
_OPTIONS = {
    "--landing": {"required": True, "help": "root of the landing zone"},
    "--warehouse": {"required": True, "help": "root of the warehouse"},
    "--responses": {
        "required": True,
        "help": "Parquet file or folder of provider responses",
    },
    "--runs": {"required": True, "help": "Parquet file or folder of scheduled runs"},
    "--source": {"required": True, "help": "root of the landing zone to read"},
    "--feeds": {"nargs": "+", "choices": _FEED_NAMES, "default": _FEED_NAMES},
    "--exchange-wind": {
        "action": "store_true",
        "help": "land the two wind columns exchanged",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "only these logical dates",
    },
    "--countries": {"nargs": "+", "help": "only these areas"},
    "--as-of": {
        "type": _parse_utc_time,
        "default": "now",
        "help": "time of the run (default: now)",
    },
    "--lookback-days": {"type": int, "default": requests.LOOKBACK_DAYS},
    "--seeds": {"help": "folder of CSV lookup files"},
    "--retention-days": {
        "type": int,
        "help": "a lasting limit on the age of stored days",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "area buckets of a new feed",
    },
    "--folders": {
        "nargs": "+",
        "metavar": "FEED=FOLDER",
        "default": (),
        "help": "other names",
    },
    "--types": {"required": True, "help": "Parquet file or folder of production types"},
    "--test": {"action": "store_true", "help": "test the built tables as a last step"},
    "--by-country": {"action": "store_true", "help": "keep country_code in the facts"},
    "--namespaces": {"nargs": 2, "metavar": ("RAW", "MODELLED"), "default": ()},
    "--tables": {"nargs": "+", "required": True, "help": "names of warehouse tables"},
    "--inbox": {
        "required": True,
        "help": "folder with 'responses' and a subfolder per feed",
    },
    "--checkpoint": {
        "required": True,
        "help": "this stream's own folder on shared storage",
    },
    "--every": {
        "help": "trigger interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--data": {"required": True, "help": "dataset folder"},
    "--output": {
        "help": "new Parquet folder for the result (default: show the first rows)"
    },
    "job": {"choices": _STREAMING_JOBS},
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "statement": {"help": "a Spark SQL query"},
}
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="gridhouse", description=__doc__)
    parser.set_defaults(exchange_wind=False, buckets=DEFAULT_BUCKETS, feeds=_FEED_NAMES)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    command, _ = _COMMANDS[options.command]
    return command(SparkSession.getActiveSession() or build_session(), options) or 0


def _register_command(name: str, *option_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand that accepts the given `_OPTIONS` entries."""

    def register(command: Command) -> Command:
        _COMMANDS[name] = command, option_names
        return command

    return register


@_register_command(
    "backfill", "--runs", "--landing", "--as-of", "--lookback-days", "--output"
)
def _backfill(spark: SparkSession, options: Options) -> None:
    """List the country-days that are due but missing from the landing zone."""
    runs = spark.read.schema(SCHEMAS["scheduled_runs"]).parquet(options.runs)
    views = _get_landing(spark, options).views()
    pending = requests.backfill_requests(
        runs, views, options.as_of.date(), options.lookback_days
    )
    _write_or_show(pending, options)


@_register_command(
    "ingest",
    "--responses",
    "--landing",
    "--feeds",
    "--exchange-wind",
    "--dates",
    "--countries",
    "--buckets",
)
def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest provider responses into the landing zone, overwriting each response's country-day."""
    responses = _responses(spark, options)
    landing = _get_landing(spark, options)
    map_concurrently(
        spark,
        lambda feed: ingest.ingest(
            responses, landing, feed, options.dates, options.countries
        ),
        _resolve_feeds(options),
    )


@_register_command(
    "catch-up",
    "--responses",
    "--landing",
    "--exchange-wind",
    "--as-of",
    "--lookback-days",
)
def _catch_up(spark: SparkSession, options: Options) -> None:
    """Backfill missing forecast days without overwriting existing ones."""
    ingest.backfill_missing_days(
        _responses(spark, options),
        _get_landing(spark, options),
        options.as_of.date(),
        options.lookback_days,
        [feed for feed in _resolve_feeds(options) if feed.is_forecast],
    )


@_register_command(
    "propagate", "--responses", "--landing", "--warehouse", "--exchange-wind"
)
def _propagate(spark: SparkSession, options: Options) -> None:
    """Ingest provider responses and rewrite the affected days in the staging and fact tables."""
    landing = _get_landing(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    propagation.propagate_fetches(
        _responses(spark, options), landing, warehouse, _resolve_feeds(options)
    )


@_register_command(
    "adopt", "--source", "--landing", "--feeds", "--folders", "--buckets"
)
def _import_landing(spark: SparkSession, options: Options) -> None:
    """Import landing folders written by other tools, conforming files to the declared schema."""
    folder_overrides = dict(pair.partition("=")[::2] for pair in options.folders)
    if unknown_feeds := folder_overrides.keys() - _FEED_NAMES:
        raise SystemExit(f"--folders names no feed in {sorted(unknown_feeds)}")
    folders = {
        feed: folder_overrides.get(feed.name, feed.name)
        for feed in _resolve_feeds(options)
    }
    adoption.migrate_feeds(
        options.source, folders, _get_source_and_target_landings(spark, options)[1]
    )


@_register_command("check", "--landing", "--warehouse", "--as-of")
def _check(spark: SparkSession, options: Options) -> int:
    """Run the freshness and not-null checks and save their reports."""
    views = _get_landing(spark, options).views()
    warehouse = Warehouse(spark, options.warehouse)
    results = [
        gates.save_check_report(
            gates.freshness(views, [options.as_of]), warehouse, "freshness"
        ),
        gates.save_check_report(
            gates.count_null_violations(views), warehouse, "not_null"
        ),
    ]
    for result in results:
        result.report.show(truncate=False)
    return int(any(result.failed for result in results))


@_register_command(
    "refresh",
    "--landing",
    "--warehouse",
    "--as-of",
    "--seeds",
    "--retention-days",
    "--by-country",
    "--test",
)
def _refresh(spark: SparkSession, options: Options) -> int:
    """Validate the landing zone and, if it passes, rebuild every model."""
    steps = refresh.refresh_warehouse(
        _get_landing(spark, options),
        Warehouse(spark, options.warehouse),
        options.as_of,
        options.seeds,
        options.retention_days,
        options.by_country,
        model_rules.STANDARD_RULES if options.test else (),
    )
    for step in steps:
        print(
            f"{step.name:<26}{step.status:<9}{'' if step.row_count is None else step.row_count}"
        )
    return int(not refresh.succeeded(steps))


@_register_command("publish", "--landing", "--warehouse", "--namespaces")
def _publish(spark: SparkSession, options: Options) -> None:
    """Register the raw and modelled tables and views in the catalog."""
    landing = _get_landing(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    catalog.publish(landing, warehouse, catalog.Namespaces(*options.namespaces))


@_register_command(
    "sql", "statement", "--landing", "--warehouse", "--namespaces", "--output"
)
def _sql(spark: SparkSession, options: Options) -> None:
    """Publish the tables and views, and run a query over them."""
    _publish(spark, options)
    _write_or_show(spark.sql(options.statement), options)


@_register_command("dictionary", "--landing", "--warehouse", "--namespaces")
def _dictionary(spark: SparkSession, options: Options) -> None:
    """Publish the tables and views, and write their data dictionary to the warehouse."""
    _publish(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    print(
        dictionary.write_data_dictionary(
            warehouse, catalog.Namespaces(*options.namespaces)
        )
    )


@_register_command("mart", "--landing", "--warehouse", "--namespaces")
def _mart(spark: SparkSession, options: Options) -> None:
    """Rebuild and publish the hourly mart of actuals and forecasts per area."""
    views = _get_landing(spark, options).views()
    warehouse = Warehouse(spark, options.warehouse)
    mart.rebuild_mart(
        views, warehouse, catalog.Namespaces(*options.namespaces).modelled
    )


@_register_command("compact", "--landing", "--feeds", "--as-of")
def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the daily landing files of closed months."""
    landing = _get_landing(spark, options)
    for feed in _resolve_feeds(options):
        months = compaction.compact_landing(landing, feed, options.as_of.date())
        print(f"{feed.name}: {len(months)} months compacted")


@_register_command("expire", "--warehouse", "--tables", "--as-of", "--retention-days")
def _apply_retention(spark: SparkSession, options: Options) -> None:
    """Expire old daily partitions using a new retention period or each table's existing one."""
    as_of = options.as_of.date()
    retention_days = options.retention_days
    for name in options.tables:
        table = Warehouse(spark, options.warehouse).table(name)
        if not table.exists():
            raise SystemExit(f"The warehouse has no table {name}")
        days = (
            table.expire(as_of)
            if retention_days is None
            else table.limit_age(retention_days, as_of)
        )
        print(f"{name}: {len(days)} days expired")


@_register_command(
    "repair-generation",
    "--source",
    "--landing",
    "--warehouse",
    "--responses",
    "--types",
)
def _repair_generation(spark: SparkSession, options: Options) -> None:
    """Copy generation data to another landing zone, realigning shifted columns."""
    source, target = _get_source_and_target_landings(spark, options)
    generation_repair.repair_generation_columns(
        source.read(GENERATION, provenance=True),
        _responses(spark, options),
        labelled_generation(spark.read.parquet(options.types)),
        Warehouse(spark, options.warehouse),
        target,
    )


@_register_command("repair-wind", "--source", "--landing", "--warehouse")
def _repair_wind(spark: SparkSession, options: Options) -> None:
    """Copy wind forecasts to another landing zone, correcting swapped columns."""
    source, target = _get_source_and_target_landings(spark, options)
    wind_repair.repair_wind_labels(
        source.read(WIND_SOLAR_FORECAST, provenance=True),
        source.read(GENERATION),
        Warehouse(spark, options.warehouse),
        target,
    )


@_register_command(
    "stream-landing",
    "--inbox",
    "--checkpoint",
    "--landing",
    "--exchange-wind",
    "--every",
)
def _stream_landing(spark: SparkSession, options: Options) -> None:
    """Stream provider responses from the inbox folder into the landing zone."""
    job = LandingJob(_get_landing(spark, options), _resolve_feeds(options))
    runner.start(
        spark, job, options.inbox, options.checkpoint, options.every
    ).awaitTermination()


@_register_command(
    "stream-staging", "--inbox", "--checkpoint", "--warehouse", "--feeds", "--every"
)
def _stream_staging(spark: SparkSession, options: Options) -> None:
    """Stream landed rows from the inbox folder and append them to their staging tables."""

    def run_stream(feed: Feed) -> None:
        job = readings.StagingJob(Warehouse(spark, options.warehouse), feed)
        checkpoint = f"{options.checkpoint}/{feed.name}"
        runner.start(
            spark, job, options.inbox, checkpoint, options.every
        ).awaitTermination()

    map_concurrently(spark, run_stream, _resolve_feeds(options))


@_register_command("stream", "job", "--inbox", "--checkpoint", "--warehouse", "--every")
def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job that updates a warehouse table from files in the inbox folder."""
    job = _STREAMING_JOBS[options.job](Warehouse(spark, options.warehouse))
    runner.start(
        spark, job, options.inbox, options.checkpoint, options.every
    ).awaitTermination()


@_register_command("query", "name", "--data", "--output")
def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a dataset folder."""
    _write_or_show(named_queries()[options.name](spark, options.data), options)


def _resolve_feeds(options: Options) -> tuple[Feed, ...]:
    feeds = tuple(feed for feed in FEEDS if feed.name in options.feeds)
    return with_wind_columns_swapped(feeds) if options.exchange_wind else feeds


def _responses(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(SCHEMAS["responses"]).parquet(options.responses)


def _get_landing(spark: SparkSession, options: Options) -> Landing:
    return Landing(spark, options.landing, options.buckets)


def _get_source_and_target_landings(
    spark: SparkSession, options: Options
) -> tuple[Landing, Landing]:
    source = Landing(spark, options.source)
    target = _get_landing(spark, options)
    if source.root.qualified_path == target.root.qualified_path:
        raise SystemExit("--source and --landing must be different folders")
    return source, target


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
