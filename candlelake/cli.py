"""Run the lake's jobs from a shell or a scheduler."""

import argparse
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from candlelake.datasets import DATASETS, OHLCV, TRADE_SCHEMA
from candlelake.errors import UsageError
from candlelake.lake import Lake
from candlelake.metrics.answers import query_metrics
from candlelake.plans import upkeep
from candlelake.plans.ingest import ingest_bars, ingest_listing, ingest_queue
from candlelake.plans.periods import PeriodProvider
from candlelake.plans.refresh import refresh_day
from candlelake.plans.requests import DEFAULT_SLEEP_SECONDS, Load
from candlelake.plans.retraction import retract_bars
from candlelake.plans.schedule import EXCHANGE_ZONE
from candlelake.plans.silver import (
    MERGE_PARTITION_COLUMNS,
    copy_to_catalog,
    read_silver,
    rebuild_silver,
)
from candlelake.plans.sql import run_sql
from candlelake.plans.validation import quarantine_bars
from candlelake.reports import REPORTS, LakeTables
from candlelake.session import build_session
from candlelake.sources.baskets import VN30, whole_market
from candlelake.sources.catalog import register_bronze
from candlelake.sources.live import LiveProvider
from candlelake.sources.manifests import stream_manifest_files
from candlelake.sources.providers import Provider, TableProvider
from candlelake.streaming.runner import Pace, stream_parquet
from candlelake.streaming.silver import follow_bronze, follow_monthly_metrics
from candlelake.streaming.summaries import (
    start_ingest_errors_stream,
    start_tick_bars_stream,
)

# The exit status of a load that a rate limit stopped: the conventional one for "try again later".
EXIT_RATE_LIMITED = 75

Options = argparse.Namespace
Parser = argparse.ArgumentParser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status. Results go to standard output, and progress to the log."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlelake").setLevel(logging.INFO)
    if options.lake is None and options.command is not _query:
        parser.error("name the lake with --lake or $CANDLELAKE_LAKE")
    lake = Lake(
        options.lake,
        options.bronze_namespace,
        options.silver_namespace,
        options.archive,
    )
    try:
        return (
            options.command(
                SparkSession.getActiveSession() or build_session(), lake, options
            )
            or 0
        )
    except UsageError as problem:
        parser.exit(2, f"{parser.prog}: error: {problem}\n")


def _symbols(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Load the company listing into Bronze."""
    _print_json(
        ingest_listing(
            spark,
            lake,
            _create_provider(spark, options),
            ingest_date=options.ingest_date,
        )
    )


def _ohlcv(spark: SparkSession, lake: Lake, options: Options) -> int:
    """Load price bars into Bronze. Run it again to resume after a rate limit or a crash."""
    load = Load(
        options.start,
        options.end,
        options.interval,
        options.limit,
        options.force,
        options.sleep,
    )
    load = replace(load, ingest_date=options.ingest_date)
    provider = _create_provider(spark, options)
    report = ingest_bars(
        spark, lake, provider, _resolve_symbols(spark, provider, options), load
    )
    _print_json(report)
    return EXIT_RATE_LIMITED if report.rate_limited else 0


def _queue(spark: SparkSession, lake: Lake, options: Options) -> int:
    """Load a whole table of queued runs into Bronze."""
    result = ingest_queue(
        spark, lake, _create_provider(spark, options), spark.read.parquet(options.runs)
    )
    _print_json({"rows_written": result.rows_written, **result.counts})
    return EXIT_RATE_LIMITED if result.counts["rate_limited"] else 0


def _refresh(spark: SparkSession, lake: Lake, options: Options) -> int:
    """Run the scheduled day: both loads, registration and both Silver builds. After a failure, run what is left."""
    now = datetime.now(ZoneInfo(EXCHANGE_ZONE))
    provider = _create_provider(spark, options)
    symbols = _resolve_symbols(spark, provider, options)
    report = refresh_day(
        spark, lake, provider, options.date or now.date(), symbols, options.sleep, now
    )
    _print_json(report.results)
    report.raise_failures()
    loaded = report.results.get("ingest_ohlcv")
    return EXIT_RATE_LIMITED if loaded and loaded.rate_limited else 0


def _retract(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Move the bars of a distrusted source to the quarantine, and let Silver fall back to the other loads."""
    _print_json(retract_bars(spark, lake, options.source))


def _register(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Declare the Bronze tables in the catalog, and add newly landed partitions."""
    register_bronze(spark, lake)


def _silver(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Rebuild a Silver table from all of Bronze."""
    _print_json(
        {
            "rows_written": rebuild_silver(
                spark, lake, DATASETS[options.dataset], options.partition_by
            )
        }
    )
    if options.copy_to:
        copy_to_catalog(spark, lake, DATASETS[options.dataset], options.copy_to)


def _follow(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Bring a Silver table, the monthly measures or the hourly failure counts up to date with what has landed."""
    pace = Pace(options.every)
    if options.table == "monthly":
        query = follow_monthly_metrics(spark, lake, pace)
    elif options.table == "errors":
        query = start_ingest_errors_stream(
            stream_manifest_files(spark, lake, OHLCV), lake, pace
        )
    else:
        query = follow_bronze(spark, lake, DATASETS[options.table], pace)
    query.awaitTermination()


def _trades(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Build intraday bars from the Parquet files of single trades that land in a folder."""
    ticks = stream_parquet(spark, options.inbox, TRADE_SCHEMA)
    start_tick_bars_stream(
        ticks, lake, options.interval, Pace(options.every)
    ).awaitTermination()


def _validate(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Split the Silver bars into a clean table and a quarantine."""
    _print_json({"tables": quarantine_bars(read_silver(spark, lake, OHLCV), lake)})


def _sql(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Run SQL text against the Bronze and Silver tables."""
    _write_or_show(run_sql(spark, lake, options.text), options)


def _metrics(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Answer a JSON request for named measures and dimensions."""
    _write_or_show(query_metrics(spark, lake, options.text), options)


def _report(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Run an audit of the lake, or an analysis of its Silver tables."""
    _write_or_show(
        REPORTS[options.name](
            LakeTables(spark, lake, options.feed, options.runs, options.source)
        ),
        options,
    )


def _query(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Run one of a package's queries on an export, a folder of flat tables. It needs no lake."""
    package, _, name = options.name.partition(".")
    try:
        query = pkgutil.resolve_name(f"candlelake.{package}.queries:{name or package}")
    except (ImportError, AttributeError, ValueError) as problem:
        raise UsageError(f"unknown query {options.name!r}") from problem
    _write_or_show(query(spark, options.export), options)


def _compact(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Copy Bronze into a few large files per ingest date, which can serve as the lake's archive."""
    upkeep.archive_bronze(
        spark,
        lake,
        options.target,
        options.expire_before and options.expire_before.isoformat(),
    )


def _migrate(spark: SparkSession, lake: Lake, options: Options) -> None:
    """Land older Bronze bars that have nanosecond times, which Spark cannot read as times."""
    _print_json(
        {
            "rows_written": upkeep.rewrite_nanosecond_bars(
                upkeep.read_nanosecond_bronze(spark, options.legacy), lake
            )
        }
    )


def _create_provider(spark: SparkSession, options: Options) -> Provider:
    if options.client:
        provider = LiveProvider(
            options.source,
            [pkgutil.resolve_name(factory)() for factory in options.client],
        )
    else:
        tables = (
            spark.read.parquet(path) if path else None
            for path in (options.feed, options.listing)
        )
        provider = TableProvider(options.source, *tables)
    return PeriodProvider(provider) if options.roll_up else provider


def _resolve_symbols(
    spark: SparkSession, provider: Provider, options: Options
) -> str | tuple[str, ...] | DataFrame:
    if options.market:
        return whole_market(provider.listing(spark))
    if options.baskets:
        return spark.read.parquet(options.baskets)
    return VN30 if options.vn30 else options.symbols


def _print_json(result: object) -> None:
    print(json.dumps(result, default=asdict))


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> Parser:
    parser = Parser(prog="candlelake", description=__doc__)
    _add_setting(parser, "lake", "root folder or URI of the lake")
    _add_setting(parser, "archive", "a read-only folder with earlier Bronze rows")
    _add_setting(
        parser,
        "bronze-namespace",
        "the SQL schema of the Bronze tables",
        default="bronze",
    )
    _add_setting(
        parser,
        "silver-namespace",
        "the SQL schema of the Silver tables",
        default="silver",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[..., int | None], *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    command(_symbols, _provider_options, _date_option)
    command(_ohlcv, _provider_options, _symbol_options, _range_options, _date_option)
    command(_queue, _provider_options).add_argument(
        "runs", metavar="PATH", help="a Parquet table of runs"
    )
    refresh = command(_refresh, _provider_options, _symbol_options)
    refresh.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the end of the trailing window; today by default",
    )
    command(_register)
    command(_retract).add_argument(
        "source", help="the provider's name, as recorded with its rows"
    )

    silver = command(_silver)
    silver.add_argument("dataset", choices=DATASETS)
    silver.add_argument(
        "--partition-by",
        nargs="+",
        choices=("symbol", *MERGE_PARTITION_COLUMNS),
        help="a new layout for bars",
    )
    silver.add_argument(
        "--copy-to",
        metavar="TABLE",
        help="also replace this table of an Iceberg catalog",
    )
    command(_follow, _pace_option).add_argument(
        "table", choices=(*DATASETS, "monthly", "errors")
    )
    trades = command(_trades, _pace_option)
    trades.add_argument(
        "inbox", metavar="PATH", help="the folder in which the trades land"
    )
    trades.add_argument("--interval", default="15m", help="such as 1m, 15m or 1H")
    command(_validate)

    command(_sql, _output_options).add_argument("text")
    command(_metrics, _output_options).add_argument("text")
    report = command(_report, _output_options)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--feed",
        metavar="PATH",
        help="for drift, adjustments and repairs: the provider's bars",
    )
    report.add_argument(
        "--runs", metavar="PATH", help="for hazards: a Parquet table of queued runs"
    )
    _add_setting(report, "source", "for repairs: the provider's name")
    query = command(_query, _output_options)
    query.add_argument(
        "name", metavar="PACKAGE.QUERY", help="such as audit.plan_repairs"
    )
    query.add_argument("export", metavar="PATH")

    compact = command(_compact)
    compact.add_argument("target", metavar="PATH", help="a new folder for the copy")
    compact.add_argument(
        "--expire-before",
        type=date.fromisoformat,
        help="leave out older, superseded partitions",
    )
    command(_migrate).add_argument(
        "legacy", metavar="PATH", help="the folder of the older bars"
    )
    return parser


def _add_setting(
    parser: Parser,
    name: str,
    meaning: str,
    required: bool = False,
    default: object = None,
    convert: type = str,
) -> None:
    """Add an option that can also be set in the environment, as suits what every run of a deployment shares."""
    variable = f"CANDLELAKE_{name.upper().replace('-', '_')}"
    default = os.environ.get(variable) or default
    required = required and default is None
    parser.add_argument(
        f"--{name}",
        type=convert,
        default=default,
        required=required,
        help=f"{meaning} (${variable})",
    )


def _provider_options(parser: Parser) -> None:
    _add_setting(
        parser, "source", "the provider's name, recorded with every row", required=True
    )
    parser.add_argument(
        "--client",
        action="append",
        metavar="MODULE:FACTORY",
        help="a live client, one per API key",
    )
    parser.add_argument(
        "--roll-up",
        action="store_true",
        help="make weekly and monthly bars from its daily ones",
    )
    parser.add_argument(
        "--feed",
        metavar="PATH",
        help="without a client: the provider's Parquet table of bars",
    )
    parser.add_argument(
        "--listing",
        metavar="PATH",
        help="without a client: its Parquet table of companies",
    )


def _symbol_options(parser: Parser) -> None:
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument("--symbols", help="a comma list")
    choice.add_argument(
        "--baskets", metavar="PATH", help="a Parquet table with pos and symbol"
    )
    choice.add_argument(
        "--vn30", action="store_true", help="the members of the VN30 index"
    )
    choice.add_argument(
        "--market", action="store_true", help="every company in the provider's listing"
    )
    _add_setting(
        parser,
        "sleep",
        "seconds between live calls",
        default=DEFAULT_SLEEP_SECONDS,
        convert=float,
    )


def _range_options(parser: Parser) -> None:
    for bound in ("--start", "--end"):
        parser.add_argument(
            bound,
            type=date.fromisoformat,
            required=True,
            help="a date, itself included",
        )
    parser.add_argument(
        "--interval", default=Load.interval, help="such as 15m, 1H, 1D or 1W"
    )
    parser.add_argument(
        "--limit", type=int, help="load only so many symbols from the start of the list"
    )
    parser.add_argument(
        "--force",
        action="store_true",
        help="also load the symbols that today already has",
    )


def _date_option(parser: Parser) -> None:
    parser.add_argument(
        "--ingest-date",
        type=date.fromisoformat,
        help="land under this date instead of today's in UTC",
    )


def _pace_option(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        help="keep running, and look for files this often, such as '1 minute'",
    )


def _output_options(parser: Parser) -> None:
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write all rows to a new Parquet folder instead",
    )
