"""CLI with one subcommand per stage or job. Exits with status 1 if a command does not succeed."""

from __future__ import annotations

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from math import inf
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adyield import queries
from adyield.operators import profiling
from adyield.plans import audit, bronze, catalog, full_run, gold, silver
from adyield.plans.daily_gold import DailyGold
from adyield.plans.reports import log_reports, pages
from adyield.rules import DEFAULT_RULES, Rules
from adyield.schemas import CORRECTIONS, INTERACTIONS, order_columns
from adyield.session import build_session
from adyield.sources.exports import DECLARED_HEADER, Exports
from adyield.sources.lake import Lake
from adyield.sources.scratch import materialize
from adyield.sources.tables import stream_parquet
from adyield.streaming.corrections import CorrectionMatcher
from adyield.streaming.ingest import BronzeIngest
from adyield.streaming.monitors import HourlySpend, WastedSpendAlerts
from adyield.streaming.sessions import UserSessions
from adyield.streaming.silver import PlatformAdvice, SilverStream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int]

STREAM_JOBS = {
    "bronze": BronzeIngest,
    "silver": SilverStream,
    "advice": PlatformAdvice,
    "hourly": HourlySpend,
    "alerts": WastedSpendAlerts,
    "sessions": UserSessions,
    "corrections": CorrectionMatcher,
}


def _rules(args: Namespace) -> Rules:
    rules = Rules.from_json(args.rules.read_text()) if args.rules else DEFAULT_RULES
    overrides = {
        "click_rates": {**rules.click_rates, **dict(args.rate)},
        "default_click_rate": args.default_rate,
        "conversion_worth": args.conversion_value,
    }
    return replace(
        rules, **{name: value for name, value in overrides.items() if value is not None}
    )


def _read_raw_input(spark: SparkSession, args: Namespace) -> Exports | DataFrame:
    if args.input_format == "csv":
        return Exports.detect(spark, args.input, args.multi_line)
    return spark.read.parquet(args.input)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
        return
    for page in pages(result_df):
        print(page)


def _run_profile(spark: SparkSession, args: Namespace) -> int:
    """Show the first rows, types, missing values and statistics of any table."""
    if args.input_format == "csv":
        exports = Exports.detect(spark, args.input, args.multi_line)
        df = materialize(exports.with_inferred_types(spark))
    elif args.input_format == "table":
        df = spark.table(args.input)
    else:
        df = spark.read.load(args.input, args.input_format)
    profile_fn = (
        profiling.approximate_profile if args.approximate else profiling.profile
    )
    preview_df = profiling.preview(df).drop(*order_columns(df))
    log_reports({"First rows": preview_df})
    _output_result(profile_fn(df), args)
    return 0


def _run_bronze(spark: SparkSession, args: Namespace) -> int:
    """Price raw records and commit them as a bronze snapshot."""
    lake = Lake(spark, args.root)
    source = _read_raw_input(spark, args)
    stamp = bronze.run(lake, source, _rules(args), args.stamp, args.format)
    log.info("committed bronze snapshot %s", stamp)
    log_reports(bronze.reports(lake, stamp))
    return 0


def _silver(spark: SparkSession, args: Namespace) -> int:
    """Clean and score the latest bronze snapshot."""
    lake, rules = Lake(spark, args.root), _rules(args)
    stamp = silver.run(lake, rules, args.stamp, args.source, args.format)
    if stamp is None:
        return 1
    log.info("committed silver snapshot %s", stamp)
    if args.quarantine:
        silver.quarantine(lake, silver.read_source_snapshot(lake, stamp), rules, stamp)
    log_reports(silver.reports(lake, stamp))
    return 0


def _run_gold(spark: SparkSession, args: Namespace) -> int:
    """Aggregate the latest silver snapshot into the nine gold tables."""
    lake = Lake(spark, args.root)
    stamp = gold.run(lake, _rules(args), args.stamp, args.source)
    if stamp is None:
        return 1
    log.info("committed gold run %s", stamp)
    log_reports(gold.reports(lake, stamp))
    return 0


def _run_catalog(spark: SparkSession, args: Namespace) -> int:
    """Register the latest gold run as SQL tables, then list them or execute a SQL statement."""
    if catalog.register_tables(Lake(spark, args.root), args.database) is None:
        return 1
    result_df = (
        spark.sql(args.sql) if args.sql else catalog.describe(spark, args.database)
    )
    _output_result(result_df, args)
    return 0


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run bronze, silver, gold and the catalog in order; pass --stamp to resume a stopped run."""
    lake = Lake(spark, args.root)
    stamp = args.stamp or lake.new_stamp()
    log.info("starting run %s", stamp)
    deadline = time.monotonic() + args.stop_after_minutes * 60
    try:
        full_run.run(
            lake,
            _read_raw_input(spark, args),
            _rules(args),
            stamp,
            args.database,
            args.format,
            should_stop=lambda: time.monotonic() > deadline,
        )
    except gold.RunStoppedError as exc:
        log.warning("%s; resume it with --stamp %s", exc, stamp)
        return 1
    for stage in (bronze, silver, gold):
        log_reports(stage.reports(lake, stamp))
    return 0


def _run_audit(spark: SparkSession, args: Namespace) -> int:
    """Reconcile stored bronze against each gold table, and fail if any totals do not match."""
    audit_df = materialize(audit.reconcile(Lake(spark, args.root), _rules(args)))
    _output_result(audit_df.orderBy("table_name", "measure"), args)
    mismatched_tables = (
        audit_df.filter("NOT balanced").select("table_name").distinct().collect()
    )
    for (table_name,) in sorted(mismatched_tables):
        log.warning("%s does not balance", table_name)
    return 1 if mismatched_tables else 0


def _merge(spark: SparkSession, args: Namespace) -> int:
    """Merge a Parquet batch or correction feed into stored silver and its daily table."""
    daily_gold = DailyGold(spark, args.root, _rules(args))
    merge_fn = daily_gold.correct if args.corrections else daily_gold.load
    merge_fn(args.id, spark.read.parquet(args.input))
    log_reports({"Changes to silver": daily_gold.silver.change_counts(args.id)})
    return 0


def _run_stream(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming job on all available data, or with --every until it is stopped."""
    if args.job == "bronze":
        exports = Exports(args.input, args.header)
        job = BronzeIngest(spark, args.root, _rules(args), exports.schema)
        streams = [exports.line_stream(spark)]
    else:
        job = STREAM_JOBS[args.job](spark, args.root, _rules(args))
        streams = [stream_parquet(spark, args.input, INTERACTIONS)]
    if args.job == "corrections":
        streams.append(stream_parquet(spark, args.corrections, CORRECTIONS))
    if args.every:
        job.start(*streams, every=args.every)
        spark.streams.awaitAnyTermination()
    else:
        log_reports({"Stored result": job.catch_up(*streams)})
    return 0


def _run_query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query on a directory of input tables."""
    _output_result(queries.get_queries()[args.name](spark, args.data_dir), args)
    return 0


def _parse_platform_rate(text: str) -> tuple[str, float]:
    platform, rate = text.rsplit("=", 1)
    return platform, float(rate)


def _build_parser() -> ArgumentParser:
    rules_parser = ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--rules", type=Path, help="JSON file that overrides business rules"
    )
    rules_parser.add_argument(
        "--rate",
        type=_parse_platform_rate,
        action="append",
        default=[],
        metavar="PLATFORM=DOLLARS",
    )
    rules_parser.add_argument(
        "--default-rate", type=float, help="dollars per click on other platforms"
    )
    rules_parser.add_argument(
        "--conversion-value", type=float, help="dollars per conversion"
    )

    storage_parser = ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--root", required=True, help="folder or URI that results are kept under"
    )
    stage_parser = ArgumentParser(
        add_help=False, parents=[storage_parser, rules_parser]
    )
    stage_parser.add_argument(
        "--stamp", help="the run's stamp; by default the current UTC time"
    )
    csv_parser = ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--multi-line", action="store_true", help="CSV fields hold line breaks"
    )
    input_parser = ArgumentParser(add_help=False, parents=[csv_parser])
    input_parser.add_argument("input", help="file, folder or pattern of raw records")
    input_parser.add_argument(
        "--input-format", choices=["csv", "parquet"], default="csv"
    )
    format_parser = ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet", help="at rest"
    )
    source_parser = ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", help="stamp of the snapshot to read; by default the newest"
    )
    database_parser = ArgumentParser(add_help=False)
    database_parser.add_argument("--database", default=catalog.DATABASE)
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result as Parquet instead of printing it"
    )

    parser = ArgumentParser("adyield", description="Advertising analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(action=handler)
        return subparser

    profile_parser = add_command("profile", _run_profile, csv_parser, output_parser)
    profile_parser.add_argument("input", help="path, or name in the catalog")
    profile_parser.add_argument(
        "--input-format",
        choices=["csv", "parquet", "orc", "json", "table"],
        default="csv",
    )
    profile_parser.add_argument(
        "--approximate", action="store_true", help="use one-pass sketches"
    )
    add_command("bronze", _run_bronze, input_parser, stage_parser, format_parser)
    add_command(
        "silver", _silver, stage_parser, source_parser, format_parser
    ).add_argument(
        "--quarantine", action="store_true", help="also store the rejected records"
    )
    add_command("gold", _run_gold, stage_parser, source_parser)
    add_command(
        "catalog", _run_catalog, storage_parser, database_parser, output_parser
    ).add_argument("--sql", help="statement to answer")
    add_command(
        "run", _run, input_parser, stage_parser, format_parser, database_parser
    ).add_argument(
        "--stop-after-minutes",
        type=float,
        default=inf,
        help="start no write after this long",
    )
    add_command("audit", _run_audit, storage_parser, rules_parser, output_parser)
    merge_parser = add_command("merge", _merge, storage_parser, rules_parser)
    merge_parser.add_argument("input")
    merge_parser.add_argument(
        "--id", required=True, help="names the change; a repeated id is skipped"
    )
    merge_parser.add_argument(
        "--corrections", action="store_true", help="the input is a correction feed"
    )
    stream_parser = add_command("stream", _run_stream, storage_parser, rules_parser)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "input", help="landing folder: CSV for bronze, otherwise Parquet"
    )
    stream_parser.add_argument(
        "--corrections", help="landing folder of the correction feed"
    )
    stream_parser.add_argument(
        "--header", default=DECLARED_HEADER, help="first line of the CSV files"
    )
    stream_parser.add_argument("--every", help="interval such as '30 seconds'")
    query_parser = add_command("query", _run_query, output_parser)
    query_parser.add_argument(
        "name", choices=sorted(queries.get_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in queries.get_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0
    if args.command == "stream" and args.job == "corrections" and not args.corrections:
        parser.error("the corrections job needs --corrections")
    logging.basicConfig(format="%(message)s\n")
    logging.getLogger("adyield").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"adyield {args.command}")
    return args.action(spark, args)
