"""Build, load and analyse a payment warehouse."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.integrity import IntegrityError
from ledgerloom.operators.versions import label_snapshots
from ledgerloom.plans import (
    exporting,
    gatekeeping,
    publishing,
    refresh,
    training,
    upkeep,
)
from ledgerloom.plans.options import SCORINGS, THRESHOLDS, Options, read_daily_facts
from ledgerloom.queries.catalog import get_all_queries
from ledgerloom.schemas import ACCOUNTS, DERIVED_TABLES, FACTS, FEATURES, SEGMENTS
from ledgerloom.session import build_session
from ledgerloom.sources.csv_files import read_lines, read_payment_files
from ledgerloom.sources.exports import Export, MissingColumnError, write_exports
from ledgerloom.sources.inputs import read_payment_table
from ledgerloom.sources.warehouse import (
    TableNotFoundError,
    SchemaMismatchError,
    Warehouse,
)
from ledgerloom.streaming import alerts, ingest, totals
from ledgerloom.streaming.runner import (
    CheckpointMismatchError,
    read_csv_landing,
    read_feed,
)

FEED_JOBS = {
    "stage-payments": ingest.stage_payments,
    "load-star": ingest.load_star,
    "daily-totals": totals.daily_totals,
    "customer-totals": totals.customer_totals,
    "activity-spells": totals.activity_stretches,
    "feed-quality": totals.feed_quality,
    "velocity-alerts": alerts.velocity_alerts,
    "watchlist-hits": alerts.watchlist_hits,
    "transfer-cashouts": alerts.transfer_cashouts,
}
# Errors the user can fix are reported as a one-line message, without a traceback.
_USER_FACING_ERRORS = (
    TableNotFoundError,
    MissingColumnError,
    SchemaMismatchError,
    CheckpointMismatchError,
    IntegrityError,
    FileExistsError,
    AnalysisException,
)


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging, the star schema, both marts and the five reports from payment files."""
    warehouse = Warehouse(spark, args.warehouse)
    options = Options(
        args.threshold, args.scoring, args.steps_per_day, args.source_system
    )
    job = refresh.load_and_refresh if args.format == "csv" else refresh.refresh
    _print_row_counts(
        job(warehouse, _read_input_payments(spark, args), args.run_id, options)
    )


def run_lenient_refresh(spark: SparkSession, args: Namespace) -> None:
    """Read CSV files by header, clean them leniently, and export the seven derived tables as CSV."""
    _print_export_counts(
        refresh.lenient_refresh(read_lines(spark, args.input), args.exports)
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of payments into the star schema, and update the marts and reports."""
    warehouse = Warehouse(spark, args.warehouse)
    batch_df = _read_input_payments(spark, args)
    if args.strict:
        outcomes = gatekeeping.load_valid_rows(warehouse, batch_df, args.load_id)
        outcomes.groupBy("table_name", "outcome").count().orderBy(
            "table_name", "outcome"
        ).show()
        upkeep.update_marts_and_reports(warehouse)
    else:
        _print_row_counts(upkeep.incremental_refresh(warehouse, batch_df, args.load_id))


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill month-end snapshots of the feature mart for all months, or for the given months."""
    warehouse = Warehouse(spark, args.warehouse)
    load = upkeep.backfill_snapshots(
        warehouse, read_daily_facts(warehouse), warehouse.read(ACCOUNTS), args.month
    )
    _print_row_counts({load.table: load.rows})


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Update the segment and risk band history from the backfilled snapshots."""
    warehouse = Warehouse(spark, args.warehouse)
    load = upkeep.update_segment_history(
        warehouse, label_snapshots(warehouse.read(upkeep.SNAPSHOTS))
    )
    _print_row_counts({load.table: load.rows})


def run_statements(spark: SparkSession, args: Namespace) -> None:
    """Replace the monthly statements of all accounts."""
    warehouse = Warehouse(spark, args.warehouse)
    load = upkeep.replace_statements(warehouse, read_daily_facts(warehouse))
    _print_row_counts({load.table: load.rows})


def run_predict(spark: SparkSession, args: Namespace) -> None:
    """Predict churn, customer value and daily volume, then save a fraud model and print its path."""
    print(training.refresh_predictions(Warehouse(spark, args.warehouse)))


def run_summary(spark: SparkSession, args: Namespace) -> None:
    """Publish and print the business summary."""
    warehouse = Warehouse(spark, args.warehouse)
    payments = warehouse.read(FACTS)
    segments = warehouse.read(SEGMENTS)
    print(
        publishing.publish_business_summary(
            warehouse, payments, segments, args.currency
        )
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export warehouse tables as CSV, one directory per table, overwriting previous exports."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_export_counts(
        write_exports(
            spark, {table: warehouse.read(table) for table in args.tables}, args.exports
        )
    )


def run_explore(spark: SparkSession, args: Namespace) -> None:
    """Print summary metrics for a directory of CSV exports, and write chart data to its charts/ subdirectory."""
    exploration = exporting.Exploration.of_exports(spark, args.exports)
    _print_export_counts(
        exploration.export_charts(f"{args.exports.rstrip('/')}/charts")
    )
    exploration.headline_figures().show(vertical=True, truncate=False)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the warehouse tables, and show the first rows or write the full result."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_views()
    if warehouse.loads(totals.ACTIVITY_STRETCHES):
        totals.activity_spells(warehouse).createOrReplaceTempView(
            "live_activity_spells"
        )
    _write_or_show(spark.sql(args.statement), args.output)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's loads into one, and list the obsolete directories."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(args.table)
    print("\n".join(warehouse.retired_paths(args.table)))


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its last checkpoint."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "watchlist-hits":
        alerts.publish_watched_names(
            warehouse, warehouse.read(ACCOUNTS), warehouse.read(FEATURES)
        )
    if args.job == "append-raw":
        job = ingest.append_raw(read_csv_landing(spark, args.landing), warehouse)
    elif args.job == "fraud-scores":
        model_path = args.model or training.train_fraud_model(
            warehouse, warehouse.read(FACTS)
        )
        job = alerts.fraud_scores(read_feed(spark, args.landing), warehouse, model_path)
    else:
        job = FEED_JOBS[args.job](read_feed(spark, args.landing), warehouse)
    job.start(args.every, args.state_partitions).awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of input tables, and show the first rows or write the full result."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh_parser = add_command("refresh", run_refresh, "input", "warehouse")
    refresh_parser.add_argument(
        "--run-id",
        help="give the id of a stopped run to carry on from its finished stages",
    )
    refresh_parser.add_argument(
        "--threshold",
        choices=THRESHOLDS,
        default=Options.threshold,
        help="where high value starts",
    )
    refresh_parser.add_argument(
        "--scoring",
        choices=SCORINGS,
        default=Options.scoring,
        help="with quantile, 5 is always best",
    )
    refresh_parser.add_argument(
        "--steps-per-day",
        type=int,
        default=Options.steps_per_day,
        help="24 if a step is an hour",
    )
    refresh_parser.add_argument(
        "--source-system",
        default=Options.source_system,
        help="recorded with each customer",
    )
    load_parser = add_command("load", run_load, "input", "warehouse")
    load_parser.add_argument(
        "--load-id",
        required=True,
        help="names the delivery; repeating an id adds nothing",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="hold back rows that break a key, reference or length",
    )
    for subparser in (refresh_parser, load_parser):
        subparser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    backfill_parser = add_command("backfill", run_backfill, "warehouse")
    backfill_parser.add_argument(
        "--month", action="append", type=_parse_month, metavar="YYYY-MM"
    )

    add_command("lenient-refresh", run_lenient_refresh, "input", "exports")
    add_command("history", run_history, "warehouse")
    add_command("statements", run_statements, "warehouse")
    add_command("predict", run_predict, "warehouse")
    add_command("summary", run_summary, "warehouse").add_argument(
        "--currency", default="INR"
    )
    add_command("export", run_export, "warehouse", "exports").add_argument(
        "--tables", nargs="+", default=DERIVED_TABLES
    )
    add_command("explore", run_explore, "exports")
    add_command("compact", run_compact, "warehouse", "table")

    stream_parser = add_command("stream", run_stream, "landing", "warehouse")
    stream_parser.add_argument(
        "--job", required=True, choices=("append-raw", *FEED_JOBS, "fraud-scores")
    )
    stream_parser.add_argument(
        "--every",
        help='such as "1 minute"; without it the job stops once it has caught up',
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed at the job's first start"
    )
    stream_parser.add_argument(
        "--model",
        help="a saved fraud model; without it one is learned from the fact table",
    )

    query_help = "\n".join(
        f"  {name:<28}{inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    query_parser = add_command(
        "query",
        run_query,
        epilog=f"queries:\n{query_help}",
        formatter_class=raw_formatter,
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data")
    for subparser in (
        query_parser,
        add_command("sql", run_sql, "warehouse", "statement"),
    ):
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except _USER_FACING_ERRORS as exc:
        print(f"ledgerloom: {exc}", file=sys.stderr)
        return 1
    return 0


def _read_input_payments(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "csv":
        return read_payment_files(spark.read, args.input)
    return read_payment_table(spark, args.input)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _print_export_counts(exports: Mapping[str, Export]) -> None:
    _print_row_counts({export.path: export.rows for export in exports.values()})


def _print_row_counts(counts: Mapping[str, int]) -> None:
    for table, row_count in counts.items():
        print(f"{row_count:>15,}  {table}")
