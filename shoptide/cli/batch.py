"""Batch commands for the curated table, its derived datasets and reports."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptide.cli import options
from shoptide.cli.options import TOPIC_HELP, AddParser, add_command, add_duration_option
from shoptide.events.counts import WINDOW_SIZE
from shoptide.events.messages import parse_valid_events
from shoptide.functions.times import to_utc
from shoptide.jobs import curate, exports
from shoptide.jobs.backfill import backfill_changelog
from shoptide.jobs.products import product_table, upsert_products
from shoptide.jobs.user_sample import export_user_sample
from shoptide.plans.catalog import all_queries, describe_queries
from shoptide.schemas import DETAIL_FIELDS
from shoptide.sources.topic import open_topic

_CURATED_HELP = "the folder of the curated table"


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV files into a date-partitioned Parquet table, quarantining invalid rows."""
    quarantine_path = args.quarantine or args.curated
    curate.curate_csv(spark, args.raw, args.curated, quarantine_path)
    report = curate.build_load_report(spark, args.curated, quarantine_path)
    report.groupBy("outcome").agg(F.sum("line_count").alias("lines")).sort(
        "outcome"
    ).show()


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the curated date partitions covered by a new CSV export."""
    curate.reload_dates(
        args.export, curate.curated_table(spark, args.curated), args.from_date
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new events from the topic into the curated table."""
    events = parse_valid_events(open_topic(spark, args.topic).read(), *DETAIL_FIELDS)
    curate.merge_new_events(events, curate.curated_table(spark, args.curated))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the curated table as a star schema for reporting tools."""
    events = curate.read_curated(spark, args.curated)
    if args.from_date:
        exports.refresh_model(events, args.model, args.from_date)
    else:
        exports.export_model(events, args.model)


def _products(spark: SparkSession, args: Namespace) -> None:
    """Upsert product attributes from the curated events into the product table."""
    events = curate.read_curated(spark, args.curated)
    if args.from_date:
        events = curate.filter_from_date(events, args.from_date)
    upsert_products(events, product_table(spark, args.table))


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Export all curated events for a deterministic sample of users."""
    events = curate.read_curated(spark, args.curated)
    export_user_sample(events, args.extract, args.fraction, args.seed)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a new changelog with counts of the curated events before the cutover."""
    events = curate.read_curated(spark, args.curated)
    backfill_changelog(events, args.changelog, args.cutover, args.window)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of the shop's Parquet tables."""
    options.output_result(
        args.name, all_queries()[args.name](spark, args.data_dir), args
    )


def add_commands(add_parser: AddParser) -> None:
    curate_parser = add_command(
        add_parser, "curate", _curate, raw="the raw CSV files", curated=_CURATED_HELP
    )
    curate_parser.add_argument("--quarantine", help="default: beside the curated table")

    reload_parser = add_command(
        add_parser, "reload", _reload, export="the new CSV files", curated=_CURATED_HELP
    )
    reload_parser.add_argument(
        "--from-date", required=True, type=to_utc, help="earlier dates are kept"
    )

    add_command(add_parser, "merge", _merge, topic=TOPIC_HELP, curated=_CURATED_HELP)

    export_parser = add_command(
        add_parser, "export", _export, curated=_CURATED_HELP, model="the model's folder"
    )
    export_parser.add_argument(
        "--from-date", type=to_utc, help="update the last export from this date on"
    )

    products_parser = add_command(
        add_parser,
        "products",
        _products,
        curated=_CURATED_HELP,
        table="the product table",
    )
    products_parser.add_argument(
        "--from-date", type=to_utc, help="skip the events of earlier dates"
    )

    sample_parser = add_command(
        add_parser,
        "sample",
        _sample,
        curated=_CURATED_HELP,
        extract="the table to write",
    )
    sample_parser.add_argument(
        "--fraction", type=float, default=0.1, help="default: %(default)s"
    )
    sample_parser.add_argument(
        "--seed", type=int, default=0, help="another seed chooses other users"
    )

    backfill_parser = add_command(
        add_parser,
        "backfill",
        _backfill,
        curated=_CURATED_HELP,
        changelog="a new folder",
    )
    backfill_parser.add_argument(
        "--cutover", required=True, type=to_utc, help="the stream's first moment"
    )
    add_duration_option(
        backfill_parser, "--window", "seconds", WINDOW_SIZE, "the width of a window"
    )

    query_parser = add_command(add_parser, "query", _query)
    query_parser.formatter_class, query_parser.epilog = (
        RawDescriptionHelpFormatter,
        describe_queries(),
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument("data_dir", help="the folder of the tables")
    options.add_output_options(query_parser)
