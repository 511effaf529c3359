"""Commands for serving changelog counts, monitoring jobs and maintaining their tables."""

from argparse import Namespace
from functools import partial

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from shoptide.cli import options
from shoptide.cli.options import AddParser, add_command, add_duration_option
from shoptide.jobs import health
from shoptide.jobs.dashboard import Dashboard
from shoptide.sources.changelog import Changelog, read_changelog, get_snapshot
from shoptide.sources.endpoint import DryRunEndpoint, Endpoint, push_counts
from shoptide.sources.tables import TABLE_SCHEMAS
from shoptide.sources.versioned import VersionedTable
from shoptide.sources.workspace import materialize
from shoptide.streaming.upserts import open_serving_table, start_snapshot_upsert

_CHANGELOG_PATH_HELP = "a changelog folder or JSON-lines file"
_CHANGELOG_FOLDER_HELP = "a changelog folder"


def _build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute every panel of the dashboard from the changelog."""
    for name, view in Dashboard.refresh(spark, args.changelog).views().items():
        options.output_result(name, view, args)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Stream the changelog and upsert its current counts into a serving table until stopped."""
    updates = Changelog(spark, args.changelog).stream()
    table = open_serving_table(spark, args.table)
    options.run_stream(spark, args, partial(start_snapshot_upsert, updates, table))


def _push(spark: SparkSession, args: Namespace) -> int:
    """Post the changelog's current counts to an endpoint. Exits with 1 if a request failed."""
    endpoint = DryRunEndpoint(args.url) if args.dry_run else Endpoint(args.url)
    push_results = push_counts(
        materialize(get_snapshot(read_changelog(spark, args.changelog))), endpoint
    )
    request_count, failed_count = push_results.agg(
        F.count("*"), F.count_if(~F.col("delivered"))
    ).first()
    print(f"requests={request_count} failed={failed_count}")
    return int(failed_count > 0)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact older changelog records into one record per window and event type."""
    Changelog(spark, args.changelog).compact()


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the table directories that readers no longer need, without deleting them."""
    for folder in VersionedTable(spark, args.table).superseded_folders():
        print(folder)


def _check_health(spark: SparkSession, args: Namespace) -> int:
    """Check that streaming jobs are running and writing output. Exits with 1 if any is not."""
    jobs = spark.createDataFrame(args.job, TABLE_SCHEMAS["monitored_jobs"])
    output_files = materialize(
        health.list_output_files(spark, [folder for _, folder in args.job])
    )
    cluster_status = health.poll_cluster(spark, args.status_url)
    running_apps = health.parse_running_apps(cluster_status).first().running
    checks = (
        health.check_health(cluster_status, jobs, output_files, args.stale_after)
        .sort("app_name")
        .collect()
    )
    for check in checks:
        print(
            f"{check.severity}: {check.app_name} is {check.status}{_format_check_detail(check, running_apps)}"
        )
    return int(any(check.severity == "error" for check in checks))


def _format_check_detail(check: Row, running_apps: list[str] | None) -> str:
    if check.age_minutes is not None:
        return f", last write {check.age_minutes:.1f} minutes ago"
    if check.status == "down":
        return f", running now: {', '.join(sorted(set(running_apps))) or 'nothing'}"
    return ""


def add_commands(add_parser: AddParser) -> None:
    options.add_output_options(
        add_command(
            add_parser, "dashboard", _build_dashboard, changelog=_CHANGELOG_PATH_HELP
        )
    )

    upsert_parser = add_command(
        add_parser,
        "upsert",
        _upsert,
        changelog=_CHANGELOG_FOLDER_HELP,
        table="its folder",
    )
    options.add_stream_options(upsert_parser)

    push_parser = add_command(
        add_parser,
        "push",
        _push,
        changelog=_CHANGELOG_PATH_HELP,
        url="the endpoint's address",
    )
    push_parser.add_argument(
        "--dry-run", action="store_true", help="build the requests, but send none"
    )

    add_command(add_parser, "compact", _compact, changelog=_CHANGELOG_FOLDER_HELP)
    add_command(
        add_parser,
        "superseded",
        _list_superseded,
        table="the output folder of a stream",
    )

    health_parser = add_command(
        add_parser,
        "health",
        _check_health,
        status_url="the Spark master's JSON status page",
    )
    health_parser.add_argument(
        "--job", nargs=2, action="append", required=True, metavar=("NAME", "FOLDER")
    )
    add_duration_option(
        health_parser,
        "--stale-after",
        "minutes",
        health.STALE_AFTER,
        "the age of stale output",
    )
