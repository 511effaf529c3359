"""Serving layer queries: backfill, dashboard, endpoint push and health checks."""

import sys

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics.traffic import roll_up_counts
from shoptide.events.counts import count_by_window
from shoptide.functions.shop import CART, PURCHASE, VIEW
from shoptide.functions.times import TimestampLike
from shoptide.jobs import dashboard, health
from shoptide.plans.inputs import read_current_counts, read_valid_history
from shoptide.sources.changelog import (
    Changelog,
    to_kpi_lines,
    compact_changelog,
    read_changelog,
)
from shoptide.sources.endpoint import DryRunEndpoint, push_counts
from shoptide.sources.tables import read_table, table_path
from shoptide.sources.workspace import materialize, create_work_folder

LISTING_TIME = "2024-04-02"


def windowed_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-minute counts by type over the whole history, as changelog lines."""
    return to_kpi_lines(count_by_window(read_valid_history(spark, data_dir)))


def changelog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON Lines changelog into typed rows, skipping malformed lines."""
    return read_changelog(spark, table_path(data_dir, "kpi_log_lines"))


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all but the newest tenth of the changelog, write the result and read it back."""
    changelog = Changelog(spark, create_work_folder(spark, "changelog"))
    changelog.table.replace(
        compact_changelog(read_table(spark, data_dir, "kpi_changelog"))
    )
    return changelog.lines()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current count per window and event type in chronological order."""
    return dashboard.sort_chronologically(read_current_counts(spark, data_dir))


def totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's all-time total with its dashboard tile label."""
    return dashboard.build_tiles(
        dashboard.compute_type_totals(read_current_counts(spark, data_dir))
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's share of all events with its pie chart labels."""
    return dashboard.build_pie_chart(
        dashboard.compute_type_totals(read_current_counts(spark, data_dir))
    )


def counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current counts to one row per minute and one column per funnel step."""
    return dashboard.build_trend(
        read_current_counts(spark, data_dir), [CART, PURCHASE, VIEW]
    )


def cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's running total at every observed minute."""
    return dashboard.compute_running_totals(
        materialize(read_current_counts(spark, data_dir))
    )


def recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent rows of the current counts."""
    return dashboard.get_latest_rows(read_current_counts(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current counts by hour, day and month, with each period's peak minute."""
    return roll_up_counts(read_current_counts(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics from the raw JSON Lines changelog."""
    return dashboard.Dashboard.refresh(
        spark, table_path(data_dir, "kpi_log_lines")
    ).as_one_table()


def push_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a push of the current counts, failing every tenth request, and return receipts."""
    endpoint = DryRunEndpoint(refused=range(2, sys.maxsize, 10))
    return push_counts(materialize(read_current_counts(spark, data_dir)), endpoint)


def sink_freshness(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = LISTING_TIME
) -> DataFrame:
    """Classify each streaming job's output as missing, stale or healthy."""
    jobs, sink_files = (
        read_table(spark, data_dir, name) for name in ("monitored_jobs", "sink_files")
    )
    return health.check_output_freshness(jobs, sink_files, as_of)


def sink_silent_spells(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = LISTING_TIME
) -> DataFrame:
    """Find gaps longer than ten minutes in each streaming job's writes."""
    jobs, sink_files = (
        read_table(spark, data_dir, name) for name in ("monitored_jobs", "sink_files")
    )
    return health.find_write_gaps(jobs, sink_files, as_of)


def health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streaming job's health status at every cluster poll."""
    table_names = ("master_polls", "monitored_jobs", "sink_files")
    return health.check_health(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def job_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a streaming job was down, stale, missing output or unreachable."""
    return health.group_incidents(health_monitor(spark, data_dir))
