"""Data quality and reconciliation checks for the event history, topic and changelog."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import estimates, lanes, quality, topic_audit
from shoptide.events.messages import parse_valid_events
from shoptide.functions.times import TimestampLike
from shoptide.plans.inputs import (
    read_changelog_lines,
    read_valid_history,
    messages,
    read_raw_events,
)


def event_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, unknown types, invalid prices and duplicates in the raw history per day."""
    return quality.compute_daily_quality(read_raw_events(spark, data_dir))


def changelog_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose count decreased between changelog updates."""
    return quality.find_count_regressions(read_changelog_lines(spark, data_dir))


def kpi_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of minutes that have no count in the changelog."""
    return quality.find_coverage_gaps(read_changelog_lines(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and value types observed in topic messages per day."""
    return topic_audit.profile_schema_drift(messages(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and hot keys for each topic partition."""
    return topic_audit.audit_partitions(messages(spark, data_dir))


def topic_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of duplicate events from retries and reruns per arrival hour."""
    return topic_audit.count_resent_events(messages(spark, data_dir))


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that each candidate watermark delay could drop."""
    return topic_audit.profile_lateness(messages(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters for each candidate message key using bounded memory."""
    return estimates.find_heavy_hitters(read_raw_events(spark, data_dir))


def lane_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-03-28",
    end: TimestampLike = "2024-04-01",
) -> DataFrame:
    """Reconcile per-minute counts between the history and the topic over the days both cover."""
    topic_events_df = parse_valid_events(messages(spark, data_dir))
    return lanes.reconcile_counts(
        read_valid_history(spark, data_dir), topic_events_df, start, end
    )
