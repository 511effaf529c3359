"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.events.cleaning import filter_valid_events
from shoptide.sources.changelog import get_snapshot, parse_window_bounds
from shoptide.sources.tables import read_table, table_path


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history, keeping only valid events."""
    return filter_valid_events(read_raw_events(spark, data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def read_changelog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the KPI changelog with its window bounds parsed as timestamps."""
    return parse_window_bounds(read_table(spark, data_dir, "kpi_changelog"))


def read_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_snapshot(read_changelog_lines(spark, data_dir))


def csv_exports_path(data_dir: str) -> str:
    """Return the path of the archived CSV exports."""
    return table_path(data_dir, "event_csv_lines")
