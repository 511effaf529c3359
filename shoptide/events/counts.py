"""Event counts per event-time window, shared by batch backfills and streaming jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptide.functions.shop import event_count
from shoptide.functions.times import (
    EPOCH,
    MINUTE,
    floor_time,
    timestamp_literal,
    format_interval,
    shift_timestamp,
)

# The KPI window duration and the event-time watermark delay for late events.
WINDOW_SIZE = MINUTE
ALLOWED_LATENESS = timedelta(minutes=2)


def with_watermarked_window(
    events: DataFrame, window_size: timedelta, lateness: timedelta
) -> DataFrame:
    """Add ``window_start`` and the watermarked ``window`` key that Spark uses to close windows.

    Spark's watermark starts at the Unix epoch, so pre-epoch events would be late from the first batch.
    They keep their own ``window_start``, but their windows close with the first window of 1970.
    """
    return (
        events.withColumn("clock", F.greatest("event_ts", timestamp_literal(EPOCH)))
        .withWatermark("clock", format_interval(lateness))
        .withColumn("window", F.window("clock", format_interval(window_size)))
        .withColumn("window_start", floor_time("event_ts", window_size))
        .drop("clock")
    )


def group_by_window(
    events: DataFrame,
    window_size: timedelta,
    *keys: str,
    lateness: timedelta = ALLOWED_LATENESS
) -> GroupedData:
    """Group valid events by ``window_start`` and ``keys``. ``lateness`` applies only to streams."""
    if not events.isStreaming:
        return events.groupBy(
            floor_time("event_ts", window_size).alias("window_start"), *keys
        )
    return with_watermarked_window(events, window_size, lateness).groupBy(
        "window", "window_start", *keys
    )


def count_by_window(
    events: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count valid events per tumbling window and exact event type, without deduplicating."""
    return aggregate_window_counts(
        group_by_window(events, window_size, "event_type", lateness=lateness),
        window_size,
    )


def aggregate_window_counts(
    grouped_events: GroupedData, window_size: timedelta
) -> DataFrame:
    """Aggregate events grouped by window and type into the four KPI columns."""
    window_end = shift_timestamp("window_start", window_size).alias("window_end")
    return grouped_events.agg(event_count()).select(
        "window_start", window_end, "event_type", "event_count"
    )
