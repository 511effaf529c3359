"""Reports that combine and reconcile batch and streaming data. Both inputs are valid events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.events.counts import WINDOW_SIZE, group_by_window
from shoptide.functions.shop import event_count
from shoptide.functions.times import HOUR, TimestampLike, window_boundary, in_time_range


def _union_batch_and_stream(
    batch_events: DataFrame, stream_events: DataFrame
) -> DataFrame:
    tagged_batch = batch_events.select(
        "event_ts", "event_type", F.lit("batch").alias("lane")
    )
    return tagged_batch.union(
        stream_events.select("event_ts", "event_type", F.lit("stream"))
    )


def build_unified_series(
    batch_events: DataFrame, stream_events: DataFrame, cutover: TimestampLike
) -> DataFrame:
    """Compute hourly counts and running totals, switching from batch to stream at ``cutover``."""
    is_before_cutover = F.col("event_ts") < window_boundary(cutover, HOUR)
    events = _union_batch_and_stream(
        batch_events.filter(is_before_cutover), stream_events.filter(~is_before_cutover)
    )
    # Each event type has one row per hour, so the time range bounds the window partition size.
    cumulative_window = Window.partitionBy("event_type").orderBy("hour_start")
    return (
        group_by_window(events, HOUR, "event_type", "lane")
        .agg(event_count())
        .withColumnRenamed("window_start", "hour_start")
        .withColumn("running_total", F.sum("event_count").over(cumulative_window))
    )


def reconcile_counts(
    batch_events: DataFrame,
    stream_events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Compare batch and stream counts per minute and type in ``[start, end)``, in one aggregation."""
    events = _union_batch_and_stream(batch_events, stream_events).filter(
        in_time_range("event_ts", start, end)
    )
    batch_count, stream_count = (
        F.count_if(F.col("lane") == source) for source in ("batch", "stream")
    )
    status = (
        F.when(stream_count == 0, "batch_only")
        .when(batch_count == 0, "stream_only")
        .when(batch_count == stream_count, "equal")
        .otherwise("differs")
    )
    return group_by_window(events, WINDOW_SIZE, "event_type").agg(
        batch_count.alias("batch_count"),
        stream_count.alias("stream_count"),
        (stream_count - batch_count).alias("difference"),
        status.alias("status"),
    )
