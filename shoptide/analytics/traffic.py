"""Traffic over time: hourly series, anomalies, bursts and rollups of the minute counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.events.counts import count_by_window
from shoptide.functions.columns import percent, sum_or_zero
from shoptide.functions.shop import EVENT_ORDER, FUNNEL_TYPES, event_count, is_type
from shoptide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    TimestampLike,
    floor_time,
    start_of_day,
    shift_timestamp,
    to_utc,
    utc_date,
    utc_hour,
    in_time_range,
)
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import running_sum, with_running_aggregates
from shoptide.sources.workspace import materialize

BASELINE_DAYS = 7


def build_hourly_series(
    events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    event_types: Sequence[str] = FUNNEL_TYPES,
) -> DataFrame:
    """Count events by type for every hour in ``[start, end)``, filling gaps with 0."""
    step_seconds = int(HOUR.total_seconds())
    start_epoch, end_epoch = (int(to_utc(bound).timestamp()) for bound in (start, end))
    if start_epoch % step_seconds or end_epoch % step_seconds:
        raise ValueError(f"The range must be made of whole hours, got {start} to {end}")
    zero_counts = events.sparkSession.range(
        start_epoch, end_epoch, step_seconds, numPartitions=1
    ).select(
        F.timestamp_seconds("id").alias("hour_start"),
        F.explode(F.lit(list(event_types))).alias("event_type"),
        F.lit(0).alias("event_count"),
    )
    hourly_counts = count_by_window(
        events.filter(is_type(*event_types) & in_time_range("event_ts", start, end)),
        HOUR,
    )
    return (
        zero_counts.union(hourly_counts.drop("window_end"))
        .groupBy("hour_start", "event_type")
        .agg(F.sum("event_count").alias("event_count"))
    )


def detect_hourly_anomalies(
    events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    factor: int = 3,
    min_baseline: int = 5,
) -> DataFrame:
    """Compare each hourly count with the median for the same hour over the previous seven days.

    A count that differs from this baseline by more than a factor of ``factor`` is a ``spike`` or a
    ``drop``. Hours with a baseline below ``min_baseline`` have too little data and are marked ``thin``.
    """
    series = build_hourly_series(events, to_utc(start) - BASELINE_DAYS * DAY, end)
    same_hour_window = Window.partitionBy("event_type", utc_hour("hour_start")).orderBy(
        "hour_start"
    )
    prior_counts = F.collect_list("event_count").over(
        same_hour_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    count = F.col("event_count")
    baseline = F.col("baseline")
    status = (
        F.when(baseline < min_baseline, "thin")
        .when(count > factor * baseline, "spike")
        .when(factor * count < baseline, "drop")
        .otherwise("normal")
    )
    return (
        series.withColumn(
            "baseline", F.get(F.sort_array(prior_counts), BASELINE_DAYS // 2)
        )
        .filter(in_time_range("hour_start", start, end))
        .withColumn("status", status)
    )


def detect_user_bursts(
    events: DataFrame, threshold: int = 20, window_size: timedelta = MINUTE
) -> DataFrame:
    """Find users with at least ``threshold`` events in a sliding window, and their earliest maximum.

    A sliding window overlaps at most two tumbling windows, one of which holds at least half of its
    events. Only users with such a window get the exact sliding count, a running sum of +1/-1 deltas.
    """
    user_events = events.dropna(subset=["user_id"]).select("user_id", *EVENT_ORDER)
    user_counts = materialize(
        user_events.groupBy("user_id", floor_time("event_ts", window_size))
        .agg(event_count())
        .groupBy("user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.max("event_count").alias("busiest"),
        )
    )
    candidates = user_counts.filter(2 * F.col("busiest") >= threshold)

    def make_delta(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("by"))

    deltas = materialize(
        lookup_join(user_events, candidates, ["user_id"], "semi")
        .select(
            "user_id",
            F.inline(
                F.array(
                    make_delta(F.col("event_ts"), 1),
                    make_delta(shift_timestamp("event_ts", -window_size), -1),
                )
            ),
        )
        .groupBy("user_id", "at")
        .agg(F.sum("by").alias("by"), (F.max("by") > 0).alias("is_event"))
    )
    peaks = (
        with_running_aggregates(
            deltas, ["user_id"], ["at"], ahead=running_sum("by", reverse=True)
        )
        .filter(F.col("is_event") & (F.col("ahead") >= threshold))
        .groupBy("user_id")
        .agg(
            F.max("ahead").alias("peak_events"),
            _first_peak_time("at", "ahead").alias("peak_start"),
        )
    )
    share_pct = percent("event_count", user_counts.agg(F.sum("event_count")).scalar())
    return peaks.join(candidates.drop("busiest"), "user_id").withColumn(
        "share_pct", share_pct
    )


def compute_bot_share(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Compute the share of events from ``bots`` per date and type. ``bots`` must have one row per user."""
    bot_flags = materialize(bots.select("user_id", F.lit(True).alias("is_robot")))
    by_user = events.groupBy(
        utc_date("event_ts").alias("event_date"), "event_type", "user_id"
    )
    return (
        lookup_join(by_user.count(), bot_flags, ["user_id"], "left")
        .groupBy("event_date", "event_type")
        .agg(
            F.sum("count").alias("event_count"),
            sum_or_zero("count", where=F.col("is_robot")).alias("robot_count"),
        )
        .withColumn("robot_pct", percent("robot_count", "event_count"))
    )


def roll_up_counts(counts: DataFrame) -> DataFrame:
    """Roll up current minute counts to hours, days and months, with each period's peak minute."""
    hour = F.col("hour")
    period_starts = {
        "hour": hour,
        "day": floor_time(hour, DAY),
        "month": start_of_day(F.trunc(utc_date(hour), "month")),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    minute_counts = counts.withColumns(
        {
            "window_count": F.lit(1),
            "peak_count": F.col("event_count"),
            "peak_window": F.col("window_start"),
        }
    )
    aggregations = (
        F.sum("event_count").alias("event_count"),
        F.sum("window_count").alias("window_count"),
        F.max("peak_count").alias("peak_count"),
        _first_peak_time("peak_window", "peak_count").alias("peak_window"),
    )
    return (
        minute_counts.groupBy(
            floor_time("window_start", HOUR).alias("hour"), "event_type"
        )
        .agg(*aggregations)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "event_type")
        .agg(*aggregations)
    )


def _first_peak_time(time_col: str, value_col: str) -> Column:
    """Return an aggregate for the earliest time at which ``value_col`` reaches its maximum."""
    return F.min(F.struct(-F.col(value_col), time_col))[time_col]
