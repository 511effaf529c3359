"""Customer reports: retention, active users, RFM scores and identity resolution.

All reports take valid events. Events are first reduced to one row per user and day or week, so a
per-user window partition is bounded by the date range, however active the user is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.columns import sum_or_zero
from shoptide.functions.shop import PURCHASE, is_type, valid_price
from shoptide.functions.times import TimestampLike, timestamp_literal, to_utc, utc_date
from shoptide.operators.graph import connected_components
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import running_sum, with_running_aggregates
from shoptide.sources.workspace import materialize

_NUM_SCORE_BUCKETS = 5


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by the week they were first seen."""
    week = F.trunc(utc_date("event_ts"), "week").alias("week")
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        events.dropna(subset=["user_id"])
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_active_users(
    events: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return exact daily active, rolling active (per ``window_days``) and new user counts by date.

    Each visit starts an active interval that ends when the window expires or at the user's next
    visit. A running sum of interval starts minus ends avoids exploding every visit into one row per
    day of the window.
    """
    day = F.col("event_date")
    user_window = Window.partitionBy("user_id").orderBy(day)

    def make_delta(
        event_date: Column,
        visit: int = 0,
        is_new: Column | bool = False,
        ended_window: int = 0,
    ) -> Column:
        flags = {"visit": visit, "new": is_new, "ends": ended_window}
        return F.struct(
            event_date.alias("event_date"),
            *(F.lit(v).alias(k) for k, v in flags.items()),
        )

    start = make_delta(day, visit=1, is_new=F.col("is_first"))
    ends = (
        make_delta(F.least("next_visit", F.date_add(day, days)), ended_window=days)
        for days in window_days
    )
    daily_counts = (
        events.dropna(subset=["user_id"])
        .select("user_id", utc_date("event_ts").alias("event_date"))
        .distinct()
        .withColumn("is_first", F.row_number().over(user_window) == 1)
        .withColumn("next_visit", F.lead(day).over(user_window))
        .select(F.inline(F.array(start, *ends)))
        .groupBy(day)
        .agg(
            F.sum("visit").alias("active_1d"),
            F.count_if("new").alias("new_users"),
            *(
                F.count_if(F.col("ends") == days).alias(f"ended_{days}")
                for days in window_days
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy(day)
    rolling_counts = (
        F.sum(F.col("active_1d") - F.col(f"ended_{days}"))
        .over(date_window)
        .alias(f"active_{days}d")
        for days in window_days
    )
    return daily_counts.select(day, "active_1d", *rolling_counts, "new_users").filter(
        F.col("active_1d") > 0
    )


def compute_rfm_scores(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend before ``as_of``.

    A score is the buyer's quintile, based on the number of buyers who rank strictly lower, so ties
    get the same score. Purchases with the same timestamp count as one checkout.
    """
    cents = (F.round(valid_price(), 2).cast("decimal(12, 2)") * 100).cast("bigint")
    recency = F.datediff(F.lit(to_utc(as_of).date()), utc_date(F.max("event_ts")))
    buyers = materialize(
        events.filter(
            is_type(PURCHASE) & (F.col("event_ts") < timestamp_literal(as_of))
        )
        .dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            recency.alias("recency_days"),
            F.count_distinct("event_ts").alias("frequency"),
            sum_or_zero(cents).alias("spend_cents"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend_cents"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in _compute_score_thresholds(buyers, metrics):
        scores[name] = F.greatest(
            scores[name], F.when(metrics[name] >= threshold, score)
        )
    return buyers.withColumns(scores)


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> list[tuple[str, int, int]]:
    """Collect the minimum metric value for each score, at most five rows per metric."""
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["measure"],
        ["merit"],
        worse=running_sum("count", inclusive=False),
        rest=running_sum("count", reverse=True),
    )
    score = F.expr(f"1 + {_NUM_SCORE_BUCKETS} * worse DIV (worse + rest)")
    return cumulative_counts.groupBy("measure", score).agg(F.min("merit")).collect()


def find_linked_users(events: DataFrame) -> DataFrame:
    """Group users connected through shared sessions, using the lowest user id as the group id.

    Each user is linked only to the session's lowest user id, which yields the same connected
    components as linking every pair.
    """
    user_events = events.dropna(subset=["user_id"])
    user_sessions = materialize(
        user_events.select("user_id", "user_session").distinct()
    )
    valid_sessions = user_sessions.filter(F.col("user_session") != "")
    shared_sessions = materialize(
        valid_sessions.groupBy("user_session")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup_join(valid_sessions, shared_sessions, ["user_session"]).select(
        F.col("user_id").alias("source"), "target"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(lookup_join(components, group_sizes, ["group_id"]), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
