"""Sessionize each user's events into visits separated by an inactivity gap."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.events.counts import group_by_window
from shoptide.functions.shop import PURCHASE, event_count, revenue, type_counts
from shoptide.functions.times import MINUTE, shift_timestamp
from shoptide.streaming.live_views import LiveView


@dataclass(frozen=True)
class UserVisits(LiveView):
    """Visits per user, including open ones. Inactivity of exactly ``gap`` does not end a visit.

    A user's events in a tumbling window of length ``gap`` always belong to one visit. The stream
    pre-aggregates them into partial visits before the shuffle, so even a bot yields only one row
    per window, and adjacent partial visits are merged afterwards. Spark's session window would not
    emit a visit until it ends, which a bot's never does.
    """

    gap: timedelta = 30 * MINUTE

    SCHEMA = (
        "window_start timestamp, user_id bigint, started_at timestamp, ended_at timestamp, "
        "event_count bigint, purchases bigint, revenue double"
    )
    KEYS = ("window_start", "user_id")

    @property
    def window(self) -> timedelta:
        return self.gap

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, "user_id", "price").dropna(subset=["user_id"])
        return group_by_window(events, self.gap, "user_id", lateness=self.lateness).agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            event_count(),
            *type_counts(PURCHASE),
            revenue(),
        )

    def close(
        self, partial_visits: DataFrame, cutoff: Column
    ) -> tuple[DataFrame, DataFrame]:
        visit_end = F.max("ended_at").over(Window.partitionBy("user_id", "visit_no"))
        flagged = self._numbered(partial_visits).withColumn(
            "over", shift_timestamp(visit_end, self.gap) < cutoff
        )
        return self._summed(flagged.filter("over")), flagged.filter("NOT over").select(
            *partial_visits.columns
        )

    def figures(self, partial_visits: DataFrame) -> DataFrame:
        return self._summed(self._numbered(partial_visits))

    def _numbered(self, partial_visits: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("window_start")
        exceeds_gap = F.col("started_at") > shift_timestamp(
            F.lag("ended_at").over(user_window), self.gap
        )
        flagged = partial_visits.withColumn("after_pause", exceeds_gap)
        return flagged.withColumn(
            "visit_no", F.count_if("after_pause").over(user_window)
        )

    @staticmethod
    def _summed(sessionized: DataFrame) -> DataFrame:
        return (
            sessionized.groupBy("user_id", "visit_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *(
                    F.sum(name).alias(name)
                    for name in ("event_count", "purchases", "revenue")
                ),
            )
            .drop("visit_no")
        )
