"""Streaming metrics over the topic, each materialized in a table that can be read at any time."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.events.cleaning import event_digest
from shoptide.events.counts import (
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    group_by_window,
    aggregate_window_counts,
    with_watermarked_window,
)
from shoptide.events.messages import parse_valid_events, guard_watermark
from shoptide.functions.columns import sum_or_zero
from shoptide.functions.shop import (
    NO_BRAND,
    PURCHASE,
    VIEW,
    event_count,
    is_type,
    last_non_null,
    revenue,
    type_counts,
)
from shoptide.functions.sketches import distinct_sketch
from shoptide.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    format_interval,
    shift_timestamp,
)
from shoptide.operators.joins import fits_broadcast
from shoptide.operators.ranking import top_per_group
from shoptide.schemas import DETAIL_FIELDS
from shoptide.sources.tables import create_empty_df
from shoptide.sources.versioned import COMPACT_AFTER, KeyedTable, VersionedTable
from shoptide.sources.workspace import materialize
from shoptide.streaming.runtime import (
    NO_EMPTY_BATCHES_CONF,
    StreamRunConfig,
    get_large_state_conf,
    get_small_state_conf,
)


@dataclass(frozen=True)
class LiveView(ABC):
    """A streaming aggregate whose changed rows are upserted at ``path`` after each batch.

    Every ``fold_after`` batches, the metrics of closed windows are finalized, so that later batches
    and reads only recompute the open windows. If ``max_clock_lead`` is set, events timestamped
    further than that after their arrival are ignored. Otherwise one such event closes every window.

    Subclasses define the ``SCHEMA`` and ``KEYS`` of their open rows, the event-time key ``TIME``,
    and whether their state grows with traffic (``STATE_GROWS``).
    """

    spark: SparkSession
    path: str
    lateness: timedelta = ALLOWED_LATENESS
    max_clock_lead: timedelta | None = None
    fold_after: int = COMPACT_AFTER

    SCHEMA: ClassVar[str]
    KEYS: ClassVar[tuple[str, ...]]
    TIME: ClassVar[str] = "window_start"
    STATE_GROWS: ClassVar[bool] = True

    @property
    @abstractmethod
    def window(self) -> timedelta | None:
        """The window duration, or None if rows are never finalized."""

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate a stream of messages into the rows to store."""

    def figures(self, df: DataFrame) -> DataFrame:
        """Compute the output metrics from stored rows."""
        return df

    def close(self, df: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
        """Return the metrics that are final as of ``cutoff``, and the rows to retain."""
        is_closed = F.col(self.TIME) < cutoff
        return self.figures(df.filter(is_closed)), df.filter(~is_closed)

    @cached_property
    def open(self) -> KeyedTable:
        table_args = self.spark, f"{self.path}/open", self.SCHEMA
        return KeyedTable(*table_args, keys=self.KEYS, fold_after=self.fold_after)

    @cached_property
    def closed(self) -> VersionedTable:
        schema = self.figures(create_empty_df(self.spark, self.SCHEMA)).schema
        return VersionedTable(
            self.spark, f"{self.path}/closed", schema, fold_after=self.fold_after
        )

    def events(self, messages: DataFrame, *detail_fields: str) -> DataFrame:
        events = parse_valid_events(messages, *detail_fields)
        return guard_watermark(events, self.max_clock_lead, self.lateness)

    def start(self, messages: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        if run.first_version(self.open):
            raise ValueError(
                f"{self.path} was filled from another checkpoint, which has its state"
            )
        settings = (
            get_large_state_conf(self.spark)
            if self.STATE_GROWS
            else get_small_state_conf(self.spark)
        )
        aggregated = self.aggregate(messages).drop("window")
        return run.start_versioned(
            aggregated, self.open, self.store, settings | NO_EMPTY_BATCHES_CONF
        )

    def store(self, updates: DataFrame, version: int) -> None:
        """Upsert rows and compact when due. Idempotent per version, even after a partial write."""
        self.open.append(updates, version)
        if not self.open.is_crowded():
            return
        cutoff = self._closed_before(version)
        if cutoff is None:
            self.open.fold()
            return
        finalized, still_open = self.close(materialize(self.open.read()), cutoff)
        self.closed.append(finalized, version)
        self.open.replace(still_open, version)
        self.closed.fold()

    def read(self) -> DataFrame:
        """Return the metrics as of the last completed batch, including open windows."""
        versions = self.open.current_versions() or [-1]
        # Finalized metrics only become visible once their source rows in the open table are replaced.
        closed = self.closed.read(before=versions[0] + 1)
        return self.figures(self.open.read(before=versions[-1] + 1)).unionByName(closed)

    def _closed_before(self, version: int) -> Column | None:
        """Return a window start the watermark has passed, based on batches before ``version``."""
        if self.window is None:
            return None
        cutoff = floor_time(
            shift_timestamp(F.max(self.TIME), -self.lateness), self.window
        )
        (micros,) = self.open.read(before=version).agg(F.unix_micros(cutoff)).first()
        # Pre-epoch windows stay open until the first window of 1970 closes.
        return F.timestamp_micros(F.lit(micros)) if micros and micros > 0 else None


@dataclass(frozen=True)
class DedupedCounts(LiveView):
    """Deduplicated event counts per minute and type, unaffected by retries and reruns.

    A digest of each event is kept in state until its window closes. Streaming deduplication has no
    map-side step, so a salted first pass spreads a heavily duplicated event over ``salts`` tasks,
    and at most that many copies reach the second pass.
    """

    salts: int = 64

    SCHEMA = "window_start timestamp, window_end timestamp, event_type string, event_count bigint"
    KEYS = ("window_start", "event_type")
    window = WINDOW_SIZE

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, *DETAIL_FIELDS)
        keys = ["window", *self.KEYS]
        salt = F.pmod(F.hash("partition_id", "msg_offset"), F.lit(self.salts))
        deduplicated = (
            with_watermarked_window(events, self.window, self.lateness)
            .select(*keys, event_digest().alias("digest"), salt.alias("salt"))
            .distinct()
            .drop("salt")
            .distinct()
        )
        return aggregate_window_counts(deduplicated.groupBy(*keys), self.window)


@dataclass(frozen=True)
class SlidingRevenue(LiveView):
    """Views, purchases and revenue in windows of ``length`` that slide by ``step``.

    Events are aggregated once into tumbling windows of ``step``, which are rolled up on read.
    """

    length: timedelta = 5 * MINUTE
    step: timedelta = MINUTE

    SCHEMA = "window_start timestamp, event_count bigint, views bigint, purchases bigint, revenue double"
    KEYS = ("window_start",)
    STATE_GROWS = False

    @property
    def window(self) -> timedelta:
        return self.step

    def __post_init__(self) -> None:
        if self.length % self.step:
            raise ValueError(
                f"A window of {self.length} is not made of whole steps of {self.step}"
            )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, "price")
        by_step = group_by_window(events, self.step, lateness=self.lateness)
        return by_step.agg(event_count(), *type_counts(VIEW, PURCHASE), revenue())

    def read(self) -> DataFrame:
        measures = ("event_count", "views", "purchases", "revenue")
        window = F.window(
            "window_start", format_interval(self.length), format_interval(self.step)
        )
        return (
            super()
            .read()
            .groupBy(window)
            .agg(*(F.sum(name).alias(name) for name in measures))
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                *measures,
            )
        )


class HourlyVisitors(LiveView):
    """Approximate distinct users and sessions per hour, using fixed-size state per open window."""

    SCHEMA = "hour_start timestamp, event_count bigint, approx_users bigint, approx_sessions bigint"
    KEYS = ("hour_start",)
    TIME = "hour_start"
    window = HOUR
    STATE_GROWS = False

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, "user_id", "user_session")
        hourly_counts = group_by_window(events, HOUR, lateness=self.lateness).agg(
            event_count(),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
            F.hll_sketch_estimate(distinct_sketch("user_session")).alias(
                "approx_sessions"
            ),
        )
        return hourly_counts.withColumnRenamed("window_start", "hour_start")


@dataclass(frozen=True)
class TrendingProducts(LiveView):
    """The ``top`` most viewed products of each hour, with their views in the previous hour."""

    top: int = 10

    SCHEMA = "hour_start timestamp, product_id bigint, views bigint, is_closed boolean"
    KEYS = ("hour_start", "product_id")
    TIME = "hour_start"
    window = HOUR

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, "product_id")
        views = events.filter(is_type(VIEW)).dropna(subset=["product_id"])
        grouped = group_by_window(views, HOUR, "product_id", lateness=self.lateness)
        hourly_counts = grouped.agg(*type_counts(VIEW), F.lit(False).alias("is_closed"))
        return hourly_counts.withColumnRenamed("window_start", "hour_start")

    def close(
        self, hourly_counts: DataFrame, cutoff: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Finalize closed hours, retaining the last one for the next hour's ``previous_views``."""
        start = F.col("hour_start")
        retained = hourly_counts.filter(start >= shift_timestamp(cutoff, -HOUR))
        retained = retained.withColumn(
            "is_closed", F.col("is_closed") | (start < cutoff)
        )
        return self.figures(hourly_counts).filter(start < cutoff), retained

    def figures(self, hourly_counts: DataFrame) -> DataFrame:
        open_counts = hourly_counts.filter(~F.col("is_closed"))
        order = [F.desc("views"), "product_id"]
        previous_hour = hourly_counts.select(
            shift_timestamp("hour_start", HOUR).alias("hour_start"),
            "product_id",
            F.col("views").alias("previous_views"),
        )
        return (
            top_per_group(open_counts, ["hour_start"], order, self.top, "view_rank")
            .join(previous_hour, list(self.KEYS), "left")
            .select("hour_start", "view_rank", "product_id", "views", "previous_views")
            .fillna(0, "previous_views")
        )


def get_latest_brands(history: DataFrame) -> DataFrame:
    """Return each product's latest non-null brand among valid events, as ``known_brand``."""
    branded = history.dropna(subset=["product_id", "brand"])
    return materialize(
        branded.groupBy("product_id").agg(last_non_null("brand").alias("known_brand"))
    )


@dataclass(frozen=True, kw_only=True)
class BrandActivity(LiveView):
    """Event counts per hour and brand, with missing brands filled from ``get_latest_brands``.

    Unbranded events are aggregated per product before the lookup, so the join sees one row per
    product and hour even for hot keys. ``brands`` is not required for reading.
    """

    brands: DataFrame | None = None

    SCHEMA = (
        "window_start timestamp, brand string, product_id bigint, known_brand string, "
        "event_count bigint, purchases bigint"
    )
    KEYS = ("window_start", "brand", "product_id")
    window = HOUR

    @cached_property
    def _brands_to_join(self) -> DataFrame:
        """The brand lookup, broadcast if it fits. It is static, so its size is checked once."""
        return F.broadcast(self.brands) if fits_broadcast(self.brands) else self.brands

    def aggregate(self, messages: DataFrame) -> DataFrame:
        unbranded_product_id = F.when(F.col("brand").isNull(), F.col("product_id"))
        events = self.events(messages, "brand", "product_id")
        events = events.withColumn("product_id", unbranded_product_id)
        grouped = group_by_window(
            events, HOUR, "brand", "product_id", lateness=self.lateness
        )
        return grouped.agg(event_count(), *type_counts(PURCHASE))

    def store(self, updates: DataFrame, version: int) -> None:
        is_unbranded = F.col("product_id").isNotNull()
        enriched = updates.filter(is_unbranded).join(
            self._brands_to_join, "product_id", "left"
        )
        combined = enriched.unionByName(
            updates.filter(~is_unbranded), allowMissingColumns=True
        )
        super().store(combined, version)

    def figures(self, df: DataFrame) -> DataFrame:
        brand = F.coalesce("brand", "known_brand", F.lit(NO_BRAND))
        filled_count = sum_or_zero(
            "event_count", where=F.col("known_brand").isNotNull()
        )
        return df.groupBy(
            F.col("window_start").alias("hour_start"), brand.alias("brand")
        ).agg(
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
            filled_count.alias("filled_count"),
        )


class UserProfiles(LiveView):
    """Each user's activity, spend and last viewed product, with no watermark or state expiry."""

    SCHEMA = (
        "user_id bigint, first_seen timestamp, last_seen timestamp, event_count bigint, "
        "purchases bigint, revenue double, last_viewed_product bigint"
    )
    KEYS = ("user_id",)
    window = None

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, "user_id", "product_id", "price")
        is_product_view = is_type(VIEW) & F.col("product_id").isNotNull()
        last_view = F.max(F.when(is_product_view, F.struct("event_ts", "product_id")))
        return (
            events.dropna(subset=["user_id"])
            .groupBy("user_id")
            .agg(
                F.min("event_ts").alias("first_seen"),
                F.max("event_ts").alias("last_seen"),
                event_count(),
                *type_counts(PURCHASE),
                revenue(),
                last_view["product_id"].alias("last_viewed_product"),
            )
        )
