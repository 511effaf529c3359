"""Streaming cart-to-purchase conversion tracking."""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.events.messages import parse_valid_events
from shoptide.functions.shop import CART, PURCHASE, is_type
from shoptide.functions.times import HOUR, MINUTE, floor_time, shift_timestamp
from shoptide.operators.joins import lookup_join, asof_join
from shoptide.schemas import to_ddl
from shoptide.sources.tables import list_partition_names
from shoptide.sources.versioned import COMPACT_AFTER, KeyedTable, VersionedTable
from shoptide.sources.workspace import materialize
from shoptide.streaming.runtime import StreamRunConfig, get_large_state_conf

_PLACE = ("partition_id", "msg_offset")
_PAIR = ("user_id", "product_id")
_ID_FIELDS = dict.fromkeys((*_PLACE, *_PAIR), "bigint")
_OUTCOME_FIELDS = _ID_FIELDS | {
    "carted_at": "timestamp",
    "purchased_at": "timestamp",
    "converted": "boolean",
}
_STATE_FIELDS = _ID_FIELDS | {
    "event_type": "string",
    "event_ts": "timestamp",
    "period": "bigint",
}


@dataclass(frozen=True)
class CartOutcomes:
    """Match each cart event to the user's first purchase of that product within ``wait``.

    A cart is emitted immediately and upserted if its purchase arrives later. Late events are never
    dropped: all events are kept in a state table partitioned by event-time period, and each batch
    reads only its own and adjacent periods. A stream-stream join would instead delay open carts,
    drop late events, and match every cart from a bot with every one of its purchases.
    """

    spark: SparkSession
    path: str
    wait: timedelta = 30 * MINUTE
    fold_after: int = COMPACT_AFTER

    @cached_property
    def _outcomes(self) -> KeyedTable:
        table_args = self.spark, f"{self.path}/outcomes", to_ddl(_OUTCOME_FIELDS)
        return KeyedTable(*table_args, keys=_PLACE, fold_after=self.fold_after)

    @cached_property
    def _held(self) -> VersionedTable:
        table_args = self.spark, f"{self.path}/held", to_ddl(_STATE_FIELDS)
        return VersionedTable(
            *table_args, partition_by="period", fold_after=self.fold_after
        )

    @property
    def _period(self) -> timedelta:
        """``wait`` rounded up to whole hours, so a cart's purchase falls in the same or next period."""
        return HOUR * max(1, math.ceil(self.wait / HOUR))

    def start(self, messages_df: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        events_df = parse_valid_events(messages_df, *_PAIR).filter(
            is_type(CART, PURCHASE)
        )
        period = F.unix_seconds(floor_time("event_ts", self._period))
        stream_df = (
            events_df.dropna(subset=_PAIR)
            .withColumn("period", period)
            .select(*_STATE_FIELDS)
        )
        return run.start_versioned(
            stream_df, self._held, self._take, get_large_state_conf(self.spark)
        )

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def _take(self, batch_df: DataFrame, version: int) -> None:
        """Upsert outcomes for new carts and converted earlier carts, then append the batch to the state."""
        events_df = batch_df.withColumn("is_new", F.lit(True))
        if version:
            # Deduplicate, because a retried batch's events may already be in the state table.
            combined_df = events_df.unionByName(
                self._held_near(batch_df).withColumn("is_new", F.lit(False))
            )
            events_df = materialize(
                combined_df.groupBy(*_STATE_FIELDS).agg(F.max("is_new").alias("is_new"))
            )
        self._outcomes.append(self._matched(events_df), version)
        self._held.append(batch_df, version)
        self._outcomes.fold()
        self._held.fold()

    def _held_near(self, batch_df: DataFrame) -> DataFrame:
        step = int(self._period.total_seconds())
        batch_periods = map(int, list_partition_names(batch_df, "period"))
        state_df = self._held.read_partitions(
            {start + delta for start in batch_periods for delta in (-step, 0, step)}
        )
        return lookup_join(state_df, batch_df.select(*_PAIR).distinct(), _PAIR, "semi")

    def _matched(self, events_df: DataFrame) -> DataFrame:
        carted_at = F.col("event_ts").alias("carted_at")
        carts_df = events_df.filter(is_type(CART)).select(
            *_ID_FIELDS, "is_new", carted_at
        )
        purchases_df = events_df.filter(is_type(PURCHASE))
        joined_df = asof_join(
            carts_df, purchases_df, _PAIR, "carted_at", "event_ts", forward=True
        )
        next_purchase_ts = F.col("event_ts")
        purchased_at = F.when(
            next_purchase_ts <= shift_timestamp("carted_at", self.wait),
            next_purchase_ts,
        )
        outcome_cols = {
            "purchased_at": purchased_at,
            "converted": purchased_at.isNotNull(),
        }
        # Skip unmatched carts from earlier batches: their purchase may be in a period that was not read.
        return (
            joined_df.withColumns(outcome_cols)
            .filter("is_new OR converted")
            .select(*_OUTCOME_FIELDS)
        )
