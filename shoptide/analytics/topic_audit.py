"""Topic audits: partition statistics, schema drift, duplicate events and late arrivals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.events.cleaning import event_digest
from shoptide.events.counts import WINDOW_SIZE, group_by_window
from shoptide.events.messages import (
    parse_valid_events,
    message_text,
    drop_future_events,
)
from shoptide.functions.columns import percent, sum_or_zero
from shoptide.functions.json_text import with_json_object
from shoptide.functions.shop import event_count
from shoptide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    shift_timestamp,
    utc_date,
)
from shoptide.operators.ordered import (
    previous_non_null,
    running_max,
    with_running_aggregates,
)
from shoptide.schemas import DETAIL_FIELDS, EVENT_FIELDS
from shoptide.sources.workspace import materialize

CANDIDATE_DELAYS = (0, 1, 2, 5, 10, 60, 1440)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's share of messages, offset gaps and most frequent key."""
    # There is one row per topic partition, so this unpartitioned window is small.
    share_pct = percent(
        "message_count", F.sum("message_count").over(Window.partitionBy())
    )
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    return (
        _summarise_offsets(messages)
        .join(_summarise_keys(messages), "partition_id")
        .select(
            "partition_id",
            "message_count",
            share_pct.alias("share_pct"),
            "first_offset",
            "last_offset",
            (offset_span - F.col("message_count")).alias("missing_offsets"),
            "gap_count",
            "null_keys",
            F.make_valid_utf8(F.col("top.msg_key").cast("string")).alias("top_key"),
            F.zeroifnull("top.count").alias("top_key_count"),
        )
    )


def _summarise_offsets(messages: DataFrame) -> DataFrame:
    """Count messages and offset gaps per partition, packing offsets into 64-bit bitmaps before the
    shuffle. Consecutive runs are counted per bitmap, minus one for each bitmap boundary they cross.
    """
    offset_bits = F.expr("bit_or(shiftleft(1L, cast(msg_offset & 63 AS int)))")
    bitmaps = materialize(
        messages.groupBy(
            "partition_id", F.shiftright("msg_offset", 6).alias("bitmap")
        ).agg(
            F.count("*").alias("count"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.bit_count(
                offset_bits.bitwiseAND(F.bitwise_not(F.shiftleft(offset_bits, 1)))
            ).alias("runs"),
        )
    )
    continues_run = F.col("first") == F.col("before") + 1
    return (
        with_running_aggregates(
            bitmaps, ["partition_id"], ["bitmap"], before=previous_non_null("last")
        )
        .groupBy("partition_id")
        .agg(
            F.sum("count").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.sum("runs") - F.count_if(continues_run) - 1).alias("gap_count"),
        )
    )


def _summarise_keys(messages: DataFrame) -> DataFrame:
    has_key = F.col("msg_key").isNotNull()
    return (
        messages.groupBy("partition_id", "msg_key")
        .count()
        .groupBy("partition_id")
        .agg(
            sum_or_zero("count", where=~has_key).alias("null_keys"),
            F.min(F.when(has_key, F.struct(-F.col("count"), "msg_key", "count"))).alias(
                "top"
            ),
        )
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count JSON objects by arrival date, top-level field and value type.

    An event field missing from a message counts as ``absent``. Messages are first grouped by their
    field names and types, so only the few distinct schemas are exploded.
    """
    # In a map of strings, "7" and 7 are indistinguishable, so prefix every JSON string first.
    prefixed_json = F.regexp_replace(
        message_text(), _JSON_STRING, f'"{_STRING_PREFIX}$1"'
    )
    field_names = F.col("names")
    value_types = F.col("kinds")
    schema_counts = (
        with_json_object(messages, "object", prefixed_json, "map<string, string>")
        .dropna(subset=["object"])
        .groupBy(
            utc_date("appended_at").alias("arrival_date"),
            # Reverse the arrays so that array_position finds the last value of a duplicate key.
            F.reverse(F.map_keys("object")).alias("names"),
            F.reverse(F.transform(F.map_values("object"), _infer_json_type)).alias(
                "kinds"
            ),
        )
        .count()
        .withColumn(
            "names", F.transform(field_names, lambda name: F.substr(name, F.lit(2)))
        )
    )
    position = F.array_position(field_names, F.col("field_name")).cast("int")
    value_type = F.coalesce(F.get(value_types, position - 1), F.lit("absent"))
    return (
        schema_counts.withColumn(
            "field_name",
            F.explode(F.array_union(field_names, F.lit(list(EVENT_FIELDS)))),
        )
        .groupBy("arrival_date", "field_name", value_type.alias("value_kind"))
        .agg(F.sum("count").alias("message_count"))
        .withColumn("in_schema", F.col("field_name").isin(*EVENT_FIELDS))
    )


def _infer_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(_STRING_PREFIX), "string")
        .when(text.rlike(r"^-?\d+$"), "integer")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("float")
    )


def count_resent_events(messages: DataFrame) -> DataFrame:
    """Count the valid events that duplicate an earlier event on the topic, per arrival hour.

    Retries cause a low, steady duplicate rate. A high rate indicates an ingest run that did not
    resume where the previous one stopped, so its events are either double-counted or dropped as late.
    """
    arrival_hour = floor_time("appended_at", HOUR).alias("arrival_hour")
    # Each digest has at most one row per hour, so the time range bounds this window's size.
    first_arrival_hour = F.min("arrival_hour").over(Window.partitionBy("digest"))
    return (
        parse_valid_events(messages, *DETAIL_FIELDS)
        .groupBy(event_digest().alias("digest"), arrival_hour)
        .count()
        .withColumn("is_new", F.col("arrival_hour") == first_arrival_hour)
        .groupBy("arrival_hour")
        .agg(
            F.sum("count").alias("event_count"),
            (F.sum("count") - F.count_if("is_new")).alias("resent_count"),
        )
        .withColumn("resent_pct", percent("resent_count", "event_count"))
    )


def profile_lateness(
    messages: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    max_clock_lead: timedelta = DAY,
) -> DataFrame:
    """Count the events that each candidate watermark delay, in minutes, could drop as late.

    An event is late if the maximum event time of earlier arrivals had already closed its window.
    Events timestamped more than ``max_clock_lead`` after their arrival are excluded as clock skew.
    """
    events = drop_future_events(parse_valid_events(messages), max_clock_lead)
    arrivals = materialize(
        group_by_window(events, WINDOW_SIZE, "appended_at").agg(
            event_count(), F.max("event_ts").alias("newest")
        )
    )
    # Break arrival-time ties by oldest window, so that tied events cannot close each other's windows.
    order_by = ["appended_at", "window_start"]
    with_max_event_ts = with_running_aggregates(
        arrivals, [], order_by, front=running_max("newest", inclusive=False)
    )

    def summarise_delay(delay: int) -> Column:
        is_late = shift_timestamp(
            "window_start", WINDOW_SIZE + delay * MINUTE
        ) <= F.col("front")
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            sum_or_zero("event_count").alias("event_count"),
            sum_or_zero("event_count", where=is_late).alias("late_count"),
        )

    return (
        with_max_event_ts.agg(F.array(*map(summarise_delay, delays)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("late_pct", percent("late_count", "event_count"))
    )
