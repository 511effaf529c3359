"""Serialize and parse events as keyed JSON messages, for both batch and streaming DataFrames."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.events.cleaning import filter_valid_events, with_event_ts
from shoptide.functions.columns import finite_or_null
from shoptide.functions.json_text import preserve_number_text, with_json_object
from shoptide.functions.times import shift_timestamp
from shoptide.schemas import EVENT_FIELDS, to_ddl

DEFAULT_KEY_FIELD = "user_id"


def to_messages(events: DataFrame, key_field: str = DEFAULT_KEY_FIELD) -> DataFrame:
    """Replace the event fields with ``msg_key`` and ``msg_value``, both UTF-8 bytes.

    The key is null if ``key_field`` is null or the column is missing. The value includes null
    fields. Non-finite prices are written as null, since JSON cannot represent them.
    """
    key = F.col(key_field) if key_field in events.columns else F.lit(None)
    fields = (
        finite_or_null(name).alias(name) if name == "price" else name
        for name in EVENT_FIELDS
    )
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    encoded = {
        "msg_key": key.cast("string").cast("binary"),
        "msg_value": value.cast("binary"),
    }
    return events.withColumns(encoded).drop(*EVENT_FIELDS)


def message_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def with_event_fields(
    messages: DataFrame, fields: Collection[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the parsed event ``fields`` and ``is_object``. Malformed messages never fail the job.

    All fields are null unless the value is one complete JSON object. A type mismatch nulls only
    the affected field. Catalyst cannot prune this parse, so request only the fields you need.
    """
    schema = to_ddl({name: EVENT_FIELDS[name] for name in fields})
    parsed = with_json_object(messages, "event", message_text(), f"struct<{schema}>")
    is_object = F.col("event").isNotNull().alias("is_object")
    decoded = parsed.select(*messages.columns, is_object, "event.*")
    string_fields = [name for name in fields if EVENT_FIELDS[name] == "string"]
    decoded = decoded.withColumns(
        {name: preserve_number_text(name, message_text()) for name in string_fields}
    )
    return decoded.withColumn("price", _json_price()) if "price" in fields else decoded


def _json_price() -> Column:
    """Keep finite prices and unquoted NaN. Spark's parser also accepts infinities and quoted NaN."""
    is_unquoted_nan = F.isnan("price") & ~message_text().rlike(r'"price"\s*:\s*"NaN"')
    return F.when(is_unquoted_nan, F.col("price")).otherwise(finite_or_null("price"))


def parse_valid_events(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Return messages with a valid event, adding its type, ``event_ts`` and ``extra_fields``."""
    fields = dict.fromkeys(("event_time", "event_type", *extra_fields))
    return filter_valid_events(with_event_fields(messages, fields)).drop("is_object")


def drop_future_events(events: DataFrame, max_lead: timedelta) -> DataFrame:
    """Drop events whose event time is more than ``max_lead`` after their arrival time."""
    return events.filter(~_is_future_event(max_lead))


def guard_watermark(
    events: DataFrame, max_clock_lead: timedelta | None, lateness: timedelta
) -> DataFrame:
    """Drop future-dated events from a stream if ``max_clock_lead`` is set.

    Clock skew can advance the watermark into the future, making on-time events late. With a
    lead of at most ``lateness``, the watermark can never pass the arrival time.
    """
    if max_clock_lead is None:
        return events
    if max_clock_lead > lateness:
        raise ValueError(
            f"A clock lead of {max_clock_lead} exceeds the lateness of {lateness}"
        )
    return drop_future_events(events, max_clock_lead)


def _is_future_event(max_lead: timedelta | None) -> Column:
    if max_lead is None:
        return F.lit(False)
    return (F.col("event_ts") > shift_timestamp("appended_at", max_lead)).eqNullSafe(
        True
    )


def dead_letters(
    messages: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Return the messages that the streams reject, unchanged, with the rejection ``reason``."""
    value_bytes = F.zeroifnull(F.octet_length("msg_value"))
    reason = (
        F.when(value_bytes == 0, "empty")
        .when(~F.col("is_object"), "not_json_object")
        .when(F.col("event_type").isNull(), "no_type")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("event_ts").isNull(), "bad_time")
        .when(_is_future_event(max_clock_lead), "wrong_clock")
    )
    return (
        with_event_ts(with_event_fields(messages, ["event_time", "event_type"]))
        .select(
            *messages.columns, reason.alias("reason"), value_bytes.alias("value_bytes")
        )
        .filter(F.col("reason").isNotNull())
    )
