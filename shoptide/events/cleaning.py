"""Validation and cleaning of typed events. All but ``deduplicate_events`` also support streaming."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.columns import evaluate_once
from shoptide.functions.times import parse_time
from shoptide.operators.skew import split_by_group_size
from shoptide.schemas import DETAIL_FIELDS, EVENT_FIELDS

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, the event time as a timestamp, or null if it cannot be parsed."""
    return events.withColumn("event_ts", evaluate_once(parse_time("event_time")))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null type and a parseable time, adding ``event_ts``.

    Any string is a valid type, including the empty string, and implausible years are kept.
    """
    events_with_type = events.filter(F.col("event_type").isNotNull())
    return with_event_ts(events_with_type).filter(F.col("event_ts").isNotNull())


def nullify_missing_values(
    events: DataFrame, null_tokens: Collection[str] = NULL_TOKENS
) -> DataFrame:
    """Set NaN, empty strings and exact ``null_tokens`` to null, counting them in ``cells_nulled``."""
    missing_conditions: dict[str, Column] = {}
    for name, data_type in EVENT_FIELDS.items():
        if data_type == "string":
            missing_conditions[name] = F.col(name).isin("", *null_tokens)
        elif data_type == "double":
            missing_conditions[name] = F.isnan(name)
    nulled_count = sum(
        F.when(is_missing, 1).otherwise(0) for is_missing in missing_conditions.values()
    )
    cleaned_cols = {
        name: F.when(~is_missing, F.col(name))
        for name, is_missing in missing_conditions.items()
    }
    return events.withColumns({**cleaned_cols, "cells_nulled": nulled_count})


def event_digest() -> Column:
    """Return a 32-byte SHA-256 digest of a valid event's parsed timestamp and all other fields."""
    # Adding 0.0 normalises -0.0 to 0.0. The two compare equal but serialise differently.
    detail_cols = (
        F.col(name) + 0.0 if name == "price" else F.col(name) for name in DETAIL_FIELDS
    )
    return F.unhex(
        F.sha2(F.to_json(F.struct(F.unix_micros("event_ts"), *detail_cols)), 256)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all event fields, keeping the lowest ``seq`` and the row count as ``copies``.

    Duplicates share a session and user, so rows are shuffled by just those keys. This co-locates a
    session's rows, so their repeated values compress well. A skewed session too large for one task,
    such as one with very many duplicates, is partially aggregated and shuffled by all fields instead.
    """
    session_keys = ["user_session", "user_id"]
    regular_events, skewed_events = split_by_group_size(events, session_keys, ["seq"])
    deduplicated = _deduplicate_with_window(regular_events, session_keys)
    return (
        deduplicated
        if skewed_events is None
        else deduplicated.union(_deduplicate_with_group_by(skewed_events))
    )


def _deduplicate_with_window(
    events: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    # After an explicit shuffle, an aggregate would hold the rows in two hash tables. A window
    # sorts them once.
    other_cols = [name for name in EVENT_FIELDS if name not in partition_cols]
    dedup_window = Window.partitionBy(*partition_cols, *other_cols).orderBy(
        F.asc_nulls_last("seq")
    )
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.repartition(*partition_cols)
        .withColumns(
            {
                "copies": F.count("*").over(unbounded_window),
                "_place": F.row_number().over(dedup_window),
            }
        )
        .filter(F.col("_place") == 1)
        # Adding 0.0 normalises -0.0 to 0.0, matching the groupBy implementation.
        .withColumn("price", F.col("price") + 0.0)
        .select("seq", *EVENT_FIELDS, "copies")
    )


def _deduplicate_with_group_by(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
        .select("seq", *EVENT_FIELDS, "copies")
    )
