"""Tests for event parsing, encoding, cleaning and counting. Malformed inputs are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from shoptide.events.cleaning import deduplicate_events, nullify_missing_values
from shoptide.events.counts import count_by_window
from shoptide.events.csv_records import (
    filter_data_lines,
    parse_csv_lines,
    with_line_kind,
)
from shoptide.events.messages import (
    dead_letters,
    parse_valid_events,
    to_messages,
    with_event_fields,
)
from shoptide.functions.times import HOUR
from shoptide.plans import ingestion
from shoptide.schemas import EVENT_FIELDS
from tests.support import (
    make_messages,
    query_rows,
    at,
    make_event,
    create_df,
    create_history_df,
    collect_sorted_rows,
    collect_rows,
)


def parse_csv(spark, *lines):
    lines_df = create_df(
        spark, "line_no int, line_text string", list(enumerate(lines, 1))
    )
    parsed_df = parse_csv_lines(filter_data_lines(with_line_kind(lines_df)))
    return [
        row.asDict() for row in parsed_df.select("rejected", *EVENT_FIELDS).collect()
    ]


def decode(spark, *payloads):
    messages_df = create_df(spark, "topic_messages", make_messages(payloads))
    return [
        row.asDict()
        for row in with_event_fields(messages_df).select(*EVENT_FIELDS).collect()
    ]


def drop_unset_fields(fields):
    return {name: value for name, value in fields.items() if value not in (None, False)}


def test_csv_fields_are_not_trimmed_or_backslash_unescaped(spark):
    (record,) = parse_csv(
        spark, ' t ,NA,1,9223372036854775807,a\\,"x, ""y""",2.5,-3,""'
    )
    assert drop_unset_fields(record) == {
        "event_time": " t ",
        "event_type": "NA",
        "product_id": 1,
        "category_id": 2**63 - 1,
        "category_code": "a\\",
        "brand": 'x, "y"',
        "price": 2.5,
        "user_id": -3,
    }


def test_csv_type_mismatch_nulls_only_affected_field(spark):
    records = parse_csv(
        spark, "t,v,7.0,9223372036854775808,,,NaN,x,s", "t,v,,,,,Infinity,,s"
    )
    assert [drop_unset_fields(record) for record in records] == 2 * [
        {"event_time": "t", "event_type": "v", "user_session": "s"}
    ]


def test_csv_price_accepts_only_decimal_numbers(spark):
    prices = {
        "7d": None,
        "12f": None,
        "0x1p3": None,
        "7.": 7.0,
        "-.5": -0.5,
        "1E2": 100.0,
    }
    records = parse_csv(spark, *(f",,,,,,{text}" for text in prices))
    assert [record["price"] for record in records] == list(prices.values())


def test_short_csv_lines_are_padded_and_long_ones_rejected(spark):
    short, commas_in_quotes, long = parse_csv(
        spark, "t,v", '",,,,,,,,,,",v', "t,v,,,,,,,,"
    )
    assert drop_unset_fields(short) == {"event_time": "t", "event_type": "v"}
    assert drop_unset_fields(commas_in_quotes) == {
        "event_time": ",,,,,,,,,,",
        "event_type": "v",
    }
    assert drop_unset_fields(long) == {"rejected": True}


def test_message_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        {"product_id": 7.0},
        {"user_id": "7"},
        {"category_id": 2**63},
        {"price": "2.5"},
    ]
    payloads += [
        {"price": "NaN"},
        {"price": math.inf},
        {"price": [1]},
        {"Price": 1, "extra": {}},
    ]
    decoded = decode(
        spark, *({**payload, "event_type": "view"} for payload in payloads)
    )
    assert [drop_unset_fields(fields) for fields in decoded] == len(payloads) * [
        {"event_type": "view"}
    ]


def test_message_decoding_preserves_numeric_precision(spark):
    first, second = decode(
        spark, {"category_id": 2**62 + 1, "brand": 5}, {"price": math.nan}
    )
    assert drop_unset_fields(first) == {"category_id": 2**62 + 1, "brand": "5"}
    assert math.isnan(second["price"])


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = ["12345678.9", "7.50", "1E5", "-0.00001", "0.1234567890123456789012"]
    decoded = decode(spark, *(f'{{"brand" : {number}}}'.encode() for number in numbers))
    assert [fields["brand"] for fields in decoded] == numbers


def test_rejects_trailing_content_after_json_object(spark):
    suffixes = [
        b'],"complete":true}',
        b'],"more":[',
        b'],"objects":[{}',
        b'},"complete":true}',
    ]
    payloads = [b'{"event_type":"view"}' + suffix for suffix in suffixes]
    *malformed, valid = decode(spark, *payloads, b'{"event_type":"view]","more":[[]]}')
    assert [drop_unset_fields(fields) for fields in malformed] == [{}] * len(suffixes)
    assert drop_unset_fields(valid) == {"event_type": "view]"}


def test_malformed_message_decodes_to_null_fields(spark):
    valid = b'{"event_type": "view"}'
    malformed = [
        None,
        b"",
        valid[:-1],
        b"[" + valid + b"]",
        valid + valid,
        b'{"brand": "\xff"}',
    ]
    assert [drop_unset_fields(fields) for fields in decode(spark, *malformed)] == len(
        malformed
    ) * [{}]


def test_every_message_is_routed_to_events_or_dead_letters(spark):
    payloads = [
        make_event("10:00", ""),
        b"",
        b"{",
        {"event_time": "2024"},
        {"event_type": "view"},
    ]
    payloads.append({"event_type": "view", "event_time": "soon"})
    messages_df = create_df(spark, "topic_messages", make_messages(payloads))
    assert collect_sorted_rows(
        parse_valid_events(messages_df).select("msg_offset")
    ) == [(0,)]
    assert collect_sorted_rows(
        dead_letters(messages_df).select("msg_offset", "reason")
    ) == [
        (1, "empty"),
        (2, "not_json_object"),
        (3, "no_type"),
        (4, "no_time"),
        (5, "bad_time"),
    ]


def test_message_encoding_round_trips(spark, awkward_dir):
    encoded = collect_sorted_rows(ingestion.encode_messages(spark, awkward_dir))
    decoded = [(seq, key, json.loads(value)) for seq, key, value in encoded]
    assert {tuple(fields) for _, _, fields in decoded} == {tuple(EVENT_FIELDS)}
    assert [(seq, key, *fields.values()) for seq, key, fields in decoded] == query_rows(
        awkward_dir,
        """SELECT seq, user_session, * EXCLUDE (seq)
           REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM shop_events""",
    )


def test_missing_key_column_produces_null_message_keys(spark):
    events_df = create_df(spark, "shop_events", [{"seq": 0, "user_id": 2**40}])
    assert collect_sorted_rows(to_messages(events_df).select("msg_key")) == [
        (b"1099511627776",)
    ]
    assert collect_sorted_rows(
        to_messages(events_df, "no_such_field").select("msg_key")
    ) == [(None,)]


def test_nullify_missing_values_matches_exactly_and_is_idempotent(spark):
    brands = ["NA", "", "Null", " ", "na"]
    records = [
        {"seq": seq, "brand": brand, "price": math.nan}
        for seq, brand in enumerate(brands)
    ]
    cleaned_df = nullify_missing_values(create_df(spark, "shop_events", records))
    assert collect_rows(cleaned_df.select("brand", "price", "cells_nulled")) == [
        (None, None, 2),
        (None, None, 2),
        ("Null", None, 1),
        (" ", None, 1),
        ("na", None, 1),
    ]
    assert (
        nullify_missing_values(cleaned_df).filter(F.col("cells_nulled") > 0).isEmpty()
    )


def test_deduplication_uses_null_and_nan_safe_equality(spark):
    records = [{"seq": seq, "price": math.nan} for seq in (5, 3, 9)] + [{"seq": 4}]
    deduplicated_df = deduplicate_events(create_df(spark, "shop_events", records))
    assert collect_sorted_rows(deduplicated_df.select("seq", "copies")) == [
        (3, 3),
        (4, 1),
    ]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("repeats", [1, 50])
def test_deduplicates_edge_cases_regardless_of_duplicate_count(spark, repeats):
    records = [
        {"seq": 1, "price": -0.0},
        {"seq": 2, "price": 0.0},
        {"seq": None, "price": math.nan},
        {"seq": 3, "price": math.nan},
        {"seq": 4},
        {"seq": 5, "user_session": ""},
        {"seq": 6, "event_time": "2024-03-01 10:00:00 UTC"},
        {"seq": 7, "event_time": "2024-03-01 10:00:00Z"},
    ]
    unique_record = {"seq": 8, "user_session": "a", "event_time": "soon"}
    deduplicated_df = deduplicate_events(
        create_df(spark, "shop_events", [*records * repeats, unique_record])
    )
    assert collect_sorted_rows(
        deduplicated_df.select("seq", F.col("price").cast("string"), "copies")
    ) == [
        (1, "0.0", 2 * repeats),
        (3, "NaN", 2 * repeats),
        *((seq, None, repeats) for seq in (4, 5, 6, 7)),
        (8, None, 1),
    ]
    assert (
        collect_sorted_rows(deduplicate_events(create_df(spark, "shop_events", [])))
        == []
    )


def test_window_end_is_exclusive_and_event_types_are_case_sensitive(spark):
    events = [
        make_event("10:00"),
        make_event("10:59:59"),
        make_event("11:00"),
        make_event("10:30", "View"),
    ]
    assert collect_sorted_rows(
        count_by_window(
            create_history_df(spark, [*events, make_event("10:30", None)]), HOUR
        )
    ) == [
        (at("10:00"), at("11:00"), "View", 1),
        (at("10:00"), at("11:00"), "view", 2),
        (at("11:00"), at("12:00"), "view", 1),
    ]
