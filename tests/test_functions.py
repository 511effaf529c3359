"""Tests for column expressions. The invalid timestamps and malformed JSON are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shoptide.functions import times
from shoptide.functions.json_text import with_json_object
from shoptide.functions.labels import format_percent, sentence_case
from shoptide.functions.shop import valid_price
from tests.support import at, create_df, collect_rows

VALID_TIMESTAMPS = {
    "2024-03-01 10:00:05 UTC": "2024-03-01 10:00:05",
    "2024-03-01T10:00:05Z": "2024-03-01 10:00:05",
    "2024-03-01T12:00:05+02:00": "2024-03-01 10:00:05",
    "2024-03-01T04:30:05.250-05:30": "2024-03-01 10:00:05.250",
    "2024-03-01 10:00:05.123456 UTC": "2024-03-01 10:00:05.123456",
    "2024-03-01T10:00": "2024-03-01 10:00",
    "2024-03-10 02:30:00": "2024-03-10 02:30",
    "  2024-02-29  ": "2024-02-29",
    "2024-03": "2024-03-01",
    "2024": "2024-01-01",
    "1969-12-31 23:59:59 UTC": "1969-12-31 23:59:59",
    "9999-12-31T23:59:59Z": "9999-12-31 23:59:59",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "now",
    "epoch",
    "1709287205",
    "20240301",
    "01/03/2024",
    "01-03-2024",
    "10:00:05",
    "2023-02-29",
    "2024-13-01T00:00:00Z",
    "2024-03-01 25:00:00 UTC",
    "2024-03-01 10:00:05 and later",
]


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression on a ``value`` column and return one result per input value."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def test_valid_timestamps_parse_independently_of_session_time_zone(spark):
    parsed = evaluate_expression(
        spark, "string", VALID_TIMESTAMPS, times.parse_time("value")
    )
    assert dict(zip(VALID_TIMESTAMPS, parsed, strict=True)) == {
        text: at(expected) for text, expected in VALID_TIMESTAMPS.items()
    }


def test_invalid_timestamps_parse_to_null(spark):
    parsed = evaluate_expression(
        spark, "string", INVALID_TIMESTAMPS, times.parse_time("value")
    )
    assert [
        text
        for text, timestamp in zip(INVALID_TIMESTAMPS, parsed, strict=True)
        if timestamp
    ] == []


def test_timestamps_are_formatted_in_utc_with_second_precision(spark):
    timestamps = [at("2024-03-10 02:30:00.9"), at("1969-12-31 23:59:00")]
    formatted = evaluate_expression(
        spark, "timestamp", timestamps, times.format_iso_timestamp("value")
    )
    assert formatted == ["2024-03-10T02:30:00Z", "1969-12-31T23:59:00Z"]


def test_windows_and_dates_round_down_before_and_after_epoch(spark):
    timestamps = [at("2024-03-01 00:00:59.999"), at("1969-12-31 23:59:30")]
    minutes = evaluate_expression(
        spark, "timestamp", timestamps, times.floor_time("value", times.MINUTE)
    )
    assert minutes == [at("2024-03-01 00:00"), at("1969-12-31 23:59")]
    dates = evaluate_expression(spark, "timestamp", timestamps, times.utc_date("value"))
    assert dates == [date(2024, 3, 1), date(1969, 12, 31)]


def test_day_shift_is_24_hours_across_dst_transition(spark):
    next_day = times.shift_timestamp("value", times.DAY)
    shifted = evaluate_expression(
        spark, "timestamp", [at("2024-03-09 12:00")], next_day
    )
    assert shifted == [at("2024-03-10 12:00")]


def test_window_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive size"):
        times.floor_time("value", timedelta(0))


def test_json_parsing_requires_single_complete_object(spark):
    valid = ['{"n": 1}', ' {"other": [2], "n": 1}\r\n']
    invalid = [
        '{"n": 1',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1}]',
        '[{"n": 1}]',
    ]
    invalid += ["{'n': 1}", "1", "null", "", None]
    texts_df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed_df = with_json_object(texts_df, "object", "text", "struct<n int>")
    assert collect_rows(parsed_df.dropna().select("text", "object.n")) == [
        (t, 1) for t in valid
    ]


def test_sentence_case_capitalizes_only_first_letter(spark):
    labels = evaluate_expression(
        spark, "string", ["add TO_cart", "éVALUER", ""], sentence_case("value")
    )
    assert labels == ["Add to_cart", "Évaluer", ""]


def test_format_percent_rounds_half_to_even(spark):
    formatted = evaluate_expression(
        spark, "double", [6.25, 18.75, 4.96, 100.0, None], format_percent("value")
    )
    assert formatted == ["6.2%", "18.8%", "5.0%", "100.0%", None]


def test_valid_price_bounds_are_inclusive(spark):
    prices = [0.0, 1e9, -0.01, 1e9 + 1, float("nan"), float("inf"), None]
    prices_df = create_df(spark, "price double", [(price,) for price in prices])
    assert collect_rows(
        prices_df.filter(valid_price().isNotNull()).select(F.col("price"))
    ) == [
        (0.0,),
        (1e9,),
    ]
