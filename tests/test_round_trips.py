"""Serialization round-trip tests using randomly generated data."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta, timezone

import pytest

from shoptide.events.csv_records import parse_csv_lines, with_line_kind
from shoptide.events.messages import to_messages, with_event_fields
from shoptide.functions.times import parse_time
from shoptide.schemas import EVENT_FIELDS
from tests.support import make_messages, create_df, collect_sorted_rows

# Parser metacharacters and multi-byte characters.
_ALPHABET = ' \t,,""\'\\#{}[]:a0é\u2028\x00🛒'


def generate_random_events(count=3000):
    rng = random.Random(0)
    generators = {
        "string": lambda: "".join(rng.choices(_ALPHABET, k=rng.randint(1, 4))),
        "bigint": lambda: rng.choice([-(2**63), 2**63 - 1, rng.getrandbits(63), 0]),
        "double": lambda: rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300),
    }
    return [
        {
            name: generators[data_type]() if rng.random() < 0.8 else None
            for name, data_type in fields
        }
        for fields in [EVENT_FIELDS.items()] * count
    ]


def to_numbered_rows(events):
    return [(index, *event.values()) for index, event in enumerate(events)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip(spark, quoting):
    def to_csv_line(event):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(event.values())
        return buffer.getvalue()

    events = generate_random_events()
    lines_df = create_df(
        spark,
        "line_no bigint, line_text string",
        list(enumerate(map(to_csv_line, events))),
    )
    parsed = collect_sorted_rows(
        parse_csv_lines(with_line_kind(lines_df)).select("line_no", *EVENT_FIELDS)
    )
    assert [
        pair
        for pair in zip(parsed, to_numbered_rows(events), strict=True)
        if pair[0] != pair[1]
    ] == []


def test_message_round_trip(spark):
    events = to_numbered_rows(generate_random_events())
    decoded_df = with_event_fields(to_messages(create_df(spark, "shop_events", events)))
    assert collect_sorted_rows(decoded_df.select("seq", *EVENT_FIELDS)) == events


@pytest.mark.parametrize("fields", [["event_time", "event_type"], list(EVENT_FIELDS)])
def test_corrupted_message_is_object_only_if_valid_json(spark, fields):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, payloads = random.Random(1), []
    for text in map(json.dumps, generate_random_events()):
        index = rng.randrange(len(text))
        payloads += [
            text[:index],
            text[:index] + rng.choice(_ALPHABET) + text[index + 1 :],
        ]
    messages_df = create_df(
        spark, "topic_messages", make_messages([text.encode() for text in payloads])
    )
    flags = collect_sorted_rows(
        with_event_fields(messages_df, fields).select("msg_offset", "is_object")
    )
    assert [
        payloads[offset]
        for offset, is_object in flags
        if is_object != is_json_object(payloads[offset])
    ] == []


def test_timestamp_round_trip_across_time_zones(spark):
    rng = random.Random(2)
    start = datetime(2, 1, 1, tzinfo=UTC)
    timestamps = [
        start + timedelta(days=rng.uniform(0, 9997 * 365)) for _ in range(3000)
    ]

    def format_in_random_zone(timestamp):
        zone = timezone(timedelta(minutes=15 * rng.randint(-48, 56)))
        return timestamp.astimezone(zone).isoformat(rng.choice(" T"))

    formatted_df = create_df(
        spark,
        "number int, text string",
        list(enumerate(map(format_in_random_zone, timestamps))),
    )
    parsed = collect_sorted_rows(formatted_df.select("number", parse_time("text")))
    assert [timestamp.replace(tzinfo=UTC) for _, timestamp in parsed] == timestamps
