"""A small shop dataset of edge cases. All rows, including the corrupted ones, are synthetic.

One user, one session and one product each account for about a third of the events. Timestamps are
sampled from few values so that ties and exact boundaries are common, and every field has nulls.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from shoptide.schemas import EVENT_FIELDS

_DAYS = [
    "02-26",
    "03-04",
    "03-09",
    "03-10",
    "03-17",
    "03-24",
    "03-28",
    "03-29",
    "03-30",
    "03-31",
]
_SECONDS = [0, 0, 1, 59, 60, 61, 120, 180, 1800, 1801, 3600, 9000, 65130, 65160, 86399]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "now",
    "1709287205",
    "01/03/2024",
    "2024-02-30 10:00:00 UTC",
    "2024",
    "2024-03",
    " 2024-03-31 ",
    "2024-04-01",
    "2024-03-10T02:30:00",
    "2024-03-31T01:30:00+02:00",
    "2024-03-29T00:00:59.999Z",
    "1970-01-01 00:00:00 UTC",
    "1970-01-01T00:10:00+02:00",
    "1969-12-31 20:00:30 UTC",
]
_EVENT_TYPES = ["view"] * 12 + ["cart"] * 5 + ["purchase"] * 6
_EVENT_TYPES += ["remove_from_cart", "View", "", "éA", None]
_CATEGORY_CODES = [
    None,
    "",
    ".",
    "a",
    "a.b",
    "a.b.c",
    "a.b.c.d",
    "a..c",
    "A.b",
    "b.c",
    "c.",
    "NA",
]
_BRANDS = [
    None,
    None,
    "",
    " ",
    "NA",
    "Null",
    "acme",
    " Acme ",
    "É",
    'a "b", c',
    "back\\",
    "🛒",
]
_PRICES = [None, math.nan, -1.0, 0.0, 0.285, 1.005, 2.5, 2.5, 19.99, 1e9, 2e9]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"7",
    b"\xff{}",
    b'{"event_type": "view"',
    b"{}",
    b"{}{}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    history = [_generate_event(rng) for _ in range(900)]
    history += [
        history[0] | {"event_time": "2024-03-30 00:00:00 UTC", "event_type": "view"}
    ] * 150
    history += rng.sample(history, 50)
    rng.shuffle(history)
    recent = rng.sample(history, 250) + [_generate_event(rng) for _ in range(250)]
    changelog = [_generate_kpi_record(rng) for _ in range(400)]
    return {
        "shop_events": [
            {"seq": n * n - 500, **event} for n, event in enumerate(history)
        ],
        "event_csv_lines": _generate_csv_lines(rng, recent),
        "topic_messages": _generate_messages(rng, recent),
        "kpi_changelog": [
            {"line_no": 7 * n - 70, **record} for n, record in enumerate(changelog)
        ],
        "kpi_log_lines": [
            (3 * n, _generate_changelog_line(rng, record))
            for n, record in enumerate(changelog)
        ],
        **_generate_monitoring_tables(rng),
    }


def _sample_skewed_key(rng: random.Random, hot_key, other_keys: list):
    return rng.choices([hot_key, None, rng.choice(other_keys)], [33, 4, 63])[0]


def _generate_timestamp(rng: random.Random, days: list[str] = _DAYS) -> datetime:
    day = datetime.fromisoformat(f"2024-{rng.choice(days)}")
    return day + timedelta(seconds=rng.choice(_SECONDS))


def _generate_event(rng: random.Random) -> dict:
    user = _sample_skewed_key(rng, 2**40, list(range(-3, 60)))
    sessions = [f"s{user}-{n}" for n in range(2)] * 6 + [f"s{(user or 0) + 1}-0", ""]
    return {
        "event_time": (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.12
            else f"{_generate_timestamp(rng)} UTC"
        ),
        "event_type": rng.choice(_EVENT_TYPES),
        "product_id": _sample_skewed_key(rng, 9, [-1, *range(25), 2**62]),
        "category_id": _sample_skewed_key(rng, 2**62 + 1, [2**62 + 2, 2**62 + 3]),
        "category_code": rng.choice(_CATEGORY_CODES),
        "brand": rng.choice(_BRANDS),
        "price": rng.choice(_PRICES),
        "user_id": user,
        "user_session": "crawl" if user == 2**40 else rng.choice([*sessions, None]),
    }


def _generate_csv_lines(rng: random.Random, events: list[dict]) -> list[tuple]:
    header = ",".join(EVENT_FIELDS)
    lines_by_file: dict[str, list[str]] = {
        name: [header] for name in ("b.csv", "a.csv", "header_only.csv")
    }
    for event in events:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = list(event.values())
        fields = rng.choices(
            [fields, fields[:2], [*fields, ""], [*fields, "x"]], [30, 1, 1, 1]
        )[0]
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        text = rng.choices([buffer.getvalue(), "", header], [30, 1, 1])[0]
        lines_by_file[rng.choice(["a.csv", "b.csv"])].append(text)
    return [
        (name, n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines)
    ]


def _generate_messages(rng: random.Random, events: list[dict]) -> list[tuple]:
    offsets, messages = {0: -70, 1: 60, 5: 2**40}, []
    for event in events:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 1, 2, 64, 200])
        schema_drift = rng.choices(
            [{}, {"user_id": "7"}, {"tags": [1], "x": 1.0}], [20, 1, 1]
        )[0]
        fields = event | schema_drift
        value = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else json.dumps(fields).encode()
        )
        key = (
            None
            if partition == 5 or event["user_id"] is None
            else b"%d" % event["user_id"]
        )
        appended_at = _generate_timestamp(
            rng, ["03-28", "03-29", "03-30", "03-31", "04-01"]
        )
        # Keep recent events out of the first days, so that later arrivals are not all late.
        is_recent = (event["event_time"] or "").strip() > "2024-03-28"
        if is_recent and appended_at < datetime(2024, 3, 30):
            appended_at += timedelta(days=2)
        messages.append((partition, offsets[partition], appended_at, key, value))
    return messages


def _generate_kpi_record(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 0.33
    start = (
        datetime(2024, 3, 10, 2, 30)
        if is_hot_key
        else _generate_timestamp(rng).replace(second=0)
    )
    end = start + timedelta(minutes=1)
    start_variants = [f"{start.isoformat()}Z", f"{start} UTC", "pending"]
    return {
        "window_start": rng.choices(start_variants, [20, 3, 1])[0],
        "window_end": rng.choices([f"{end.isoformat()}Z", ""], [9, 1])[0],
        "event_type": rng.choice(_EVENT_TYPES) or "",
        "event_count": rng.choice([0, 1, 2, 3, 50, 2**33]),
    }


def _generate_changelog_line(rng: random.Random, record: dict) -> str:
    text = json.dumps(record)
    invalid_count_json = json.dumps(
        record | {"event_count": rng.choice([None, 1.0, "1", 2**70])}
    )
    return rng.choices(
        [text, text[:-1], text + text, "", invalid_count_json], [20, 1, 1, 1, 2]
    )[0]


def _generate_monitoring_tables(rng: random.Random) -> dict[str, list]:
    jobs = [
        ("north", "/out/north"),
        ("North", "/out/north"),
        ("south", "/out/south"),
        ("new", "/"),
    ]
    start, polls = datetime(2024, 4, 1, 20), []
    for n in range(50):
        active_apps = [{"name": name} for name, _ in jobs if rng.random() < 0.8] + [{}]
        response = json.dumps(
            {"activeapps": active_apps, "completedapps": [{"name": "south"}]}
        )
        responses = [response] * 12 + [response[:-1], response + "x", "{}", "[]", None]
        status = rng.choice([200] * 12 + [399, 400, None])
        polls.append((start + timedelta(minutes=5 * n), status, rng.choice(responses)))
    minutes = [10, 15, 15, 40, 100, 101, 160, 230, 241]
    sink_files = [
        (
            f"file-{n}",
            rng.choice(["/out/north", "/out/south", "/out"]),
            start + delay,
            0,
        )
        for n in range(150)
        for delay in [timedelta(minutes=rng.choice(minutes), microseconds=-(n % 15))]
    ]
    return {"monitored_jobs": jobs, "master_polls": polls, "sink_files": sink_files}
