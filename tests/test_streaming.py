"""Streaming tests over folder topics, with controlled batch boundaries, restarts and failures.

The tests run real streaming queries. All events and malformed messages are synthetic.
"""

import logging
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptide.events.counts import ALLOWED_LATENESS
from shoptide.functions.times import HOUR, MINUTE
from shoptide.plans import realtime
from shoptide.session import temporary_settings
from shoptide.sources.changelog import Changelog, read_changelog, get_snapshot
from shoptide.sources.endpoint import DryRunEndpoint
from shoptide.streaming import kpi_job, landing, live_views
from shoptide.streaming.carts import CartOutcomes
from shoptide.streaming.replay import Replay
from shoptide.streaming.visits import UserVisits
from tests.support import (
    make_messages,
    query_rows,
    at,
    make_event,
    create_df,
    collect_sorted_rows,
)

BATCH_SIZE = 1000

FUTURE_EVENTS = [
    make_event(time, user_id=1, product_id=1) for time in ("10:59", "2037-03-01")
]
ON_TIME_EVENTS = [
    make_event(f"10:00:0{second}", user_id=1, product_id=1) for second in range(3)
]


def create_replay(spark, *batches, appended_at="2024-03-02"):
    messages = [
        message
        for batch_no, batch in enumerate(batches)
        for message in make_messages(
            batch, appended_at, first_offset=batch_no * BATCH_SIZE
        )
    ]
    messages_df = create_df(spark, "topic_messages", messages)
    return Replay(messages_df, F.floor(F.col("msg_offset") / BATCH_SIZE))


def run_each_batch(replay, start_query):
    """Start and stop the streaming query once per batch."""
    for batch in replay.batches:
        replay.release(batch)
        replay.catch_up(start_query)


def delete_last_commit(replay):
    """Delete the latest checkpoint commit to simulate a crash between batch output and commit."""
    commits_dir = Path(replay.stream_run(None).checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


class TestCountingJob:
    BATCHES = (
        [
            make_event("10:00:05"),
            make_event("10:00:59"),
            make_event("10:01:00", "cart"),
        ],
        [make_event("10:00:30"), make_event("10:05:30")],
        [make_event("10:00:40")],
        [
            make_event("10:00:50"),
            make_event("10:02:59", "cart"),
            make_event("10:03:10", "purchase"),
        ],
    )

    @pytest.fixture
    def log(self, tmp_path):
        return str(tmp_path / "new" / "changelog")

    @staticmethod
    def job(replay, log_path, **options):
        return partial(
            kpi_job.start_kpi_stream,
            replay.topic,
            log_path,
            starting="earliest",
            **options,
        )

    @staticmethod
    def lines(spark, log_path):
        minute = F.substring("window_start", 12, 5)
        lines_df = Changelog(spark, log_path).lines()
        return collect_sorted_rows(
            lines_df.select("line_no", minute, "event_type", "event_count")
        )

    def test_emits_cumulative_counts_until_window_closes(self, spark, log, caplog):
        replay = create_replay(spark, *self.BATCHES)
        with caplog.at_level(logging.INFO, "shoptide"):
            replay.play(self.job(replay, log))
        assert self.lines(spark, log) == [
            (0, "10:00", "view", 2),
            (0, "10:01", "cart", 1),
            (1, "10:00", "view", 3),
            (1, "10:05", "view", 1),
            (2, "10:00", "view", 4),
            (3, "10:03", "purchase", 1),
        ]
        assert f"Batch 1: 2 rows for {log}" in caplog.messages
        state_df = spark.read.load(replay.stream_run(None).checkpoint, "statestore")
        assert collect_sorted_rows(state_df.select("key.window_start")) == [
            (at("10:03"),),
            (at("10:05"),),
        ]

    def test_restart_preserves_counts_and_watermark(self, spark, log):
        replay = create_replay(spark, *self.BATCHES[:3])
        run_each_batch(replay, self.job(replay, log, tally_arrivals=True, fold_after=1))
        report_df = kpi_job.build_late_event_report(spark, log)
        assert not any(replay.topic.path in file for file in report_df.inputFiles())
        assert collect_sorted_rows(report_df) == [
            (at("10:00"), "view", 3, 1),
            (at("10:01"), "cart", 1, 0),
            (at("10:05"), "view", 1, 0),
        ]

    def test_retried_batch_is_written_and_pushed_once(self, spark, log):
        replay = create_replay(spark, self.BATCHES[0])
        job = self.job(
            replay, log, endpoint=DryRunEndpoint(rows_per_request=1, refused={1})
        )
        replay.play(job)
        delete_last_commit(replay)
        replay.catch_up(job)
        assert collect_sorted_rows(kpi_job.build_delivery_report(spark, log)) == [
            (0, 2, 2, 1)
        ]

    def test_new_checkpoint_appends_to_existing_changelog(self, spark, log):
        for batch in (
            [make_event("10:00"), make_event("10:00")],
            [make_event("10:00")],
        ):
            replay = create_replay(spark, batch)
            replay.play(self.job(replay, log))
        assert self.lines(spark, log) == [
            (0, "10:00", "view", 2),
            (1, "10:00", "view", 1),
        ]

    def test_latest_offsets_are_resolved_only_on_first_start(self, spark, log):
        replay = create_replay(spark, [make_event("12:00")], [make_event("10:00")])
        run_each_batch(replay, partial(kpi_job.start_kpi_stream, replay.topic, log))
        assert [line[1:] for line in self.lines(spark, log)] == [("10:00", "view", 1)]

    def test_batch_without_valid_events_writes_nothing(self, spark, log):
        replay = create_replay(spark, [b"", {"event_type": "view"}])
        replay.play(self.job(replay, log))
        assert not Path(log).exists()

    def test_failed_write_stops_job_before_push(self, spark, tmp_path):
        invalid_path = tmp_path / "blocked"
        invalid_path.write_text("a file where the folder should be")
        replay = create_replay(spark, self.BATCHES[0])
        with pytest.raises(StreamingQueryException):
            replay.play(self.job(replay, str(invalid_path), endpoint=DryRunEndpoint()))
        assert (
            kpi_job.open_push_receipts_table(spark, str(invalid_path)).read().isEmpty()
        )

    @pytest.mark.parametrize(
        ("max_lead", "counted"), [(None, "00:00"), (MINUTE, "10:00")]
    )
    def test_future_event_closes_all_windows_unless_filtered(
        self, spark, log, max_lead, counted
    ):
        replay = create_replay(spark, [make_event("2037-01-01")], [make_event("10:00")])
        run_each_batch(replay, self.job(replay, log, max_clock_lead=max_lead))
        assert [minute for _, minute, *_ in self.lines(spark, log)] == [counted]

    def test_rejects_max_clock_lead_above_allowed_lateness(self, spark, log):
        replay = create_replay(spark, [make_event("10:00")])
        with pytest.raises(ValueError, match="exceeds the lateness"):
            replay.play(self.job(replay, log, max_clock_lead=HOUR))

    def test_counts_on_time_events_after_future_events(self, spark, log):
        replay = create_replay(
            spark,
            FUTURE_EVENTS + ON_TIME_EVENTS[:1],
            *zip(ON_TIME_EVENTS[1:]),
            appended_at="10:00",
        )
        replay.play(self.job(replay, log, max_clock_lead=ALLOWED_LATENESS))
        assert collect_sorted_rows(
            get_snapshot(read_changelog(spark, log)).select("event_count")
        ) == [(3,)]

    def test_live_run_consumes_all_messages_and_stops(self, spark, data_dir):
        trigger_interval = timedelta(seconds=1)
        with temporary_settings(
            spark, {"spark.sql.streaming.numRecentProgressUpdates": 2}
        ):
            lines_df = realtime.stream_live_run(
                spark, data_dir, trigger_interval, days_per_batch=1
            )
        assert spark.streams.active == []
        assert collect_sorted_rows(lines_df.drop("window_end")) == query_rows(
            data_dir,
            """SELECT dense_rank() OVER (ORDER BY batch_date) - 1,
                      strftime(minute, '%Y-%m-%dT%H:%M:%SZ'), event_type,
                      sum(count(*)) OVER (PARTITION BY minute, event_type ORDER BY batch_date)::INT
               FROM daily_batches WHERE NOT is_late GROUP BY batch_date, minute, event_type""",
        )

    def test_live_run_honours_stop_condition(self, spark, data_dir):
        def has_processed_batch():
            return any(query.lastProgress for query in spark.streams.active)

        lines_df = realtime.stream_live_run(
            spark, data_dir, timedelta(days=365), has_processed_batch
        )
        assert spark.streams.active == []
        assert collect_sorted_rows(lines_df.select("batch_no").distinct()) == [(0,)]


def get_windowed_view_factories(spark):
    brands_df = create_df(spark, "product_id bigint, known_brand string", [(1, "acme")])
    return [
        live_views.DedupedCounts,
        live_views.SlidingRevenue,
        live_views.HourlyVisitors,
        partial(live_views.TrendingProducts, top=2),
        partial(live_views.BrandActivity, brands=brands_df),
        UserVisits,
    ]


def for_each_view(spark, check):
    """Run ``check(session, index)`` per view in parallel; a small stream leaves most cores idle."""
    indices = range(len(get_windowed_view_factories(spark)))
    with ThreadPoolExecutor(len(indices)) as pool:
        list(pool.map(check, [spark.newSession() for _ in indices], indices))


def replay_and_collect(view, *batches, **replay_options):
    replay = create_replay(view.spark, *batches, **replay_options)
    replay.play(partial(view.start, replay.stream()))
    return collect_sorted_rows(view.read())


def generate_random_events(
    rng, start, span, count, event_types=("view", "view", "purchase")
):
    return [
        make_event(
            str(start + MINUTE * rng.randrange(span // MINUTE)),
            rng.choice(event_types),
            user_id=rng.randrange(4),
            product_id=rng.randrange(4),
            price=2.0,
        )
        for _ in range(count)
    ]


class TestManyBatches:
    def test_all_views_count_on_time_events_after_future_events(self, spark, tmp_path):
        def check_view(session, index):
            create_view = partial(get_windowed_view_factories(session)[index], session)
            view = create_view(f"{tmp_path}/{index}", max_clock_lead=ALLOWED_LATENESS)
            actual = replay_and_collect(
                view,
                FUTURE_EVENTS + ON_TIME_EVENTS[:1],
                *zip(ON_TIME_EVENTS[1:]),
                appended_at="10:00",
            )
            assert actual == replay_and_collect(
                create_view(f"{tmp_path}/whole{index}"), ON_TIME_EVENTS
            )

        for_each_view(spark, check_view)

    def test_closed_windows_are_finalized_and_match_single_batch(self, spark, tmp_path):
        rng, span = random.Random(1), 2 * HOUR
        batches = [
            generate_random_events(rng, at("00:00") + n * span, span, 14)
            for n in range(5)
        ]

        def check_view(session, index):
            create_view = partial(get_windowed_view_factories(session)[index], session)
            view = create_view(f"{tmp_path}/{index}", fold_after=1)
            expected = replay_and_collect(
                create_view(f"{tmp_path}/whole{index}"), sum(batches, [])
            )
            assert replay_and_collect(view, *batches) == expected
            assert collect_sorted_rows(view.open.read().select(view.TIME))[0] >= (
                at("04:00"),
            )

        for_each_view(spark, check_view)

    def test_cart_outcomes_with_out_of_order_events_match_single_batch(
        self, spark, tmp_path
    ):
        rng = random.Random(2)
        event_types = ("cart", "purchase")
        batches = [
            generate_random_events(rng, at("10:00"), 5 * HOUR, 4, event_types)
            for _ in range(40)
        ]
        expected = replay_and_collect(
            CartOutcomes(spark, f"{tmp_path}/whole"), sum(batches, [])
        )
        actual = replay_and_collect(
            CartOutcomes(spark, f"{tmp_path}/batches"), *batches
        )
        assert [row[2:] for row in actual] == [row[2:] for row in expected]
        assert {converted for *_, converted in expected} == {True, False}


class TestLiveViews:
    @staticmethod
    def across_restarts(spark, view, *batches):
        replay = create_replay(spark, *batches)
        run_each_batch(replay, partial(view.start, replay.stream()))
        return replay

    def test_deduplicates_across_batches_until_window_closes(self, spark, tmp_path):
        first = make_event("10:00:05", price=float("nan"))
        duplicate_other_tz = first | {"event_time": "2024-03-01T12:00:05+02:00"}
        view = live_views.DedupedCounts(spark, str(tmp_path))
        later = make_event("10:09")
        batches = (
            [first, first],
            [duplicate_other_tz, first | {"brand": ""}, later],
            [later],
        )
        replay = self.across_restarts(spark, view, *batches)
        assert collect_sorted_rows(
            view.read().select("window_start", "event_count")
        ) == [
            (at("10:00"), 2),
            (at("10:09"), 1),
        ]
        checkpoint = replay.stream_run(None).checkpoint
        for operator_id in range(3):
            state_df = spark.read.load(checkpoint, "statestore", operatorId=operator_id)
            assert collect_sorted_rows(
                state_df.select("key.window_start").distinct()
            ) == [(at("10:09"),)]

    def test_visits_span_batches_and_merge_on_late_event(self, spark, tmp_path):
        def make_purchases(*times):
            return [
                make_event(time, "purchase", user_id=1, price=2.0) for time in times
            ]

        view = UserVisits(spark, str(tmp_path), lateness=HOUR)
        batches = make_purchases("10:00", "10:30", "11:20"), make_purchases(
            "10:55", "11:50:01"
        )
        self.across_restarts(spark, view, *batches)
        assert collect_sorted_rows(view.read()) == [
            (1, at("10:00"), at("11:20"), 4, 4, 8.0),
            (1, at("11:50:01"), at("11:50:01"), 1, 1, 2.0),
        ]

    def test_purchase_in_later_batch_updates_cart_outcome(self, spark, tmp_path):
        def make_user_event(time, event_type, product_id):
            return make_event(time, event_type, user_id=1, product_id=product_id)

        view = CartOutcomes(spark, str(tmp_path), fold_after=2)
        self.across_restarts(
            spark,
            view,
            [
                make_user_event("10:00", "cart", 1),
                make_user_event("10:00", "cart", 2),
                make_user_event("10:01", "purchase", 3),
            ],
            [
                make_user_event("10:30", "purchase", 1),
                make_user_event("10:30:01", "purchase", 2),
                make_user_event("10:00", "cart", 3),
            ],
            [make_user_event("12:00", "cart", 1)],
        )
        assert collect_sorted_rows(
            view.read().select("product_id", "carted_at", "purchased_at")
        ) == [
            (1, at("10:00"), at("10:30")),
            (1, at("12:00"), None),
            (2, at("10:00"), None),
            (3, at("10:00"), at("10:01")),
        ]
        last_update_df = spark.read.parquet(
            f"{tmp_path}/outcomes/version=2/write=append-*"
        )
        assert collect_sorted_rows(last_update_df.select("carted_at")) == [
            (at("12:00"),)
        ]

    def test_view_rejects_mismatched_checkpoint(self, spark, tmp_path):
        view = live_views.SlidingRevenue(spark, str(tmp_path))
        self.across_restarts(spark, view, [make_event("10:00")])
        with pytest.raises(ValueError, match="another checkpoint"):
            self.across_restarts(spark, view, [make_event("10:00")])

    def test_interrupted_window_finalization_does_not_lose_or_duplicate_rows(
        self, spark, tmp_path
    ):
        view = live_views.HourlyVisitors(spark, str(tmp_path), fold_after=1)
        hourly_rows = [(at("10:00") + n * HOUR, 1, 1, 1) for n in range(4)]
        view.store(create_df(spark, view.SCHEMA, hourly_rows[:3]), 0)
        for _ in range(2):
            view.store(create_df(spark, view.SCHEMA, hourly_rows[3:]), 1)
            assert (
                collect_sorted_rows(view.closed.read()),
                collect_sorted_rows(view.read()),
            ) == (hourly_rows[:1], hourly_rows)
            next(tmp_path.glob("open/version=1/write=since0-*/_SUCCESS")).unlink()
            assert collect_sorted_rows(view.read()) == hourly_rows

    def test_retried_batch_is_counted_once_in_user_profiles(self, spark, tmp_path):
        view = live_views.UserProfiles(spark, str(tmp_path))
        newer = make_event("11:00", user_id=1, product_id=5)
        older = make_event("09:00", user_id=1, product_id=6)
        replay = self.across_restarts(spark, view, [newer], [older])
        delete_last_commit(replay)
        replay.catch_up(partial(view.start, replay.stream()))
        assert collect_sorted_rows(view.read()) == [
            (1, at("09:00"), at("11:00"), 2, 0, 0.0, 5)
        ]

    @pytest.mark.parametrize(
        "kind", [live_views.SlidingRevenue, live_views.DedupedCounts]
    )
    def test_batch_is_recomputed_identically_after_executor_loss(
        self, spark, tmp_path, kind
    ):
        class CacheEvictingView(kind):
            def store(self, changed_df, version):
                super().store(changed_df.unpersist(blocking=True).select("*"), version)

        view = CacheEvictingView(spark, str(tmp_path))
        self.across_restarts(
            spark, view, [make_event("10:00:01")], [make_event("10:00:02")]
        )
        assert collect_sorted_rows(view.open.read().select("event_count")) == [(2,)]

    def test_sliding_window_duration_must_be_multiple_of_step(self, spark, tmp_path):
        with pytest.raises(ValueError, match="whole steps"):
            replace(
                live_views.SlidingRevenue(spark, str(tmp_path)),
                step=timedelta(minutes=2),
            )


class TestLanding:
    def test_retried_batch_is_written_once_partitioned_by_event_date(
        self, spark, tmp_path
    ):
        replay = create_replay(
            spark, [make_event("23:59:59"), b"{"], [make_event("2023-01-01")]
        )
        job = partial(landing.start_event_landing, replay.stream(), str(tmp_path))
        run_each_batch(replay, job)
        delete_last_commit(replay)
        replay.catch_up(job)
        assert landing.read_landed_events(spark, str(tmp_path)).count() == 2
        partitions = sorted(path.name for path in tmp_path.glob("event_date=*"))
        assert partitions == ["event_date=2023-01-01", "event_date=2024-03-01"]

    def test_dead_letters_preserve_raw_bytes(self, spark, tmp_path):
        # Synthetic payload that is not valid UTF-8.
        replay = create_replay(spark, [b"\xff\x00", make_event("10:00")])
        run_each_batch(
            replay, partial(landing.start_dead_letters, replay.stream(), str(tmp_path))
        )
        dead_letters_df = landing.read_dead_letters(spark, str(tmp_path))
        assert collect_sorted_rows(dead_letters_df.select("msg_value", "reason")) == [
            (b"\xff\x00", "not_json_object")
        ]

    def test_events_exceeding_max_clock_lead_are_dead_lettered(self, spark, tmp_path):
        replay = create_replay(
            spark, FUTURE_EVENTS + ON_TIME_EVENTS, appended_at="10:00"
        )
        job = partial(landing.start_dead_letters, replay.stream(), str(tmp_path))
        run_each_batch(replay, partial(job, max_clock_lead=ALLOWED_LATENESS))
        dead_letters_df = landing.read_dead_letters(spark, str(tmp_path))
        assert collect_sorted_rows(dead_letters_df.select("msg_offset", "reason")) == [
            (0, "wrong_clock"),
            (1, "wrong_clock"),
        ]
