"""Tests for batch jobs on real files. Malformed lines and cluster responses are synthetic."""

import json
import logging
import math
import os
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from io import BytesIO
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from shoptide.jobs import curate, dashboard, exports, health, products
from shoptide.jobs.backfill import backfill_changelog
from shoptide.jobs.ingest import IngestError, ingest_csv, ingest_table
from shoptide.plans import ingestion, serving
from shoptide.schemas import EVENT_FIELDS
from shoptide.sources import text_lines
from shoptide.sources.changelog import Changelog
from shoptide.sources.topic import FolderTopic
from tests.support import (
    query_rows,
    at,
    make_event,
    create_df,
    create_history_df,
    get_physical_plan,
    read_parquet_cross_checked,
    collect_sorted_rows,
    collect_rows,
    write_csv,
)


class TestIngest:
    @pytest.mark.usefixtures("any_size")
    def test_resumed_runs_send_each_record_once_and_in_order(self, spark, tmp_path):
        lines = [f"t,view,{n},,,NA,,7" for n in range(8)]
        write_csv(tmp_path / "raw" / "b.csv", *lines[5:])
        write_csv(
            tmp_path / "raw" / "a.csv", *lines[:2], "", ",,,,,,,,,surplus", *lines[2:5]
        )
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        skip = 0
        reports = []
        for limit in (4, 0, 5):
            report = ingest_csv(str(tmp_path / "raw"), topic, skip=skip, limit=limit)
            skip = report.next_offset
            reports.append((report.sent, report.rejected, skip))

        assert reports == [(3, 1, 4), (5, 0, 9), (0, 0, 9)]
        values = [
            json.loads(value)
            for _, value in collect_sorted_rows(topic.read()["msg_offset", "msg_value"])
        ]
        assert [(v["product_id"], v["brand"]) for v in values] == [
            (n, "NA") for n in range(8)
        ]

    def test_resumes_after_partial_failure_without_duplicates(
        self, spark, tmp_path, caplog
    ):
        class FailingTopic(FolderTopic):
            def publish(self, messages):
                if self.read().count() >= 3:
                    raise ConnectionError
                super().publish(messages)

        lines = [f"t,view,,,,,,{n}" for n in range(7)]
        csv_path = write_csv(
            tmp_path / "a.csv", lines[0], ",,,,,,,,,surplus", *lines[1:]
        )
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        with caplog.at_level(logging.INFO, "shoptide"), pytest.raises(
            IngestError
        ) as exc_info:
            ingest_csv(csv_path, FailingTopic(spark, topic.path), rows_per_wave=2)
        assert re.findall(r"next_offset=(\d+)", caplog.text) == ["2", "4"]

        assert (
            ingest_csv(
                csv_path, topic, skip=exc_info.value.report.next_offset
            ).next_offset
            == 8
        )
        published = collect_sorted_rows(topic.read().select("msg_offset", "msg_key"))
        assert [key for _, key in published] == [b"%d" % n for n in range(7)]

    def test_batches_preserve_order_with_sequence_gaps(self, spark, tmp_path):
        events_df = create_df(
            spark, "shop_events", [{"seq": n**9 - 5} for n in reversed(range(30))]
        )
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        assert ingest_table(events_df, topic, rows_per_wave=10).sent == 30
        published = collect_sorted_rows(
            topic.read(seq="bigint", append="int")["msg_offset", "append", "seq"]
        )
        assert [seq for *_, seq in published] == [n**9 - 5 for n in range(30)]
        assert {batch_id for _, batch_id, _ in published} == {0, 1, 2}

    def test_logs_file_with_unexpected_header(self, spark, tmp_path, caplog):
        write_csv(tmp_path / "raw" / "usual.csv", "t,view")
        (tmp_path / "raw" / "quoted.csv").write_text(
            ",".join(f'"{n}"' for n in EVENT_FIELDS)
        )
        (tmp_path / "raw" / "swapped.csv").write_text(",".join(reversed(EVENT_FIELDS)))
        ingest_csv(str(tmp_path / "raw"), FolderTopic(spark, str(tmp_path / "topic")))
        assert re.findall(r"(\w+)\.csv does not start with", caplog.text) == ["swapped"]

    def test_key_field_and_missing_tokens_are_configurable(self, spark, tmp_path):
        csv_path = write_csv(tmp_path / "a.csv", "t,view,5,,,NA,NaN,7")
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        ingest_csv(csv_path, topic, key_field="product_id", missing_tokens=["NA"])
        ((key, value),) = collect_sorted_rows(
            topic.read().select("msg_key", "msg_value")
        )
        expected = {
            "event_time": "t",
            "event_type": "view",
            "product_id": 5,
            "user_id": 7,
        }
        assert (key, json.loads(value)) == (
            b"5",
            dict.fromkeys(EVENT_FIELDS) | expected,
        )

    def test_published_messages_match_csv_exports(self, spark, awkward_dir):
        published = collect_sorted_rows(
            ingestion.ingest_csv_to_topic(spark, awkward_dir)
        )
        decoded = [(*row[:3], *json.loads(row[3]).values()) for row in published]
        assert decoded == query_rows(
            awkward_dir,
            """SELECT file_name, line_no, user_id::VARCHAR, * EXCLUDE (file_name, line_no, rejected)
               FROM csv_data_lines WHERE NOT rejected""",
        )
        partitions_by_key = defaultdict(set)
        offsets_by_partition = defaultdict(list)
        for _, _, key, _, partition, offset in published:
            partitions_by_key[key].add(partition)
            offsets_by_partition[partition].append(offset)
        assert all(
            len(partitions) == 1
            for key, partitions in partitions_by_key.items()
            if key is not None
        )
        assert all(
            offsets == sorted(set(offsets)) for offsets in offsets_by_partition.values()
        )


class TestCuration:
    def test_table_and_quarantine_writes_are_idempotent(self, spark, tmp_path):
        lines = ["2024-03-01T23:30-01:00,view", "2024-03-01", "soon,view", ",,,,,,,,,"]
        csv_path = write_csv(tmp_path / "raw.csv", *lines)
        curated_dir = tmp_path / "curated"
        for _ in range(2):
            curate.curate_csv(spark, csv_path, str(curated_dir), str(curated_dir))
            assert read_parquet_cross_checked(
                spark, curated_dir / "events", "line_no, event_ts, event_date"
            ) == [(1, at("2024-03-02 00:30"), date(2024, 3, 2))]
            assert read_parquet_cross_checked(
                spark, curated_dir / "quarantine", "line_no, line_text, reason"
            ) == [
                (2, lines[1], "no_type"),
                (3, lines[2], "bad_time"),
                (4, lines[3], "too_many_cells"),
            ]

    def test_raw_lines_are_materialized_once_after_parsing(
        self, spark, tmp_path, monkeypatch
    ):
        materialized_dfs = []
        materialize = text_lines.materialize
        for module in (text_lines, curate):
            monkeypatch.setattr(
                module,
                "materialize",
                lambda df: materialized_dfs.append(df) or materialize(df),
            )
        csv_path = write_csv(tmp_path / "raw.csv", "2024-03-01,view")
        curate.curate_csv(spark, csv_path, str(tmp_path), str(tmp_path))
        (lines_df,) = (df for df in materialized_dfs if "line_no" in df.columns)
        assert "event_ts" in lines_df.columns

    def test_reload_does_not_rewrite_other_date_partitions(self, spark, tmp_path):
        table = curate.curated_table(spark, str(tmp_path / "curated"))
        days = ["2024-03-01", "2024-03-02", "2024-03-03"]
        curate.load_history(
            create_history_df(spark, [make_event(day) for day in days]), table
        )
        files_before = set(table.read().inputFiles())
        csv_path = write_csv(
            tmp_path / "export.csv", f"{days[0]},cart", f"{days[1]},cart"
        )
        for _ in range(2):
            curate.reload_dates(csv_path, table, from_date=days[1])
            assert read_parquet_cross_checked(
                spark, table.path, "event_ts, origin"
            ) == list(zip(map(at, days), ["history", "csv", "history"], strict=True))
        unchanged_files = files_before & set(table.read().inputFiles())
        assert unchanged_files == {file for file in files_before if days[1] not in file}

    def test_merge_is_idempotent(self, spark, tmp_path):
        table = curate.curated_table(spark, str(tmp_path))
        curate.merge_new_events(
            create_history_df(spark, [make_event("10:00", price=math.nan)]), table
        )
        (original_file,) = table.read().inputFiles()
        incoming_df = create_history_df(
            spark,
            [make_event("10:00"), make_event("2023-01-01"), make_event("2023-01-01")],
        )
        for _ in range(2):
            curate.merge_new_events(incoming_df, table)
        assert read_parquet_cross_checked(spark, table.path, "event_ts") == [
            (at("2023-01-01"),),
            (at("10:00"),),
        ]
        assert original_file in table.read().inputFiles()

    def test_merge_prunes_partitions_even_for_minimum_date(self, spark, tmp_path):
        table = curate.curated_table(spark, str(tmp_path))
        curate.load_history(
            create_history_df(spark, [make_event("0001-01-01"), make_event("10:00")]),
            table,
        )
        incoming_df = create_history_df(spark, [make_event("0001-01-01")])
        curate.merge_new_events(incoming_df, table)
        assert table.read().count() == 2

        pruned_df = table.read().filter(
            table.in_partitions_of(curate.to_curated_schema(incoming_df))
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*0001-01-01", get_physical_plan(pruned_df)
        )

    def test_product_upsert_ignores_null_and_stale_values(self, spark, tmp_path):
        table = products.product_table(spark, str(tmp_path))
        initial_events = [make_event("10:00", product_id=1, brand="new", price=5.0)]
        incoming_events = [
            make_event("09:00", product_id=1, brand="old"),
            make_event("11:00", product_id=1, price=6.0),
        ]
        for events in (initial_events, incoming_events, incoming_events):
            products.upsert_products(create_history_df(spark, events), table)
        current_df = products.current_attributes(table.read())
        assert collect_sorted_rows(
            current_df.select("brand", "price", "first_seen", "last_seen", "added_in")
        ) == [("new", 6.0, at("09:00"), at("11:00"), 0)]


class TestExports:
    def test_export_overwrites_previous_export(self, spark, tmp_path):
        for events in (
            [make_event("2024-01-01", product_id=9)],
            [make_event("10:00"), make_event("11:00")],
        ):
            exports.export_model(create_history_df(spark, events), str(tmp_path))
        fact_df, date_dim_df, product_dim_df = exports.read_model(spark, str(tmp_path))
        assert collect_sorted_rows(fact_df.select("product_id", "views")) == [(None, 2)]
        assert collect_sorted_rows(
            date_dim_df.select("month", "iso_weekday", "is_weekend")
        ) == [(3, 5, False)]
        assert product_dim_df.isEmpty()

    def test_refresh_reads_and_overwrites_only_recent_dates(self, spark, tmp_path):
        def create_curated_df(*events):
            return curate.to_curated_schema(create_history_df(spark, list(events)))

        day1, day2 = "2024-03-01", "2024-03-02"
        initial_events = make_event(day1, product_id=1, brand="acme"), make_event(
            day2, product_id=1, price=9.0
        )
        exports.export_model(create_curated_df(*initial_events), str(tmp_path))
        reloaded_events = make_event(day2, "cart", product_id=1, price=5.0), make_event(
            day2, product_id=2
        )
        out_of_range_event = make_event(day1, product_id=3)
        exports.refresh_model(
            create_curated_df(out_of_range_event, *reloaded_events),
            str(tmp_path),
            from_date=day2,
        )

        fact_df, date_dim_df, product_dim_df = exports.read_model(spark, str(tmp_path))
        assert collect_sorted_rows(
            fact_df.select(F.day("event_date"), "product_id", "views", "carts")
        ) == [
            (1, 1, 1, 0),
            (2, 1, 0, 1),
            (2, 2, 1, 0),
        ]
        assert date_dim_df.count() == 2
        attributes_df = product_dim_df.select("product_id", "brand", "price")
        assert collect_sorted_rows(attributes_df) == [(1, "acme", 5.0), (2, None, None)]

    def test_external_readers_see_no_duplicates_after_rerun(self, spark, tmp_path):
        for _ in range(2):
            exports.export_model(
                create_history_df(spark, [make_event("10:00", product_id=1)]),
                str(tmp_path),
            )
        assert read_parquet_cross_checked(
            spark, tmp_path / "daily_product_fact", "product_id, views"
        ) == [(1, 1)]
        assert read_parquet_cross_checked(
            spark, tmp_path / "product_dimension", "product_id"
        ) == [(1,)]
        assert read_parquet_cross_checked(
            spark, tmp_path / "date_dimension", "month"
        ) == [(3,)]

    def test_failed_integrity_check_preserves_previous_export(
        self, spark, tmp_path, monkeypatch
    ):
        exports.export_model(
            create_history_df(spark, [make_event("10:00", product_id=1)]), str(tmp_path)
        )
        monkeypatch.setattr(exports, "current_attributes", lambda df: df.union(df))
        with pytest.raises(exports.ModelIntegrityError):
            exports.export_model(
                create_history_df(spark, [make_event("10:00", product_id=2)]),
                str(tmp_path),
            )
        fact_df, _, product_dim_df = exports.read_model(spark, str(tmp_path))
        assert (
            collect_sorted_rows(fact_df.select("product_id"))
            == collect_sorted_rows(product_dim_df.select("product_id"))
            == [(1,)]
        )

    @pytest.mark.parametrize("listed", [[1], [1, 2, 2]])
    def test_rejects_missing_or_duplicate_dimension_keys(self, spark, listed):
        fact_df = create_df(spark, "id int", [(1,), (2,), (None,)])
        with pytest.raises(exports.ModelIntegrityError, match="id 2"):
            exports.check_dimension(
                fact_df, create_df(spark, "id int", [(n,) for n in listed]), "id"
            )


class TestBackfill:
    def test_rejects_non_empty_changelog(self, spark, tmp_path):
        events_df = create_history_df(spark, [make_event("09:00")])
        backfill_changelog(events_df, str(tmp_path), at("10:00"))
        with pytest.raises(ValueError, match="must come first"):
            backfill_changelog(events_df, str(tmp_path), at("10:00"))

    def test_rejects_cutover_inside_window(self, spark, tmp_path):
        with pytest.raises(ValueError, match="inside a window"):
            backfill_changelog(
                create_history_df(spark, []), str(tmp_path), at("10:00:30")
            )


class TestDashboard:
    @staticmethod
    def totals(spark, **totals):
        return create_df(spark, "event_type string, total bigint", list(totals.items()))

    def test_slices_under_five_percent_have_no_label(self, spark):
        pie_df = dashboard.build_pie_chart(
            self.totals(spark, a=496, b=500, c=625, d=8379)
        )
        assert collect_sorted_rows(pie_df.select("legend_label", "slice_label")) == [
            ("a (5.0%)", ""),
            ("b (5.0%)", "5.0%"),
            ("c (6.2%)", "6.2%"),
            ("d (83.8%)", "83.8%"),
        ]

    def test_percentages_are_null_when_total_is_zero(self, spark):
        assert collect_sorted_rows(
            dashboard.build_pie_chart(self.totals(spark, a=0))
        ) == [("a", 0, None, None, None)]

    def test_trend_infers_pivot_columns_when_types_are_omitted(self, spark):
        records = [
            (at("10:00"), "view", 4),
            (at("10:00"), "cart", 1),
            (at("10:05"), "View", 2),
        ]
        counts_df = create_df(
            spark, "window_start timestamp, event_type string, event_count int", records
        )
        trend_df = dashboard.build_trend(counts_df)
        assert trend_df.columns == [
            "window_start",
            "View_count_2",
            "cart_count",
            "view_count",
        ]
        assert collect_sorted_rows(trend_df) == [
            (at("10:00"), 0, 1, 4),
            (at("10:05"), 2, 0, 0),
        ]

    def test_pivot_and_views_handle_many_malformed_event_types(self, spark):
        records = [(at("10:00"), None, f"a.`{n:04}", n) for n in range(1500)]
        schema = "window_start timestamp, window_end timestamp, event_type string, event_count int"
        counts_df = create_df(spark, schema, records)
        assert collect_sorted_rows(dashboard.build_trend(counts_df)) == [
            (at("10:00"), *range(1500))
        ]
        panels = dashboard.Dashboard(counts_df).views()
        row_counts = {
            name: len(collect_sorted_rows(panel)) for name, panel in panels.items()
        }
        assert row_counts == {
            "tiles": 1500,
            "pie": 1500,
            "trend": 1,
            "growth": 1500,
            "recent": 20,
        }

    def test_snapshot_is_sorted_by_time(self, spark, awkward_dir):
        snapshot = collect_rows(serving.latest_snapshot(spark, awkward_dir))
        keys = [(row[0], row[2]) for row in snapshot]
        assert keys == sorted(keys)

    def test_views_are_isolated_from_later_changelog_writes(self, spark, tmp_path):
        log_path = tmp_path / "log.jsonl"
        empty_dashboard = dashboard.Dashboard.refresh(spark, str(log_path))
        record = {"window_start": "2024-03-01T10:00:00Z", "event_type": "view"}
        log_path.write_text(json.dumps(record | {"event_count": 4}))
        refreshed_dashboard = dashboard.Dashboard.refresh(spark, str(log_path))
        log_path.write_text(json.dumps(record | {"event_count": 1000}))

        assert all(view.isEmpty() for view in empty_dashboard.views().values())
        assert {
            name: collect_sorted_rows(view)
            for name, view in refreshed_dashboard.views().items()
        } == {
            "tiles": [("view", "View", 4)],
            "pie": [("view", 4, 100.0, "100.0%", "view (100.0%)")],
            "trend": [(at("10:00"), 4, 0, 0, 0)],
            "growth": [(at("10:00"), "view", 4, 4)],
            "recent": [(1, at("10:00"), None, "view", 4)],
        }


class TestHealth:
    def test_freshness_uses_file_modification_time(self, spark, tmp_path):
        now = datetime(2024, 3, 1, 10, tzinfo=UTC)
        for name, age_seconds in (("fresh", 600), ("old", 601)):
            file = tmp_path / name / "version=0" / "part-0.json"
            file.parent.mkdir(parents=True)
            file.write_text("{}")
            os.utime(file, (now.timestamp() - age_seconds,) * 2)
        jobs = [(name, str(tmp_path / name)) for name in ("fresh", "none", "old")]
        files_df = health.list_output_files(
            spark, [output_dir for _, output_dir in jobs]
        )
        result_df = health.check_output_freshness(
            create_df(spark, "monitored_jobs", jobs), files_df, now
        )
        assert collect_sorted_rows(
            result_df.select("app_name", "file_count", "status")
        ) == [
            ("fresh", 1, "healthy"),
            ("none", 0, "missing"),
            ("old", 1, "stale"),
        ]

    def test_output_listing_includes_empty_files_and_ignores_compaction(
        self, spark, tmp_path
    ):
        def list_files():
            return collect_sorted_rows(health.list_output_files(spark, [str(tmp_path)]))

        (tmp_path / "part-0.json").touch()
        assert [size for *_, size in list_files()] == [0]
        backfill_changelog(
            create_history_df(spark, [make_event("09:00")]), str(tmp_path), at("10:00")
        )
        files_before = list_files()
        Changelog(spark, str(tmp_path)).compact()
        assert list_files() == files_before

    def test_poll_records_success_http_error_and_timeout(self, spark):
        def poll(outcome):
            def fake_urlopen(url, timeout):
                if isinstance(outcome, Exception):
                    raise outcome
                return type("Reply", (BytesIO,), {"status": 200})(outcome)

            poll_df = health.poll_cluster(
                spark, "http://master.invalid/json/", fake_urlopen
            )
            return collect_sorted_rows(poll_df.drop("polled_at"))[0]

        assert poll(b"{}") == (200, "{}")
        assert poll(HTTPError("", 503, "", None, None)) == (503, None)
        assert poll(TimeoutError()) == (None, None)

    def test_detects_running_job_among_malformed_entries(self, spark):
        entries = ["other", 7, None, [], {"name": None}, {"name": "job"}]
        checks_df = health.check_health(
            create_df(
                spark,
                "master_polls",
                [(at("10:00"), 200, json.dumps({"activeapps": entries}))],
            ),
            create_df(spark, "monitored_jobs", [("job", "/out"), ("other", "/out")]),
            create_df(spark, "sink_files", [("/out/a", "/out", at("10:00"), 0)]),
        )
        assert collect_sorted_rows(checks_df.select("app_name", "status")) == [
            ("job", "healthy"),
            ("other", "down"),
        ]

    def test_consecutive_checks_with_same_status_form_one_incident(self, spark):
        running_response = json.dumps({"activeapps": [{"name": "job"}]})
        responses = {
            "10:00": running_response,
            "10:05": "{}",
            "10:10": "{}",
            "10:15": running_response,
        }
        checks_df = health.check_health(
            create_df(
                spark,
                "master_polls",
                [(at(time), 200, body) for time, body in responses.items()],
            ),
            create_df(spark, "monitored_jobs", [("job", "/out")]),
            create_df(spark, "sink_files", [("/out/a", "/out", at("10:00"), 0)]),
        )
        assert collect_sorted_rows(
            health.group_incidents(checks_df).drop("app_name")
        ) == [
            (at("10:05"), at("10:15"), "down", "error", 10.0),
            (at("10:15"), None, "stale", "warning", None),
        ]
        assert checks_df.filter(F.col("severity") == "ok").count() == 1
