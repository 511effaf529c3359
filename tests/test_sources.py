"""Tests for files, tables, topics and endpoints. All addresses and corrupt lines are synthetic."""

import json
import shutil
from dataclasses import dataclass, replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptide.schemas import KPI_FIELDS
from shoptide.session import temporary_settings
from shoptide.sources import endpoint, files, topic, workspace
from shoptide.sources.changelog import Changelog, read_changelog, get_snapshot
from shoptide.sources.published import ParquetTable
from shoptide.sources.text_lines import read_lines, with_position
from shoptide.sources.versioned import KeyedTable, PartitionedTable, VersionedTable
from tests.support import (
    at,
    create_df,
    read_parquet_cross_checked,
    collect_sorted_rows,
    collect_rows,
)

COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, event_count bigint"


def create_counts_df(spark, counts):
    """Create a DataFrame of view counts from a mapping of minutes after 10:00 to counts."""
    start, minute = at("10:00"), timedelta(minutes=1)
    records = [
        (start + n * minute, start + (n + 1) * minute, "view", c)
        for n, c in counts.items()
    ]
    return create_df(spark, COUNTS_SCHEMA, records)


def make_changelog_line(minute, count):
    bounds = (f"2024-03-01T10:{n:02}:00Z" for n in (minute, minute + 1))
    return json.dumps(dict(zip(KPI_FIELDS, (*bounds, "view", count), strict=True)))


def read_current_counts(spark, path):
    return [
        count
        for *_, count in collect_sorted_rows(
            get_snapshot(read_changelog(spark, str(path)))
        )
    ]


class TestTextLines:
    def test_preserves_line_order_across_splits_and_files(self, spark, tmp_path):
        lines_by_file = {
            name: [f"{name} {'x' * (n % 7)} {n}" for n in range(400)] for name in "ba"
        }
        for name, lines in lines_by_file.items():
            (tmp_path / name).write_text("\r\n".join(lines))
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
            lines = with_position(read_lines(spark, str(tmp_path)))
        assert collect_sorted_rows(
            lines.select("position", "line_no", "line_text")
        ) == [
            (position, position % 400, text)
            for position, text in enumerate(lines_by_file["a"] + lines_by_file["b"])
        ]


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path / "table"), "id bigint")

    def test_appends_accumulate_until_replace(self, spark, table):
        assert collect_sorted_rows(table.read()) == []
        table.append(spark.range(1))
        table.append(spark.range(1, 2))
        table.replace(table.read().select((F.col("id") + 10).alias("id")))
        assert collect_sorted_rows(table.read()) == [(10,), (11,)]
        assert collect_sorted_rows(table.read(before=2)) == [(0,), (1,)]

    def test_append_skips_existing_version(self, spark, table):
        table.append(spark.range(1), version=4)
        table.append(spark.range(5), version=4)
        assert collect_sorted_rows(table.read_with_version()) == [(0, 4)]
        assert table.next_version() == 5

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        table.append(spark.range(1))
        failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.replace(failing_df)
        assert collect_sorted_rows(table.read()) == [(0,)]
        assert table.next_version() == 1

    def test_ignores_files_without_success_marker(self, spark, table):
        table.append(spark.range(1))
        table.replace(spark.range(5, 9))
        next(Path(table.root).glob("version=1/*/_SUCCESS")).unlink()
        assert collect_sorted_rows(table.read()) == [(0,)]


class TestFolding:
    def test_compaction_cost_scales_with_changed_rows(
        self, spark, tmp_path, monkeypatch
    ):
        def create_profiles_df(first_id, count, value):
            users = spark.range(first_id, first_id + count, numPartitions=1)
            return users.select(
                "id", F.xxhash64("id").alias("filler"), F.lit(value).alias("value")
            )

        table = KeyedTable(
            spark, str(tmp_path), create_profiles_df(0, 0, 0).schema, keys=["id"]
        )
        table.append(create_profiles_df(0, 300_000, 0), 0)
        (base_file,) = tmp_path.glob("*/*/part-*")
        list_calls, matching = [], files.matching
        monkeypatch.setattr(
            files, "matching", lambda *args: list_calls.append(1) or matching(*args)
        )

        file_sizes, folder_counts = {}, []
        for version in range(1, 201):
            table.append(create_profiles_df(version, 2, version), version)
            table.fold()
            file_sizes |= {
                file: file.stat().st_size for file in tmp_path.glob("*/*/part-*")
            }
            folder_counts.append(len(list(tmp_path.iterdir())))

        assert base_file.exists()
        assert sum(file_sizes.values()) < 1.1 * file_sizes[base_file]
        assert max(folder_counts) <= 2 * (table.fold_after + 1)
        assert len(list_calls) < 1.1 * 200
        changed_df = table.read().filter("value > 0").select("id", "value")
        assert collect_sorted_rows(changed_df) == [
            (n, min(n, 200)) for n in range(1, 202)
        ]

    def test_compaction_deletes_only_folders_from_current_run(self, spark, tmp_path):
        for versions in ([0, 1], [2, 3, 4]):
            table = VersionedTable(spark, str(tmp_path), "id bigint", fold_after=1)
            for version in versions:
                table.append(spark.range(version, version + 1), version)
                table.fold()
        remaining = [folder.split("/")[-2] for folder in table.superseded_folders()]
        assert remaining == [
            "version=0",
            "version=1",
            "version=1",
            "version=3",
            "version=4",
        ]
        assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]

    def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
        self, spark, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), "id bigint", fold_after=0)
        table.append(spark.range(1), 0)
        table.fold()
        next(tmp_path.glob("version=0/write=since0-*/_SUCCESS")).unlink()
        assert collect_sorted_rows(table.read()) == [(0,)]
        table.append(spark.range(1), 0)
        table.fold()
        assert collect_sorted_rows(table.read()) == [(0,)]


def create_daily_df(spark, *records):
    raw_df = create_df(spark, "id int, day string", list(records))
    return raw_df.withColumn("day", F.col("day").cast("date"))


class TestParquetTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = ParquetTable(spark, str(tmp_path), "rows", "id int, day date", "day")
        table.replace(create_daily_df(spark, (1, "2024-03-01"), (2, "2024-03-02")))
        return table

    def test_replaces_own_input_without_deleting_files(self, spark, table, tmp_path):
        (tmp_path / "notes.txt").touch()
        table.replace(table.read().filter("id = 2"))
        assert read_parquet_cross_checked(spark, table.path, "id") == [(2,)]
        assert read_parquet_cross_checked(
            spark, next(tmp_path.glob("_replaced/*/rows")), "id"
        ) == [(1,), (2,)]
        assert {path.name for path in tmp_path.iterdir()} == {
            "_replaced",
            "notes.txt",
            "rows",
        }

    def test_failed_write_leaves_table_unchanged(self, spark, table, tmp_path):
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.replace(table.read().filter(F.assert_true(F.col("id") < 2).isNull()))
        assert read_parquet_cross_checked(spark, table.path, "id") == [(1,), (2,)]
        assert [path.name for path in tmp_path.iterdir()] == ["rows"]


class TestPartitionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        """Create a table with three versions, where the third fully supersedes the second."""
        table = PartitionedTable(
            spark, str(tmp_path / "table"), "id int, day date", "day"
        )
        table.append(create_daily_df(spark, (1, "2024-03-01"), (2, "2024-03-02")))
        table.append(create_daily_df(spark, (3, "2024-03-02")))
        table.append(create_daily_df(spark, (4, "2024-03-02")))
        return table

    def test_overwrites_only_incoming_partitions(self, table):
        day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
        assert collect_sorted_rows(table.read_with_version(before=2)) == [
            (1, day1, 0),
            (3, day2, 1),
        ]
        assert collect_sorted_rows(table.read_with_version()) == [
            (1, day1, 0),
            (4, day2, 2),
        ]
        assert len(table.read_partitions([day2]).inputFiles()) == 1

    @pytest.mark.parametrize("adaptive", [True, False])
    def test_large_partition_is_written_by_multiple_tasks(
        self, spark, tmp_path, adaptive
    ):
        table = VersionedTable(spark, str(tmp_path), "id bigint, day int", "day")
        settings = {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
        with temporary_settings(spark, settings):
            table.append(
                spark.range(40_000, numPartitions=4).withColumn("day", F.lit(1))
            )
        assert len(table.read().inputFiles()) == 4

    def test_copy_without_superseded_folders_returns_same_rows(
        self, spark, table, tmp_path
    ):
        expected = collect_sorted_rows(table.read())
        replace(table, fold_after=2).fold()
        superseded = [Path(folder).name for folder in table.superseded_folders()]
        assert len(superseded) == 3
        ignore_superseded = shutil.ignore_patterns(*superseded)
        copy_path = shutil.copytree(
            table.root, tmp_path / "copy", ignore=ignore_superseded
        )
        copied_df = replace(table, root=str(copy_path)).read()
        assert collect_sorted_rows(copied_df) == expected
        assert all("/copy/" in file for file in copied_df.inputFiles())


class TestChangelog:
    def test_missing_or_empty_changelog_has_no_rows(self, spark, tmp_path):
        (tmp_path / "folder").mkdir()
        (tmp_path / "empty.jsonl").touch()
        for name in ("missing.jsonl", "folder", "empty.jsonl"):
            lines_df = read_changelog(spark, str(tmp_path / name))
            assert (lines_df.columns, lines_df.count()) == (["line_no", *KPI_FIELDS], 0)

    def test_snapshot_uses_latest_valid_line_from_plain_files(self, spark, tmp_path):
        (tmp_path / "a.jsonl").write_text(
            "\n".join([make_changelog_line(1, 1), "", make_changelog_line(0, 9)])
        )
        corrupt_lines = [
            make_changelog_line(0, 5)[:-1],
            make_changelog_line(0, 6) + make_changelog_line(0, 7),
        ]
        (tmp_path / "b.jsonl").write_text(
            "\n".join([make_changelog_line(0, 2), *corrupt_lines])
        )
        assert read_current_counts(spark, tmp_path) == [2, 1]

    def test_writes_lines_as_four_field_json_objects(self, spark, tmp_path):
        Changelog(spark, str(tmp_path)).append(create_counts_df(spark, {0: 3}))
        content = "".join(path.read_text() for path in tmp_path.glob("*/*/part-*"))
        assert json.loads(content) == json.loads(make_changelog_line(0, 3))

    def test_compaction_preserves_counts_and_later_appends(self, spark, tmp_path):
        changelog = Changelog(spark, str(tmp_path))
        for counts in ({0: 1, 1: 1, 2: 1}, {0: 9, 1: 2}, {0: 4}):
            changelog.append(create_counts_df(spark, counts))
        changelog.compact(tail_one_in=6)
        assert collect_sorted_rows(
            changelog.lines().select("in_base", "line_no", "event_count")
        ) == [
            (False, 2, 4),
            (True, 0, 1),
            (True, 1, 2),
            (True, 1, 9),
        ]
        changelog.append(create_counts_df(spark, {1: 7}))
        assert read_current_counts(spark, tmp_path) == [4, 7, 1]

    def test_compacts_automatically_on_append(self, spark, tmp_path):
        changelog = Changelog(spark, str(tmp_path), fold_after=3)
        for version in range(10):
            changelog.append(create_counts_df(spark, {version // 4: 20 - version}))
            assert len(changelog.table.current_versions()) <= 3
        assert len(list(tmp_path.iterdir())) <= 6
        assert read_current_counts(spark, tmp_path) == [17, 13, 11]


class TestTopic:
    SCHEMA = "position bigint, msg_key binary, msg_value binary"

    def test_preserves_partition_and_order_per_key_across_appends(
        self, spark, tmp_path
    ):
        folder_topic = topic.FolderTopic(spark, str(tmp_path / "topic"))
        assert folder_topic.read().isEmpty()
        for values in ((b"a", b"b"), (b"c", b"d")):
            messages = [(9, b"key", values[1]), (0, b"key", values[0])]
            folder_topic.publish(create_df(spark, self.SCHEMA, messages))
        rows = collect_sorted_rows(
            folder_topic.read().select("partition_id", "msg_offset", "msg_value")
        )
        assert len({partition for partition, *_ in rows}) == 1
        assert [value for *_, value in rows] == [b"a", b"b", b"c", b"d"]

    def test_address_resolves_to_kafka_or_folder_topic(self, spark):
        address = "kafka://a.invalid:1,b.invalid:2/events?maxOffsetsPerTrigger=500"
        kafka_topic = topic.open_topic(spark, address)
        assert kafka_topic.source_options("latest") == {
            "kafka.bootstrap.servers": "a.invalid:1,b.invalid:2",
            "subscribe": "events",
            "startingOffsets": "latest",
            "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
            "maxOffsetsPerTrigger": "500",
        }
        assert topic.open_topic(spark, "/topics/events").path == "/topics/events"
        with pytest.raises(ValueError, match="host:port/name"):
            topic.open_topic(spark, "kafka://a.invalid:1")
        with pytest.raises(ValueError, match="starting"):
            kafka_topic.source_options("yesterday")

    def test_kafka_records_with_same_key_are_ordered_within_one_task(self, spark):
        messages = [(n, b"key", b"%d" % n) for n in (5, 1, 9, 3)]
        records_df = topic.to_kafka_records(create_df(spark, self.SCHEMA, messages))
        assert collect_rows(records_df) == [(b"key", b"%d" % n) for n in (1, 3, 5, 9)]


class TestEndpoint:
    @pytest.fixture
    def recording(self, tmp_path):
        """Return an endpoint that logs request bodies, and a log reader. Request 2 times out."""
        request_log = tmp_path / "requests.jsonl"

        @dataclass(frozen=True)
        class RecordingEndpoint(endpoint.Endpoint):
            def send(self, request_no, body):
                with request_log.open("ab") as file:
                    file.write(body + b"\n")
                if request_no == 2:
                    raise TimeoutError

        def read_bodies():
            return [json.loads(line) for line in request_log.read_text().splitlines()]

        return (
            RecordingEndpoint("stand-in", 2, pause_seconds=0.01, requests_per_task=2),
            read_bodies,
        )

    def test_throttled_requests_are_sent_once_in_order_despite_failure(
        self, spark, recording
    ):
        target, read_bodies = recording
        receipts_df = endpoint.push_counts(
            create_counts_df(spark, {n: n for n in (4, 0, 3, 1, 2)}), target
        )
        assert collect_sorted_rows(
            receipts_df.select("request_no", "row_count", "event_sum", "delivered")
        ) == [
            (1, 2, 1, True),
            (2, 2, 5, False),
            (3, 1, 4, True),
        ]
        lines = [json.loads(make_changelog_line(n, n)) for n in range(5)]
        assert receipts_df.count() == 3
        assert read_bodies() == [lines[:2], lines[2:4], lines[4:]]

    @pytest.mark.usefixtures("as_if_large")
    def test_large_unthrottled_push_preserves_order(self, spark, recording):
        target, read_bodies = recording
        counts_df = create_counts_df(spark, {n: n for n in reversed(range(400))})
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        ):
            endpoint.push_counts(
                counts_df, replace(target, pause_seconds=0, requests_per_task=80)
            )
        assert [line["event_count"] for body in read_bodies() for line in body] == list(
            range(400)
        )

    def test_sends_nothing_without_url_or_rows(self, spark, recording, tmp_path):
        target, _ = recording
        assert endpoint.push_counts(create_counts_df(spark, {}), target).isEmpty()
        for unset_target in (None, type(target)("")):
            assert endpoint.push_counts(
                create_counts_df(spark, {0: 1}), unset_target
            ).isEmpty()
        assert list(tmp_path.iterdir()) == []

    def test_posts_json_and_sleeps_only_between_requests(self, monkeypatch):
        calls = []

        def fake_urlopen(request, timeout):
            calls.append(
                (request.get_method(), request.get_header("Content-type"), timeout)
            )
            return SimpleNamespace(close=lambda: None)

        monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
        monkeypatch.setattr(endpoint.time, "sleep", calls.append)
        target = endpoint.Endpoint("https://reports.invalid/rows")
        assert [target.attempt(request_no, b"[]") for request_no in (1, 2)] == [
            True,
            True,
        ]
        assert calls == [
            ("POST", "application/json", 10),
            1,
            ("POST", "application/json", 10),
        ]


class TestWorkspace:
    def test_materializes_intermediate_tables_in_shared_folder(self, spark):
        shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
        assert all(
            shared_folder in file
            for file in workspace.materialize(spark.range(3)).inputFiles()
        )

    def test_scope_cleans_up_only_its_own_folders(self, spark):
        before = Path(workspace.create_work_folder(spark, "earlier"))
        with workspace.work_scope():
            in_scope = Path(workspace.create_work_folder(spark, "inside"))
            assert in_scope.exists()
        after = Path(workspace.create_work_folder(spark, "later"))
        assert [path.exists() for path in (before, in_scope, after)] == [
            True,
            False,
            True,
        ]

    def test_retained_result_outlives_scope_until_released(self, spark):
        with workspace.work_scope() as retain:
            result_df = retain(workspace.materialize(spark.range(3)))
        assert result_df.count() == 3
        workspace.release(result_df, spark.range(1))
        assert not any(files.exists(spark, file) for file in result_df.inputFiles())

    def test_cluster_requires_configured_shared_folder(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        cluster_session = SimpleNamespace(sparkContext=context, conf={})
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(cluster_session)
