"""End-to-end CLI tests, using synthetic events and a mocked cluster response."""

import json
import os
import signal
import subprocess
import sys
import threading
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest

from shoptide import cli
from shoptide.jobs import exports, health
from shoptide.streaming import landing
from shoptide.streaming.upserts import open_serving_table
from tests.support import create_df, collect_sorted_rows, write_csv

CSV_LINES = (
    "2024-03-01 10:00:05 UTC,view,11,2000000000000000001,home.lamp,acme,19.99,7,s-1",
    "2024-03-01 10:00:40 UTC,view,11,2000000000000000001,home.lamp,acme,19.99,8,s-2",
    "2024-03-01 10:01:00 UTC,cart,12,2000000000000000003,,,5.0,8,s-2",
    "soon,view",
)


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""

    def run_cli(*arguments, status=0):
        parsed_args = cli.build_parser().parse_args(
            [str(argument) for argument in arguments]
        )
        assert cli.run_command(spark, parsed_args) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw(tmp_path):
    return write_csv(tmp_path / "raw" / "events.csv", *CSV_LINES)


def make_earliest_offset_args(base_dir):
    return "--checkpoint", base_dir / "progress", "--starting", "earliest"


def test_streaming_pipeline_end_to_end(spark, run, raw, tmp_path):
    topic = tmp_path / "topic"
    log_dir = tmp_path / "log"
    panels_dir = tmp_path / "panels"
    count_args = (
        "count",
        topic,
        log_dir,
        "--checkpoint",
        tmp_path / "progress",
        "--once",
    )

    assert "next_offset=1" in run("ingest", raw, topic, "--limit", 1)
    run(*count_args, "--starting", "earliest")
    assert "sent=3" in run("ingest", raw, topic, "--skip", 1)
    run(*count_args)
    run("compact", log_dir)
    run("dashboard", log_dir, "--output", panels_dir)
    tiles_df = spark.read.parquet(f"{panels_dir}/tiles")
    assert collect_sorted_rows(tiles_df) == [("cart", "Cart", 1), ("view", "View", 2)]


def test_cutover_from_backfill_to_stream_updates_serving_table(
    spark, run, raw, tmp_path
):
    topic = tmp_path / "topic"
    log_dir = tmp_path / "log"
    serving_dir = tmp_path / "served"
    upsert_args = (
        "upsert",
        log_dir,
        serving_dir,
        "--checkpoint",
        tmp_path / "upserted",
        "--once",
    )
    cutover_args = ("--cutover", "2024-03-01T10:01")

    run(*upsert_args)
    run("curate", raw, tmp_path / "curated")
    run("backfill", tmp_path / "curated", log_dir, *cutover_args)
    run(*upsert_args)
    run(
        "ingest",
        write_csv(tmp_path / "live.csv", CSV_LINES[0], CSV_LINES[2], CSV_LINES[2]),
        topic,
    )
    run(
        "count",
        topic,
        log_dir,
        *make_earliest_offset_args(tmp_path),
        "--once",
        *cutover_args,
    )
    run("compact", log_dir)
    run(*upsert_args)

    counts_df = (
        open_serving_table(spark, str(serving_dir))
        .read()
        .select("event_type", "event_count")
    )
    assert collect_sorted_rows(counts_df) == [("cart", 2), ("view", 2)]
    assert (
        run("push", log_dir, "https://reports.invalid", "--dry-run")
        == "requests=1 failed=0\n"
    )
    assert run("superseded", log_dir).count("write=append") == 2


def test_tracks_and_reads_live_view(run, raw, tmp_path):
    topic = tmp_path / "topic"
    table_dir = tmp_path / "table"
    view_args = ("--view", "user-visits")
    run("ingest", raw, topic)
    run(
        "track",
        topic,
        table_dir,
        *view_args,
        *make_earliest_offset_args(tmp_path),
        "--once",
    )
    assert run("read", table_dir, *view_args).count("2024-03-01") == 4


def test_brand_activity_is_enriched_from_curated_table(run, raw, tmp_path):
    topic = tmp_path / "topic"
    table_dir = tmp_path / "table"
    view_args = ("--view", "brand-activity")
    run("curate", raw, tmp_path)
    run("ingest", write_csv(tmp_path / "live.csv", "2024-03-02,view,11"), topic)
    run(
        "track",
        topic,
        table_dir,
        *view_args,
        *make_earliest_offset_args(tmp_path),
        "--once",
        "--curated",
        tmp_path,
    )
    assert "acme" in run("read", table_dir, *view_args)


def test_subprocess_warns_about_late_events_and_exits_cleanly(run, tmp_path):
    topic = tmp_path / "topic"
    count_args = (
        "count",
        topic,
        tmp_path / "log",
        *make_earliest_offset_args(tmp_path),
        "--once",
    )
    count_args += ("--tally-arrivals",)
    run("ingest", write_csv(tmp_path / "first.csv", "2024-03-01 10:09,view"), topic)
    run(*count_args)
    run("ingest", write_csv(tmp_path / "late.csv", "2024-03-01 10:00,view"), topic)

    command = [
        sys.executable,
        "-m",
        "shoptide",
        "--conf",
        "spark.master=local[2]",
        *count_args,
    ]
    project_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=180
    )
    assert result.returncode == 0
    assert (
        "Batch 2 dropped late events (watermark 2024-03-01T10:07:00.000Z)"
        in result.stderr
    )
    assert "Exception" not in result.stderr
    assert run("late", tmp_path / "log").count("view") == 1


def test_long_running_stream_stops_on_sigterm(spark, run, raw, tmp_path):
    topic = tmp_path / "topic"
    dead_letter_dir = tmp_path / "letters"
    checkpoint_dir = tmp_path / "progress"
    run("ingest", raw, topic)

    def terminate_after_first_batch():
        deadline = time.monotonic() + 60
        while (
            not (checkpoint_dir / "commits" / "0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    run(
        "land",
        topic,
        dead_letter_dir,
        *make_earliest_offset_args(tmp_path),
        "--dead-letters",
    )
    assert spark.streams.active == []
    dead_letters_df = landing.read_dead_letters(spark, str(dead_letter_dir))
    assert collect_sorted_rows(dead_letters_df.select("reason")) == [("bad_time",)]


def test_batch_pipeline_end_to_end(spark, run, raw, tmp_path):
    curated_dir = tmp_path / "curated"
    model_dir = tmp_path / "model"

    def read_fact_rows():
        fact_df = exports.read_model(spark, str(model_dir)).daily_product_fact
        return collect_sorted_rows(fact_df.select("product_id", "views", "users"))

    assert "bad_time" in run("curate", raw, curated_dir)
    run("export", curated_dir, model_dir)
    assert read_fact_rows() == [(11, 2, 2), (12, 0, 1)]

    next_day_args = ("--from-date", "2024-03-02")
    run(
        "reload",
        write_csv(tmp_path / "next.csv", "2024-03-02,view,13,,,,,9"),
        curated_dir,
        *next_day_args,
    )
    run(
        "ingest",
        write_csv(tmp_path / "live.csv", CSV_LINES[0], "2024-03-02,view,14"),
        tmp_path / "t",
    )
    run("merge", tmp_path / "t", curated_dir)
    run("export", curated_dir, model_dir, *next_day_args)
    assert read_fact_rows() == [(11, 2, 2), (12, 0, 1), (13, 1, 1), (14, 1, 0)]

    run("products", curated_dir, tmp_path, *next_day_args)
    assert spark.read.parquet(f"{tmp_path}/products").count() == 2
    run("sample", curated_dir, tmp_path, "--fraction", 1)
    assert spark.read.parquet(f"{tmp_path}/user_sample").count() == 4


def test_export_raises_on_missing_input_path(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("export", tmp_path / "nowhere", tmp_path / "model")


def test_health_check_warns_on_stale_output_and_fails_on_stopped_job(
    run, raw, tmp_path, monkeypatch
):
    def fake_poll_cluster(spark, _):
        response = json.dumps({"activeapps": [{"name": "counts"}]})
        return create_df(spark, "master_polls", [(datetime.now(UTC), 200, response)])

    monkeypatch.setattr(health, "poll_cluster", fake_poll_cluster)
    health_args = ("health", "http://master.invalid/json/", "--job")
    age_prefix = "last write 0."
    assert run(*health_args, "counts", tmp_path).startswith(
        f"ok: counts is healthy, {age_prefix}"
    )
    stale_report = run(*health_args, "counts", tmp_path, "--stale-after", 0)
    assert stale_report.startswith(f"warning: counts is stale, {age_prefix}")
    assert (
        run(*health_args, "other", tmp_path, status=1)
        == "error: other is down, running now: counts\n"
    )


def test_prints_predefined_query_result(run, data_dir):
    assert "Purchase" in run("query", "totals_by_type", data_dir)
