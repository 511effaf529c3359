"""Real-time pipeline queries: each replays recorded data through a job and reads its output."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.events.counts import ALLOWED_LATENESS
from shoptide.functions.times import TimestampLike, timestamp_literal, utc_date
from shoptide.jobs.backfill import backfill_changelog
from shoptide.jobs.dashboard import with_share
from shoptide.jobs.ingest import ingest_csv
from shoptide.plans.inputs import csv_exports_path, read_valid_history, messages
from shoptide.schemas import KPI_FIELDS
from shoptide.sources.changelog import (
    Changelog,
    to_kpi_lines,
    read_changelog,
    get_snapshot,
)
from shoptide.sources.endpoint import DryRunEndpoint
from shoptide.sources.tables import TABLE_SCHEMAS, read_table, stream_files, table_path
from shoptide.sources.topic import FolderTopic
from shoptide.sources.workspace import create_work_folder
from shoptide.streaming import kpi_job, landing, live_views, upserts
from shoptide.streaming.carts import CartOutcomes
from shoptide.streaming.replay import Replay
from shoptide.streaming.runtime import TRIGGER_INTERVAL, StartJob, StreamRunConfig
from shoptide.streaming.visits import UserVisits


def _read_recorded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "topic_messages")
    return stream_files(spark, path, TABLE_SCHEMAS["topic_messages"])


def _create_single_pass_run(spark: SparkSession) -> StreamRunConfig:
    return StreamRunConfig(spark, create_work_folder(spark, "checkpoint"), every=None)


def _build_counting_job(topic: FolderTopic, log: str, **options) -> StartJob:
    return partial(kpi_job.start_kpi_stream, topic, log, starting="earliest", **options)


def _read_logged_counts(spark: SparkSession, log: str) -> DataFrame:
    return get_snapshot(read_changelog(spark, log))


def _count_backlog(topic: FolderTopic) -> DataFrame:
    """Run the KPI job over the topic's entire backlog and return the final counts."""
    spark = topic.spark
    log_path = create_work_folder(topic.spark, "changelog")
    _build_counting_job(topic, log_path)(
        _create_single_pass_run(spark)
    ).awaitTermination()
    return _read_logged_counts(spark, log_path)


def _split_replay_at(
    spark: SparkSession, data_dir: str, moment: TimestampLike
) -> Replay:
    """Split the recorded topic into batch 0 (arrivals before ``moment``) and batch 1 (the rest)."""
    return Replay(
        messages(spark, data_dir),
        (F.col("appended_at") >= timestamp_literal(moment)).cast("int"),
    )


def _build_out_of_order_replay(source_df: DataFrame, *key_columns: str) -> Replay:
    """Hash-partition rows into three batches so that they are replayed out of order."""
    return Replay(source_df, F.pmod(F.hash(*key_columns), F.lit(3)))


def _replay_with_restart(replay: Replay, start: StartJob) -> None:
    replay.play(start, replay.batches[:-1])
    replay.play(start, replay.batches[-1:])


def _arrival_day() -> Column:
    return F.unix_date(utc_date("appended_at"))


def _count_by_arrival_date(
    spark: SparkSession, data_dir: str, **options
) -> tuple[str, Column]:
    """Run the KPI job in batches by arrival date. Return the log path and a batch date column."""
    replay = Replay(messages(spark, data_dir), _arrival_day())
    log_path = f"{replay.folder}/changelog"
    # Disable compaction, since these queries report the output of every batch.
    replay.play(
        _build_counting_job(
            replay.topic, log_path, fold_after=len(replay.batches), **options
        )
    )
    epoch_day = F.get(
        F.lit(replay.batches).cast("array<int>"), F.col("version").cast("int")
    )
    return log_path, F.date_from_unix_date(epoch_day).alias("batch_date")


def stream_kpis_to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into per-minute counts by type and return the latest line per key."""
    return to_kpi_lines(
        _count_backlog(FolderTopic(spark, table_path(data_dir, "topic_messages")))
    )


def stream_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_at: TimestampLike = "2024-03-29 18:05:30"
) -> DataFrame:
    """Stop the KPI job during an open window, restart it and return the final counts."""
    replay = _split_replay_at(spark, data_dir, stop_at)
    log_path = f"{replay.folder}/changelog"
    for batch in replay.batches:
        replay.release(batch)
        replay.catch_up(_build_counting_job(replay.topic, log_path))
    return to_kpi_lines(_read_logged_counts(spark, log_path))


def stream_from_latest(
    spark: SparkSession, data_dir: str, start_at: TimestampLike = "2024-03-31"
) -> DataFrame:
    """Start the KPI job at the latest offsets, skipping the topic's backlog."""
    replay = _split_replay_at(spark, data_dir, start_at)
    log_path = f"{replay.folder}/changelog"
    replay.release(0)
    replay.play(partial(kpi_job.start_kpi_stream, replay.topic, log_path), [1])
    return to_kpi_lines(_read_logged_counts(spark, log_path))


def stream_after_backfill(
    spark: SparkSession, data_dir: str, cutover: TimestampLike = "2024-03-29"
) -> DataFrame:
    """Backfill a changelog from the history, cut over to the stream and return the counts."""
    topic = FolderTopic(spark, table_path(data_dir, "topic_messages"))
    log_path = create_work_folder(spark, "changelog")
    backfill_changelog(read_valid_history(spark, data_dir), log_path, cutover)
    _build_counting_job(topic, log_path, cutover=cutover)(
        _create_single_pass_run(spark)
    ).awaitTermination()
    return _read_logged_counts(spark, log_path)


def stream_update_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every changelog line the KPI job writes, with one batch per arrival date."""
    log_path, batch_date = _count_by_arrival_date(spark, data_dir)
    return (
        Changelog(spark, log_path)
        .table.read_with_version()
        .select(batch_date, *KPI_FIELDS)
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events counted and those dropped as late, with one batch per arrival date."""
    log_path, _ = _count_by_arrival_date(spark, data_dir, tally_arrivals=True)
    return kpi_job.build_late_event_report(spark, log_path)


def stream_wrong_clock_guard(
    spark: SparkSession, data_dir: str, max_clock_lead: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count in daily batches, dropping events dated over ``max_clock_lead`` after their arrival."""
    log_path, _ = _count_by_arrival_date(spark, data_dir, max_clock_lead=max_clock_lead)
    return _read_logged_counts(spark, log_path)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily batch deliveries to the changelog and to an endpoint that fails a request."""
    log_path, batch_date = _count_by_arrival_date(
        spark, data_dir, endpoint=DryRunEndpoint(refused={2})
    )
    return (
        kpi_job.build_delivery_report(spark, log_path)
        .select(batch_date, "*")
        .drop("version")
    )


def stream_live_run(
    spark: SparkSession,
    data_dir: str,
    every: timedelta = TRIGGER_INTERVAL,
    should_stop: Callable[[], bool] | None = None,
    days_per_batch: int = 3,
) -> DataFrame:
    """Keep the KPI job running as messages arrive, until ``should_stop`` returns true.

    Without ``should_stop``, the job stops once it has committed all recorded messages. Returns the
    changelog lines for each ``batch_no``.
    """
    messages_df = messages(spark, data_dir)
    first_day = messages_df.agg(F.min(_arrival_day())).scalar()
    replay = Replay(messages_df, F.floor((_arrival_day() - first_day) / days_per_batch))
    log_path = f"{replay.folder}/changelog"
    replay.play_live(_build_counting_job(replay.topic, log_path), every, should_stop)
    return (
        Changelog(spark, log_path)
        .lines()
        .select(F.col("line_no").alias("batch_no"), *KPI_FIELDS)
    )


def realtime_lane_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a topic, stream it to a changelog and summarize by event type."""
    topic = FolderTopic(spark, create_work_folder(spark, "topic"))
    ingest_csv(csv_exports_path(data_dir), topic)
    counts_by_type = _count_backlog(topic).groupBy("event_type")
    return with_share(
        counts_by_type.agg(
            F.sum("event_count").alias("total"),
            F.count("*").alias("window_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.max("event_count").alias("peak_count"),
        )
    )


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an out-of-order changelog stream into a table of current counts, across a restart."""
    replay = _build_out_of_order_replay(
        read_table(spark, data_dir, "kpi_changelog"), "line_no"
    )
    table = upserts.open_serving_table(spark, f"{replay.folder}/serving")
    _replay_with_restart(
        replay, partial(upserts.start_snapshot_upsert, replay.stream(), table)
    )
    return table.read().select(*KPI_FIELDS, "line_no")


def stream_curate_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's valid events into a date-partitioned table, restarting halfway."""
    messages_df = messages(spark, data_dir)
    arrival_micros = F.unix_micros("appended_at")
    midpoint = messages_df.agg(
        (F.min(arrival_micros) + F.max(arrival_micros)) / 2
    ).scalar()
    replay = Replay(messages_df, (arrival_micros > midpoint).cast("int"))
    path = f"{replay.folder}/events"
    for batch in replay.batches:
        replay.release(batch)
        replay.catch_up(partial(landing.start_event_landing, replay.stream(), path))
    return landing.read_landed_events(spark, path)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the KPI job drops as invalid, with the rejection reason."""
    path = create_work_folder(spark, "dead-letters")
    stream = _read_recorded_stream(spark, data_dir)
    landing.start_dead_letters(
        stream, path, _create_single_pass_run(spark)
    ).awaitTermination()
    return landing.read_dead_letters(spark, path).drop("msg_key", "msg_value")


def _catch_up_and_read(
    view: live_views.LiveView | CartOutcomes, data_dir: str
) -> DataFrame:
    view.start(
        _read_recorded_stream(view.spark, data_dir), _create_single_pass_run(view.spark)
    ).awaitTermination()
    return view.read()


def stream_deduped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per minute and type, dropping duplicates caused by retries."""
    return _catch_up_and_read(
        live_views.DedupedCounts(spark, create_work_folder(spark, "view")), data_dir
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, purchases and revenue over five-minute windows that slide every minute."""
    return _catch_up_and_read(
        live_views.SlidingRevenue(spark, create_work_folder(spark, "view")), data_dir
    )


def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's distinct users and sessions per hour."""
    return _catch_up_and_read(
        live_views.HourlyVisitors(spark, create_work_folder(spark, "view")), data_dir
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's ten most viewed products per hour, with their previous hour's views."""
    return _catch_up_and_read(
        live_views.TrendingProducts(spark, create_work_folder(spark, "view")), data_dir
    )


def stream_enriched_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream's hourly activity per brand, filling missing brands from the history."""
    brands = live_views.get_latest_brands(read_valid_history(spark, data_dir))
    view = live_views.BrandActivity(
        spark, create_work_folder(spark, "view"), brands=brands
    )
    return _catch_up_and_read(view, data_dir)


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which streamed cart events convert to a purchase within thirty minutes."""
    return _catch_up_and_read(
        CartOutcomes(spark, create_work_folder(spark, "view")), data_dir
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream with a thirty-minute inactivity gap, including open sessions."""
    return _catch_up_and_read(
        UserVisits(spark, create_work_folder(spark, "view")), data_dir
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live profile per user from out-of-order messages, across a restart."""
    replay = _build_out_of_order_replay(
        messages(spark, data_dir), "partition_id", "msg_offset"
    )
    profiles = live_views.UserProfiles(spark, f"{replay.folder}/profiles")
    _replay_with_restart(replay, partial(profiles.start, replay.stream()))
    return profiles.read()
