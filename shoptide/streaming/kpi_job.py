"""Main streaming job: aggregate topic messages into continuously updated per-minute counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.events.counts import ALLOWED_LATENESS, WINDOW_SIZE, count_by_window
from shoptide.events.messages import parse_valid_events, guard_watermark
from shoptide.functions.times import TimestampLike, floor_time, window_boundary
from shoptide.sources.changelog import (
    KPI_KEY,
    Changelog,
    get_snapshot,
    parse_window_bounds,
)
from shoptide.sources.endpoint import RECEIPT_SCHEMA, Endpoint, push_counts
from shoptide.sources.topic import StartingOffsets, Topic
from shoptide.sources.versioned import COMPACT_AFTER, VersionedTable
from shoptide.streaming.runtime import StreamRunConfig, get_small_state_conf


def start_kpi_stream(
    topic: Topic,
    changelog_path: str,
    run: StreamRunConfig,
    *,
    starting: StartingOffsets = "latest",
    endpoint: Endpoint | None = None,
    window: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
    max_clock_lead: timedelta | None = None,
    cutover: TimestampLike | None = None,
    tally_arrivals: bool = False,
    fold_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Start a streaming query that counts the topic's valid events per window and event type.

    Each micro-batch appends the new total for every updated key to the changelog, then pushes the
    same rows to ``endpoint``, if set. A failed write stops the job; a failed push request does
    not. Restarting from the same checkpoint restores the offsets, counts and watermark.

    A single far-future event advances the watermark and makes all subsequent events late. Set
    ``max_clock_lead`` to drop events whose timestamp is too far ahead of their arrival time.
    If ``cutover`` is set, earlier events are skipped, as the changelog's backfill covers them.
    ``tally_arrivals`` records the arrival counts required by ``build_late_event_report``, at the
    cost of decoding each micro-batch twice.
    """
    changelog = Changelog(run.spark, changelog_path, fold_after)
    receipts_table = open_push_receipts_table(run.spark, changelog_path, fold_after)
    arrivals_table = _open_arrivals_table(run.spark, changelog_path, fold_after)

    def write_counts(counts: DataFrame, version: int) -> None:
        changelog.append(counts, version)
        if endpoint is not None and not receipts_table.has_version(version):
            line_no = F.lit(version).cast("bigint")
            receipts_table.append(
                push_counts(counts, endpoint).withColumn("line_no", line_no), version
            )
            receipts_table.fold()

    def write_counts_and_arrivals(batch_df: DataFrame, version: int) -> None:
        counts = batch_df.filter(F.col("arrived").isNull()).drop("arrived")
        if not counts.isEmpty():
            write_counts(counts, version)
        arrivals_table.append(_summed(batch_df.dropna(subset=["arrived"])), version)
        arrivals_table.fold(_summed)

    events = parse_valid_events(topic.stream(starting, run.checkpoint))
    events = guard_watermark(events, max_clock_lead, lateness)
    if cutover is not None:
        events = events.filter(F.col("event_ts") >= window_boundary(cutover, window))
    df = count_by_window(events, window, lateness)
    write_batch = write_counts
    if tally_arrivals:
        window_start = floor_time("event_ts", window).alias("window_start")
        arrivals = events.select(window_start, "event_type", F.lit(1).alias("arrived"))
        df = df.unionByName(arrivals, allowMissingColumns=True)
        write_batch = write_counts_and_arrivals
    return run.start_versioned(
        df, changelog.table, write_batch, get_small_state_conf(run.spark)
    )


def open_push_receipts_table(
    spark: SparkSession, changelog_path: str, fold_after: int = COMPACT_AFTER
) -> VersionedTable:
    """Open the table of push request receipts, each with the ``line_no`` of the rows sent."""
    path = f"{changelog_path.rstrip('/')}-receipts"
    schema = f"{RECEIPT_SCHEMA}, line_no bigint"
    return VersionedTable(spark, path, schema, fold_after=fold_after)


def build_delivery_report(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Count the rows written, requests attempted and rows accepted per changelog ``version``."""
    lines = Changelog(spark, changelog_path).lines()
    written = lines.groupBy(F.col("line_no").alias("version")).agg(
        F.count("*").alias("file_rows")
    )
    pushed = (
        open_push_receipts_table(spark, changelog_path)
        .read()
        .groupBy(F.col("line_no").alias("version"))
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.when(F.col("delivered"), F.col("row_count"))).alias("pushed_rows"),
        )
    )
    return written.join(pushed, "version", "left").fillna(0)


def build_late_event_report(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Report how many events were counted or dropped as late, per window and event type.

    Spark drops late events silently, so the late count is derived by subtracting the counted
    events from the recorded arrivals. The topic is not read again.
    """
    arrivals_table = _open_arrivals_table(spark, changelog_path)
    end_version = arrivals_table.next_version()
    counts = get_snapshot(
        parse_window_bounds(Changelog(spark, changelog_path).lines(before=end_version))
    )
    counted = F.zeroifnull("event_count")
    return (
        _summed(arrivals_table.read(before=end_version))
        .join(counts, list(KPI_KEY), "left")
        .select(
            *KPI_KEY,
            counted.alias("event_count"),
            (F.col("arrived") - counted).alias("late_count"),
        )
    )


def _open_arrivals_table(
    spark: SparkSession, changelog_path: str, fold_after: int = COMPACT_AFTER
) -> VersionedTable:
    path = f"{changelog_path.rstrip('/')}-arrivals"
    schema = "window_start timestamp, event_type string, arrived bigint"
    return VersionedTable(spark, path, schema, fold_after=fold_after)


def _summed(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*KPI_KEY).agg(F.sum("arrived").alias("arrived"))
