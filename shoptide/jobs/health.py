"""Monitor the liveness and output freshness of streaming jobs.

The checks are read-only and never start or stop a job.
"""

from collections.abc import Callable, Collection
from datetime import UTC, datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.json_text import with_json_object
from shoptide.functions.times import (
    TimestampLike,
    timestamp_literal,
    seconds_between,
    shift_timestamp,
)
from shoptide.operators.joins import blocked_cross_join, asof_join
from shoptide.operators.ordered import next_non_null, with_running_aggregates
from shoptide.sources import files
from shoptide.sources.tables import TABLE_SCHEMAS
from shoptide.sources.versioned import COMPACTED_PREFIX
from shoptide.sources.workspace import materialize

STALE_AFTER = timedelta(minutes=10)
POLL_TIMEOUT_SECONDS = 10


def check_output_freshness(
    jobs: DataFrame,
    listing: DataFrame,
    as_of: TimestampLike,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Classify each job's output as missing, stale or healthy at ``as_of``, by last write time."""
    now = timestamp_literal(as_of)
    writes = (
        listing.filter(F.col("modified_at") <= now)
        .groupBy("output_dir")
        .agg(
            F.count("*").alias("file_count"), F.max("modified_at").alias("modified_at")
        )
    )
    return jobs.join(writes, "output_dir", "left").select(
        "app_name",
        F.zeroifnull("file_count").alias("file_count"),
        F.col("modified_at").alias("last_write"),
        _age_minutes(now).alias("age_minutes"),
        _freshness_status(now, stale_after).alias("status"),
    )


def check_health(
    polls: DataFrame,
    jobs: DataFrame,
    listing: DataFrame,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the ``status`` and ``severity`` of each job at each cluster poll.

    Freshness is checked only when the job is listed as running. Stale output is just a warning,
    because an idle topic is indistinguishable from a stalled job.
    """
    is_running = F.array_contains("running", F.col("app_name"))
    outage = F.when(F.isnull("running"), "unreachable").when(~is_running, "down")
    checks = blocked_cross_join(parse_running_apps(polls), jobs).select(
        "polled_at", "app_name", "output_dir", outage.alias("outage")
    )

    now, status = F.col("polled_at"), F.col("status")
    severity = (
        F.when(status == "healthy", "ok")
        .when(status == "stale", "warning")
        .otherwise("error")
    )
    return (
        asof_join(
            materialize(checks), listing, ["output_dir"], "polled_at", "modified_at"
        )
        .select(
            "polled_at",
            "app_name",
            F.coalesce("outage", _freshness_status(now, stale_after)).alias("status"),
            F.when(F.col("outage").isNull(), _age_minutes(now)).alias("age_minutes"),
        )
        .withColumn("severity", severity)
    )


def group_incidents(checks: DataFrame) -> DataFrame:
    """Group consecutive checks with the same unhealthy status, so each incident is reported once.

    An incident runs from its first poll to the next status change. Ongoing incidents have null
    ``ended_at`` and ``minutes``. A job has one row per poll, which bounds the window partition.
    """
    job_window = Window.partitionBy("app_name").orderBy("polled_at")
    status_changed = ~F.col("status").eqNullSafe(F.lag("status").over(job_window))
    return (
        checks.withColumn("changed", status_changed)
        .filter(F.col("changed"))
        .select(
            "app_name",
            F.col("polled_at").alias("started_at"),
            F.lead("polled_at").over(job_window).alias("ended_at"),
            "status",
            "severity",
        )
        .filter(F.col("severity") != "ok")
        .withColumn("minutes", seconds_between("started_at", "ended_at") / 60)
    )


def find_write_gaps(
    jobs: DataFrame,
    listing: DataFrame,
    as_of: TimestampLike,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Find gaps longer than ``stale_after`` in each job's writes, including those between polls.

    A gap that is still open at ``as_of`` has a null ``next_write``.
    """
    now = timestamp_literal(as_of)
    writes = listing.select("output_dir", F.col("modified_at").alias("last_write"))
    write_times = writes.filter(F.col("last_write") <= now).distinct()
    gap_end = F.coalesce("next_write", now)
    return (
        with_running_aggregates(
            write_times,
            ["output_dir"],
            ["last_write"],
            next_write=next_non_null("last_write"),
        )
        .filter(shift_timestamp("last_write", stale_after) < gap_end)
        .join(jobs, "output_dir")
        .select("app_name", "last_write", "next_write")
        .withColumn("minutes", seconds_between("last_write", gap_end) / 60)
    )


def parse_running_apps(polls: DataFrame) -> DataFrame:
    """Return the ``running`` app names for each poll, or null if there was no valid response."""
    # Parse entries individually, since one schema mismatch would null an entire typed array.
    responses = with_json_object(
        polls, "reply", "reply_text", "struct<activeapps array<string>>"
    )
    entries = F.coalesce("reply.activeapps", F.array())
    names = F.transform(
        entries, lambda entry: F.from_json(entry, "name string")["name"]
    )
    is_valid = (F.col("http_status") < 400) & F.col("reply").isNotNull()
    return responses.select(
        "polled_at", F.when(is_valid, F.array_compact(names)).alias("running")
    )


def _age_minutes(now: Column) -> Column:
    return seconds_between("modified_at", now) / 60


def _freshness_status(now: Column, stale_after: timedelta) -> Column:
    return (
        F.when(F.col("modified_at").isNull(), "missing")
        .when(shift_timestamp("modified_at", stale_after) < now, "stale")
        .otherwise("healthy")
    )


def list_output_files(spark: SparkSession, output_dirs: Collection[str]) -> DataFrame:
    """List the files in the jobs' output directories for the checks, reading only metadata.

    Files rewritten by compaction are excluded, since they do not indicate job progress.
    """
    listing = [
        (path, output_dir, modified_at, size)
        for output_dir in set(output_dirs)
        for path, modified_at, size in files.list_visible_files(
            spark, output_dir, skipped=(COMPACTED_PREFIX,)
        )
    ]
    return spark.createDataFrame(listing, TABLE_SCHEMAS["sink_files"])


def poll_cluster(
    spark: SparkSession, status_url: str, open_url: Callable = urlopen
) -> DataFrame:
    """Request the current cluster status and return it as a single poll row for the checks."""
    try:
        with open_url(status_url, timeout=POLL_TIMEOUT_SECONDS) as response:
            status, body = response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        status, body = error.code, None
    except (OSError, HTTPException):
        status, body = None, None
    poll = (datetime.now(UTC), status, body)
    return spark.createDataFrame([poll], TABLE_SCHEMAS["master_polls"])
