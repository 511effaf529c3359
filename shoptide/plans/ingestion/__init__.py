"""Ingestion queries that encode CSV files and typed rows as topic messages and decode them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.events.cleaning import deduplicate_events, nullify_missing_values
from shoptide.events.csv_records import read_csv_events
from shoptide.events.messages import to_messages, with_event_fields
from shoptide.jobs.ingest import ingest_csv, ingest_table
from shoptide.operators.ordered import with_row_offsets
from shoptide.plans.inputs import (
    csv_exports_path,
    read_valid_history,
    messages,
    read_raw_events,
)
from shoptide.schemas import EVENT_FIELDS
from shoptide.sources.topic import FolderTopic
from shoptide.sources.workspace import create_work_folder


def _cast_to_strings(messages_df: DataFrame) -> DataFrame:
    binary_columns = ("msg_key", "msg_value")
    return messages_df.withColumns(
        {name: F.col(name).cast("string") for name in binary_columns}
    )


def csv_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed rows, flagging lines with too many fields."""
    return read_csv_events(spark, csv_exports_path(data_dir)).drop("line_text")


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and common missing-value tokens in the event history with nulls."""
    return nullify_missing_values(read_raw_events(spark, data_dir))


def resumable_slice(
    spark: SparkSession, data_dir: str, skip: int = 2000, limit: int = 0
) -> DataFrame:
    """Return the rows, with offsets, that an ingest run resuming at row ``skip`` would send."""
    return with_row_offsets(read_raw_events(spark, data_dir), ["seq"], skip, limit)


def encode_messages(
    spark: SparkSession, data_dir: str, key_field: str = "user_session"
) -> DataFrame:
    """Serialize the event history as JSON messages, keyed by session by default."""
    return _cast_to_strings(to_messages(read_raw_events(spark, data_dir), key_field))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event fields of each topic message, returning null for unparseable values."""
    decoded = with_event_fields(messages(spark, data_dir))
    return decoded.select("partition_id", "msg_offset", *EVENT_FIELDS)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical events that have an event type and a parseable timestamp."""
    return read_valid_history(spark, data_dir)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retries and reruns from the event history."""
    return deduplicate_events(read_raw_events(spark, data_dir))


def ingest_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a new topic, keyed by user, and read the messages back."""
    topic = FolderTopic(spark, create_work_folder(spark, "topic"))
    ingest_csv(csv_exports_path(data_dir), topic)
    published = _cast_to_strings(topic.read(file_name="string", line_no="bigint"))
    position_columns = ("partition_id", "msg_offset")
    return published.select(
        "file_name", "line_no", "msg_key", "msg_value", *position_columns
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, limits: tuple[int, ...] = (1000, 3000, 0)
) -> DataFrame:
    """Publish the history in runs that resume from the last offset, and summarize each run."""
    topic = FolderTopic(spark, create_work_folder(spark, "topic"))
    events = read_raw_events(spark, data_dir)
    start_offsets = [0]
    for run_no, limit in enumerate(limits, start=1):
        tagged_events = events.withColumn("run_no", F.lit(run_no))
        start_offsets.append(
            ingest_table(
                tagged_events, topic, skip=start_offsets[-1], limit=limit
            ).next_offset
        )

    messages_by_run = topic.read(run_no="int", seq="bigint").groupBy("run_no")
    run_stats = messages_by_run.agg(
        F.count("*").alias("sent"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_if(F.col("msg_key").isNull()).alias("null_keys"),
    )
    runs = spark.range(0, 1, numPartitions=1).select(
        F.posexplode(F.lit(start_offsets[:-1]).cast("array<bigint>")).alias(
            "index", "skip_rows"
        )
    )
    return (
        runs.withColumn("run_no", F.col("index") + 1)
        .join(run_stats, "run_no", "left")
        .fillna(0, ["sent", "null_keys"])
        .withColumn("next_offset", F.col("skip_rows") + F.col("sent"))
        .select(
            "run_no",
            "skip_rows",
            "sent",
            "next_offset",
            "first_seq",
            "last_seq",
            "null_keys",
        )
    )
