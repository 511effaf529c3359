"""Land topic messages in Parquet: valid events in one table, the rest in a dead-letter table.

Spark's file sink logs the files of each batch, so a restart neither loses nor duplicates messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide.events.messages import dead_letters, parse_valid_events
from shoptide.jobs.curate import CURATED_FIELDS, to_curated_schema
from shoptide.schemas import DETAIL_FIELDS, MESSAGE_FIELDS
from shoptide.sources.tables import read_parquet
from shoptide.streaming.runtime import StreamRunConfig

_MESSAGE_METADATA_FIELDS = {
    name: MESSAGE_FIELDS[name] for name in ("partition_id", "msg_offset", "appended_at")
}


def start_event_landing(
    messages: DataFrame, path: str, run: StreamRunConfig
) -> StreamingQuery:
    """Append all valid events, however late, with topic metadata, partitioned by event date."""
    events = to_curated_schema(
        parse_valid_events(messages, *DETAIL_FIELDS), *_MESSAGE_METADATA_FIELDS
    )
    writer = events.writeStream.format("parquet").partitionBy("event_date")
    return run.start(writer.option("path", path))


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, _MESSAGE_METADATA_FIELDS | CURATED_FIELDS)


def start_dead_letters(
    messages: DataFrame,
    path: str,
    run: StreamRunConfig,
    max_clock_lead: timedelta | None = None,
) -> StreamingQuery:
    """Write invalid messages to the dead-letter table with their raw bytes and rejection reason.

    Pass the other streams' ``max_clock_lead`` to also capture the future-dated events they ignore.
    """
    writer = dead_letters(messages, max_clock_lead).writeStream.format("parquet")
    return run.start(writer.option("path", path))


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(
        spark, path, MESSAGE_FIELDS | {"reason": "string", "value_bytes": "int"}
    )
