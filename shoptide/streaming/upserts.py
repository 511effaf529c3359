"""Streaming upserts of the changelog's latest counts into the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.times import utc_date
from shoptide.operators.ranking import latest_per_key
from shoptide.sources.changelog import KPI_KEY, parse_window_bounds
from shoptide.sources.tables import list_partition_names
from shoptide.sources.versioned import PartitionedTable
from shoptide.streaming.runtime import StreamRunConfig, get_large_state_conf


def open_serving_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of latest count and ``line_no`` per window and type, partitioned by UTC date."""
    schema = (
        "line_no bigint, window_start timestamp, window_end timestamp, event_type string, "
        "event_count bigint, window_date date"
    )
    return PartitionedTable(spark, path, schema, partition_by="window_date")


def start_snapshot_upsert(
    lines: DataFrame, table: PartitionedTable, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert a changelog stream into a serving table, rewriting only the affected date partitions.

    A record replaces the stored one only if its ``line_no`` is higher, so out-of-order and
    duplicate batches are safe.
    """

    def upsert(batch: DataFrame, version: int) -> None:
        existing = table.read_partitions(list_partition_names(batch, "window_date"))
        table.append(
            latest_per_key(batch.unionByName(existing), KPI_KEY, "line_no"), version
        )
        table.fold()

    updates = parse_window_bounds(lines).withColumn(
        "window_date", utc_date("window_start")
    )
    return run.start_versioned(updates, table, upsert, get_large_state_conf(run.spark))
