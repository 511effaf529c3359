"""Shared helpers for starting and stopping streaming queries and versioning their output."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.functions.times import format_interval
from shoptide.session import SHUFFLE_PARTITIONS, get_parallelism, temporary_settings
from shoptide.sources import files
from shoptide.sources.versioned import VersionedTable
from shoptide.sources.workspace import work_scope

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = timedelta(seconds=10)

_POLL_SECONDS = 0.1
_STREAMING = "spark.sql.streaming"
_IMPLEMENTATIONS = "org.apache.spark.sql.execution.streaming"

_ROCKSDB_STATE_CONF = {
    f"{_STREAMING}.stateStore.providerClass": f"{_IMPLEMENTATIONS}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Tracking the row count costs a lookup before every write.
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": False,
}

# On a mounted file system, the default manager spawns several processes for each file it writes.
_MOUNTED_CHECKPOINT_CONF = {
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_IMPLEMENTATIONS}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Spark runs an empty batch whenever the watermark advances. In update mode that emits nothing.
NO_EMPTY_BATCHES_CONF = {f"{_STREAMING}.noDataMicroBatches.enabled": False}


def get_small_state_conf(spark: SparkSession) -> dict[str, object]:
    """Return settings for state keyed by window and type, which stays small at any traffic level.

    Parsing and partial aggregation still use all tasks. State uses fewer partitions, since each
    one writes a file in every batch.
    """
    return {SHUFFLE_PARTITIONS: min(max(get_parallelism(spark) // 4, 2), 64)}


def get_large_state_conf(spark: SparkSession) -> dict[str, object]:
    """Return settings for state that grows with traffic: RocksDB, partitioned across the cluster.

    Settings already set on the session take precedence.
    """
    return _filter_unset_settings(
        spark, {SHUFFLE_PARTITIONS: get_parallelism(spark), **_ROCKSDB_STATE_CONF}
    )


def _filter_unset_settings(
    spark: SparkSession, settings: dict[str, object]
) -> dict[str, object]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@dataclass(frozen=True)
class StreamRunConfig:
    """The checkpoint location and trigger interval of a streaming query.

    With ``every=None``, the query processes all available input and then stops (``availableNow``).
    """

    spark: SparkSession
    checkpoint: str
    every: timedelta | None = TRIGGER_INTERVAL

    def start(
        self, writer: DataStreamWriter, settings: dict[str, object] | None = None
    ) -> StreamingQuery:
        """Start a query that uses ``settings`` for its lifetime, leaving the session unchanged."""
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.every))
        defaults = (
            _MOUNTED_CHECKPOINT_CONF
            if files.is_local(self.spark, self.checkpoint)
            else {}
        )
        with temporary_settings(
            self.spark, _filter_unset_settings(self.spark, defaults) | (settings or {})
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def start_versioned(
        self,
        df: DataFrame,
        table: VersionedTable,
        write_batch: Callable[[DataFrame, int], None],
        settings: dict[str, object] | None = None,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch, version)``, one table version per batch.

        Empty batches are skipped. A retried batch reuses its version, so it is written only once.
        """
        base_version = self.first_version(table)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Persist and count to evaluate the whole batch once. Spark needs that to commit state.
            batch.persist()
            try:
                row_count = batch.count()
                if row_count:
                    with work_scope():
                        write_batch(batch, base_version + batch_id)
                log.info("Batch %d: %d rows for %s", batch_id, row_count, table.root)
            finally:
                batch.unpersist()

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch), settings
        )

    def first_version(self, table: VersionedTable) -> int:
        """Return the version of batch 0. A new checkpoint starts at the table's next version."""
        path = f"{self.checkpoint}/first_version"
        return files.get_or_create_number(self.spark, path, table.next_version)

    def has_committed(self, batch_id: int) -> bool:
        """Return whether a recent batch is in the checkpoint's commit log."""
        return files.exists(self.spark, f"{self.checkpoint}/commits/{batch_id}")


StartJob = Callable[[StreamRunConfig], StreamingQuery]


def run_until(query: StreamingQuery, should_stop: Callable[[], bool]) -> None:
    """Run until ``should_stop`` is true, then stop after the current batch. Failures propagate."""
    try:
        while query.isActive and not should_stop():
            time.sleep(_POLL_SECONDS)
        last_batch_id = _get_last_batch_id(query)
        while (
            query.status["isTriggerActive"]
            and _get_last_batch_id(query) == last_batch_id
        ):
            time.sleep(_POLL_SECONDS)
    finally:
        query.stop()
    query.awaitTermination()


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None
