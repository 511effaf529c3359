"""Replay recorded rows as a stream with explicit micro-batch boundaries.

Which rows a watermark drops depends on the batch boundaries, so a backfill or an incident review
has to control them. The rows themselves are passed through unchanged.
"""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptide.session import temporary_settings
from shoptide.sources import files
from shoptide.sources.tables import stream_files
from shoptide.sources.topic import FolderTopic
from shoptide.sources.workspace import create_work_folder
from shoptide.streaming.runtime import (
    NO_EMPTY_BATCHES_CONF,
    StartJob,
    StreamRunConfig,
    run_until,
)


class Replay:
    """Partitions ``df`` by the integer column ``batch`` and publishes the batches to ``topic``.

    Each batch is a folder of any number of files, published atomically, so it is written and read
    in parallel but still arrives as a single micro-batch.
    """

    def __init__(self, df: DataFrame, batch: Column):
        self._spark = df.sparkSession
        self._schema = df.schema.toDDL()
        self.folder = create_work_folder(self._spark, "replay")
        self.topic = FolderTopic(self._spark, f"{self.folder}/topic")
        self._waiting, self._checkpoint = (
            f"{self.folder}/waiting",
            f"{self.folder}/checkpoint",
        )
        df.withColumn("batch", batch).write.parquet(self._waiting, partitionBy="batch")
        self.batches = files.list_partition_numbers(self._spark, self._waiting, "batch")
        files.make_folder(self._spark, self.topic.path)

    def release(self, batch: int) -> None:
        """Publish a batch to the topic, if it has any rows."""
        if batch in self.batches:
            self.topic.append_folder(f"{self._waiting}/batch={batch}")

    def stream(self) -> DataFrame:
        """Return all published rows as a stream with the input's schema."""
        schema = f"{self._schema}, append bigint"
        return stream_files(self._spark, self.topic.path, schema).drop("append")

    def stream_run(self, every: timedelta | None) -> StreamRunConfig:
        """Return a run config that uses the replay's checkpoint, resuming any earlier run."""
        return StreamRunConfig(self._spark, self._checkpoint, every)

    def catch_up(self, start_job: StartJob) -> None:
        """Run the job on all available input and wait for it to terminate."""
        start_job(self.stream_run(every=None)).awaitTermination()

    def play(self, start_job: StartJob, batches: Iterable[int] | None = None) -> None:
        """Start the job, publish each batch once the previous one is processed, then stop it."""
        # An empty batch in between would advance the watermark and change which rows are late.
        with temporary_settings(self._spark, NO_EMPTY_BATCHES_CONF):
            query = start_job(self.stream_run(every=timedelta(0)))
        try:
            _wait_until_idle(query)
            for batch in self.batches if batches is None else batches:
                self.release(batch)
                _wait_until_idle(query)
        finally:
            query.stop()

    def play_live(
        self,
        start_job: StartJob,
        every: timedelta,
        should_stop: Callable[[], bool] | None = None,
    ) -> None:
        """Run the job at a trigger interval, publishing each batch once the previous one commits.

        The job runs until ``should_stop`` returns True or, by default, the last batch is committed.
        """
        run, num_published = self.stream_run(every), 0

        def advance_replay() -> bool:
            nonlocal num_published
            if num_published and not run.has_committed(num_published - 1):
                return False
            if num_published == len(self.batches):
                return True
            self.release(self.batches[num_published])
            num_published += 1
            return False

        def advance_and_check_stop() -> bool:
            all_committed = advance_replay()
            return should_stop() if should_stop else all_committed

        advance_replay()
        with temporary_settings(self._spark, NO_EMPTY_BATCHES_CONF):
            query = start_job(run)
        run_until(query, advance_and_check_stop)


def _wait_until_idle(query: StreamingQuery) -> None:
    # The first call may return early on a file listing that began before the batch was published.
    query.processAllAvailable()
    query.processAllAvailable()
