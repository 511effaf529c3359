"""Publish events to the topic, in a single run or across several resumable runs."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoptide.events import csv_records
from shoptide.events.cleaning import nullify_missing_values
from shoptide.events.messages import DEFAULT_KEY_FIELD, to_messages
from shoptide.operators.ordered import take_range
from shoptide.sources.text_lines import with_position
from shoptide.sources.topic import Topic
from shoptide.sources.workspace import work_scope

log = logging.getLogger(__name__)

# The batch size limits the rows one task holds for a hot key and the rows resent after a failure.
ROWS_PER_BATCH = 50_000_000


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingest run covering the row offsets in ``[skip, next_offset)``."""

    skip: int
    sent: int
    rejected: int
    seconds: float

    @property
    def next_offset(self) -> int:
        """The offset to pass as ``skip`` to resume in the next run."""
        return self.skip + self.sent + self.rejected

    @property
    def rows_per_second(self) -> float:
        return self.sent / self.seconds

    def __str__(self) -> str:
        return (
            f"sent={self.sent} rejected={self.rejected} rows_per_second={self.rows_per_second:.0f} "
            f"covered=[{self.skip}, {self.next_offset}) next_offset={self.next_offset}"
        )


class IngestError(RuntimeError):
    """A batch could not be published. ``report`` covers the preceding batches."""

    def __init__(self, report: IngestReport):
        super().__init__(f"Ingest stopped, and can be resumed: {report}")
        self.report = report


def ingest_csv(
    source: str,
    topic: Topic,
    *,
    key_field: str = DEFAULT_KEY_FIELD,
    skip: int = 0,
    limit: int = 0,
    missing_tokens: Collection[str] = (),
    rows_per_wave: int = ROWS_PER_BATCH,
) -> IngestReport:
    """Publish records from the CSV files (with headers) at ``source``, by file name and line.

    ``skip`` and ``limit`` (0 for no limit) count data lines, including rejected ones. Empty fields,
    NaN and any value in ``missing_tokens`` are sent as null. Rows are published in consecutive
    batches, and the resume offset is logged after each batch.
    """

    def parse_events(lines: DataFrame) -> DataFrame:
        records = csv_records.parse_csv_lines(lines).drop("line_text", "kind")
        return nullify_missing_values(records, missing_tokens).drop("cells_nulled")

    run = _IngestRun(topic, key_field, skip, rows_per_wave, time.perf_counter())
    with work_scope():
        lines = with_position(csv_records.read_checked_lines(topic.spark, source))
        lines = take_range(
            csv_records.filter_data_lines(lines), "position", skip, limit
        )
        return run.publish(lines, parse_events, ["position", "file_name"])


def ingest_table(
    events: DataFrame,
    topic: Topic,
    *,
    order: str = "seq",
    key_field: str = DEFAULT_KEY_FIELD,
    skip: int = 0,
    limit: int = 0,
    rows_per_wave: int = ROWS_PER_BATCH,
) -> IngestReport:
    """Publish ``limit`` typed events (0 for all) after skipping the first ``skip``.

    ``order`` must name a unique integer column. Its values may have gaps.
    """
    run = _IngestRun(topic, key_field, skip, rows_per_wave, time.perf_counter())
    selected = take_range(events, order, skip, limit)
    positioned = selected.withColumns(
        {"position": F.col(order), "rejected": F.lit(False)}
    )
    return run.publish(positioned, lambda df: df, ["position"])


@dataclass(frozen=True)
class _IngestRun:
    topic: Topic
    key_field: str
    skip: int
    rows_per_wave: int
    started: float

    def __post_init__(self) -> None:
        if self.rows_per_wave < 1:
            raise ValueError(
                f"A wave must hold at least one row, not {self.rows_per_wave}"
            )

    def publish(
        self,
        df: DataFrame,
        to_events: Callable[[DataFrame], DataFrame],
        range_columns: list[str],
    ) -> IngestReport:
        """Publish the rows that are not ``rejected`` as events, batched by ``position``.

        Each batch filters on its min/max in the monotonic ``range_columns`` to enable data skipping.
        """
        sent = rejected = 0
        for batch in self._waves(df, range_columns):
            batch_df = df.filter(~F.col("rejected"))
            for name in range_columns:
                batch_df = batch_df.filter(F.col(name).between(*batch[name]))
            events = to_events(batch_df).withColumn(
                "position", F.col("position") - batch.position[0]
            )
            try:
                if batch.sent:
                    self.topic.publish(
                        to_messages(events.drop("rejected"), self.key_field)
                    )
            except Exception as error:
                raise IngestError(self._report(sent, rejected)) from error
            sent = sent + batch.sent
            rejected = rejected + batch.rejected
            log.info("Ingest so far: %s", self._report(sent, rejected))
        return self._report(sent, rejected)

    def _waves(self, df: DataFrame, range_columns: list[str]) -> list[Row]:
        """Split positions into equal-width batches and return each batch's bounds and row counts.

        This is a separate query, since metrics collected while sending could double-count retries.
        """
        bounds = [
            F.array(F.min(name), F.max(name)).alias(name) for name in range_columns
        ]
        is_rejected = F.col("rejected")
        counts = [
            F.count_if(~is_rejected).alias("sent"),
            F.count_if(is_rejected).alias("rejected"),
        ]
        summary = df.agg(*bounds, *counts).first()
        num_batches = -(-(summary.sent + summary.rejected) // self.rows_per_wave)
        if num_batches <= 1:
            return [summary] * num_batches
        first, last = summary.position
        batch_id = F.expr(
            f"(position - {first}) DIV {(last - first) // num_batches + 1}"
        ).alias("number")
        return df.groupBy(batch_id).agg(*bounds, *counts).orderBy("number").collect()

    def _report(self, sent: int, rejected: int) -> IngestReport:
        return IngestReport(
            self.skip, sent, rejected, time.perf_counter() - self.started
        )
