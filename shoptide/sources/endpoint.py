"""Push event counts to a rate-limited HTTP endpoint."""

import json
import logging
import sys
import time
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import format_iso_timestamp
from shoptide.operators.ordered import with_row_offsets
from shoptide.sources.changelog import KPI_KEY
from shoptide.sources.tables import create_empty_df
from shoptide.sources.workspace import materialize, create_work_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = (
    "request_no bigint, row_count int, first_window timestamp, last_window timestamp, "
    "event_sum bigint, delivered boolean"
)


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint that accepts JSON arrays via POST, with its batch size and rate limits."""

    url: str
    rows_per_request: int = 100
    pause_seconds: float = 1.0
    timeout_seconds: float = 10.0
    requests_per_task: int = 300

    def attempt(self, request_no: int, body: bytes) -> bool:
        """Send a throttled request and return whether it succeeded. Failures are logged, not retried."""
        if request_no > 1:
            time.sleep(self.pause_seconds)
        try:
            self.send(request_no, body)
        except Exception as error:
            log.warning("Request %d was not delivered: %r", request_no, error)
            return False
        return True

    def send(self, request_no: int, body: bytes) -> None:
        """Send one POST request, raising on failure."""
        request = Request(self.url, body, {"Content-Type": "application/json"})
        urlopen(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class DryRunEndpoint(Endpoint):
    """An offline endpoint that validates each payload and fails the request numbers in ``refused``."""

    url: str = "dry-run"
    pause_seconds: float = 0.0
    refused: Container[int] = ()

    def send(self, request_no: int, body: bytes) -> None:
        if len(json.loads(body)) > self.rows_per_request or request_no in self.refused:
            raise ConnectionRefusedError("refused by the dry run")


def push_counts(counts_df: DataFrame, endpoint: Endpoint | None) -> DataFrame:
    """Send typed counts in time order and return one receipt per request.

    Failed requests are logged and not retried. Without an endpoint, nothing is sent. Receipts are
    persisted as requests are sent, so actions on the result never resend them. If an executor is
    lost, Spark retries one task's requests, which is idempotent because rows hold totals, not deltas.

    ``counts_df`` is scanned more than once, so materialize it if it is expensive to compute.
    """
    spark = counts_df.sparkSession
    if endpoint is None or not endpoint.url:
        return create_empty_df(spark, RECEIPT_SCHEMA)
    receipts_path = create_work_folder(spark, "receipts")
    for requests_df in _iter_request_batches(
        _build_requests(counts_df, endpoint.rows_per_request), endpoint
    ):
        receipts_df = requests_df.mapInArrow(
            partial(_send_requests, endpoint), RECEIPT_SCHEMA
        )
        receipts_df.write.mode("append").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)


def _build_requests(counts_df: DataFrame, size: int) -> DataFrame:
    bounds = (
        format_iso_timestamp(name).alias(name)
        for name in ("window_start", "window_end")
    )
    row = F.struct(
        "row_offset", F.struct(*bounds, "event_type", "event_count").alias("line")
    )
    return (
        with_row_offsets(counts_df, KPI_KEY)
        .groupBy((F.floor(F.col("row_offset") / size) + 1).alias("request_no"))
        .agg(
            F.count("*").cast("int").alias("row_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.sum("event_count").alias("event_sum"),
            F.to_json(F.sort_array(F.collect_list(row))["line"])
            .cast("binary")
            .alias("body"),
        )
    )


def _iter_request_batches(
    requests_df: DataFrame, endpoint: Endpoint
) -> Iterator[DataFrame]:
    """Yield single-partition batches to preserve request order. Small batches limit resends on retry."""
    requests_df = materialize(requests_df.orderBy("request_no"))
    for start in range(1, requests_df.count() + 1, endpoint.requests_per_task):
        in_batch = F.col("request_no").between(
            start, start + endpoint.requests_per_task - 1
        )
        yield requests_df.filter(in_batch).repartition(1).sortWithinPartitions(
            "request_no"
        )


def _send_requests(
    endpoint: Endpoint, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        requests = zip(
            batch["request_no"].to_pylist(), batch["body"].to_pylist(), strict=True
        )
        delivered = [
            endpoint.attempt(request_no, body) for request_no, body in requests
        ]
        yield batch.drop_columns("body").append_column(
            "delivered", pa.array(delivered, pa.bool_())
        )
