"""Operational logging for streaming queries."""

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs a warning for each batch that drops late events, which Spark does silently.

    A watermark far in the future indicates that clock skew has closed every window.
    """

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            watermark = progress.eventTime.get("watermark")
            log.warning(
                "Batch %d dropped late events (watermark %s)",
                progress.batchId,
                watermark,
            )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("Stream %s started", event.id)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("Stream %s stopped", event.id)
