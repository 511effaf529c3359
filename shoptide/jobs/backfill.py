"""Backfill a new changelog with historical counts from the batch layer."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.events.counts import WINDOW_SIZE, count_by_window
from shoptide.functions.times import TimestampLike, window_boundary
from shoptide.sources.changelog import Changelog


def backfill_changelog(
    events: DataFrame,
    changelog_path: str,
    cutover: TimestampLike,
    window: timedelta = WINDOW_SIZE,
) -> None:
    """Initialize a changelog with the counts of valid events before ``cutover``.

    Then start the counting stream with the same cutover. Otherwise, a single late event would
    reopen an old window, and its count of 1 would supersede the backfilled count.
    """
    changelog = Changelog(events.sparkSession, changelog_path)
    if changelog.table.next_version():
        raise ValueError(
            f"{changelog_path} already has lines: a backfill must come first"
        )
    historical_events = events.filter(
        F.col("event_ts") < window_boundary(cutover, window)
    )
    changelog.append(count_by_window(historical_events, window))
