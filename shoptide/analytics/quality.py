"""Data quality checks for the event history and the changelog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.events.cleaning import deduplicate_events
from shoptide.functions.columns import sum_or_zero
from shoptide.functions.shop import FUNNEL_TYPES, is_type, valid_price
from shoptide.functions.times import (
    MINUTE,
    floor_time,
    parse_time,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from shoptide.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_running_aggregates,
)
from shoptide.sources.changelog import KPI_KEY


def compute_daily_quality(raw_events: DataFrame) -> DataFrame:
    """Count data quality issues per date. Events with no parseable timestamp get a null date."""
    checks: dict[str, Column] = {
        "null_types": F.isnull("event_type"),
        "other_types": ~is_type(*FUNNEL_TYPES),
        "null_products": F.isnull("product_id"),
        "null_category_codes": F.isnull("category_code"),
        "null_brands": F.isnull("brand"),
        "null_users": F.isnull("user_id"),
        "null_sessions": F.isnull("user_session"),
        "bad_prices": valid_price().isNull(),
    }
    return (
        deduplicate_events(raw_events)
        .groupBy(utc_date(parse_time("event_time")).alias("event_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                sum_or_zero("copies", where=condition).alias(name)
                for name, condition in checks.items()
            ),
            F.sum(F.col("copies") - 1).alias("repeats"),
        )
    )


def find_count_regressions(changelog: DataFrame) -> DataFrame:
    """Find keys whose count decreased in the parsed changelog, e.g. after state loss on restart."""
    with_previous = with_running_aggregates(
        changelog, KPI_KEY, ["line_no"], earlier=previous_non_null("event_count")
    )
    is_regression = F.col("event_count") < F.col("earlier")
    return (
        with_previous.groupBy(*KPI_KEY)
        .agg(
            F.count_if(is_regression).alias("falls"),
            F.min(F.when(is_regression, F.col("line_no"))).alias("first_fall_line"),
            F.max("event_count").alias("peak_count"),
            F.max_by("event_count", "line_no").alias("current_count"),
        )
        .filter(F.col("falls") > 0)
        .withColumn("shortfall", F.col("peak_count") - F.col("current_count"))
    )


def find_coverage_gaps(changelog: DataFrame) -> DataFrame:
    """Find the ``[gap_start, gap_end)`` ranges of minutes missing from the parsed changelog."""
    minutes = changelog.select(
        floor_time("window_start", MINUTE).alias("minute")
    ).distinct()
    missing_minutes = seconds_between("gap_start", "gap_end") / MINUTE.total_seconds()
    return (
        with_running_aggregates(
            minutes, [], ["minute"], gap_end=next_non_null("minute")
        )
        .select(shift_timestamp("minute", MINUTE).alias("gap_start"), "gap_end")
        .withColumn("missing_minutes", missing_minutes.cast("bigint"))
        .filter(F.col("missing_minutes") > 0)
    )
