"""Hourly traffic forecasting from daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.analytics.traffic import build_hourly_series
from shoptide.functions.times import (
    WEEK,
    TimestampLike,
    timestamp_literal,
    to_utc,
    utc_date,
    utc_hour,
)


def forecast_traffic(
    events: DataFrame,
    start: TimestampLike,
    training_weeks: int = 4,
    forecast_weeks: int = 1,
) -> DataFrame:
    """Forecast each funnel step's hourly count from ``start``, alongside the ``actual`` count.

    The forecast is the weekday's typical total times the typical share of daily traffic for the
    event type and hour. Both are medians, so they are robust to flash sales and outages in the
    training period.
    """
    start = to_utc(start)
    series = build_hourly_series(
        events, start - training_weeks * WEEK, start + forecast_weeks * WEEK
    )
    is_training = F.col("hour_start") < timestamp_literal(start)
    date = utc_date("hour_start")

    # The series has one row per hour and event type, so window partitions stay small at any volume.
    def training_median(value: Column, *partition_cols: Column | str) -> Column:
        return F.median(F.when(is_training, value)).over(
            Window.partitionBy(*partition_cols)
        )

    share = training_median(
        F.try_divide("event_count", "usual_day"), "event_type", utc_hour("hour_start")
    )
    return (
        series.withColumn(
            "day_total", F.sum("event_count").over(Window.partitionBy(date))
        )
        .withColumn("usual_day", training_median(F.col("day_total"), F.weekday(date)))
        .withColumn("forecast", F.zeroifnull(share * F.col("usual_day")))
        .filter(~is_training)
        .select(
            "hour_start", "event_type", F.col("event_count").alias("actual"), "forecast"
        )
    )
