"""Sales, customer, product and traffic reports built from the event history."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import (
    affinity,
    customers,
    estimates,
    journeys,
    lanes,
    sales,
    traffic,
)
from shoptide.events.messages import parse_valid_events
from shoptide.functions.times import TimestampLike
from shoptide.plans.inputs import read_valid_history, messages
from shoptide.sources.published import ParquetTable
from shoptide.sources.workspace import create_work_folder

HISTORY_END = "2024-04-01"


def daily_shop_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic, users, sessions, buyers, revenue and conversion."""
    return sales.compute_daily_kpis(read_valid_history(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and revenue at every level of the category hierarchy."""
    return sales.roll_up_categories(read_valid_history(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return sales.find_best_sellers(read_valid_history(spark, data_dir))


def weekly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly revenue, share of total revenue and previous week's revenue."""
    return sales.compute_weekly_brand_revenue(read_valid_history(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity intervals."""
    return sales.build_price_history(read_valid_history(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's user, duration, interactions and purchases."""
    return journeys.summarise_sessions(read_valid_history(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily view-cart-purchase funnel, tracking each product within a session."""
    return journeys.compute_daily_funnel(read_valid_history(spark, data_dir))


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = HISTORY_END
) -> DataFrame:
    """Find cart items added at least a day before ``as_of`` and neither purchased nor removed."""
    return journeys.find_abandoned_carts(read_valid_history(spark, data_dir), as_of)


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive event types and the time between them."""
    return journeys.compute_event_transitions(read_valid_history(spark, data_dir))


def view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views in the week leading up to each purchase and measure time to purchase."""
    return journeys.count_views_before_purchase(read_valid_history(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    return customers.compute_weekly_retention(read_valid_history(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts, and new users, for each day."""
    return customers.count_active_users(read_valid_history(spark, data_dir))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = HISTORY_END
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.compute_rfm_scores(read_valid_history(spark, data_dir), as_of)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user IDs linked through shared sessions."""
    return customers.find_linked_users(read_valid_history(spark, data_dir))


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-03-04",
    end: TimestampLike = HISTORY_END,
) -> DataFrame:
    """Compare hourly views, carts and purchases with the same hour of the previous week."""
    return traffic.detect_hourly_anomalies(
        read_valid_history(spark, data_dir), start, end
    )


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected bots: users with at least twenty events within a minute."""
    return traffic.detect_user_bursts(read_valid_history(spark, data_dir))


def robot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of events from suspected bots per day and event type."""
    events = read_valid_history(spark, data_dir)
    return traffic.compute_bot_share(events, traffic.detect_user_bursts(events))


def unified_lane_counts(
    spark: SparkSession, data_dir: str, cutover: TimestampLike = HISTORY_END
) -> DataFrame:
    """Build one hourly series from the history before the cutover and the topic after it."""
    live_events = parse_valid_events(messages(spark, data_dir))
    return lanes.build_unified_series(
        read_valid_history(spark, data_dir), live_events, cutover
    )


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five products most often viewed in the same session."""
    return affinity.find_co_viewed_products(read_valid_history(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products purchased in the same session."""
    return affinity.find_frequent_itemsets(read_valid_history(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over the transitions between product pages."""
    return affinity.compute_product_pagerank(read_valid_history(spark, data_dir))


def product_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit continuing from each product page ends in a purchase."""
    return affinity.compute_conversion_probability(read_valid_history(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate unique users per day, week and month."""
    daily_sketches = estimates.build_daily_user_sketches(
        read_valid_history(spark, data_dir)
    )
    sketch_table = ParquetTable(
        spark,
        create_work_folder(spark, "audience"),
        "daily_audience",
        daily_sketches.schema,
    )
    sketch_table.append(daily_sketches)
    return estimates.estimate_unique_users(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for the views, carts and purchases in each category."""
    return estimates.estimate_price_quantiles(read_valid_history(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of departments."""
    return estimates.estimate_audience_overlap(read_valid_history(spark, data_dir))
