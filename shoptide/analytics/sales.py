"""Sales reports by day, category, product and brand. All reports take valid events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.columns import percent
from shoptide.functions.shop import (
    FUNNEL_TYPES,
    NO_BRAND,
    PURCHASE,
    VIEW,
    event_count,
    is_type,
    revenue,
    type_counts,
    valid_price,
)
from shoptide.functions.times import utc_date
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_running_aggregates,
)
from shoptide.operators.ranking import top_per_group
from shoptide.sources.workspace import materialize


def compute_daily_kpis(events: DataFrame) -> DataFrame:
    """Compute KPIs per UTC date. A session that crosses midnight counts on both dates."""
    return (
        events.groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            event_count(),
            *type_counts(*FUNNEL_TYPES),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("user_session").alias("sessions"),
            F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias(
                "buyers"
            ),
            revenue(),
        )
        .withColumn("buyer_rate", F.try_divide("buyers", "users"))
    )


def roll_up_categories(events: DataFrame, max_depth: int = 3) -> DataFrame:
    """Roll up traffic and revenue to every prefix of the dot-separated category code.

    Depth 0 is the grand total. Events are pre-aggregated by category and user before being exploded
    to each level.
    """
    leaf = F.substring_index("category_code", ".", max_depth).alias("leaf")
    num_levels = F.zeroifnull(F.array_size(F.split("leaf", r"\.")))
    path = F.coalesce(F.expr("substring_index(leaf, '.', depth)"), F.lit(""))
    count_cols = ("event_count", "views", "carts", "purchases")
    return (
        events.groupBy(leaf, "user_id")
        .agg(event_count(), *type_counts(*FUNNEL_TYPES), revenue())
        .withColumn("depth", F.explode(F.sequence(F.lit(0), num_levels)))
        .groupBy("depth", path.alias("category_path"))
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("user_id").alias("users"),
            F.sum("revenue").alias("revenue"),
        )
    )


def find_best_sellers(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each category's most purchased products, breaking ties by most views, then lowest id."""
    product_sales = (
        events.filter(is_type(VIEW, PURCHASE))
        .dropna(subset=["category_id", "product_id"])
        .groupBy("category_id", "product_id")
        .agg(*type_counts(PURCHASE, VIEW), revenue())
        .filter(F.col("purchases") > 0)
    )
    order = [F.desc("purchases"), F.desc("views"), "product_id"]
    ranked = top_per_group(product_sales, ["category_id"], order, top_n, "sales_rank")
    return ranked.select(
        "category_id", "sales_rank", "product_id", "purchases", "views", "revenue"
    )


def compute_weekly_brand_revenue(events: DataFrame) -> DataFrame:
    """Compute revenue, revenue share and previous-week revenue per week and brand.

    Brand names are trimmed and lowercased before grouping.
    """
    brand = F.coalesce(F.nullif(F.lower(F.trim("brand")), F.lit("")), F.lit(NO_BRAND))
    brand_sales = materialize(
        events.filter(is_type(PURCHASE) & valid_price().isNotNull())
        .groupBy(
            F.trunc(utc_date("event_ts"), "week").alias("week_start"),
            brand.alias("brand"),
        )
        .agg(*type_counts(PURCHASE), revenue())
    )
    weekly_totals = brand_sales.groupBy("week_start").agg(
        F.sum("revenue").alias("shop_revenue")
    )
    brand_window = Window.partitionBy("brand").orderBy(F.unix_date("week_start"))
    previous_week_window = brand_window.rangeBetween(-7, -7)
    return lookup_join(brand_sales, weekly_totals, ["week_start"]).select(
        *brand_sales.columns,
        percent("revenue", "shop_revenue").alias("share_pct"),
        F.zeroifnull(F.sum("revenue").over(previous_week_window)).alias(
            "previous_revenue"
        ),
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history as contiguous ``[valid_from, valid_to)`` ranges.

    The current price has a null ``valid_to``. If several valid prices share a timestamp, the one
    with the highest ``seq`` is used.
    """
    prices = (
        events.filter(F.col("product_id").isNotNull() & valid_price().isNotNull())
        .groupBy("product_id", F.col("event_ts").alias("valid_from"))
        .agg(F.max_by("price", "seq").alias("price"))
    )
    keys, order = ["product_id"], ["valid_from"]
    with_previous = with_running_aggregates(
        prices, keys, order, previous_price=previous_non_null("price")
    )
    changes = materialize(
        with_previous.filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    intervals = with_running_aggregates(
        changes, keys, order, valid_to=next_non_null("valid_from")
    )
    return intervals.select(
        "product_id", "valid_from", "valid_to", "price", "previous_price"
    )
