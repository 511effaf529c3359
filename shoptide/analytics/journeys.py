"""Customer journey reports: sessions, funnels, abandoned carts and the path to purchase.

All reports take valid events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.shop import (
    CART,
    EVENT_ORDER,
    FUNNEL_TYPES,
    PURCHASE,
    REMOVAL,
    VIEW,
    event_count,
    first_non_null,
    is_type,
    last_non_null,
    revenue,
    type_counts,
    valid_price,
)
from shoptide.functions.times import (
    DAY,
    WEEK,
    TimestampLike,
    timestamp_literal,
    seconds_between,
    shift_timestamp,
    to_utc,
    utc_date,
)
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from shoptide.operators.ranking import exact_median
from shoptide.operators.skew import split_by_group_size
from shoptide.sources.workspace import materialize


def _event_ts_if_type(*event_types: str) -> Column:
    return F.when(is_type(*event_types), F.col("event_ts"))


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's last known user, time range, entry and exit products, and metrics.

    To count distinct products, Spark shuffles a partial aggregate per session and product, then
    shuffles the aggregates again. That spreads a skewed session, such as a crawler's, over many
    tasks, but for regular sessions it is far cheaper to shuffle the unaggregated events once.
    """
    purchase_price = F.when(is_type(PURCHASE), F.col("price")).alias("price")
    session_events = events.dropna(subset=["user_session"]).select(
        *EVENT_ORDER,
        "product_id",
        purchase_price,
        "event_type",
        "user_id",
        "user_session",
    )
    regular_events, skewed_events = split_by_group_size(
        session_events, ["user_session"], ["seq"]
    )
    summaries = _aggregate_sessions(regular_events.repartition("user_session"))
    return (
        summaries
        if skewed_events is None
        else summaries.union(_aggregate_sessions(skewed_events))
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    return events.groupBy("user_session").agg(
        last_non_null("user_id").alias("user_id"),
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        first_non_null("product_id").alias("entry_product"),
        last_non_null("product_id").alias("exit_product"),
        event_count(),
        *type_counts(*FUNNEL_TYPES),
        F.count_distinct("product_id").alias("products"),
        revenue(),
    )


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Compute the view, cart, purchase funnel over session-product pairs, by first view date.

    Steps may share a timestamp. The first and last cart events almost always determine whether one
    falls between the first view and the last purchase. Only unresolved pairs are joined back to
    their cart events.
    """
    keys = ["user_session", "product_id"]
    funnel_events = events.filter(is_type(*FUNNEL_TYPES)).dropna(subset=keys)

    def is_in_funnel_order(cart_ts_col: str) -> Column:
        return F.col(cart_ts_col).between(F.col("first_view"), F.col("last_purchase"))

    is_unresolved = (F.col("first_cart") < F.col("first_view")) & (
        F.col("last_cart") > F.col("last_purchase")
    )
    funnel_counts = materialize(
        funnel_events.groupBy(*keys)
        .agg(
            F.min(_event_ts_if_type(VIEW)).alias("first_view"),
            F.min(_event_ts_if_type(CART)).alias("first_cart"),
            F.max(_event_ts_if_type(CART)).alias("last_cart"),
            F.max(_event_ts_if_type(PURCHASE)).alias("last_purchase"),
        )
        .dropna(subset=["first_view"])
        .groupBy(
            utc_date("first_view").alias("view_date"),
            F.when(is_unresolved, F.struct(*keys, "first_view", "last_purchase")).alias(
                "unsettled"
            ),
        )
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
            F.count_if(
                is_in_funnel_order("first_cart") | is_in_funnel_order("last_cart")
            ).alias("purchased"),
        )
    )
    unresolved = funnel_counts.dropna(subset=["unsettled"]).select(
        "view_date", "unsettled.*"
    )
    resolved_conversions = (
        lookup_join(
            funnel_events.filter(is_type(CART)).select(*keys, *EVENT_ORDER),
            unresolved,
            keys,
        )
        .filter(is_in_funnel_order("event_ts"))
        .select("view_date", *keys, F.lit(1).alias("purchased"))
        .distinct()
    )
    return (
        funnel_counts.unionByName(resolved_conversions, allowMissingColumns=True)
        .groupBy("view_date")
        .agg(*(F.sum(name).alias(name) for name in ("viewed", "carted", "purchased")))
        .withColumn("cart_rate", F.try_divide("carted", "viewed"))
        .withColumn("purchase_rate", F.try_divide("purchased", "carted"))
    )


def find_abandoned_carts(
    events: DataFrame, as_of: TimestampLike, min_age: timedelta = DAY
) -> DataFrame:
    """Find products last carted at least ``min_age`` before ``as_of`` and not bought or removed since.

    ``later_views`` counts the user's views of the product after that cart event.
    """
    keys = ["user_id", "product_id"]
    prior_events = events.dropna(subset=keys).filter(
        F.col("event_ts") < timestamp_literal(as_of)
    )
    cart = F.when(is_type(CART), F.struct(*EVENT_ORDER, valid_price().alias("price")))
    carted_at = F.col("cart.event_ts")
    closed_at = F.col("closed_at")
    abandoned = materialize(
        prior_events.filter(is_type(CART, PURCHASE, REMOVAL))
        .groupBy(*keys)
        .agg(
            F.max(cart).alias("cart"),
            F.max(_event_ts_if_type(PURCHASE, REMOVAL)).alias("closed_at"),
        )
        .filter(carted_at <= timestamp_literal(to_utc(as_of) - min_age))
        .filter(closed_at.isNull() | (closed_at < carted_at))
        .select(*keys, carted_at.alias("carted_at"), "cart.price")
    )
    later_views = (
        lookup_join(
            prior_events.filter(is_type(VIEW)).select(*keys, *EVENT_ORDER),
            abandoned,
            keys,
        )
        .filter(F.col("event_ts") > F.col("carted_at"))
        .groupBy(*keys)
        .agg(F.count("*").alias("later_views"))
    )
    return abandoned.join(later_views, keys, "left").fillna(0, "later_views")


def compute_event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and median gap of event type transitions within sessions.

    A null ``to_type`` marks the end of a session.
    """
    transitions = with_running_aggregates(
        events.dropna(subset=["user_session"]).select(
            "user_session", *EVENT_ORDER, "event_type"
        ),
        ["user_session"],
        EVENT_ORDER,
        to_type=next_non_null("event_type"),
        next_ts=next_non_null("event_ts"),
    ).select(
        F.col("event_type").alias("from_type"),
        "to_type",
        seconds_between("event_ts", "next_ts").alias("gap"),
    )
    transition_stats = materialize(
        exact_median(transitions, ["from_type", "to_type"], "gap")
    )
    outgoing_totals = transition_stats.groupBy("from_type").agg(
        F.sum("count").alias("leaving")
    )
    return lookup_join(transition_stats, outgoing_totals, ["from_type"]).select(
        "from_type",
        "to_type",
        F.col("count").alias("transitions"),
        (F.col("count") / F.col("leaving")).alias("probability"),
        F.col("median").alias("median_gap_seconds"),
    )


def count_views_before_purchase(
    events: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """For each purchase, count the buyer's views of the product within ``lookback``, bounds inclusive.

    Each purchase adds start and end markers for its lookback window to the user-product timeline.
    The view count is the difference between the running counts at the two markers, which avoids a
    range join between views and purchases.
    """
    keys = ["user_id", "product_id"]
    start_tag, view_tag, end_tag = range(3)
    tag, ts = F.col("turn"), F.col("at")
    # Exclude views with a null user or product so that purchases with null keys match nothing.
    is_keyed_view = (
        is_type(VIEW) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    tags = F.when(is_type(VIEW), F.lit([view_tag])).otherwise(
        F.lit([start_tag, end_tag])
    )
    timeline_ts = F.when(
        tag == start_tag, shift_timestamp("event_ts", -lookback)
    ).otherwise(F.col("event_ts"))
    timeline = (
        events.filter(is_keyed_view | is_type(PURCHASE))
        .withColumn("turn", F.explode(tags))
        .select(*keys, timeline_ts.alias("at"), "turn", "seq")
    )
    view_ts = F.when(tag == view_tag, ts)
    markers = with_running_aggregates(
        timeline,
        keys,
        ["at", "turn", "seq"],
        seen=running_sum((tag == view_tag).cast("int")),
        last_view=previous_non_null(view_ts),
        next_view=next_non_null(view_ts),
    ).filter(tag != view_tag)

    def get_marker_value(marker_tag: int, col_name: str) -> Column:
        return F.max(F.when(tag == marker_tag, F.col(col_name)))

    view_count = get_marker_value(end_tag, "seen") - get_marker_value(start_tag, "seen")
    return (
        markers.groupBy("seq", *keys)
        .agg(
            get_marker_value(end_tag, "at").alias("purchased_at"),
            view_count.alias("views"),
            F.when(view_count > 0, get_marker_value(start_tag, "next_view")).alias(
                "first_view_at"
            ),
            F.when(view_count > 0, get_marker_value(end_tag, "last_view")).alias(
                "last_view_at"
            ),
        )
        .withColumn("lag_seconds", seconds_between("first_view_at", "purchased_at"))
    )
