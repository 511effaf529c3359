"""Session-based product affinity reports. All reports take valid events."""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.columns import sum_or_zero
from shoptide.functions.shop import EVENT_ORDER, PURCHASE, VIEW, is_type
from shoptide.operators.cooccurrence import Groups, count_cooccurrences
from shoptide.operators.graph import LinearRecurrence, pagerank
from shoptide.operators.itemsets import frequent_itemsets
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import (
    next_non_null,
    running_sum,
    with_running_aggregates,
)
from shoptide.operators.ranking import top_per_group
from shoptide.session import bounded_tasks, get_parallelism
from shoptide.sources.workspace import materialize

# Id pairs are narrow rows, so this many of them count as one event when sizing tasks.
_MAX_PAIRS_PER_EVENT = 2


def get_session_products(events: DataFrame, event_type: str) -> DataFrame:
    """Return the distinct session (``group``) and product (``item``) pairs for an event type."""
    pairs = events.filter(is_type(event_type)).select("user_session", "product_id")
    return materialize(pairs.toDF("group", "item").dropna().distinct())


def _find_frequent_items(session_items: DataFrame, min_sessions: int) -> DataFrame:
    item_counts = session_items.groupBy("item").agg(F.count("*").alias("sessions"))
    return materialize(item_counts.filter(F.col("sessions") >= min_sessions))


def find_co_viewed_products(
    events: DataFrame, top_n: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return each product's top co-viewed products, with exact shared session counts and lift."""
    session_items = get_session_products(events, VIEW)
    frequent_items = _find_frequent_items(session_items, min_sessions)
    # Infrequent products cannot form a qualifying pair, but their sessions still count towards lift.
    item_if_frequent = F.when(F.col("sessions").isNotNull(), F.col("item")).alias(
        "item"
    )
    groups = Groups.of(
        lookup_join(session_items, frequent_items, ["item"], "left").select(
            "group", item_if_frequent
        )
    )
    spark = events.sparkSession
    order = [F.desc("shared"), "other"]
    # Size tasks by pair count: each holds all the pairs it counts, possibly a hundred per view.
    with bounded_tasks(
        spark, groups.expanded_rows // _MAX_PAIRS_PER_EVENT, get_parallelism(spark)
    ):
        pairs = count_cooccurrences(groups, min_sessions, top=top_n)
        top_pairs = materialize(
            top_per_group(pairs, ["item"], order, top_n, "partner_rank")
        )

    pairs_with_counts = lookup_join(top_pairs, frequent_items, ["item"])
    expected_shared = F.col("sessions") / groups.count * F.col("other_sessions")
    return lookup_join(
        pairs_with_counts, frequent_items.toDF("other", "other_sessions"), ["other"]
    ).select(
        F.col("item").alias("product_id"),
        "partner_rank",
        F.col("other").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        (F.col("shared") / expected_shared).alias("lift"),
    )


def find_frequent_itemsets(
    events: DataFrame, min_baskets: int = 3, max_size: int = 4
) -> DataFrame:
    """Return the sets of products bought together in at least ``min_baskets`` sessions."""
    basket_items = get_session_products(events, PURCHASE)
    pruned_items = lookup_join(
        basket_items, _find_frequent_items(basket_items, min_baskets), ["item"], "semi"
    )
    total_baskets = basket_items.agg(F.count_distinct("group")).scalar()
    return frequent_itemsets(pruned_items, min_baskets, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("groups").alias("baskets"),
        (F.col("groups") / total_baskets).alias("support"),
    )


def compute_product_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank for viewed products over the graph of product page transitions."""
    views = events.filter(is_type(VIEW)).select(
        "user_session", *EVENT_ORDER, F.col("product_id").alias("source")
    )
    transitions = with_running_aggregates(
        views.dropna(), ["user_session"], EVENT_ORDER, target=next_non_null("source")
    )
    # Exits and reloads are not edges. Keep them with a null target so their page is still a node.
    transition_counts = materialize(
        transitions.groupBy("source", F.nullif("target", "source").alias("target")).agg(
            F.count("*").alias("weight")
        )
    )
    edges = transition_counts.dropna()
    out_weight = F.when(F.col("target").isNotNull(), F.col("weight"))
    nodes = materialize(
        transition_counts.select(
            F.col("source").alias("node"), F.lit(0).alias("in"), out_weight.alias("out")
        )
        .union(edges.select("target", "weight", F.lit(0)))
        .groupBy("node")
        .agg(F.sum("in").alias("in_weight"), sum_or_zero("out").alias("out_weight"))
    )
    scores = pagerank(nodes.drop("in_weight"), edges, damping, tolerance)
    return nodes.join(scores, "node").withColumnRenamed("node", "product_id")


def compute_conversion_probability(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute the probability of reaching a purchase from each product page within ``max_steps``.

    Sessions, truncated at their first purchase, define a Markov chain over the pages.
    """
    if max_steps < 1:
        raise ValueError(f"max_steps must be at least 1, not {max_steps}")
    is_purchase = is_type(PURCHASE)
    session_events = (
        events.filter(is_purchase | (is_type(VIEW) & F.col("product_id").isNotNull()))
        .dropna(subset=["user_session"])
        .select("user_session", *EVENT_ORDER, "product_id", is_purchase.alias("buys"))
    )
    transitions = with_running_aggregates(
        session_events,
        ["user_session"],
        EVENT_ORDER,
        purchases=running_sum(F.col("buys").cast("int")),
        then_buys=next_non_null("buys"),
        next_product=next_non_null("product_id"),
    ).filter(F.col("purchases") == 0)
    next_page = F.when(~F.col("then_buys"), F.col("next_product")).alias("next_page")
    transition_counts = materialize(
        transitions.groupBy("product_id", "then_buys", next_page).count()
    )
    page_totals = materialize(
        transition_counts.groupBy("product_id").agg(
            F.sum("count").alias("step_count"),
            sum_or_zero("count", where=F.col("then_buys")).alias("direct_buys"),
        )
    )
    # Reverse the edges: probability propagates from each page back to its predecessors.
    reverse_edges = lookup_join(
        transition_counts.dropna(), page_totals, ["product_id"]
    ).select(
        F.col("next_page").alias("source"),
        F.col("product_id").alias("target"),
        (F.col("count") / F.col("step_count")).alias("share"),
    )
    direct_purchase_rate = F.col("direct_buys") / F.col("step_count")
    direct_probs = page_totals.select("product_id", direct_purchase_rate).toDF(
        "node", "value"
    )
    with closing(LinearRecurrence(reverse_edges, direct_probs)) as recurrence:
        conversion_probs = recurrence.advance(direct_probs, max_steps - 1)
    capped_probs = conversion_probs.select("node", F.least("value", F.lit(1.0)))
    return page_totals.join(capped_probs.toDF("product_id", "buy_chance"), "product_id")
