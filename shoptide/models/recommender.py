"""Recommendations of products that a user has not interacted with.

This is a mixture model: a user picks a group (a category, weighted by their recent interest, or
the whole catalogue), then picks a product by its popularity in that group. All users therefore
share the same ranking within a group. For a user who has seen ``n`` products in a group, the top
``k`` unseen products are among its first ``n + k``, so computing the exact top ``k`` is linear in
the number of events and avoids a cross join of users and products.

The ``shelf`` column identifies the group, and ``place`` is a product's rank within it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.shop import CART, PURCHASE, is_type
from shoptide.functions.times import (
    WEEK,
    TimestampLike,
    timestamp_literal,
    seconds_between,
)
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import running_sum, with_running_aggregates
from shoptide.operators.ranking import top_per_group
from shoptide.session import get_parallelism
from shoptide.sources.workspace import materialize

_GLOBAL_GROUP = "all"

# Every user's baseline interest in the whole catalogue, in units of undecayed views.
_GLOBAL_INTEREST_WEIGHT = 5.0

# Long candidate rank ranges, such as those of bots, are split into chunks this size to limit skew.
_RANKS_PER_CHUNK = 1000


def recommend_products(
    events: DataFrame,
    cutoff: TimestampLike,
    top_k: int = 10,
    half_life: timedelta = 2 * WEEK,
) -> DataFrame:
    """Return the ``top_k`` unseen products for each user with events before ``cutoff``."""
    age = (
        seconds_between("event_ts", timestamp_literal(cutoff))
        / half_life.total_seconds()
    )
    event_weight = (
        F.when(is_type(PURCHASE), 2.0).when(is_type(CART), 1.5).otherwise(1.0)
    )
    interactions = materialize(
        events.filter(F.col("event_ts") < timestamp_literal(cutoff))
        .dropna(subset=["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(
            F.max(event_weight * F.pow(0.5, age)).alias("interest"),
            F.max("category_id").alias("category_id"),
        )
    )
    groups = F.array_compact(
        F.array(F.lit(_GLOBAL_GROUP), F.max("category_id").cast("string"))
    )
    products = materialize(
        interactions.groupBy("product_id").agg(
            F.count("*").alias("users"), groups.alias("shelves")
        )
    )
    candidates = lookup_join(
        _select_candidate_ranks(interactions, products, top_k),
        _rank_products_per_group(products),
        ["shelf", "place"],
    )
    unseen = (
        candidates.withColumn("score", F.col("interest") * F.col("popularity"))
        .unionByName(
            interactions.withColumn("is_seen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(
            (F.max("score") + F.max("general")).alias("score"),
            F.max("is_seen").alias("is_seen"),
        )
        .filter(F.col("is_seen").isNull())
    )
    top_products = top_per_group(
        unseen, ["user_id"], [F.desc("score"), "product_id"], top_k, "item_rank"
    )
    return top_products.select("user_id", "item_rank", "product_id", "score")


def _rank_products_per_group(products: DataFrame) -> DataFrame:
    """Rank each group's products, adding in-group ``popularity`` and a global ``general`` score."""
    group_products = products.select(
        F.explode("shelves").alias("shelf"),
        (-F.col("users")).alias("rarity"),
        "product_id",
        "users",
    )
    ranked = with_running_aggregates(
        group_products,
        ["shelf"],
        ["rarity", "product_id"],
        place=running_sum(F.lit(1)),
        ahead=running_sum("users", inclusive=False),
        rest=running_sum("users", reverse=True),
    )
    popularity = F.col("users") / (F.col("ahead") + F.col("rest"))
    global_score = (
        _GLOBAL_INTEREST_WEIGHT * F.col("users") / products.agg(F.sum("users")).scalar()
    )
    return materialize(
        ranked.select(
            "shelf",
            "place",
            "product_id",
            popularity.alias("popularity"),
            global_score.alias("general"),
        )
    )


def _select_candidate_ranks(
    interactions: DataFrame, products: DataFrame, top_k: int
) -> DataFrame:
    """Return the candidate ranks and ``interest`` for each user and group they interacted with."""
    user_interest = F.when(F.col("shelf") == _GLOBAL_GROUP, 0.0).otherwise(
        F.sum("interest")
    )
    chunk_start = F.col("first_place")
    max_rank = F.col("depth")
    chunk_end = F.least(chunk_start + _RANKS_PER_CHUNK - 1, max_rank)
    return (
        lookup_join(interactions, products, ["product_id"])
        .withColumn("shelf", F.explode("shelves"))
        .groupBy("user_id", "shelf")
        .agg(user_interest.alias("interest"), (F.count("*") + top_k).alias("depth"))
        .withColumn(
            "first_place",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK))),
        )
        .repartition(get_parallelism(interactions.sparkSession), "user_id", chunk_start)
        .withColumn("place", F.explode(F.sequence(chunk_start, chunk_end)))
        .select("user_id", "shelf", "place", "interest")
    )
