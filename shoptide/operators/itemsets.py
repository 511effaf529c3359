"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so three large identical baskets cause exponential blow-up,
and it requires each basket as a single array. This module uses an Apriori-style search instead,
extending only frequent itemsets, one item at a time.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.cooccurrence import Groups, count_cooccurrences
from shoptide.operators.joins import expanding_join, lookup_join
from shoptide.sources.workspace import materialize, release, work_scope


def frequent_itemsets(
    memberships: DataFrame, min_groups: int, max_size: int
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that occur in at least ``min_groups`` groups.

    ``memberships`` are distinct ``(group, item)`` rows. Returns ``items``, sorted ascending, and
    ``groups``, the support count.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")
    with work_scope() as keep:
        levels = _mine_itemsets_by_size(Groups.of(memberships), min_groups, max_size)
        return keep(
            reduce(DataFrame.union, levels).withColumn("items", F.sort_array("items"))
        )


def _mine_itemsets_by_size(
    groups: Groups, min_groups: int, max_size: int
) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets per itemset size."""
    pairs = _orient_pairs_by_degree(
        materialize(count_cooccurrences(groups, min_groups))
    )
    levels = [pairs.select(F.array("item", "other"), "shared").toDF("items", "groups")]

    occurrences = _find_pair_occurrences(groups, pairs)
    checkpoints = []
    for size in range(3, max_size + 1):
        checkpoints.append(materialize(occurrences))
        release(*checkpoints[:-1])
        candidates = _extend_itemsets(checkpoints[-1])
        support_counts = candidates.groupBy("items").agg(F.count("*").alias("groups"))
        frequent = materialize(support_counts.filter(F.col("groups") >= min_groups))
        levels.append(frequent)
        if size == max_size or frequent.isEmpty():
            break
        occurrences = lookup_join(candidates, frequent, ["items"], "semi")
    return levels


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Deduplicate symmetric pairs, putting the lower-degree item first.

    Itemsets are extended from their first item, so this avoids pairing up the many neighbours of
    a high-degree item such as a bestseller.
    """
    degrees = pairs.groupBy("item").agg(F.count("*").alias("partners"))
    oriented_pair = F.min(F.struct("partners", "item", "other", "shared")).alias("pair")
    return materialize(
        lookup_join(pairs, degrees, ["item"])
        .groupBy(F.least("item", "other"), F.greatest("item", "other"))
        .agg(oriented_pair)
        .select("pair.item", "pair.other", "pair.shared")
    )


def _find_pair_occurrences(groups: Groups, pairs: DataFrame) -> DataFrame:
    """Return a ``(group, items)`` row for each occurrence of a frequent pair in a group."""
    items = F.array("item", "other").alias("items")
    canonical_pairs = pairs.select(
        F.least("item", "other").alias("item"),
        F.greatest("item", "other").alias("other"),
        items,
    )
    short_occurrences = lookup_join(
        groups.short_pairs(), canonical_pairs, ["item", "other"]
    ).select("group", "items")
    if groups.long is None:
        return short_occurrences
    other_memberships = groups.long.withColumnRenamed("item", "other")
    candidates = expanding_join(groups.long, pairs, ["item"])
    long_occurrences = candidates.join(other_memberships, ["group", "other"], "semi")
    return short_occurrences.union(long_occurrences.select("group", items))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by joining a group's frequent itemsets that differ only in the last item."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("stem")
    left = occurrences.select("group", prefix, F.element_at("items", -1).alias("item"))
    right = left.withColumnRenamed("item", "other")
    return (
        expanding_join(left, right, ["group", "stem"])
        .filter(F.col("item") < F.col("other"))
        .select("group", F.concat("stem", F.array("item", "other")).alias("items"))
    )
