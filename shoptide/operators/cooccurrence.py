"""Exact item co-occurrence counts for groups of any size.

Only short groups are exploded into pairs, which bounds the work per row. Long groups, such as
crawler sessions, are kept as item lists. Items are hash-partitioned into blocks, and each task
counts co-occurrences between two blocks and emits only the qualifying pairs.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.columns import sum_or_zero
from shoptide.operators import skew
from shoptide.operators.joins import LookupJoin, lookup_join
from shoptide.operators.tile_product import TileProduct
from shoptide.session import get_parallelism
from shoptide.sources.workspace import materialize

# Pickle this module by value so executors can run the counting UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORT_GROUP_SETTING = "spark.shoptide.shortGroupItems"
DEFAULT_SHORT_GROUP_ITEMS = 200

# IDs are packed into arrays, so a task can handle many more IDs than it could rows.
_SLICES_PER_TILE = 20

_PAIR_SCHEMA = "item bigint, other bigint, shared bigint"


@dataclass(frozen=True)
class Groups:
    """Distinct ``(group, item)`` rows, split into short and long groups. Items are integers.

    ``count`` is the number of groups. ``expanded_rows`` is their total row count plus the number
    of pairs generated by the short groups.
    """

    short: DataFrame
    long: DataFrame | None
    count: int
    expanded_rows: int

    @classmethod
    def of(cls, memberships: DataFrame) -> "Groups":
        """Split ``memberships`` by group size.

        The input is scanned more than once. Rows with a null item only affect the group count.
        """
        limit = memberships.sparkSession.conf.get(
            SHORT_GROUP_SETTING, str(DEFAULT_SHORT_GROUP_ITEMS)
        )
        size = F.col("size")
        is_long = size > int(limit)
        num_pairs = F.when(is_long, 0).otherwise(size * (size - 1) / 2).cast("bigint")
        # One row per long group, plus one row with a null group that aggregates all short groups.
        group_stats = materialize(
            memberships.groupBy("group")
            .agg(F.count("item").alias("size"))
            .groupBy(F.when(is_long, F.col("group")).alias("group"))
            .agg(F.count("*").alias("groups"), F.sum(size + num_pairs).alias("rows"))
        )
        num_groups, expanded_rows = group_stats.agg(
            sum_or_zero("groups"), sum_or_zero("rows")
        ).first()
        memberships = memberships.dropna(subset=["item"])
        long_groups = group_stats.select("group").dropna()
        if long_groups.isEmpty():
            return cls(memberships, None, num_groups, expanded_rows)
        group_lookup = LookupJoin(memberships, ["group"], long_groups)
        long_memberships = materialize(group_lookup.join(long_groups, "semi"))
        return cls(
            group_lookup.join(long_groups, "anti"),
            long_memberships,
            num_groups,
            expanded_rows,
        )

    def short_pairs(self) -> DataFrame:
        """Return ``(group, item, other)`` rows with ``item < other`` for the short groups."""
        # Set the partition count, or Spark would coalesce partitions based on pre-explode size.
        num_partitions = get_parallelism(self.short.sparkSession)
        following_items = F.slice("items", F.col("position") + 2, F.size("items"))
        return (
            self.short.repartition(num_partitions, "group")
            .groupBy("group")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("group", "items", F.posexplode("items").alias("position", "item"))
            .select("group", "item", F.explode(following_items).alias("other"))
        )


def count_cooccurrences(
    groups: Groups, min_shared: int, top: int | None = None
) -> DataFrame:
    """Count co-occurrences for item pairs that share at least ``min_shared`` groups.

    Returns ``(item, other, shared)`` in both directions. If ``top`` is set, a pair may be omitted
    unless it is among its item's first ``top`` by ``shared`` descending and ``other`` ascending.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, not {min_shared}")
    meets_threshold = F.col("shared") >= min_shared
    short_counts = (
        groups.short_pairs().groupBy("item", "other").agg(F.count("*").alias("shared"))
    )
    if groups.long is None:
        return symmetrize_pairs(short_counts.filter(meets_threshold))

    # Long groups can add to a pair's count only if both items occur in some long group.
    short_counts = materialize(short_counts)
    long_group_items = materialize(groups.long.select("item").distinct())
    partial_counts = lookup_join(short_counts, long_group_items, ["item"], "semi")
    partial_counts = lookup_join(
        partial_counts, long_group_items.toDF("other"), ["other"], "semi"
    )
    total_counts = _add_long_group_counts(
        groups.long, symmetrize_pairs(partial_counts), min_shared, top
    )
    # For a pair on both sides of the union, max picks the complete count from ``total_counts``.
    return (
        symmetrize_pairs(short_counts.filter(meets_threshold))
        .union(total_counts)
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), reversed_pair)), "shared"
    )


def _add_long_group_counts(
    memberships: DataFrame, partial_counts: DataFrame, min_shared: int, top: int | None
) -> DataFrame:
    """Add long-group counts to ``partial_counts``, including pairs found only in long groups."""
    grid = _Grid.fitting(memberships, partial_counts)
    pairs = partial_counts.withColumn(
        "tile", grid.tile(grid.block("item"), grid.block("other"))
    )
    tiles = grid.tiled_lists(memberships).unionByName(pairs, allowMissingColumns=True)
    # Use one partition per tile. Based on input size, Spark would coalesce them into a single task.
    by_tile = tiles.repartitionById(
        min(grid.blocks**2, skew.MAX_SLICES), "tile"
    ).groupBy("tile")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_tile(pa.Table.from_batches(list(batches)), min_shared, top)

    return by_tile.applyInArrow(count_pairs, _PAIR_SCHEMA)


@dataclass(frozen=True)
class _Grid:
    """A partitioning of the item-item matrix into ``blocks`` by ``blocks`` tiles."""

    blocks: int

    @classmethod
    def fitting(cls, memberships: DataFrame, pairs: DataFrame) -> "_Grid":
        """Size a grid so that it uses all cores and each tile fits in one task's memory."""
        spark = memberships.sparkSession
        rows_per_task = _SLICES_PER_TILE * skew.get_rows_per_slice(spark)
        min_tiles = max(
            2 * spark.sparkContext.defaultParallelism, pairs.count() / rows_per_task
        )
        return cls(
            math.ceil(max(memberships.count() / rows_per_task, math.sqrt(min_tiles)))
        )

    def block(self, item_col: str) -> Column:
        return F.pmod(F.hash(item_col), F.lit(self.blocks))

    def tile(self, item_block: Column, other_block: Column) -> Column:
        return item_block * self.blocks + other_block

    def tiled_lists(self, memberships: DataFrame) -> DataFrame:
        """Replicate each group's sorted ``ids`` per block to that block's row and column of tiles.

        ``is_item`` is true for the row side and false for the column side. Tiles that the group
        cannot contribute to are skipped.
        """
        with_block = memberships.withColumn("block", self.block("item"))
        ids = F.sort_array(F.collect_list("item")).alias("ids")
        group_blocks = materialize(
            with_block.groupBy("group").agg(F.collect_set("block").alias("blocks"))
        )
        block = F.col("block")
        other_block = F.col("facing")
        tile_assignments = F.array(
            F.struct(
                self.tile(block, other_block).alias("tile"),
                F.lit(True).alias("is_item"),
            ),
            F.struct(
                self.tile(other_block, block).alias("tile"),
                F.lit(False).alias("is_item"),
            ),
        )
        return (
            lookup_join(
                with_block.groupBy("group", "block").agg(ids), group_blocks, ["group"]
            )
            .withColumn("facing", F.explode("blocks"))
            .select(F.inline(tile_assignments), "group", "ids")
        )


def _count_tile(
    tile: pa.Table, min_shared: int, top: int | None
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences in one tile and yield the pairs in batches of bounded size."""
    groups = tile["group"].unique()

    def flatten_memberships(item_lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        group_indices = pc.index_in(item_lists["group"], groups).to_numpy()
        ids = item_lists["ids"]
        return pc.list_flatten(ids).to_numpy(), np.repeat(
            group_indices, pc.list_value_length(ids)
        )

    def build_batch(
        items: np.ndarray, others: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        pairs = pa.record_batch({"item": items, "other": others, "shared": counts})
        return pairs.filter((items != others) & (counts >= min_shared))

    sides = tile.filter(tile["is_item"]), tile.filter(pc.invert(tile["is_item"]))
    tile_product = TileProduct(*map(flatten_memberships, sides))
    partial_counts = tile.filter(tile["is_item"].is_null())
    items, others, counts = (
        partial_counts[name].to_numpy() for name in ("item", "other", "shared")
    )
    yield build_batch(items, others, counts + tile_product.shared_by(items, others))
    # Request one extra pair, because an item's top matches include the item itself.
    for pair_arrays in tile_product.strong_pairs(
        min_shared, None if top is None else top + 1
    ):
        yield build_batch(*pair_arrays)
