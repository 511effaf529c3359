"""Vector propagation between items and their groups, as a blocked sparse matrix product.

Joins would shuffle a full vector for every membership, twice per iteration. Instead, groups are
partitioned into blocks of bounded size, and each vector is sent once to every block containing its
item. Using few blocks limits replication, so the work is also split by axis: a tile is one block
restricted to a few axes. The tiles' partial sums for an item are combined in that item's shard.
"""

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptide.operators import skew
from shoptide.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS_SETTING = "spark.shoptide.blockRows"
DEFAULT_BLOCK_ROWS = 2**25

_MIN_BLOCKS = 4
_TILE_AXES = 4

# Target number of memberships per packing task and per item shard.
_SHARD_ROWS = 2**19

# Vectors for one block and shard, limited to one tile's axes, as a flattened axes-by-items matrix.
_VECTOR_SCHEMA = "tile int, block int, shard int, first_axis int, item_count int, values array<double>"
_PACK_SCHEMA = "block int, places array<int>, sizes array<int>, slice_of array<int>"
_RESULT_SCHEMA = "item bigint, groups bigint, vector array<double>"


def propagate_vectors(
    memberships_df: DataFrame,
    axes: Sequence[str],
    init_fn: Callable[[Column, Column], Column],
    iterations: int,
) -> DataFrame:
    """Return each ``item`` with its number of ``groups`` and its propagated ``vector``.

    Vectors are initialized with ``init_fn(axis_name, item)``. Each iteration sets a group's vector
    to the mean of its items, then an item's vector to the L2-normalized sum of its groups.

    ``memberships_df`` must hold distinct ``(group, item)`` rows and is scanned several times. All
    iterations form one lazy plan, so they reuse the shuffle of the groups.
    """
    if iterations < 1:
        raise ValueError(f"passes must be at least 1, not {iterations}")
    spark = memberships_df.sparkSession
    row_count = memberships_df.count()
    num_axes = len(axes)
    block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    num_blocks = max(_MIN_BLOCKS, math.ceil(row_count / block_rows))
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _SHARD_ROWS)
    )
    axis_offsets = list(range(0, num_axes, _TILE_AXES))
    num_tiles = num_blocks * len(axis_offsets)

    def replicate_to_tiles(df: DataFrame) -> DataFrame:
        replicated_df = df.select(
            "*", F.posexplode(F.lit(axis_offsets)).alias("tile", "first_axis")
        )
        tile_id = F.col("tile") * num_blocks + F.col("block")
        return replicated_df.withColumn("tile", tile_id).repartitionById(
            num_tiles, "tile"
        )

    block_members_df = memberships_df.withColumn(
        "block", _hash_bucket(num_blocks, "group")
    )
    shard_items_df = materialize(_collect_shard_items(block_members_df, num_shards))
    packs_df = replicate_to_tiles(
        _dealt(shard_items_df, num_blocks, "block")
        .cogroup(
            _dealt(_pack_groups(block_members_df, num_shards), num_blocks, "block")
        )
        .applyInArrow(_index_packs, _PACK_SCHEMA)
    )

    def run_iteration(
        by_tile: GroupedData, output_fn: Callable, schema: str
    ) -> DataFrame:
        partial_sums_df = by_tile.cogroup(packs_df.groupBy("tile")).applyInArrow(
            _sum_group_means, _VECTOR_SCHEMA
        )
        by_shard = _dealt(partial_sums_df, num_shards, "shard").cogroup(
            _dealt(shard_items_df, num_shards, "shard")
        )
        return by_shard.applyInArrow(
            lambda sums, items: output_fn(_Shard(sums, items, num_axes)), schema
        )

    # Compute the initial vectors after the shuffle so that only item IDs are shuffled.
    axis_names = F.slice(F.lit(list(axes)), F.col("first_axis") + 1, _TILE_AXES)
    initial_values = F.transform(
        axis_names, lambda name: F.transform("items", lambda item: init_fn(name, item))
    )
    by_tile = (
        replicate_to_tiles(shard_items_df.drop("groups"))
        .withColumns(
            {"item_count": F.size("items"), "values": F.flatten(initial_values)}
        )
        .drop("items")
        .groupBy("tile")
    )
    for _ in range(iterations - 1):
        by_tile = _dealt(
            run_iteration(by_tile, _Shard.by_tile, _VECTOR_SCHEMA), num_tiles, "tile"
        )
    return run_iteration(by_tile, _Shard.by_item, _RESULT_SCHEMA)


def _dealt(df: DataFrame, num_partitions: int, key: str) -> GroupedData:
    """Group by a zero-based key with one partition per value, avoiding skew from hash collisions."""
    # Re-alias the columns so a DataFrame can be cogrouped with one derived from it.
    return df.repartitionById(num_partitions, key).toDF(*df.columns).groupBy(key)


def _hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def _pack_groups(block_members_df: DataFrame, packs: int) -> DataFrame:
    """Pack each block's groups into rows of concatenated ``members`` lists and their ``sizes``.

    Each list is a whole group, or a slice of the large group identified by its ``slice_of`` entry.
    """
    key_hash = skew.group_hash(["group"])
    sample_df = skew.sample(block_members_df, ["group", "item"]).select(key_hash)
    large_groups_df = (
        skew.large_groups(sample_df).orderBy(F.desc("slices")).limit(skew.MAX_SLICES)
    )
    slice_of = F.when(F.col("slice").isNotNull(), F.col("group")).alias("slice_of")
    return (
        block_members_df.select("*", key_hash)
        .join(F.broadcast(large_groups_df), skew.GROUP_HASH_COLUMN, "left")
        .withColumn("slice", F.pmod(F.hash("item"), "slices"))
        .withColumn("pack", _hash_bucket(packs, "group", F.zeroifnull("slice")))
        .repartitionById(packs, "pack")
        .groupBy("pack", "block", "group", "slice")
        .agg(F.collect_list("item").alias("items"))
        .groupBy("pack", "block")
        .agg(F.collect_list(F.struct("items", slice_of)).alias("lists"))
        .select(
            "block",
            F.flatten("lists.items").alias("members"),
            F.transform("lists.items", F.size).alias("sizes"),
            "lists.slice_of",
        )
    )


def _collect_shard_items(block_members_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``items`` per block and shard, with each item's number of ``groups`` in that block."""
    return (
        block_members_df.groupBy(
            "block", _hash_bucket(num_shards, "item").alias("shard"), "item"
        )
        .count()
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "block")
        .agg(F.sort_array(F.collect_list(F.struct("item", "count"))).alias("counted"))
        .select("shard", "block", "counted.item", "counted.count")
        .toDF("shard", "block", "items", "groups")
    )


def _index_packs(listed: pa.Table, packs: pa.Table) -> pa.Table:
    """Encode item IDs and large group IDs as block-local indices, using -1 for unsliced groups."""
    items = np.concatenate(_to_numpy_arrays(listed.sort_by("shard")["items"]))
    large_groups = pc.unique(pc.list_flatten(packs["slice_of"])).drop_null()
    group_indices = [
        pc.index_in(row.values, large_groups).fill_null(-1).to_numpy()
        for row in packs["slice_of"]
    ]
    return pa.table(
        {
            "block": packs["block"],
            "places": _to_arrow_lists(
                _places(_to_numpy_arrays(packs["members"]), items)
            ),
            "sizes": _to_arrow_lists(_to_numpy_arrays(packs["sizes"])),
            "slice_of": _to_arrow_lists(group_indices),
        }
    )


def _sum_group_means(vectors: pa.Table, packs: pa.Table) -> pa.Table:
    """Replace each item's values with the sum of its groups' means, within one tile."""
    columns = (
        _to_numpy_arrays(packs[name]) for name in ("places", "sizes", "slice_of")
    )
    group_packs = [_Pack(*row) for row in zip(*columns, strict=True)]
    matrices = _to_matrices(vectors)
    large_groups = np.concatenate([pack.large_groups for pack in group_packs])
    large_group_sizes = np.bincount(
        large_groups, np.concatenate([pack.sizes[pack.slices] for pack in group_packs])
    )

    shard_order = np.argsort(vectors["shard"].to_numpy())
    sums = [np.empty_like(matrix) for matrix in matrices]
    shard_bounds = np.cumsum(vectors["item_count"].to_numpy()[shard_order])[:-1]
    for axis in range(len(matrices[0])):
        values = np.concatenate([matrices[row][axis] for row in shard_order])
        slice_totals = np.concatenate(
            [pack.slice_totals(values) for pack in group_packs]
        )
        large_group_means = np.bincount(large_groups, slice_totals) / large_group_sizes
        axis_sums = np.zeros_like(values)
        for pack in group_packs:
            pack.add_means(values, large_group_means, axis_sums)
        for row, shard_sums in zip(
            shard_order, np.split(axis_sums, shard_bounds), strict=True
        ):
            sums[row][axis] = shard_sums
    return _with_values(vectors, sums)


class _Pack:
    """Concatenated lists of item indices. The lists at ``slices`` are parts of ``large_groups``."""

    def __init__(self, places: np.ndarray, sizes: np.ndarray, slice_of: np.ndarray):
        self._places, self.sizes = places, sizes
        self.slices = np.flatnonzero(slice_of >= 0)
        self.large_groups = slice_of[self.slices]

    def slice_totals(self, values: np.ndarray) -> np.ndarray:
        return self._totals(values)[self.slices] if len(self.slices) else np.empty(0)

    def add_means(
        self, values: np.ndarray, large_group_means: np.ndarray, sums: np.ndarray
    ) -> None:
        means = self._totals(values) / self.sizes
        means[self.slices] = large_group_means[self.large_groups]
        np.add.at(sums, self._places, np.repeat(means, self.sizes))

    def _totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self._places], np.cumsum(self.sizes) - self.sizes)


class _Shard:
    """The item vectors of one shard, summed across all blocks and L2-normalized."""

    def __init__(self, sums: pa.Table, listed: pa.Table, size: int):
        self._sums = sums
        self._items = pc.unique(pc.list_flatten(listed["items"])).to_numpy()
        item_indices = _places(_to_numpy_arrays(listed["items"]), self._items)
        self._groups = np.bincount(
            np.concatenate(item_indices), pc.list_flatten(listed["groups"])
        )
        indices_by_block = dict(
            zip(listed["block"].to_pylist(), item_indices, strict=True)
        )
        tile_keys = zip(
            sums["first_axis"].to_pylist(), sums["block"].to_pylist(), strict=True
        )
        self._cells = [
            (slice(axis, axis + _TILE_AXES), indices_by_block[block])
            for axis, block in tile_keys
        ]
        totals = np.zeros((size, len(self._items)))
        for cells, values in zip(self._cells, _to_matrices(sums), strict=True):
            totals[cells] += values
        self._directions = totals / np.linalg.norm(totals, axis=0)

    def by_tile(self) -> pa.Table:
        """Return the updated values for each tile's items and axes."""
        return _with_values(
            self._sums, [self._directions[cells] for cells in self._cells]
        )

    def by_item(self) -> pa.Table:
        offsets = np.arange(len(self._items) + 1, dtype=np.int32) * len(
            self._directions
        )
        vectors = pa.ListArray.from_arrays(offsets, self._directions.T.ravel())
        items = self._items.astype(np.int64)
        group_counts = self._groups.astype(np.int64)
        return pa.table({"item": items, "groups": group_counts, "vector": vectors})


def _places(id_arrays: list[np.ndarray], items: np.ndarray) -> list[np.ndarray]:
    index = pd.Index(items)
    return [index.get_indexer(ids).astype(np.int32) for ids in id_arrays]


def _to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in lists]


def _to_arrow_lists(arrays: list[np.ndarray]) -> pa.ChunkedArray:
    return pa.chunked_array(
        pa.ListArray.from_arrays([0, array.size], array.ravel()) for array in arrays
    )


def _to_matrices(vectors: pa.Table) -> list[np.ndarray]:
    rows = zip(
        _to_numpy_arrays(vectors["values"]),
        vectors["item_count"].to_pylist(),
        strict=True,
    )
    return [values.reshape(-1, item_count) for values, item_count in rows]


def _with_values(vectors: pa.Table, matrices: list[np.ndarray]) -> pa.Table:
    return vectors.drop_columns("values").append_column(
        "values", _to_arrow_lists(matrices)
    )
