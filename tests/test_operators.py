"""Test generic operators against brute-force results, with a third of the rows on one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.operators import joins, ordered, ranking, tile_product
from shoptide.operators.cooccurrence import Groups, count_cooccurrences
from shoptide.operators.graph import connected_components, pagerank
from shoptide.operators.itemsets import frequent_itemsets
from shoptide.session import get_parallelism, temporary_settings
from shoptide.sources.workspace import SHARED_FOLDER_SETTING
from tests.support import create_df, get_physical_plan, collect_sorted_rows

SCHEMA = "key string, position bigint, value bigint"


def generate_skewed_records(count=600, seed=0):
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    positions = rng.sample(range(-5000, 5000), count)
    # Long runs of nulls make a slice depend on non-adjacent slices.
    return [
        (
            rng.choice(keys),
            position,
            None if -2000 < position < 2500 else rng.randint(-9, 9),
        )
        for position in positions
    ]


def group_by_key(records):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[1]):
        groups[record[0]].append(record)
    return groups


def get_max_partition_share(df):
    sizes = [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(spark, as_if_large):
    settings = {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    with temporary_settings(spark, settings):
        yield


@pytest.mark.usefixtures("any_size")
def test_running_aggregates(spark):
    records = generate_skewed_records()
    expected = set()
    for group in group_by_key(records).values():
        for index, record in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            sums = (sum(preceding) + (record[2] or 0), sum(following))
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.add((*record, *sums, max(preceding, default=None), *nearest))

    result_df = ordered.with_running_aggregates(
        create_df(spark, SCHEMA, records),
        ["key"],
        ["position"],
        so_far=ordered.running_sum("value"),
        rest=ordered.running_sum("value", inclusive=False, reverse=True),
        record=ordered.running_max("value", inclusive=False),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


@pytest.mark.usefixtures("many_tasks")
def test_running_aggregates_distribute_hot_key_across_partitions(spark):
    hot_key_df = spark.range(4000).withColumn("key", F.lit("hot"))
    result_df = ordered.with_running_aggregates(
        hot_key_df, ["key"], ["id"], total=ordered.running_sum("id")
    )
    assert get_max_partition_share(result_df.filter(F.col("total") >= 0)) < 0.2


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    ("skip", "limit"), [(0, 0), (3, 4), (250, 0), (590, 100), (600, 1)]
)
def test_row_offsets_and_take_range_apply_skip_and_limit(spark, skip, limit):
    records = generate_skewed_records()
    df = create_df(spark, SCHEMA, records)
    numbered = list(enumerate(sorted(position for _, position, _ in records)))
    expected = numbered[skip : skip + limit if limit else None]

    offsets_df = ordered.with_row_offsets(df, ["position"], skip, limit)
    assert collect_sorted_rows(offsets_df.select("row_offset", "position")) == expected
    range_df = ordered.take_range(df, "position", skip, limit)
    assert collect_sorted_rows(range_df.select("position")) == [
        (position,) for _, position in expected
    ]
    assert "Exchange" not in get_physical_plan(range_df)


def test_take_range_rejects_negative_skip(spark):
    with pytest.raises(ValueError, match="negative"):
        ordered.take_range(spark.range(3), "id", skip=-1)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, how):
    fact_df = create_df(spark, SCHEMA, generate_skewed_records())
    lookup_df = create_df(
        spark, "key string, label int", [("hot", 1), ("a", 2), ("z", 3), (None, 4)]
    )
    assert collect_sorted_rows(
        joins.lookup_join(fact_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("many_tasks")
def test_lookup_join_salts_hot_key_above_broadcast_threshold(spark):
    fact_df = spark.range(4000).withColumn("key", F.lit(7))
    lookup_df = spark.range(10).select(
        F.col("id").cast("int").alias("key"), F.lit("x").alias("label")
    )
    joined_df = joins.lookup_join(fact_df, lookup_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.25


def test_broadcast_threshold_uses_uncompressed_size(spark):
    compressible_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    with temporary_settings(spark, {joins.BROADCAST_BYTES_SETTING: 50_000}):
        assert joins.fits_broadcast(compressible_df.select("id"))
        assert not joins.fits_broadcast(compressible_df)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_includes_exact_matches(spark, forward):
    left_rows = [
        (key, position // 50, position)
        for key, position, _ in generate_skewed_records(300, seed=1)
        if key
    ]
    right_rows = [
        (key, position // 50)
        for key, position, _ in generate_skewed_records(300, seed=2)
    ]

    def find_nearest_time(key, left_time):
        times = [time for right_key, time in right_rows if right_key == key]
        if forward:
            return min((time for time in times if time >= left_time), default=None)
        return max((time for time in times if time <= left_time), default=None)

    result_df = joins.asof_join(
        create_df(spark, "key string, asked bigint, id bigint", left_rows),
        create_df(spark, "key string, known bigint", right_rows),
        ["key"],
        "asked",
        "known",
        forward=forward,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*row, find_nearest_time(*row[:2])) for row in left_rows
    )


@pytest.mark.usefixtures("any_size")
def test_blocked_cross_join_returns_cartesian_product(spark):
    joined_df = joins.blocked_cross_join(
        spark.range(40), spark.range(7).toDF("label"), block_size=2
    )
    assert collect_sorted_rows(joined_df) == list(product(range(40), range(7)))


@pytest.mark.usefixtures("any_size")
def test_exact_median(spark):
    records = [
        (key, position, None if position % 9 == 0 else position // 20)
        for key, position, _ in generate_skewed_records()
    ]
    groups = group_by_key([*records, ("only null", 0, None)])
    expected = {
        (key, len(group), statistics.median(values) if values else None)
        for key, group in groups.items()
        for values in [[value for *_, value in group if value is not None]]
    }
    df = create_df(
        spark, SCHEMA, [record for group in groups.values() for record in group]
    )
    assert (
        set(collect_sorted_rows(ranking.exact_median(df, ["key"], "value"))) == expected
    )


def test_latest_per_key_keeps_latest_row_with_null_or_smaller_value(spark):
    df = create_df(
        spark, SCHEMA, [("a", 2, None), ("a", 1, 9), ("b", 1, 9), ("b", 2, 2)]
    )
    assert collect_sorted_rows(ranking.latest_per_key(df, ["key"], "position")) == [
        ("a", 2, None),
        ("b", 2, 2),
    ]


def generate_baskets():
    rng = random.Random(3)
    baskets = [
        rng.sample(range(-2, 22), rng.choice([1, 2, 3, 3, 4, 6])) for _ in range(90)
    ]
    return [*baskets, range(-2, 60), range(10, 70), range(0, 40, 3)]


def create_membership_df(spark, groups):
    memberships = [(f"g{n}", item) for n, group in enumerate(groups) for item in group]
    return create_df(spark, "group string, item bigint", memberships)


def count_itemsets(groups, size):
    return Counter(
        items for group in groups for items in combinations(sorted(group), size)
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(("min_shared", "top"), [(1, None), (2, 3)])
def test_cooccurrence_counts_are_exact(spark, min_shared, top):
    neighbors_by_item = defaultdict(list)
    for (item, other), count in count_itemsets(generate_baskets(), 2).items():
        if count >= min_shared:
            neighbors_by_item[item].append((-count, other))
            neighbors_by_item[other].append((-count, item))
    expected = [
        (item, other, -negated_count)
        for item, neighbors in neighbors_by_item.items()
        for negated_count, other in sorted(neighbors)[:top]
    ]
    counts_df = count_cooccurrences(
        Groups.of(create_membership_df(spark, generate_baskets())), min_shared, top
    )
    if top:
        counts_df = ranking.top_per_group(
            counts_df, ["item"], [F.desc("shared"), "other"], top, "rank"
        )
    assert collect_sorted_rows(counts_df.select("item", "other", "shared")) == sorted(
        expected
    )


@pytest.mark.usefixtures("any_size")
def test_null_items_count_toward_groups_but_not_pairs(spark):
    groups = Groups.of(
        create_membership_df(spark, [[None, None], [1, 2, None], [None, *range(6)]])
    )
    assert groups.count == 3
    assert collect_sorted_rows(count_cooccurrences(groups, min_shared=2)) == [
        (1, 2, 2),
        (2, 1, 2),
    ]


@pytest.mark.parametrize("dense_cells", [0, 2**24])
@pytest.mark.parametrize(("min_shared", "top"), [(1, None), (2, 3), (3, None)])
def test_tile_product_is_computed_in_bounded_chunks(
    monkeypatch, dense_cells, min_shared, top
):
    monkeypatch.setattr(tile_product, "_CHUNK", 500)
    monkeypatch.setattr(tile_product, "_DENSE_CELLS", dense_cells)
    monkeypatch.setattr(tile_product, "_PAIR_COST", 10**6)
    incidence = np.random.default_rng(0).random((30, 200)) < 0.05
    incidence[0] = True
    group_ids, item_ids = np.nonzero(incidence)
    counts = incidence.T.astype(int) @ incidence

    product = tile_product.TileProduct((item_ids, group_ids), (item_ids, group_ids))
    chunks = list(product.strong_pairs(min_shared, top))
    assert max(len(items) for items, _, _ in chunks) < 1000
    assert sorted(
        pair for chunk in chunks for pair in zip(*chunk, strict=True)
    ) == sorted(
        (item, other, row[other])
        for item, row in enumerate(counts)
        for other in np.argsort(-row, kind="stable")[:top]
        if row[other] >= min_shared
    )
    assert list(product.shared_by(item_ids, item_ids[::-1])) == list(
        counts[item_ids, item_ids[::-1]]
    )


def test_expanding_join_distributes_hot_key_across_partitions(spark):
    hot_key_df = spark.range(1200).withColumn("key", F.floor(F.col("id") / 1200))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 12}):
        joined_df = joins.expanding_join(
            hot_key_df, hot_key_df.withColumnRenamed("id", "other"), ["key"]
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert len(partition_sizes) >= get_parallelism(spark) // 2
    assert sum(partition_sizes) == 1200**2


def test_iterative_operators_clean_up_intermediate_results(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())
    connected_components(
        create_df(spark, "source bigint, target bigint", list(pairwise(range(9))))
    )
    frequent_itemsets(
        create_membership_df(spark, [range(4)] * 2), min_groups=2, max_size=4
    )
    assert len(set(shared_dir.iterdir()) - paths_before) == 2


@pytest.mark.usefixtures("any_size")
def test_frequent_itemsets(spark):
    counts = sum(
        (count_itemsets(generate_baskets(), size) for size in (2, 3, 4)), Counter()
    )
    itemsets_df = frequent_itemsets(
        create_membership_df(spark, generate_baskets()), min_groups=3, max_size=4
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


@pytest.mark.usefixtures("any_size")
def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(100, 400), 40)
    edges = [*pairwise(chain), *((90, leaf) for leaf in range(-5, 60)), (99, 99)]
    expected = [(node, min(chain)) for node in chain] + [
        (n, -5) for n in (90, *range(-5, 60))
    ]
    components_df = connected_components(
        create_df(spark, "source bigint, target bigint", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_pagerank_converges_within_tolerance(spark):
    # Random edges into a hub, a two-node rank sink that converges slowly, and an isolated node.
    rng, num_nodes = random.Random(5), 30
    edges = [(rng.randrange(25), rng.choice([0, rng.randrange(27)])) for _ in range(80)]
    weights = Counter([*edges, (1, 27), (27, 28), (28, 27)])
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[source, target] = weight
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / out_weights.clip(min=1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    nodes_df = create_df(
        spark, "node bigint, out_weight double", list(enumerate(out_weights[:, 0]))
    )
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = pagerank(
        nodes_df,
        create_df(spark, "source bigint, target bigint, weight int", weighted_edges),
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=0.001
    )
