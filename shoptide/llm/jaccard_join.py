"""An exact Jaccard self-join on word shingles for clustering near-duplicates.

Exact duplicates collapse into one node. Nodes that share enough prefix tokens under the first
global ordering are candidates. Candidate pairs are never materialized. Instead, nodes are grouped
into blocks of bounded size, and each task takes a tile of one or two blocks, intersects the prefix
filters of all orderings, verifies the remaining pairs and emits at most one edge per node.

The first pass compares only within blocks, each of which also gets the most central node of its
group. This connects a near-duplicate cluster of any size in linear time. The second pass checks
every token that still spans multiple components, so no edge that could merge two is missed.

Aggregates by token, group or component are materialized before being joined back. This lets
adaptive query execution split the join on a skewed key, which it cannot do directly after an
aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.attach import join_lookup
from shoptide.llm.batches import (
    Columns,
    broadcast,
    map_batches,
    text_key,
    sanitize_utf8,
    with_computed_columns,
)
from shoptide.llm.shingles import (
    FREQUENCY_SLOTS,
    ShingleSets,
    SimilarityConfig,
    find_similar_pairs,
)
from shoptide.operators.graph import connected_components
from shoptide.session import get_parallelism
from shoptide.sources.workspace import materialize, work_scope

BLOCK_BYTES_SETTING = "spark.shoptide.blockBytes"
DEFAULT_BLOCK_BYTES = 2 * 2**20

# Overhead added to each text's size, which caps a block of tiny texts at a few hundred nodes.
_NODE_BYTES = 4096

_EDGES_PER_TASK = 100_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size``.

    A component contains the documents transitively connected by similar pairs, and its ID is its
    lowest ``doc_id``. With ``count_links``, ``n_links`` is the number of other rows similar to each
    row. This requires verifying every pair within a group, which is quadratic in the group size.

    A text that is null or has no words has no shingles and matches nothing, even an identical text.
    Long texts are not truncated, and the threshold is inclusive. Duplicate rows count as exact
    duplicates and each get a result. Sharing an ID does not link rows, and a component's ID is null
    only if all its IDs are null. Output columns overwrite existing columns of the same name.
    """
    with work_scope() as keep_result:
        clusters = keep_result(_SimilarityJoin(docs, similarity).groups(count_links))
    joined, lookup_col = join_lookup(docs, clusters, key=text_key())
    defaults = {
        "n_shingles": F.lit(0),
        "component_id": F.col("doc_id"),
        "component_size": F.lit(1),
    }
    if count_links:
        defaults["n_links"] = F.lit(0)
    results = {
        name: F.coalesce(F.col(lookup_col)[name], value)
        for name, value in defaults.items()
    }
    return joined.withColumns(results).drop(lookup_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` component, with its columns unchanged.

    The row with the lowest ``doc_id`` is kept. Ties are broken by a hash of the row.
    """
    with work_scope() as keep_result:
        clusters = (
            _SimilarityJoin(docs, similarity)
            .groups()
            .filter(F.col("component_size") > 1)
        )
        clusters = keep_result(clusters.select("key", "component_id", "leads"))
    joined, lookup_col = join_lookup(docs, clusters, key=text_key())
    cluster = F.col(lookup_col)
    is_canonical = cluster["leads"] & F.col("doc_id").eqNullSafe(
        cluster["component_id"]
    )
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return joined.filter(cluster.isNull() | is_canonical).drop(lookup_col)
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    canonical = joined.filter(is_canonical).withColumn(
        lookup_col, cluster.withField("content", row_hash)
    )
    rank = F.row_number().over(
        Window.partitionBy(cluster["key"]).orderBy(cluster["content"])
    )
    deduplicated = canonical.withColumn(lookup_col, rank).filter(cluster == 1)
    return (
        joined.filter(cluster.isNull())
        .drop(lookup_col)
        .union(deduplicated.drop(lookup_col))
    )


class _SimilarityJoin:
    """Intermediate tables of one self-join. ``node`` identifies each distinct text with words."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._spark = docs.sparkSession
        self._block_bytes = int(
            self._spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        texts = docs.select(
            "doc_id", text_key().alias("key"), sanitize_utf8().alias("text")
        )
        levels = broadcast(
            self._spark, _estimate_frequency_levels(texts, similarity.shingle_words)
        )
        self._compare = partial(_compare_tile, levels, similarity)
        self._nodes = materialize(_deduplicate_texts(texts, levels, similarity))
        self._candidates = _candidates(self._nodes, is_open=F.count("*") > 1)
        self._texts = materialize(_get_node_texts(self._candidates, texts))

    def groups(self, count_links: bool = False) -> DataFrame:
        """Return results per distinct text. ``leads`` flags each component's canonical text."""
        components = self._by_all_pairs() if count_links else self._in_two_rounds()
        node_attrs = self._nodes.select("node", "key", "doc_id", "copies", "n_shingles")
        nodes = node_attrs.join(components, "node", "left")
        nodes = materialize(
            nodes.withColumn("component", F.coalesce("component", "node"))
        )
        min_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(
            "lowest"
        )
        totals = nodes.groupBy("component").agg(
            min_doc, F.sum("copies").alias("component_size")
        )
        n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
        return nodes.join(materialize(totals), "component").select(
            "key",
            "n_shingles",
            F.col("lowest.doc_id").alias("component_id"),
            "component_size",
            (F.col("lowest.key") == F.col("key")).alias("leads"),
            *([n_links] if count_links else []),
        )

    def _in_two_rounds(self) -> DataFrame:
        """Assign each candidate a ``component`` by comparing within blocks, then across blocks."""
        nodes = self._within_blocks()
        spans_multiple = [F.min(name) != F.max(name) for name in ("component", "tile")]
        unresolved = _candidates(nodes, is_open=spans_multiple[0] & spans_multiple[1])
        if not unresolved.isEmpty():
            nodes = _merged(nodes, self._across_blocks(unresolved))
        return nodes.select("node", "component")

    def _by_all_pairs(self) -> DataFrame:
        """Compute each candidate's ``component`` and its ``n_links`` to the rows of other nodes."""
        matches = self._across_blocks(self._candidates)
        link_counts = matches.groupBy("node", "component").agg(
            F.sum("n_links").alias("n_links")
        )
        return _merged(link_counts, matches)

    def _within_blocks(self) -> DataFrame:
        """Compare candidates within each block and return them with ``tile`` and ``component``.

        Blocks overlap only in their group's centre node, whose ID labels every node connected to
        it. Such a multi-block component is marked ``settled``: its internal pairs are not compared
        again.
        """
        is_centre = F.col("node") == F.col("centre")
        tiles = F.explode(
            F.when(is_centre, _all_block_ids()).otherwise(F.array("block"))
        )
        members = self._in_blocks(self._candidates).withColumn("tile", tiles)
        compared = self._compared(
            members.withColumns({"side": F.col("node"), "first": is_centre})
        )
        is_settled = (F.col("reached") == F.col("centre")) & (F.col("blocks") > 1)
        nodes = compared.filter(F.col("tile") == F.col("block"))
        nodes = nodes.withColumns(
            {"component": F.col("reached"), "settled": is_settled}
        )
        return materialize(nodes.select(*self._nodes.columns, "tile"))

    def _across_blocks(self, candidates: DataFrame) -> DataFrame:
        """Compare each node with every block of every group that shares enough of its tokens."""
        blocked_nodes = materialize(self._in_blocks(candidates))
        postings = blocked_nodes.withColumn("token", F.explode("tokens"))
        token_groups = materialize(
            postings.select("token", "group", "blocks").distinct()
        )
        probe_cols = ["node", "component", "need", "block"]
        probes = (
            postings.select(
                "token", *probe_cols, "settled", F.col("group").alias("own_group")
            )
            .join(token_groups.hint("merge"), "token")
            .filter((F.col("group") != F.col("own_group")) | ~F.col("settled"))
            .groupBy(*probe_cols, "group", "blocks")
            .count()
            .filter(F.col("count") >= F.col("need"))
            .select(
                "node", "component", "block", F.explode(_all_block_ids()).alias("other")
            )
        )
        tile_cols = {
            "tile": F.array(F.least("block", "other"), F.greatest("block", "other")),
            "side": F.when(probes.block == probes.other, probes.node).otherwise(
                probes.block
            ),
            "first": F.lit(False),
        }
        return materialize(
            self._compared(probes.withColumns(tile_cols)).filter(F.col("n_links") > 0)
        )

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Add each node's ``block``, and its group's ``centre`` and number of ``blocks``."""
        groups = candidates.groupBy("group").agg(
            F.least(F.ceil(F.sum("weight") / self._block_bytes), F.count("*")).alias(
                "blocks"
            ),
            F.max_by("node", "centrality").alias("centre"),
        )
        joined = candidates.join(materialize(groups), "group")
        return joined.withColumn(
            "block", _block_id(F.pmod(F.xxhash64("node"), "blocks"))
        )

    def _compared(self, members: DataFrame) -> DataFrame:
        """Within each ``tile``, link similar nodes whose ``side`` and ``component`` both differ.

        Adds ``n_links`` and ``reached``, the resulting component label. The label comes from a
        connected node marked ``first`` if there is one.
        """
        output_cols = {
            name: F.lit(None).cast("bigint") for name in ("reached", "n_links")
        }
        tiles = members.join(self._texts, "node").repartition(
            get_parallelism(self._spark), "tile"
        )
        schema = tiles.drop("text", "rows").withColumns(output_cols).schema
        compare = self._compare
        return tiles.groupBy("tile").applyInArrow(lambda tile: compare(tile), schema)


def _estimate_frequency_levels(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return the log count of shingle repeats within document batches for each hash slot.

    This identifies boilerplate without shuffling every shingle. The estimate only affects the token
    orderings, and any ordering gives the same result.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = np.sort(
                ShingleSets.of_shingles(batch["text"].unique(), shingle_words).items
            )
            repeats = hashes[1:][hashes[1:] == hashes[:-1]]
            slots, counts = np.unique(repeats % FREQUENCY_SLOTS, return_counts=True)
            yield {"slot": slots, "n": counts}

    counts = map_batches(
        texts.select("text"), count_repeats, "slot int, n bigint"
    ).groupBy("slot")
    slot_levels = counts.agg(F.floor(F.log2(F.sum("n"))).cast("tinyint").alias("level"))
    slot_levels = slot_levels.filter(F.col("level") > 0).toArrow()
    levels = np.zeros(FREQUENCY_SLOTS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _deduplicate_texts(
    texts: DataFrame, levels: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    def compute_prefixes(text: pa.Array) -> Columns:
        shingle_sets = ShingleSets.of_shingles(text, similarity.shingle_words)
        prefixes = shingle_sets.prefixes(levels.value, 0, similarity)
        tokens = arrays.to_list_array(prefixes.items.view(np.int64), prefixes.bounds)
        min_overlap = similarity.least_in_prefixes(shingle_sets.sizes)
        return {"n_shingles": shingle_sets.sizes, "need": min_overlap, "tokens": tokens}

    weighted = texts.withColumn(
        "weight", F.octet_length("text").cast("bigint") + _NODE_BYTES
    )
    schema = "n_shingles bigint, need int, tokens array<bigint>"
    return (
        with_computed_columns(weighted, compute_prefixes, schema, F.col("text"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "weight", "need", "tokens")
            ),
        )
        .filter(F.col("n_shingles") > 0)
        .withColumn("node", F.monotonically_increasing_id())
        .withColumns({"component": F.col("node"), "settled": F.lit(False)})
    )


def _candidates(nodes: DataFrame, is_open: Column) -> DataFrame:
    """Filter each node's tokens by ``is_open`` and keep nodes with at least ``need`` remaining.

    ``is_open`` is an aggregate predicate over the nodes containing a token. The lowest such node is
    the token's ``hub``. A node's ``group`` is the lowest hub shared by enough of its tokens, except
    that a ``settled`` component stays in one group.
    """
    postings = nodes.withColumn("token", F.explode("tokens"))
    hub = F.min("node").alias("hub")
    node_count = F.count("*").alias("holders")
    tokens = (
        postings.groupBy("token")
        .agg(hub, node_count, is_open.alias("open"))
        .filter("open")
    )
    by_node = (
        postings.join(materialize(tokens).hint("merge"), "token")
        .groupBy("node")
        .agg(
            F.collect_list("token").alias("tokens"),
            F.sort_array(F.collect_list("hub")).alias("hubs"),
            F.sum("holders").alias("holders"),
        )
    )
    eligible_hubs = F.filter(
        "hubs", lambda hub, i: hub == F.get("hubs", i + F.col("need") - 1)
    )
    settled_group = F.when(F.col("settled"), -1 - F.col("component"))
    return materialize(
        nodes.drop("tokens")
        .join(by_node, "node")
        .filter(F.size("tokens") >= F.col("need"))
        .withColumn(
            "group",
            F.coalesce(settled_group, F.get(eligible_hubs, 0), F.get("hubs", 0)),
        )
        .withColumn("centrality", F.col("holders") / F.col("n_shingles"))
        .drop("hubs", "holders")
    )


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each node's row count as ``rows`` and the ``text`` of its lowest ``doc_id``."""
    node_keys = nodes.select("key", "node", "copies", F.col("doc_id").alias("first_id"))
    first_rows = texts.join(node_keys.hint("merge"), "key").filter(
        "doc_id <=> first_id"
    )
    return first_rows.select("node", F.col("copies").alias("rows"), "text").distinct()


def _block_id(number: Column) -> Column:
    return F.xxhash64("group", number)


def _all_block_ids() -> Column:
    return F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), _block_id)


def _merged(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Relabel nodes so that components connected by ``matches`` share one label."""
    edges = matches.filter(F.col("component") != F.col("reached")).select(
        "component", "reached"
    )
    edges = edges.coalesce(1 + edges.count() // _EDGES_PER_TASK)
    star_edges = map_batches(edges, _contract_edges, "source bigint, target bigint")
    joined = nodes.join(
        connected_components(star_edges).toDF("component", "name"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("name", "component")).drop("name")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract the edges within each batch to reduce the number of shuffle rounds."""
    for edges in batches:
        node_ids, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
        yield {
            "source": node_ids,
            "target": node_ids[arrays.label_components(*endpoints, len(node_ids))],
        }


def _compare_tile(
    levels: Broadcast, similarity: SimilarityConfig, tile: pa.Table
) -> pa.Table:
    tile = tile.sort_by([("first", "descending")])
    sides, components, row_counts = (
        tile[name].to_numpy() for name in ("side", "component", "rows")
    )
    adjacency = (sides[:, None] != sides) & (components[:, None] != components)
    if adjacency.any():
        shingle_sets = ShingleSets.of_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        adjacency = find_similar_pairs(
            shingle_sets, adjacency, levels.value, similarity
        )
    labels = components[arrays.label_components(*np.nonzero(adjacency), len(adjacency))]
    result = tile.drop_columns(["text", "rows"]).append_column("reached", [labels])
    return result.append_column("n_links", [adjacency @ row_counts])
