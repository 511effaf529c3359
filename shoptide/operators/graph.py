"""Iterative graph algorithms built from joins and aggregations, with periodic checkpoints."""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import LookupJoin, PinnedLookupJoin
from shoptide.sources.workspace import materialize, release, work_scope

_STEPS_PER_CHECKPOINT = 5


class LinearRecurrence:
    """The recurrence ``value(target) = base(target) + sum of share * value(source)``.

    ``edges`` are ``(source, target, share)`` and ``base`` is ``(node, value)`` for every node. The
    edges stay on the executors until ``close``, and the values are never broadcast.
    """

    def __init__(self, edges: DataFrame, base: DataFrame):
        # Encode each node's base value as a self-loop so that each step scans only one table.
        terms = edges.select(
            "source", "target", "share", F.lit(0.0).alias("base")
        ).union(base.select("node", "node", F.lit(0.0), "value"))
        self._terms = PinnedLookupJoin(materialize(terms), ["source"])

    def advance(self, values: DataFrame, steps: int) -> DataFrame:
        """Return the ``(node, value)`` rows after ``steps`` iterations."""
        for step in range(1, steps + 1):
            values = (
                self._terms.join(values.withColumnRenamed("node", "source"))
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.sum(F.col("base") + F.col("share") * F.col("value")).alias(
                        "value"
                    )
                )
            )
            if step == steps or step % _STEPS_PER_CHECKPOINT == 0:
                values = materialize(values)
        return values

    def close(self) -> None:
        self._terms.close()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute weighted PageRank as ``(node, score)``, with relative error at most ``tolerance``.

    ``nodes`` are ``(node, out_weight)`` and ``edges`` are ``(source, target, weight)``. Dangling
    nodes distribute their score uniformly, as teleportation does, so they only change a common
    scale factor, which normalisation removes.

    Convergence criterion: if a run of iterations changes each node by at most a given fraction of
    the value the same run produces from zero, every node is within that fraction of its fixed point.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"Need 0 <= damping < 1 and tolerance > 0, got {damping} and {tolerance}"
        )
    with work_scope() as keep:
        values = _solve_fixed_point(nodes, edges, damping, tolerance)
        total = values.agg(F.sum("value")).scalar()
        return keep(values.select("node", (F.col("value") / total).alias("score")))


def _solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    share = damping * F.col("weight") / F.col("out_weight")
    weighted = LookupJoin(edges, ["source"], nodes).join(
        nodes.withColumnRenamed("node", "source")
    )
    ones = nodes.select("node", F.lit(1.0).alias("value"))
    with closing(
        LinearRecurrence(
            weighted.select("source", "target", share.alias("share")), ones
        )
    ) as recurrence:
        return _iterate_until_converged(recurrence, nodes, ones, damping, tolerance)


def _iterate_until_converged(
    recurrence: LinearRecurrence,
    nodes: DataFrame,
    ones: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    # Scale the initial values to the fixed point's total mass to speed up convergence.
    baseline = recurrence.advance(ones, _STEPS_PER_CHECKPOINT - 1)
    leaked_mass = F.col("value") * F.when(
        F.col("out_weight") > 0, 1 - damping
    ).otherwise(1.0)
    scale = (
        baseline.join(nodes, "node").agg(F.count("*") / F.sum(leaked_mass)).first()[0]
    )
    values = baseline.withColumn("value", F.col("value") * (scale or 1.0))

    while True:
        previous = values
        values = recurrence.advance(values, _STEPS_PER_CHECKPOINT)
        # Use half the tolerance because normalisation can double the error.
        if _compute_max_delta(previous, values, baseline) <= tolerance / 2:
            return values
        release(previous)


def _compute_max_delta(
    previous: DataFrame, current: DataFrame, baseline: DataFrame
) -> float:
    value, zero = F.col("value"), F.lit(0.0)
    deltas = (
        current.select("node", value.alias("move"), zero.alias("unit"))
        .union(previous.select("node", -value, zero))
        .union(baseline.select("node", zero, value))
        .groupBy("node")
        .agg((F.abs(F.sum("move")) / F.sum("unit")).alias("move"))
    )
    return deltas.agg(F.max("move")).first()[0] or 0.0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node.

    ``input_edges`` are ``(source, target)``, and each component is labelled by its minimum node ID.
    This alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond"), which never increase the edge count and shorten paths by a constant
    factor per iteration.
    """
    ordered_endpoints = (F.greatest("source", "target"), F.least("source", "target"))
    edges = materialize(_deduplicate_edges(input_edges.select(*ordered_endpoints)))
    while not _is_star_forest(edges):
        previous, edges = edges, _apply_star_steps(edges)
        release(previous)
    roots = edges.select("neighbour", "neighbour").distinct()
    return edges.union(roots).toDF("node", "component")


def _apply_star_steps(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to the edges."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    with work_scope() as keep:
        large_star = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            neighbour > node
        )
        small_star = _with_min_neighbour(
            materialize(_deduplicate_edges(large_star.select(neighbour, "lowest")))
        )
        return keep(
            _deduplicate_edges(
                small_star.select(F.explode(F.array(node, neighbour)), "lowest")
            )
        )


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates from ``(node, neighbour)`` pairs, given higher node first."""
    edges = pairs.toDF("node", "neighbour")
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def build_edge(source_col: str, target_col: str) -> Column:
        return F.struct(
            F.col(source_col).alias("node"), F.col(target_col).alias("neighbour")
        )

    both_directions = F.array(
        build_edge("node", "neighbour"), build_edge("neighbour", "node")
    )
    return edges.select(F.inline(both_directions))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("lowest")
    )
    return LookupJoin(edges, ["node"], like=edges).join(min_neighbours)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_flags = by_node.agg(
        ((F.min("neighbour") < F.col("node")) & (F.count("*") > 1)).alias("inner")
    )
    return node_flags.filter(F.col("inner")).isEmpty()
