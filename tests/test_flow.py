"""Tests that iterative graph algorithms keep their edges and values on the executors."""

from contextlib import closing

import pytest
from pyspark.sql import functions as F

from shoptide.operators import joins
from shoptide.operators.graph import pagerank
from tests.support import collect_sorted_rows, task_metrics


def test_pagerank_does_not_collect_intermediate_scores(spark, tmp_path):
    num_nodes, node_id = 200_000, F.xxhash64("id")
    nodes_df = spark.range(num_nodes).select(
        node_id.alias("node"), F.lit(1).alias("out_weight")
    )
    ring_edges_df = spark.range(num_nodes).select(
        node_id, F.xxhash64((F.col("id") + 1) % num_nodes), F.lit(1)
    )
    cached_rdds_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with task_metrics(spark, tmp_path / "log") as tasks:
        scores_df = pagerank(nodes_df, ring_edges_df.toDF("source", "target", "weight"))

    summary = scores_df.agg(F.count("*"), F.min("score"), F.max("score")).first()
    assert tuple(summary) == pytest.approx((num_nodes, 1 / num_nodes, 1 / num_nodes))
    # Joins outside the loop may broadcast the nodes. Collecting all nine iterations would add nine copies.
    assert 0 < sum(task["Result Size"] for task in tasks) < 4 * num_nodes * 16
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdds_before


@pytest.mark.usefixtures("any_size")
def test_pinned_lookup_matches_regular_join_without_shuffling_facts(spark, tmp_path):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 20
    )
    facts_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("label")
    )
    with closing(joins.PinnedLookupJoin(facts_df, ["key"])) as pinned_join:
        joined_df = pinned_join.join(lookup_df).select("key", "id", "label")
        with task_metrics(spark, tmp_path / "log") as tasks:
            actual_rows = collect_sorted_rows(joined_df)
    assert actual_rows == collect_sorted_rows(facts_df.join(lookup_df, "key"))
    shuffled_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert 0 < shuffled_records < 600
