"""Test that vector propagation matches the dense matrix product and shuffles less than a join."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.models.embeddings import embed_products
from shoptide.operators.joins import BROADCAST_BYTES_SETTING
from shoptide.operators.propagation import BLOCK_ROWS_SETTING, propagate_vectors
from shoptide.operators.skew import SLICE_ROWS_SETTING
from shoptide.session import temporary_settings
from tests.support import create_df, collect_sorted_rows, task_metrics


@pytest.mark.parametrize(
    ("size", "passes", "settings"),
    [(3, 1, {}), (6, 3, {BLOCK_ROWS_SETTING: 300, SLICE_ROWS_SETTING: 32})],
)
def test_propagation_matches_dense_matrix_product(spark, size, passes, settings):
    # Large groups outnumber blocks, so at least one block contains slices from multiple groups.
    rng = random.Random(3)
    group_sizes = [150] * 8 + [1, 2, 3, 5] * 20
    memberships = [
        (g, i) for g, n in enumerate(group_sizes) for i in rng.sample(range(-90, 90), n)
    ]
    items = sorted({item for _, item in memberships})
    incidence = np.zeros((len(group_sizes), len(items)))
    for group, item in memberships:
        incidence[group, items.index(item)] = 1
    expected = np.cos(np.outer(items, range(1, size + 1)))
    for _ in range(passes):
        expected = incidence.T @ (
            incidence @ expected / incidence.sum(axis=1, keepdims=True)
        )
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    def init_component(axis, item):
        return F.cos(axis.cast("int") * item)

    membership_df = create_df(
        spark, "group string, item bigint", [(str(g), item) for g, item in memberships]
    )
    with temporary_settings(spark, settings):
        actual = collect_sorted_rows(
            propagate_vectors(
                membership_df, [str(n + 1) for n in range(size)], init_component, passes
            )
        )
    assert [row[:2] for row in actual] == list(
        zip(items, incidence.sum(axis=0), strict=True)
    )
    assert np.array([row[2] for row in actual]) == pytest.approx(expected, abs=1e-12)


def test_total_shuffle_size_is_less_than_one_vector_per_view(spark, tmp_path):
    num_views = 100_000
    num_products = 2_000
    vector_bytes = 32 * 8
    events_df = spark.range(num_views).select(
        F.lit("view").alias("event_type"),
        F.floor(F.col("id") / 4).cast("string").alias("user_session"),
        F.pmod(F.xxhash64("id"), F.lit(num_products)).alias("product_id"),
    )
    no_broadcast = temporary_settings(spark, {BROADCAST_BYTES_SETTING: 0})
    with no_broadcast, task_metrics(spark, tmp_path / "log") as tasks:
        assert len(collect_sorted_rows(embed_products(events_df))) == num_products
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert 0 < shuffle_bytes < num_views * vector_bytes
