"""Tests comparing each estimate with the exact result on the shop and edge-case datasets."""

import math

import pytest
from pyspark.sql import functions as F

from shoptide.analytics import estimates
from shoptide.plans import audits, realtime
from shoptide.session import temporary_settings
from tests.support import query_rows, collect_sorted_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(pairs, always: tuple[float, int], mostly: tuple[float, int]):
    """Assert all estimates are within ``always`` and at least 90% are within ``mostly``.

    Each bound is a (relative, absolute) tolerance pair; the larger allowed error applies.
    """

    def within_tolerance(rel_tol, abs_tol):
        return [
            abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        ]

    assert all(within_tolerance(*always))
    assert sum(within_tolerance(*mostly)) >= 0.9 * len(pairs)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    events_df = spark.range(500_000).select(
        F.col("id").alias("user_id"),
        F.timestamp_seconds(F.lit(0)).alias("event_ts"),
        F.lit("view").alias("event_type"),
    )
    sketches_df = estimates.build_daily_user_sketches(events_df)
    assert len(sketches_df.first().users) < 17 * 1024
    assert estimates.estimate_unique_users(
        sketches_df
    ).first().approx_users == pytest.approx(500_000, rel=0.03)


def test_streaming_visitor_estimates_are_within_tolerance(spark, folder):
    approx_rows = collect_sorted_rows(realtime.stream_approx_visitors(spark, folder))
    exact_rows = query_rows(
        folder,
        """SELECT hour_start, count(*), count(DISTINCT user_id), count(DISTINCT user_session)
           FROM valid_messages GROUP BY ALL""",
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    pairs = [
        (approx[i], exact[i])
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
        for i in (2, 3)
    ]
    assert_close(pairs, always=(0.15, 3), mostly=(0.05, 1))


def test_heavy_hitter_estimates_are_within_tolerance(spark, folder):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(audits.approx_heavy_keys(spark, folder))
    }
    exact_rows = query_rows(
        folder,
        """SELECT field, value, count(*), (sum(count(*)) OVER (PARTITION BY field))::BIGINT
           FROM (UNPIVOT (SELECT user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id,
                                 user_session FROM shop_events)
                 ON * INTO NAME field VALUE value)
           GROUP BY field, value""",
    )
    assert heavy_hitters
    for field, value, count, total in exact_rows:
        if (field, value) in heavy_hitters:
            assert count >= 0.003 * total
            assert heavy_hitters.pop((field, value)) == (
                pytest.approx(count, abs=0.002 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert heavy_hitters == {}


def test_heavy_hitters_merge_across_partitions_including_empty_ones(spark):
    key = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("key")
    keys_df = (
        spark.range(200_000, numPartitions=20).filter(F.col("id") < 100_000).select(key)
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        heavy_hitters = collect_sorted_rows(
            estimates.find_heavy_hitters(keys_df, ["key"])
        )
    assert heavy_hitters == [("key", "-1", pytest.approx(1000, abs=100), 100_000)]
