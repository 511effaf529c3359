"""Tests for model accuracy on held-out data, data leakage, and edge-case inputs."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptide.functions.times import timestamp_literal
from shoptide.models.departments import predict_departments
from shoptide.models.forecast import forecast_traffic
from shoptide.models.propensity import score_sessions
from shoptide.models.returning import score_users
from shoptide.plans import predictions
from shoptide.plans.inputs import read_valid_history
from shoptide.plans.predictions import CUTOFF
from tests.support import query_rows, collect_sorted_rows, get_shared_data_dir


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    return get_shared_data_dir(request.param)


def compute_auc(scored_rows):
    scores_pdf = pd.DataFrame(scored_rows, columns=["key", "outcome", "score"])
    assert scores_pdf["score"].between(0, 1).all()
    positives = scores_pdf["outcome"].sum()
    rank_sum = scores_pdf["score"].rank()[scores_pdf["outcome"]].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scores_pdf) - positives)
    )


def modify_future_events(events_df, **overrides):
    is_future = F.col("event_ts") >= timestamp_literal(CUTOFF)
    return events_df.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def assert_same_scores(expected_df, actual_df):
    expected = dict(collect_sorted_rows(expected_df))
    actual = dict(collect_sorted_rows(actual_df))
    assert expected
    assert actual == pytest.approx(expected, abs=1e-6)


def test_session_score_uses_only_first_event(spark, data_dir):
    events_df = read_valid_history(spark, data_dir)
    first_events_df = events_df.groupBy("user_session").agg(
        F.min_by("seq", F.struct("event_ts", "seq")).alias("first")
    )
    is_training_or_first = (F.col("event_ts") < timestamp_literal(CUTOFF)) | (
        F.col("seq") == F.col("first")
    )
    truncated_df = events_df.join(first_events_df, "user_session").where(
        is_training_or_first
    )
    assert_same_scores(
        *(
            score_sessions(df, CUTOFF).drop("purchased")
            for df in (events_df, truncated_df)
        )
    )


def test_future_events_do_not_leak_into_return_scores_or_forecast(spark, data_dir):
    events_df = read_valid_history(spark, data_dir)
    modified_df = modify_future_events(
        events_df, user_id=F.col("user_id") + 1, event_type="cart"
    )
    assert_same_scores(
        *(score_users(df, CUTOFF).drop("returned") for df in (events_df, modified_df))
    )
    assert_same_scores(
        *(
            forecast_traffic(df, CUTOFF).select(
                F.concat("hour_start", "event_type"), "forecast"
            )
            for df in (events_df, modified_df)
        )
    )


def check_recommendations(spark, data_dir):
    """Validate the recommendations and return each user's recommended and popular unseen products."""
    interactions_sql = f"""SELECT DISTINCT user_id, product_id FROM valid_history
                WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts < '{CUTOFF}'"""
    seen_by_user = defaultdict(set)
    user_counts = Counter()
    recommendations = defaultdict(list)
    for user, product in query_rows(data_dir, interactions_sql):
        seen_by_user[user].add(product)
        user_counts[product] += 1
    for user, *entry in collect_sorted_rows(
        predictions.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(entry)

    by_popularity = sorted(user_counts, key=lambda p: (-user_counts[p], p))
    results_by_user = {}
    for user, seen in seen_by_user.items():
        popular = [p for p in by_popularity[: len(seen) + 10] if p not in seen][:10]
        ranks, products, scores = (
            [entry[n] for entry in recommendations[user]] for n in range(3)
        )
        assert ranks == list(range(1, len(popular) + 1))
        assert len({p for p in products if p in user_counts} - seen) == len(popular)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        results_by_user[user] = (products, popular)
    assert recommendations.keys() == seen_by_user.keys()
    return results_by_user


def test_own_category_code_does_not_leak_into_department_prediction(spark, awkward_dir):
    events_df = read_valid_history(spark, awkward_dir)
    is_target_product = F.col("product_id") == 9
    relabelled_df = events_df.withColumn(
        "category_code",
        F.when(is_target_product, "elsewhere").otherwise(F.col("category_code")),
    )
    before, after = (
        predict_departments(df).where(is_target_product).first()
        for df in (events_df, relabelled_df)
    )
    assert after.known_department == "elsewhere"
    assert after.predicted_department == before.predicted_department


def check_embeddings(spark, data_dir):
    """Validate the embeddings and return the vectors with each product's categories."""
    actual = collect_sorted_rows(predictions.product_embeddings(spark, data_dir))
    expected = query_rows(
        data_dir,
        """SELECT product_id, count(DISTINCT user_session) AS sessions, list(DISTINCT category_id)
           FROM valid_history
           WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL
           GROUP BY 1 HAVING sessions >= 5""",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    vectors = np.array([row[2] for row in actual])
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    return vectors, [set(row[2]) - {None} for row in expected]
