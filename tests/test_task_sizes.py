"""Tests that task count scales with input size while the size of each task stays bounded."""

import math

import pytest
from pyspark.sql import functions as F

from shoptide.analytics.affinity import find_co_viewed_products
from shoptide.analytics.journeys import summarise_sessions
from shoptide.events.cleaning import deduplicate_events
from shoptide.models.departments import predict_departments
from shoptide.schemas import EVENT_FIELDS
from shoptide.session import (
    SHUFFLE_PARTITIONS,
    TASK_ROWS_SETTING,
    bounded_tasks,
    get_parallelism,
    temporary_settings,
)
from tests.support import (
    at,
    make_event,
    create_history_df,
    collect_sorted_rows,
    task_metrics,
)

MANY_TASKS_CONF = {
    SHUFFLE_PARTITIONS: 16,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_browsing_events(spark, count):
    product_id = F.pmod(F.xxhash64("id"), F.lit(count // 10))
    return spark.range(count).select(
        F.col("id").alias("seq"),
        F.timestamp_seconds("id").alias("event_ts"),
        product_id.alias("product_id"),
        F.concat((product_id % 7).cast("string"), F.lit(".things")).alias(
            "category_code"
        ),
        (product_id % 11).cast("string").alias("brand"),
        (product_id % 300).cast("double").alias("price"),
        F.floor(F.col("id") / 5).cast("string").alias("user_session"),
    )


def test_department_prediction_task_size_is_bounded(spark, tmp_path):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    max_records_read = []
    for count in (4_000, 32_000):
        small_tasks = temporary_settings(spark, {TASK_ROWS_SETTING: 1000})
        with small_tasks, task_metrics(spark, tmp_path / str(count)) as tasks:
            actual = collect_sorted_rows(
                predict_departments(generate_browsing_events(spark, count))
            )
        max_records_read.append(
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        )
    # Allow for fan-out: each event yields three features, and each feature a few department votes.
    assert 0 < max(max_records_read) < 10 * 1000
    assert actual == collect_sorted_rows(
        predict_departments(generate_browsing_events(spark, count))
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions


def test_co_view_pair_counting_task_size_is_bounded(spark, tmp_path):
    for count in (1_000, 4_000):
        session_id = F.floor(F.col("seq") / 50).cast("string")
        views_df = generate_browsing_events(spark, count).withColumns(
            {"event_type": F.lit("view"), "user_session": session_id}
        )
        small_tasks = temporary_settings(spark, {TASK_ROWS_SETTING: 2000})
        with small_tasks, task_metrics(spark, tmp_path / str(count)) as tasks:
            actual = collect_sorted_rows(find_co_viewed_products(views_df))
        assert (
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
            < 5000
        )
    assert actual == collect_sorted_rows(find_co_viewed_products(views_df))


@pytest.mark.usefixtures("any_size")
def test_co_view_pair_counting_handles_edge_case_sessions_with_small_tasks(spark):
    session_products = {
        "": [1, 2, 2, None],
        "long": range(1, 7),
        "a": [3, 4],
        "b": [5, 6],
        None: [1, 2],
    }
    views = [
        make_event("10:00", user_session=session_id, product_id=product_id)
        for session_id, product_ids in {
            **session_products,
            "rare": [9],
            "blank": [None],
        }.items()
        for product_id in product_ids
    ]
    with temporary_settings(spark, {TASK_ROWS_SETTING: 1}):
        assert collect_sorted_rows(
            find_co_viewed_products(create_history_df(spark, views))
        ) == [
            (item, 1, other, 2, 2.5)
            for item, other in [(1, 2), (2, 1), (3, 4), (4, 3), (5, 6), (6, 5)]
        ]
        assert (
            collect_sorted_rows(find_co_viewed_products(create_history_df(spark, [])))
            == []
        )


def test_bounded_tasks_respects_min_tasks(spark):
    with bounded_tasks(spark, 1_000_000, min_tasks=5000):
        assert get_parallelism(spark) == 5000


@pytest.mark.usefixtures("as_if_large")
def test_session_summary_task_size_is_bounded_under_skew(spark, tmp_path):
    session_id = F.when(F.col("seq") % 2 == 0, "crawler").otherwise(
        F.col("user_session")
    )
    events_df = generate_browsing_events(spark, 8_000).withColumns(
        {"event_type": F.lit("view"), "user_id": F.lit(1), "user_session": session_id}
    )
    with temporary_settings(spark, MANY_TASKS_CONF), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        summaries = collect_sorted_rows(summarise_sessions(events_df))
    assert len(summaries) == 8_000 // 5 + 1
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 1000
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("repeats", [1, 50])
def test_session_summary_handles_edge_cases_at_any_session_length(spark, repeats):
    session_events = [
        make_event("10:05", "purchase", product_id=2, price=2.5, user_id=8),
        make_event("10:05", "cart", product_id=3, price=9.0),
        make_event("10:01", product_id=2, price=9.0, user_id=7),
        make_event("10:00", "purchase", price=math.nan),
        make_event("10:09", "Purchase", price=4.0),
        make_event("10:30", None, product_id=4),
    ]
    events = [{**fields, "user_session": "a"} for fields in session_events] * repeats
    events += [make_event("11:00", user_session=""), make_event("11:00", product_id=1)]
    counts = (5 * repeats, repeats, repeats, 2 * repeats)
    assert collect_sorted_rows(
        summarise_sessions(create_history_df(spark, events))
    ) == [
        ("", None, at("11:00"), at("11:00"), None, None, 1, 1, 0, 0, 0, 0.0),
        ("a", 8, at("10:00"), at("10:09"), 2, 3, *counts, 2, 2.5 * repeats),
    ]


def generate_raw_browsing_events(spark, count):
    raw_columns = {
        "event_time": F.col("event_ts").cast("string"),
        "event_type": F.lit("view"),
        "category_id": F.col("product_id") % 7,
        "user_id": F.xxhash64("user_session"),
        "user_session": F.md5("user_session"),
    }
    return (
        generate_browsing_events(spark, count)
        .withColumns(raw_columns)
        .select("seq", *EVENT_FIELDS)
    )


def test_deduplication_shuffles_fewer_bytes_than_repartitioning(spark, tmp_path):
    events_df = generate_raw_browsing_events(spark, 40_000)
    shuffle_bytes = []
    for run, result_df in enumerate(
        [deduplicate_events(events_df), events_df.repartition(*EVENT_FIELDS)]
    ):
        with temporary_settings(spark, MANY_TASKS_CONF), task_metrics(
            spark, tmp_path / str(run)
        ) as tasks:
            assert len(collect_sorted_rows(result_df)) == 40_000
        shuffle_bytes.append(
            sum(
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
            )
        )
    assert shuffle_bytes[0] < 0.75 * shuffle_bytes[1]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_task_size_is_bounded_under_skew(spark, tmp_path):
    duplicates_df = spark.range(4_000, 8_000).toDF("seq")
    events_df = generate_raw_browsing_events(spark, 4_000).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    with temporary_settings(spark, MANY_TASKS_CONF), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        actual = collect_sorted_rows(
            deduplicate_events(events_df).select("seq", "copies")
        )
    assert actual == [*((seq, 1) for seq in range(4_000)), (4_000, 4_000)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 1000
    )
