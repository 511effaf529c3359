"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest

from shoptide.plans.catalog import all_queries
from tests.support import get_physical_plan

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("csv_event_scan", 0),
        ("normalize_missing", 0),
        ("encode_messages", 0),
        ("decode_messages", 0),
        ("clean_events", 0),
        ("changelog_scan", 0),
        ("windowed_event_counts", 1),
        ("dedupe_events", 1),
        ("session_summary", 1),
        ("lane_reconciliation", 1),
        ("recent_windows", 1),
        ("totals_by_type", 2),
        ("counts_pivot", 2),
    ],
)
def test_core_queries_run_in_jvm_with_minimal_shuffles(spark, data_dir, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_windowed_counts_use_column_pruning_and_partial_aggregation(spark, data_dir):
    plan = get_physical_plan(QUERIES["windowed_event_counts"](spark, data_dir))
    assert "ReadSchema: struct<event_time:string,event_type:string>" in plan
    assert "PushedFilters: [IsNotNull(event_type)]" in plan
    assert "partial_count" in plan


def test_event_type_filter_is_pushed_below_timestamp_parsing(spark, data_dir):
    plan = get_physical_plan(QUERIES["top_products_per_category"](spark, data_dir))
    assert re.search(r"PushedFilters: \[[^]]*In\(event_type", plan)
    assert "Partial" in re.findall(r"WindowGroupLimit .*, (\w+)", plan)


def test_lift_does_not_rescan_sessions(spark, data_dir):
    assert "group#" not in get_physical_plan(
        QUERIES["products_viewed_together"](spark, data_dir)
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("decode_messages", "from_json"),
        ("lane_reconciliation", "from_json"),
        ("changelog_scan", "from_json"),
        ("csv_event_scan", "from_csv"),
    ],
)
def test_text_is_parsed_once(spark, data_dir, name, parser):
    assert get_physical_plan(QUERIES[name](spark, data_dir)).count(f"{parser}(") == 1
