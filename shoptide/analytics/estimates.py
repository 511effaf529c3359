"""Approximate aggregations using sketches, whose size and shuffle cost do not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.shop import (
    FUNNEL_TYPES,
    department,
    event_count,
    is_type,
    valid_price,
)
from shoptide.functions.sketches import distinct_sketch
from shoptide.functions.times import utc_date
from shoptide.operators.joins import blocked_cross_join
from shoptide.sources.workspace import materialize

CANDIDATE_KEYS = ("user_id", "product_id", "user_session")
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with k counters has a maximum error of this factor times row count / k.
_FREQUENT_ITEMS_ERROR = 3.5

# Each input partition builds its own sketches, merged in this many groups before the final merge.
_NUM_MERGE_GROUPS = 1024


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Aggregate valid events with a user id into a count and a user HLL sketch per date and type."""
    return (
        events.dropna(subset=["user_id"])
        .groupBy(utc_date("event_ts").alias("event_date"), "event_type")
        .agg(event_count(), distinct_sketch("user_id").alias("users"))
    )


def estimate_unique_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month from ``build_daily_user_sketches`` output."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_price_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quantiles per category and funnel step, within ``rank_error`` of the true rank."""
    accuracy = math.ceil(1 / rank_error)
    quantiles = F.percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy)
    return (
        events.filter(is_type(*FUNNEL_TYPES) & valid_price().isNotNull())
        .dropna(subset=["category_id"])
        .groupBy("category_id", "event_type")
        .agg(
            event_count(),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    fields: Sequence[str] = CANDIDATE_KEYS,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a field's non-null rows, in one pass.

    Counts are accurate to within ``error`` as a fraction of those rows. There are no false
    negatives, and no value with a share below ``min_share - 2 * error`` is reported.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError(f"error must lie between 0 and half of min_share, not {error}")
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    max_items = min(num_counters, math.ceil(1 / (min_share - 2 * error)))

    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_items)
    )
    return (
        df.select(*(F.col(field).cast("string") for field in fields))
        .unpivot([], list(fields), "key_field", "value")
        .dropna()
        .withColumn("merger", F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("key_field", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("field_rows"))
        .groupBy("key_field")
        .agg(top_items.alias("top"), F.sum("field_rows").alias("field_rows"))
        .select(
            "key_field", F.inline("top").alias("key_value", "approx_rows"), "field_rows"
        )
        .filter(F.col("approx_rows") >= (min_share - error) * F.col("field_rows"))
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for each pair of departments.

    Only one sketch per department is compared, so the cost is independent of the number of users.
    """
    sketches = materialize(
        events.filter(F.col("user_id").isNotNull() & (department() != ""))
        .groupBy(department().alias("department_a"))
        .agg(distinct_sketch("user_id").alias("users_a"))
    )
    union_size = F.hll_sketch_estimate(F.hll_union("users_a", "users_b"))
    intersection_size = (
        F.hll_sketch_estimate("users_a") + F.hll_sketch_estimate("users_b") - union_size
    )
    return (
        blocked_cross_join(
            sketches, sketches.toDF("department_b", "users_b"), block_size=64
        )
        .filter(F.col("department_a") < F.col("department_b"))
        .select(
            "department_a",
            "department_b",
            union_size.alias("approx_union"),
            F.least(F.greatest(intersection_size, F.lit(0)), union_size).alias(
                "approx_shared"
            ),
        )
    )
