"""Per-group ranking operators: latest record, top N and exact median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName
from shoptide.operators.ordered import running_sum, with_running_aggregates
from shoptide.sources.workspace import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``, which must be unique per key.

    Unlike a ranking window, an aggregate collapses a frequently updated key before the shuffle.
    """
    latest_values = (
        F.max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies a rank limit before and after the shuffle, so each task shuffles at most ``limit``
    rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's row ``count`` and the exact ``median`` of its non-null values.

    Uses a cumulative histogram, as Spark's built-in median holds a group's distinct values in memory.
    """
    histogram_df = materialize(df.groupBy(*keys, value_col).count())
    weight = F.when(F.col(value_col).isNotNull(), F.col("count"))
    cumulative_df = with_running_aggregates(
        histogram_df.withColumn("_order", F.coalesce(value_col, F.lit(float("-inf")))),
        keys,
        ["_order"],
        up_to=running_sum(weight),
        down_to=running_sum(weight, reverse=True),
    )
    # The two middle values are where the ascending and descending running counts reach half the total.
    total = F.col("up_to") + F.col("down_to") - weight
    lower = F.min(F.when(2 * F.col("up_to") >= total, F.col(value_col)))
    upper = F.max(F.when(2 * F.col("down_to") >= total, F.col(value_col)))
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), ((lower + upper) / 2).alias("median")
    )
