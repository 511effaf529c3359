"""Sample-based detection of skewed groups that are too large for one task.

The sample only affects how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName

SLICE_ROWS_SETTING = "spark.shoptide.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

SMALL_INPUT_SETTING = "spark.shoptide.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 3 * 2**20

# With this many sampled rows per slice, slice sizes vary by about 25%.
SAMPLES_PER_SLICE = 16

# Caps the size of all broadcast metadata about large groups. Beyond this limit, slices grow instead.
MAX_SLICES = 2**15

GROUP_HASH_COLUMN = "_group"


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate row count above which a group is split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to be worth sampling for skew.

    Uses the optimizer's size estimate, which is based on file sizes and does not trigger a job.
    """
    max_bytes = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= int(
        max_bytes
    )


def group_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the keys. At worst, a collision splits a small group needlessly."""
    return F.xxhash64(F.lit(0), *keys).alias(GROUP_HASH_COLUMN)


def sample(
    df: DataFrame, id_cols: Sequence[ColumnOrName], thinning: int = 1
) -> DataFrame:
    """Deterministically sample about ``SAMPLES_PER_SLICE`` rows per ``thinning`` slices."""
    modulus = (
        max(1, get_rows_per_slice(df.sparkSession) // SAMPLES_PER_SLICE) * thinning
    )
    return df.filter(F.pmod(F.xxhash64(*id_cols), F.lit(modulus)) == 0)


def large_groups(sample_df: DataFrame) -> DataFrame:
    """Return ``GROUP_HASH_COLUMN`` and the number of ``slices`` for groups that need more than one."""
    slice_count = F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("slices")
    return (
        sample_df.groupBy(GROUP_HASH_COLUMN)
        .agg(slice_count)
        .filter(F.col("slices") > 1)
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and large groups (None if there are none).

    The input is scanned for the sample and again for each output. ``id_cols`` must identify a row.
    """
    if is_small_input(df):
        return df, None
    large_groups_df = large_groups(sample(df, id_cols).select(group_hash(keys)))
    largest_groups = (
        large_groups_df.orderBy(F.desc("slices")).limit(MAX_SLICES).collect()
    )
    if not largest_groups:
        return df, None
    is_large = group_hash(keys).isin(
        [group[GROUP_HASH_COLUMN] for group in largest_groups]
    )
    return df.filter(~is_large), df.filter(is_large)
