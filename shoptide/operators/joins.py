"""Size-aware joins that broadcast small tables and otherwise salt hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shoptide.operators import skew
from shoptide.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_running_aggregates,
)
from shoptide.session import get_parallelism
from shoptide.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.shoptide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_WORD_BYTES = 8

# Approximate maximum number of fact rows per partition in a PinnedLookupJoin.
_PINNED_ROWS = 2**21


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0]
    return (size_bytes or 0) <= max_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            word_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, word_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return word_bytes + F.zeroifnull(F.octet_length(value))
    return word_bytes


class LookupJoin:
    """A reusable join between a fact table and lookup tables with few rows per join key.

    If ``like`` fits the broadcast limit, lookup tables are broadcast and the facts are not shuffled.
    Otherwise hot keys are salted across several tasks, and only their lookup rows are replicated.
    The salt hashes the whole fact row, so exact duplicates should be aggregated or given an ID.
    """

    def __init__(self, fact_df: DataFrame, keys: Sequence[str], like: DataFrame):
        self._facts, self._keys = fact_df, list(keys)
        self._hot_keys = None if fits_broadcast(like) else _find_hot_keys(fact_df, keys)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to ``lookup_df`` with an ``inner``, ``left``, ``semi`` or ``anti`` join."""
        if self._hot_keys is None:
            return self._facts.join(F.broadcast(lookup_df), self._keys, how)
        salted_df, replicated_df = _salt_join_sides(
            self._facts, lookup_df, self._keys, self._hot_keys
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")


class PinnedLookupJoin:
    """An inner ``LookupJoin`` for joining the same facts to a new lookup table in each iteration.

    Broadcasts are collected on the driver and accumulate across iterations, even if each one fits.
    The facts are therefore salted, partitioned and sorted once, then cached until ``close``. Only
    the lookup tables are shuffled. The facts are scanned three times, so materialize them if they
    are expensive to compute.
    """

    def __init__(self, fact_df: DataFrame, keys: Sequence[str]):
        spark = fact_df.sparkSession
        row_count = fact_df.count()
        min_partitions = min(
            spark.sparkContext.defaultParallelism,
            row_count // skew.get_rows_per_slice(spark) + 1,
        )
        self._tasks = max(min_partitions, math.ceil(row_count / _PINNED_ROWS))
        self._keys = list(keys)
        self._hot_keys = _find_hot_keys(fact_df, keys)
        self._facts = self._dealt(_assign_salt(fact_df, keys, self._hot_keys)).persist()
        # Populate the cache now: Spark uses its partitioning and sort order only once it is loaded.
        self._facts.count()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        replicated_df = self._dealt(
            _explode_salts(lookup_df, self._keys, self._hot_keys)
        )
        return self._facts.join(
            replicated_df.hint("merge"), [*self._keys, "_salt"]
        ).drop("_salt")

    def close(self) -> None:
        self._facts.unpersist()

    def _dealt(self, df: DataFrame) -> DataFrame:
        keys = [*self._keys, "_salt"]
        return df.repartition(self._tasks, *keys).sortWithinPartitions(*keys)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off ``LookupJoin``. ``lookup_df`` is scanned twice, so materialize it if expensive."""
    return LookupJoin(fact_df, keys, lookup_df).join(lookup_df, how)


def expanding_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting each key according to its output size.

    Spark partitions a join by input size, which may be tiny even when the output is huge. For keys
    with many matches, this salts the left rows and replicates the right rows to every salt.
    Both sides are scanned twice.
    """

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(skew.group_hash(keys)).agg(
            F.count("*").cast("double").alias(count_col)
        )

    spark = left.sparkSession
    required_slices = F.ceil(
        F.col("left") * F.col("right") / skew.get_rows_per_slice(spark)
    )
    salt_count = (
        F.least(required_slices, "left", F.lit(get_parallelism(spark)))
        .cast("int")
        .alias("_salts")
    )
    salt_counts_df = (
        count_by_key(left, "left")
        .join(count_by_key(right, "right"), skew.GROUP_HASH_COLUMN)
        .select(skew.GROUP_HASH_COLUMN, salt_count)
    )
    hot_keys_df = (
        salt_counts_df.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(skew.MAX_SLICES)
    )
    salted_sides = _salt_join_sides(left, right, keys, materialize(hot_keys_df))
    left, right = (
        side.repartition(get_parallelism(spark), *keys, "_salt")
        for side in salted_sides
    )
    return left.join(right.hint("merge"), [*keys, "_salt"]).drop("_salt")


def _salt_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``left`` row one ``_salt`` and replicate each ``right`` row to all its key's salts."""
    return _assign_salt(left, keys, hot_keys_df), _explode_salts(
        right, keys, hot_keys_df
    )


def _assign_salt(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    salt = F.pmod(F.hash(*df.columns), "_salts")
    return _with_salt_count(df, keys, hot_keys_df).select(
        *df.columns, salt.alias("_salt")
    )


def _explode_salts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return _with_salt_count(df, keys, hot_keys_df).select(
        *df.columns, salt.alias("_salt")
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return (
        df.select("*", skew.group_hash(keys))
        .join(F.broadcast(hot_keys_df), skew.GROUP_HASH_COLUMN, "left")
        .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
    )


def _find_hot_keys(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sample_df = skew.sample(fact_df, fact_df.columns).select(skew.group_hash(keys))
    hot_keys_df = (
        skew.large_groups(sample_df).orderBy(F.desc("slices")).limit(skew.MAX_SLICES)
    )
    salt_count = F.least("slices", F.lit(skew.MAX_SLICES))
    return materialize(
        hot_keys_df.select(skew.GROUP_HASH_COLUMN, salt_count.alias("_salts"))
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add the key's latest ``right_time_col`` at or before each left row, or null if there is none.

    With ``forward``, use the earliest at or after the left row. Both sides are unioned into one
    timeline per key, which avoids generating every pair of left and right rows.
    """
    left_events_df = left.select(
        "*",
        F.col(left_time_col).alias("_at"),
        F.lit(0).alias("_turn"),
        F.xxhash64(*left.columns).alias("_tie"),
    )
    right_events_df = (
        right.select(*keys, right_time_col)
        .dropna()
        .distinct()
        .withColumns(
            {"_at": F.col(right_time_col), "_turn": F.lit(1 if forward else -1)}
        )
        .withColumn("_tie", F.lit(0))
    )
    order_by = ["_at", "_turn", "_tie"]
    nearest_time = (
        next_non_null(right_time_col) if forward else previous_non_null(right_time_col)
    )
    timeline_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    filled_df = with_running_aggregates(
        timeline_df, keys, order_by, **{right_time_col: nearest_time}
    )
    return filled_df.filter(F.col("_turn") == 0).drop(*order_by)


def blocked_cross_join(
    df: DataFrame, labels_df: DataFrame, block_size: int = 1024
) -> DataFrame:
    """Cross join ``df`` with ``labels_df``, for reports that require every combination.

    Labels are packed into blocks of about ``block_size`` and joined by block ID, so array sizes do
    not grow with the label count. The blocks are broadcast only if they fit the broadcast limit.
    """
    num_blocks = max(1, math.ceil(labels_df.count() / block_size))
    label_blocks_df = labels_df.groupBy(
        F.pmod(F.hash(*labels_df.columns), F.lit(num_blocks)).alias("_block")
    ).agg(F.collect_list(F.struct(*labels_df.columns)).alias("_labels"))
    replicated_df = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    joined_df = LookupJoin(replicated_df, ["_block"], like=labels_df).join(
        label_blocks_df
    )
    return joined_df.select(*df.columns, F.inline("_labels"))
