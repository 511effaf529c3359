"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in one task. This module splits large groups into consecutive
slices at sampled range boundaries. The window runs within each slice, and a small table carries
each slice's aggregate over to later slices. Rows are shuffled once, as for a standard window, and
the plan reduces to a standard window when no group is large.

The input is scanned more than once, so it must be deterministic and should be materialized if it is
expensive. Sort columns must not be null. Rows that tie on all of them stay in the same slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName, as_column, evaluate_once
from shoptide.operators import skew
from shoptide.sources.workspace import materialize

_SLICE = "_slice"
_SLICE_KEY = "_slice_key"
_CARRIED = "_carried"
_POINTS = "_points"
_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over preceding rows, or over following rows if ``reverse`` is set.

    ``fold`` aggregates the values within a slice, and ``merge`` combines the result with the value
    carried over from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool
    reverse: bool

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        return self._folded(self.value, keys, order_by, self.inclusive)

    def slice_summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression that reduces a whole slice to its carry-over value."""
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        last_by = F.min_by if self.reverse else F.max_by
        return last_by(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def carried(self, summary: Column, keys: Sequence[str]) -> Column:
        """Return the value carried over from the group's earlier slices (later ones if ``reverse``)."""
        return self._folded(summary, keys, [_SLICE], inclusive=False)

    def _folded(
        self,
        value: Column,
        keys: Sequence[str],
        order_by: Sequence[str],
        inclusive: bool,
    ) -> Column:
        direction = F.desc if self.reverse else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return self.fold(value).over(frame)


def running_sum(
    value: ColumnOrName, *, inclusive: bool = True, reverse: bool = False
) -> RunningAggregate:
    """Build a running sum that starts from 0."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add, inclusive, reverse)


def running_max(value: ColumnOrName, *, inclusive: bool = True) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(
        as_column(value), F.max, F.greatest, inclusive, reverse=False
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value), _last_non_null, F.coalesce, inclusive=False, reverse=False
    )


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that returns the first non-null value after the current row."""
    return RunningAggregate(
        as_column(value), _last_non_null, F.coalesce, inclusive=False, reverse=True
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``. With no keys, all rows form one group."""
    boundaries = _Cuts.find(df, keys, order_by)
    if boundaries is None:
        return df.withColumns(
            {
                name: agg.merge(agg.over(keys, order_by), F.lit(None))
                for name, agg in columns.items()
            }
        )

    slice_key = F.struct(*keys, _SLICE).alias(_SLICE_KEY)
    carryover_cols = (
        agg.carried(F.col(name), keys).alias(name) for name, agg in columns.items()
    )
    carryover_df = (
        boundaries.with_slice(df, "inner")
        .groupBy(*keys, _SLICE)
        .agg(
            *(agg.slice_summary(order_by).alias(name) for name, agg in columns.items())
        )
        .select(slice_key, F.struct(*carryover_cols).alias(_CARRIED))
    )
    return (
        boundaries.with_slice(df)
        .withColumns(
            {name: agg.over([*keys, _SLICE], order_by) for name, agg in columns.items()}
        )
        .select("*", slice_key)
        .join(F.broadcast(carryover_df), _SLICE_KEY, "left")
        .withColumns(
            {
                name: agg.merge(F.col(name), F.col(_CARRIED)[name])
                for name, agg in columns.items()
            }
        )
        .drop(_SLICE, _SLICE_KEY, _CARRIED)
    )


def with_row_offsets(
    df: DataFrame, order_by: Sequence[str], skip: int = 0, limit: int = 0
) -> DataFrame:
    """Add a zero-based ``row_offset`` and return up to ``limit`` rows after the first ``skip``.

    A limit of 0 means no limit.
    """
    _check_range(skip, limit)

    def overlaps_range(first: Column, last: Column) -> Column:
        return (last >= skip) & (first < skip + limit) if limit else last >= skip

    return _numbered(df, order_by, overlaps_range)


def get_rows_at_offsets(
    df: DataFrame, order_by: Sequence[str], offsets: Sequence[int]
) -> list[Row | None]:
    """Collect the sort columns of the rows at a few offsets, with None for offsets past the end."""

    def contains_offset(first: Column, last: Column) -> Column:
        return reduce(or_, (F.lit(offset).between(first, last) for offset in offsets))

    rows_by_offset = {
        row.row_offset: row
        for row in _numbered(df.select(*order_by), order_by, contains_offset).collect()
    }
    return [rows_by_offset.get(offset) for offset in offsets]


def take_range(
    df: DataFrame, order_col: str, skip: int = 0, limit: int = 0
) -> DataFrame:
    """Return ``limit`` rows (0 for all) after the first ``skip``, by a unique integer ``order_col``.

    Only the two boundary values are looked up. The rows between them are selected by a filter that
    is pushed down to the scan, so they are not shuffled.
    """
    _check_range(skip, limit)
    if not skip and not limit:
        return df
    start_row, end_row = get_rows_at_offsets(df, [order_col], [skip, skip + limit])
    if start_row is None:
        return df.limit(0)
    df = df.filter(F.col(order_col) >= start_row[order_col])
    return df.filter(F.col(order_col) < end_row[order_col]) if limit and end_row else df


def _check_range(skip: int, limit: int) -> None:
    if skip < 0 or limit < 0:
        raise ValueError(f"skip and limit must not be negative, got {skip} and {limit}")


def _numbered(
    df: DataFrame,
    order_by: Sequence[str],
    range_filter: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``row_offset`` and apply ``range_filter``, pruning whole slices before the shuffle."""
    boundaries = _Cuts.find(df, [], order_by)
    if boundaries is None:
        # An unpartitioned window is safe here because the input is small enough for one task.
        offset = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") - 1
    else:
        sliced_df = boundaries.with_slice(df)
        start = F.col(_CARRIED)
        size = F.col("count")
        slice_offsets_df = (
            sliced_df.groupBy(_SLICE)
            .count()
            .withColumn(_CARRIED, F.sum(size).over(Window.orderBy(_SLICE)) - size)
            .filter(range_filter(start, start + size - 1))
            .drop("count")
        )
        df = sliced_df.join(F.broadcast(slice_offsets_df), _SLICE)
        offset = (
            start
            + F.row_number().over(Window.partitionBy(_SLICE).orderBy(*order_by))
            - 1
        )
    numbered_df = df.select(offset.alias("row_offset"), "*").drop(_SLICE, _CARRIED)
    return numbered_df.filter(range_filter(F.col("row_offset"), F.col("row_offset")))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


@dataclass(frozen=True)
class _Cuts:
    """Range boundaries per large group. ``points`` holds the ascending sort keys that start a new slice."""

    points: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_slices: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "_Cuts | None":
        """Compute slice boundaries from a sample, or return None if all groups are small."""
        if skew.is_small_input(df):
            return None
        key_hash = skew.group_hash(keys)
        id_cols = [*keys, *order_by]
        sample_df = skew.sample(df.select(*id_cols), id_cols).persist()
        try:
            large_groups_df = skew.large_groups(sample_df.select(key_hash))
            total_slices, max_slices = large_groups_df.agg(
                F.sum("slices"), F.max("slices")
            ).first()
            if not total_slices:
                return None
            downsampled_df = skew.sample(
                sample_df, id_cols, thinning=math.ceil(total_slices / skew.MAX_SLICES)
            )
            rank = (
                F.row_number().over(
                    Window.partitionBy(skew.GROUP_HASH_COLUMN).orderBy(*order_by)
                )
                - 1
            )
            boundaries_df = materialize(
                downsampled_df.select(key_hash, *order_by)
                .withColumn("_rank", rank)
                .filter(
                    (F.col("_rank") > 0)
                    & (F.col("_rank") % skew.SAMPLES_PER_SLICE == 0)
                )
                .groupBy(skew.GROUP_HASH_COLUMN)
                .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias(_POINTS))
            )
        finally:
            sample_df.unpersist()
        return cls(boundaries_df, keys, order_by, min(max_slices, skew.MAX_SLICES))

    def with_slice(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the slice ID. Small groups get slice 0, or are dropped if ``how`` is ``inner``.

        The binary search is unrolled into one projection per step. This keeps it in generated code,
        where the boundaries are read in place instead of being copied into every row.
        """
        columns, slice_id = df.columns, F.col(_SLICE)
        if self.keys:
            hashed_df = df.select("*", skew.group_hash(self.keys))
            df = hashed_df.join(F.broadcast(self.points), skew.GROUP_HASH_COLUMN, how)
        else:
            df = df.withColumn(_POINTS, self.points.select(_POINTS).scalar())
        df = df.withColumns({_SLICE: F.lit(0), "_position": F.struct(*self.order)})
        for bit in reversed(range(self.most_slices.bit_length())):
            reached_boundary = F.get(_POINTS, slice_id + (2**bit - 1)) <= F.col(
                "_position"
            )
            df = df.withColumn(
                _SLICE, slice_id + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        return df.select(*columns, evaluate_once(slice_id).alias(_SLICE))
