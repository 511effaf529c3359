"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName, as_column

# 2**14 buckets: at most 16 KiB per sketch, for a standard error under 1%.
SKETCH_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate: build a HyperLogLog sketch of the non-null values.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)
