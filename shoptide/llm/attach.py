"""Lookup joins that add computed results back to document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.batches import temp_column_name
from shoptide.operators.joins import fits_broadcast


def join_lookup(
    docs: DataFrame, lookup: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` as a struct column, and return the result and that column's name.

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``docs``. ``lookup`` must
    have one row per key, and unmatched documents get null. It grows with the corpus, so it is never
    broadcast. Adaptive query execution splits partitions skewed by heavily duplicated keys.
    """
    return _joined(docs, lookup, join_keys, "merge")


def join_small_lookup(
    docs: DataFrame, lookup: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Like ``join_lookup``, but broadcast the materialized ``lookup`` if its measured size fits."""
    return _joined(
        docs, lookup, join_keys, "broadcast" if fits_broadcast(lookup) else "merge"
    )


def _joined(
    docs: DataFrame, lookup: DataFrame, join_keys: dict[str, Column], join_hint: str
) -> tuple[DataFrame, str]:
    struct_col = temp_column_name("attached")
    # Project the keys first. Computing them in the join condition would shuffle the text too.
    key_columns = {f"{struct_col}_{key}": expr for key, expr in join_keys.items()}
    conditions = [
        F.col(f"{struct_col}_{key}") == F.col(struct_col)[key] for key in join_keys
    ]
    lookup_structs = lookup.select(F.struct("*").alias(struct_col)).hint(join_hint)
    return (
        docs.withColumns(key_columns)
        .join(lookup_structs, conditions, "left")
        .drop(*key_columns),
        struct_col,
    )
