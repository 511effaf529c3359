"""Deterministic sample of users with all their events, small enough for a reporting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.jobs.curate import to_curated_schema
from shoptide.sources.published import ParquetTable

_HASH_RANGE = 2**32


def in_user_sample(fraction: float, seed: int = 0) -> Column:
    """Return a reproducible sampling predicate that depends only on ``user_id`` and the seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    user_hash = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_HASH_RANGE))
    return F.col("user_id").isNotNull() & (user_hash < fraction * _HASH_RANGE)


def export_user_sample(
    events: DataFrame, path: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write the sampled users' valid events and return input and written counts for every user."""
    is_sampled = in_user_sample(fraction, seed)
    sample_table = ParquetTable(events.sparkSession, path, "user_sample")
    sample_table.replace(to_curated_schema(events.filter(is_sampled)))

    input_events = events.select("user_id", F.lit(False).alias("written")).dropna()
    written_events = sample_table.read().select("user_id", F.lit(True).alias("written"))
    return (
        input_events.union(written_events)
        .groupBy("user_id")
        .agg(
            F.count_if(~F.col("written")).alias("event_count"),
            is_sampled.alias("sampled"),
            F.count_if("written").alias("written_events"),
        )
    )
