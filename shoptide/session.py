"""Spark session creation and configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

TASK_ROWS_SETTING = "spark.shoptide.taskRows"
DEFAULT_TASK_ROWS = 250_000

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat the same plans. By default Spark caches only 100 generated
    # classes and recompiles them for each stream.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the explain output on every plan update, and the default mode is slow.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "shoptide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Query results do not depend on them."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count if set, otherwise the cluster's default parallelism."""
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply session settings within a block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int, min_tasks: int = 1) -> Iterator[None]:
    """Size scan and shuffle partitions within a block based on the number of input ``rows``.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    Narrow rows that fan out in a join can then exhaust task memory, especially as the input grows.
    """
    required_tasks = math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    num_partitions = max(
        required_tasks, min_tasks, spark.sparkContext.defaultParallelism
    )
    settings = {
        SHUFFLE_PARTITIONS: num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings if required_tasks > 1 else {}):
        yield
