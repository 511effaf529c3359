"""Read text files with line numbers, for jobs that depend on line order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import running_sum, with_running_aggregates
from shoptide.sources.workspace import materialize


def read_lines(
    spark: SparkSession,
    path: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the files at ``path`` as ``file_name``, ``line_no`` (zero-based per file) and ``line_text``.

    A path ending in ``.parquet`` is an archive of lines that are already numbered. Text files are
    read in parallel splits. A line's number is its index within its split plus the row counts of
    the preceding splits, which avoids processing a whole file in a single task.

    Numbering materializes the lines once. ``prepare`` runs first so that the materialized copy has
    the columns the caller needs. It may add or modify columns, but must not add or remove rows.
    """
    if path.rstrip("/").endswith(".parquet"):
        return prepare(spark.read.parquet(path))

    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )
    # Materialize first, because a second scan might split the files differently.
    lines_df = materialize(prepare(raw_df))
    split_keys = ["file_name", "split"]
    preceding_rows = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("size")
    offsets_df = materialize(
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.min("line_no").alias("first_id"))
        .select(*split_keys, (preceding_rows - F.col("first_id")).alias("shift"))
    )
    numbered_df = lookup_join(lines_df, offsets_df, split_keys).withColumn(
        "line_no", F.col("line_no") + F.col("shift")
    )
    return numbered_df.drop("split", "shift")


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a zero-based global ``position`` column, ordered by file name and then line number.

    Only one summary row per file is sorted, which avoids shuffling the lines themselves.
    """
    min_line_no = F.min("line_no")
    spans_df = lines_df.groupBy("file_name").agg(
        min_line_no.alias("first"), (F.max("line_no") - min_line_no + 1).alias("span")
    )
    file_offset = running_sum("span", inclusive=False)
    offsets_df = with_running_aggregates(
        materialize(spans_df), [], ["file_name"], start=file_offset
    )
    position = F.col("start") + (F.col("line_no") - F.col("first"))
    return lookup_join(lines_df, offsets_df, ["file_name"]).select(
        *lines_df.columns, position.alias("position")
    )
