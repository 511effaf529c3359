"""The KPI changelog: JSON lines that each hold a window's cumulative count.

A later line supersedes an earlier one for the same key, even if its count is smaller. Spark tables
are unordered, so ``line_no`` records the line order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.columns import evaluate_once
from shoptide.functions.json_text import with_json_object
from shoptide.functions.times import format_iso_timestamp, parse_time
from shoptide.operators.ordered import get_rows_at_offsets
from shoptide.operators.ranking import latest_per_key
from shoptide.schemas import KPI_FIELDS, to_ddl
from shoptide.sources import files
from shoptide.sources.tables import stream_files
from shoptide.sources.text_lines import read_lines, with_position
from shoptide.sources.versioned import COMPACT_AFTER, VersionedTable

KPI_KEY = ("window_start", "event_type")


class Changelog:
    """A changelog folder with one version per streaming batch.

    Keys are unique within a batch, so its version serves as the ``line_no`` of all its lines.
    """

    def __init__(self, spark: SparkSession, path: str, fold_after: int = COMPACT_AFTER):
        schema = f"line_no bigint, {to_ddl(KPI_FIELDS)}, in_base boolean"
        self.table = VersionedTable(
            spark, path, schema, file_format="json", fold_after=fold_after
        )

    def append(self, counts: DataFrame, version: int | None = None) -> None:
        """Append one line per row of typed counts.

        Once there are more than ``fold_after`` folders, the newer ones are compacted to the latest
        line per key, so a refresh opens few folders regardless of the log's size.
        """
        self.table.append(to_kpi_lines(counts), version)
        self.table.fold(lambda df: _build_compacted_base(_numbered(df)))

    def lines(self, before: int | None = None) -> DataFrame:
        """Read ``line_no``, the KPI fields as stored and the ``in_base`` compaction flag."""
        return _numbered(self.table.read_with_version(before))

    def stream(self) -> DataFrame:
        """Stream ``line_no`` and the KPI fields as lines are appended.

        A retried batch or a compaction redelivers lines unchanged. Redelivery also covers files
        that were compacted and deleted before the stream read them.
        """
        table = self.table
        files.make_folder(table.spark, table.root)
        schema = f"{table.schema}, version bigint, write string"
        lines = stream_files(
            table.spark, table.root, schema, "json", ignoreMissingFiles=True
        )
        return _numbered(lines).drop("in_base")

    def compact(self, tail_one_in: int = 10) -> None:
        """Compact the older lines so that readers no longer scan every revision.

        The result supersedes only the versions that were read, so the stream can keep appending.
        """
        next_version = self.table.next_version()
        if next_version:
            self.table.replace(
                compact_changelog(self.lines(before=next_version), tail_one_in),
                version=next_version - 1,
            )


def compact_changelog(lines: DataFrame, tail_one_in: int = 10) -> DataFrame:
    """Keep the newest ``1 / tail_one_in`` of lines and compact the rest to the latest per key."""
    lines = lines.select("line_no", *KPI_FIELDS)
    sort_columns = ["line_no", *KPI_KEY]
    line_count = lines.count()
    tail_size = line_count // tail_one_in
    in_tail = F.lit(False)
    if tail_size:
        (tail_start,) = get_rows_at_offsets(
            lines, sort_columns, [line_count - tail_size]
        )
        in_tail = F.struct(*sort_columns) >= F.struct(
            *(F.lit(tail_start[name]).alias(name) for name in sort_columns)
        )
    tail = lines.filter(in_tail).withColumn("in_base", F.lit(False))
    return _build_compacted_base(lines.filter(~in_tail)).union(tail)


def _build_compacted_base(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines, KPI_KEY, "line_no").withColumn("in_base", F.lit(True))


def _numbered(df: DataFrame) -> DataFrame:
    line_no = F.coalesce("line_no", "version").alias("line_no")
    return df.select(
        line_no, *KPI_FIELDS, F.coalesce("in_base", F.lit(False)).alias("in_base")
    )


def to_kpi_lines(counts: DataFrame) -> DataFrame:
    """Convert typed counts to changelog format, with window bounds as ISO-8601 strings."""
    return counts.withColumns(
        {name: format_iso_timestamp(name) for name in ("window_start", "window_end")}
    )


def parse_window_bounds(lines: DataFrame) -> DataFrame:
    """Parse window bounds as timestamps, dropping lines that lack a valid start, type or count."""
    return (
        lines.withColumn("window_start", evaluate_once(parse_time("window_start")))
        .dropna(subset=["window_start", "event_type", "event_count"])
        .withColumn("window_end", parse_time("window_end"))
        .select("line_no", *KPI_FIELDS)
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse raw ``line_text`` into typed rows, keeping ``line_no`` and skipping malformed lines."""
    parsed = with_json_object(
        lines, "record", "line_text", f"struct<{to_ddl(KPI_FIELDS)}>"
    )
    return parse_window_bounds(parsed.select("line_no", "record.*"))


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """Read the changelog at ``path`` as typed rows, returning no rows if it is missing or empty.

    The log may be a ``Changelog`` folder, an archive of numbered lines, or plain JSON Lines files,
    which are read in file name order.
    """
    if not files.exists(spark, path) or files.exists(spark, f"{path}/version=*"):
        return parse_window_bounds(Changelog(spark, path).lines())
    lines = read_lines(spark, path)
    if "file_name" in lines.columns:
        lines = with_position(lines).withColumn("line_no", F.col("position"))
    return parse_log_lines(lines)


def get_snapshot(lines: DataFrame) -> DataFrame:
    """Return the latest count per window and event type from typed changelog lines."""
    return latest_per_key(lines, KPI_KEY, "line_no").drop("line_no")
