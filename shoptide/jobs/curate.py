"""The batch layer's curated table: valid events as Parquet, partitioned by UTC date.

The table is loaded from raw CSV files or a typed event history, then kept up to date by reloading
recent dates and merging in events found only in the topic. Each row records its ``origin`` and,
for CSV sources, its file name and line number.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.events.cleaning import filter_valid_events, with_event_ts
from shoptide.events.csv_records import (
    filter_data_lines,
    parse_csv_lines,
    read_checked_lines,
    read_csv_events,
)
from shoptide.functions.columns import percent
from shoptide.functions.times import TimestampLike, to_utc, utc_date
from shoptide.schemas import DETAIL_FIELDS, to_ddl
from shoptide.sources.published import ParquetTable
from shoptide.sources.workspace import materialize, work_scope

CURATED_FIELDS = {"event_ts": "timestamp", "event_date": "date", **DETAIL_FIELDS}
FROM_CSV = "csv"
FROM_HISTORY = "history"
FROM_TOPIC = "topic"

_LINEAGE_FIELDS = {"file_name": "string", "line_no": "bigint"}
_QUARANTINE_FIELDS = _LINEAGE_FIELDS | {"line_text": "string", "reason": "string"}


def curated_table(spark: SparkSession, path: str) -> ParquetTable:
    fields = {"origin": "string"} | _LINEAGE_FIELDS | CURATED_FIELDS
    return ParquetTable(
        spark, path, "events", to_ddl(fields), partition_by="event_date"
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated table. Raise if it is missing, so a bad path cannot empty derived tables."""
    table = curated_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"Nothing has been curated at {path}")
    return table.read()


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, "quarantine", to_ddl(_QUARANTINE_FIELDS))


def to_curated_schema(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, then the curated fields of valid events. NaN prices become null."""
    derived = {
        "event_date": utc_date("event_ts"),
        "price": F.nanvl("price", F.lit(None)),
    }
    return events.withColumns(derived).select(*extra_columns, *CURATED_FIELDS)


def filter_from_date(curated: DataFrame, from_date: TimestampLike) -> DataFrame:
    """Return curated rows on or after ``from_date``. Earlier partitions are pruned."""
    return curated.filter(F.col("event_date") >= to_utc(from_date).date())


def curate_csv(
    spark: SparkSession, raw_path: str, curated_path: str, quarantine_path: str
) -> None:
    """Rebuild the curated table from all raw CSV files.

    Every data line is either curated or quarantined with its raw text and a ``reason``.
    """
    is_valid = F.col("reason").isNull()
    with work_scope():
        records = filter_data_lines(
            read_checked_lines(spark, raw_path, _parse_and_validate)
        )
        invalid_records = records.filter(~is_valid).select(*_QUARANTINE_FIELDS)
        quarantine_table(spark, quarantine_path).replace(invalid_records)
        curated_table(spark, curated_path).replace(
            _to_table_schema(records.filter(is_valid), FROM_CSV)
        )


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    """Parse lines and add a rejection ``reason``. Raw text is kept only for invalid lines."""
    reason = (
        F.when(F.col("kind") == "too_many_cells", "too_many_cells")
        .when(F.col("event_type").isNull(), "no_type")
        .when(F.col("event_ts").isNull(), "bad_time")
    )
    return (
        with_event_ts(parse_csv_lines(lines))
        .withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("event_time")
    )


def build_load_report(
    spark: SparkSession, curated_path: str, quarantine_path: str
) -> DataFrame:
    """Summarize each raw file's lines by outcome: ``curated`` or the quarantine reason."""
    curated = (
        curated_table(spark, curated_path).read().filter(F.col("origin") == FROM_CSV)
    )
    quarantined = quarantine_table(spark, quarantine_path).read()
    file_total = F.sum("line_count").over(Window.partitionBy("file_name"))
    return (
        curated.select(*_LINEAGE_FIELDS, F.lit("curated").alias("outcome"))
        .union(quarantined.select(*_LINEAGE_FIELDS, "reason"))
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line"))
        .withColumn("share_pct", percent("line_count", file_total))
    )


def load_history(events: DataFrame, table: ParquetTable) -> None:
    """Overwrite the table with valid events from a typed event history."""
    table.replace(_to_table_schema(events, FROM_HISTORY))


def reload_dates(
    export_path: str, table: ParquetTable, from_date: TimestampLike
) -> None:
    """Overwrite the date partitions present in a CSV export, on or after ``from_date``.

    Exports also contain a few late events for older dates, which must not replace those partitions.
    """
    with work_scope():
        incoming = _to_table_schema(
            filter_valid_events(read_csv_events(table.spark, export_path)), FROM_CSV
        )
        table.replace_partitions(filter_from_date(incoming, from_date))


def merge_new_events(
    events: DataFrame, table: ParquetTable, origin: str = FROM_TOPIC
) -> None:
    """Deduplicate valid events and insert those not already in the table.

    Only the matching date partitions are read, and existing data is never rewritten.
    """
    new_events = to_curated_schema(events).distinct()
    if table.exists():
        incoming = materialize(new_events)
        # Struct comparison is null-safe. Both sides are distinct, so duplicates cannot skew the join.
        join_key = F.struct(*CURATED_FIELDS).alias("event")
        existing = (
            table.read()
            .filter(table.in_partitions_of(incoming))
            .select(join_key)
            .distinct()
        )
        new_events = (
            incoming.select(join_key).join(existing, "event", "anti").select("event.*")
        )
    table.append(_to_table_schema(new_events, origin))


def _to_table_schema(events: DataFrame, origin: str) -> DataFrame:
    lineage = {"origin": F.lit(origin)}
    if origin != FROM_CSV:
        lineage |= {
            name: F.lit(None).cast(dtype) for name, dtype in _LINEAGE_FIELDS.items()
        }
    return to_curated_schema(events.withColumns(lineage), "origin", *_LINEAGE_FIELDS)
