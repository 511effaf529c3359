"""Schemas and I/O helpers for the shop's tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.schemas import EVENT_FIELDS, KPI_FIELDS, MESSAGE_FIELDS, Fields, to_ddl
from shoptide.sources import files

TABLE_SCHEMAS = {
    "shop_events": f"seq bigint, {to_ddl(EVENT_FIELDS)}",
    "event_csv_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": to_ddl(MESSAGE_FIELDS),
    "kpi_changelog": f"line_no bigint, {to_ddl(KPI_FIELDS)}",
    "kpi_log_lines": "line_no bigint, line_text string",
    "sink_files": "file_path string, output_dir string, modified_at timestamp, size_bytes bigint",
    "monitored_jobs": "app_name string, output_dir string",
    "master_polls": "polled_at timestamp, http_status int, reply_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read the given columns from Parquet, or return an empty DataFrame if ``path`` does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, to_ddl(fields))
    return spark.read.schema(to_ddl(fields)).parquet(path).select(*fields)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a file or directory as a stream. Partition columns must come last in the schema."""
    if files.is_file(spark, path):
        # Spark can stream a single file only if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, file_format, schema, **options)


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Coalesce small partitions and split skewed ones to produce well-sized output files.

    Splitting requires adaptive query execution (AQE), which stateful streams disable. Without AQE,
    ``df`` is returned unchanged to avoid shuffling a large partition into a single task.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", partition_by) if partition_by and aqe_enabled else df


def list_partition_names(df: DataFrame, partition_by: str) -> list[str]:
    """Return the distinct partition values in ``df``, one per partition directory.

    Values are collected as strings because PySpark cannot pass dates before the year 1000 back to Spark.
    """
    partitions_df = df.select(F.col(partition_by).cast("string")).distinct()
    return [name for (name,) in partitions_df.collect()]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )
