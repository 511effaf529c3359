"""Batch pipeline queries for the curated table, the product dimension and the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.events.cleaning import filter_valid_events
from shoptide.events.csv_records import read_csv_events
from shoptide.events.messages import parse_valid_events
from shoptide.functions.times import TimestampLike
from shoptide.jobs import curate, exports, products
from shoptide.jobs.user_sample import export_user_sample
from shoptide.plans.inputs import csv_exports_path, read_valid_history, messages
from shoptide.schemas import DETAIL_FIELDS
from shoptide.sources.workspace import create_work_folder

FIRST_EXPORTED_DATE = "2024-03-30"


def _curate_exports(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    curated_path = create_work_folder(spark, "curated")
    quarantine_path = create_work_folder(spark, "quarantine")
    curate.curate_csv(spark, csv_exports_path(data_dir), curated_path, quarantine_path)
    return curated_path, quarantine_path


def curate_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a date-partitioned table and return it, quarantining bad rows."""
    curated_path, _ = _curate_exports(spark, data_dir)
    curated_df = curate.curated_table(spark, curated_path).read()
    return curated_df.select("file_name", "line_no", *curate.CURATED_FIELDS)


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the CSV exports and report accepted line counts and rejection reasons per file."""
    return curate.build_load_report(spark, *_curate_exports(spark, data_dir))


def curated_reload_dates(
    spark: SparkSession, data_dir: str, from_date: TimestampLike = FIRST_EXPORTED_DATE
) -> DataFrame:
    """Return the curated history after overwriting recent date partitions from the CSV exports."""
    table = curate.curated_table(spark, create_work_folder(spark, "curated"))
    curate.load_history(read_valid_history(spark, data_dir), table)
    curate.reload_dates(csv_exports_path(data_dir), table, from_date)
    return table.read().select("origin", "event_date", "event_ts", *DETAIL_FIELDS)


def curated_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the deduplicated history, merge in new topic events and return the table."""
    table = curate.curated_table(spark, create_work_folder(spark, "curated"))
    curate.merge_new_events(
        read_valid_history(spark, data_dir), table, curate.FROM_HISTORY
    )
    curate.merge_new_events(
        parse_valid_events(messages(spark, data_dir), *DETAIL_FIELDS), table
    )
    is_inserted = (F.col("origin") == curate.FROM_TOPIC).alias("inserted")
    return table.read().select(*curate.CURATED_FIELDS, is_inserted)


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the history, upsert the CSV exports and return it."""
    table = products.product_table(spark, create_work_folder(spark, "products"))
    products.upsert_products(read_valid_history(spark, data_dir), table)
    csv_events = filter_valid_events(read_csv_events(spark, csv_exports_path(data_dir)))
    is_new = F.col("added_in") == products.upsert_products(csv_events, table)
    return (
        products.current_attributes(table.read())
        .withColumn("is_new", is_new)
        .drop("added_in")
    )


def bi_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema for a BI tool and return its fact table."""
    model_path = create_work_folder(spark, "model")
    exports.export_model(read_valid_history(spark, data_dir), model_path)
    return exports.read_model(spark, model_path).daily_product_fact


def batch_lane_end_to_end(
    spark: SparkSession, data_dir: str, from_date: TimestampLike = FIRST_EXPORTED_DATE
) -> DataFrame:
    """Curate and export the history, refresh both outputs from CSV and return the fact table."""
    table = curate.curated_table(spark, create_work_folder(spark, "curated"))
    model_path = create_work_folder(spark, "model")
    curate.load_history(read_valid_history(spark, data_dir), table)
    exports.export_model(table.read(), model_path)

    curate.reload_dates(csv_exports_path(data_dir), table, from_date)
    exports.refresh_model(table.read(), model_path, from_date)
    return exports.read_model(spark, model_path).daily_product_fact


def user_sample_extract(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Export all events for a deterministic sample of users and return a per-user summary."""
    sample_path = create_work_folder(spark, "sample")
    return export_user_sample(
        read_valid_history(spark, data_dir), sample_path, fraction
    )
