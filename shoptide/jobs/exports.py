"""Export a star schema for reporting tools: a daily product fact table and two dimensions.

All three tables are staged and validated before any is published, so a failure during staging
or validation leaves the previous export intact.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.shop import FUNNEL_TYPES, event_count, revenue, type_counts
from shoptide.functions.times import TimestampLike, utc_date
from shoptide.jobs.curate import filter_from_date
from shoptide.jobs.products import (
    current_attributes,
    merge_facts,
    build_product_facts,
    to_undated_facts,
)
from shoptide.schemas import to_ddl
from shoptide.sources.published import ParquetTable

FACT_FIELDS = {
    "event_date": "date",
    "product_id": "bigint",
    "event_count": "bigint",
    "views": "bigint",
    "carts": "bigint",
    "purchases": "bigint",
    "revenue": "double",
    "users": "bigint",
}


class ModelIntegrityError(ValueError):
    """A dimension has a duplicate key or is missing a key referenced by the fact table."""


class ReportingModel(NamedTuple):
    daily_product_fact: DataFrame
    date_dimension: DataFrame
    product_dimension: DataFrame


def export_model(events: DataFrame, path: str) -> None:
    """Build the model from valid events, validate it, and replace the previous export."""
    _write_model(daily_product_fact(events), build_product_facts(events), path)


def refresh_model(curated: DataFrame, path: str, from_date: TimestampLike) -> None:
    """Incrementally update the export after a reload, reading only dates from ``from_date`` on.

    Existing products stay in the dimension and keep any attributes missing from the new data.
    """
    spark = curated.sparkSession
    events = filter_from_date(curated, from_date)
    previous = read_model(spark, path)
    products = to_undated_facts(previous.product_dimension).unionByName(
        build_product_facts(events)
    )
    _write_model(
        daily_product_fact(events), merge_facts(products), path, previous.date_dimension
    )


def read_model(spark: SparkSession, path: str) -> ReportingModel:
    """Read the three tables from the Parquet directories of the same names under ``path``."""
    fact, *dimensions = (table.read() for table in _tables(spark, path))
    return ReportingModel(fact.select(*FACT_FIELDS), *dimensions)


def daily_product_fact(events: DataFrame) -> DataFrame:
    """Aggregate events by UTC date and product. Null product IDs form one group per date."""
    return events.groupBy(utc_date("event_ts").alias("event_date"), "product_id").agg(
        event_count(),
        *type_counts(*FUNNEL_TYPES),
        revenue(),
        F.count_distinct("user_id").alias("users"),
    )


def date_dimension(fact: DataFrame) -> DataFrame:
    event_date = F.col("event_date")
    dates = fact.select(event_date).distinct()
    return dates.select(
        event_date,
        F.year(event_date).alias("year"),
        F.quarter(event_date).alias("quarter"),
        F.month(event_date).alias("month"),
        F.trunc(event_date, "week").alias("week_start"),
        (F.weekday(event_date) + 1).alias("iso_weekday"),
        (F.weekday(event_date) >= 5).alias("is_weekend"),
    )


def check_dimension(fact: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise unless the dimension's keys are unique and cover the fact table's non-null keys."""
    fact_keys = fact.select(key, F.lit(0).alias("entries")).dropna()
    dimension_keys = dimension.select(key, F.lit(1).alias("entries"))
    key_counts = (
        fact_keys.union(dimension_keys)
        .groupBy(key)
        .agg(F.sum("entries").alias("entries"))
    )
    if violation := key_counts.filter(F.col("entries") != 1).first():
        raise ModelIntegrityError(
            f"{key} {violation[key]} has {violation.entries} dimension rows"
        )


def _write_model(
    fact: DataFrame,
    products: DataFrame,
    path: str,
    existing_dates: DataFrame | None = None,
) -> None:
    """Write the model. With ``existing_dates``, overwrite only the partitions present in ``fact``."""
    fact_table, date_table, product_table = _tables(fact.sparkSession, path)
    with (
        fact_table.draft(fact) as staged_fact,
        product_table.draft(current_attributes(products)) as staged_products,
    ):
        written_fact = staged_fact.read()
        dates = date_dimension(written_fact)
        if existing_dates is not None:
            dates = dates.union(existing_dates).distinct()
        with date_table.draft(dates) as staged_dates:
            check_dimension(written_fact, staged_dates.read(), "event_date")
            check_dimension(written_fact, staged_products.read(), "product_id")
            date_table.publish(staged_dates)
        product_table.publish(staged_products)
        if existing_dates is None:
            fact_table.publish(staged_fact)
        else:
            fact_table.publish_partitions(staged_fact)


def _tables(spark: SparkSession, path: str) -> list[ParquetTable]:
    fact = ParquetTable(
        spark, path, "daily_product_fact", to_ddl(FACT_FIELDS), "event_date"
    )
    return [
        fact,
        *(
            ParquetTable(spark, path, f"{name}_dimension")
            for name in ("date", "product")
        ),
    ]
