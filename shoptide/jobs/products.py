"""Product dimension table with the latest known attributes of each product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.shop import valid_price
from shoptide.sources.published import ParquetTable

ATTRIBUTES = ("category_id", "category_code", "brand", "price")


def build_product_facts(events: DataFrame) -> DataFrame:
    """Aggregate valid events into first/last seen times and latest non-null attributes per product.

    Attributes are stored as ``(event_ts, value)`` structs so any two results can be merged with
    ``max``: nulls and older events never overwrite a value, and ties go to the greater value.
    """
    # Products have few variants, so pre-aggregate to avoid sorting all events for the struct max.
    variants = (
        events.dropna(subset=["product_id"])
        .withColumn("price", valid_price())
        .groupBy("product_id", *ATTRIBUTES)
        .agg(
            F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")
        )
    )
    return merge_facts(_with_attribute_timestamps(variants, F.col("last_seen")))


def current_attributes(facts: DataFrame) -> DataFrame:
    """Unwrap the timestamped attribute structs into plain values."""
    return facts.withColumns({name: F.col(name)["value"] for name in ATTRIBUTES})


def to_undated_facts(products: DataFrame) -> DataFrame:
    """Convert plain attributes to facts with null timestamps, which any dated value supersedes."""
    return _with_attribute_timestamps(products, F.lit(None).cast("timestamp"))


def merge_facts(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge facts into one row per product, also computing any ``extra_aggs``."""
    return facts.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in ATTRIBUTES),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *extra_aggs,
    )


def product_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, "products")


def upsert_products(events: DataFrame, table: ParquetTable) -> int:
    """Incrementally merge valid events into the stored product facts without rereading history.

    Returns the load ID assigned to new products as ``added_in``, which exceeds all stored values.
    """
    existing = table.read() if table.exists() else None
    load_id = (
        0
        if existing is None
        else existing.agg(F.zeroifnull(F.max("added_in")) + 1).first()[0]
    )
    facts = build_product_facts(events).withColumn(
        "added_in", F.lit(load_id).cast("bigint")
    )
    if existing is not None:
        facts = merge_facts(
            existing.unionByName(facts), F.min("added_in").alias("added_in")
        )
    table.replace(facts)
    return load_id


def _with_attribute_timestamps(products: DataFrame, timestamp: Column) -> DataFrame:
    def with_timestamp(value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(timestamp.alias("event_ts"), value.alias("value")),
        )

    return products.withColumns(
        {name: with_timestamp(F.col(name)) for name in ATTRIBUTES}
    )
