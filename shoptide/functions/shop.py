"""Shared business definitions as expressions, to keep metrics consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName, as_column, sum_or_zero

VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVAL = "remove_from_cart"
FUNNEL_TYPES = (VIEW, CART, PURCHASE)
MAX_PRICE = 1e9
NO_BRAND = "(none)"

# Many events share a timestamp, so the sequence number breaks ties.
EVENT_ORDER = ("event_ts", "seq")


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def valid_price() -> Column:
    """Return the event's price, or null if it is NaN, negative or above ``MAX_PRICE``."""
    return F.when(F.col("price").between(0.0, MAX_PRICE), F.col("price"))


def department() -> Column:
    """Return the top level of the dot-separated category code."""
    return F.substring_index("category_code", ".", 1)


def event_count() -> Column:
    """Aggregate: count events of all types as ``event_count``."""
    return F.count("*").alias("event_count")


def type_counts(*event_types: str) -> list[Column]:
    """Aggregate: count events per type, with plural column names (``views``, ``carts``)."""
    return [F.count_if(is_type(name)).alias(f"{name}s") for name in event_types]


def revenue() -> Column:
    """Aggregate: sum valid purchase prices as ``revenue``. Each purchase event is one unit."""
    return sum_or_zero(valid_price(), where=is_type(PURCHASE)).alias("revenue")


def first_non_null(value: ColumnOrName) -> Column:
    """Aggregate: return the earliest non-null value in event order."""
    return F.min_by(value, _order_key_if_not_null(value))


def last_non_null(value: ColumnOrName) -> Column:
    """Aggregate: return the latest non-null value in event order."""
    return F.max_by(value, _order_key_if_not_null(value))


def _order_key_if_not_null(value: ColumnOrName) -> Column:
    return F.when(as_column(value).isNotNull(), F.struct(*EVENT_ORDER))
