"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters do not re-evaluate it.

    Catalyst inlines a plain expression into every filter that uses it, so text would be parsed
    once per filter and again for the output. Filters on other columns are still pushed down.
    """
    return F.explode(F.array(value))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return F.zeroifnull(F.sum(value if where is None else F.when(where, value)))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))
