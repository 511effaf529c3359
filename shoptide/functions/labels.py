"""Label formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName


def sentence_case(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def format_percent(share: ColumnOrName) -> Column:
    """Format a percentage to one decimal with half-even rounding: 6.25 becomes ``6.2%``."""
    return F.concat(F.format_number(F.bround(share, 1), 1), F.lit("%"))
