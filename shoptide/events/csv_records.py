"""Parse events from CSV exports that have a header row."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.columns import evaluate_once, finite_or_null
from shoptide.schemas import EVENT_FIELDS, to_ddl
from shoptide.sources.text_lines import read_lines

log = logging.getLogger(__name__)

# Quotes are escaped by doubling. Backslash and NUL, Spark's default escapes, are read literally.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Detect a delimiter after the last expected cell, as Spark's parser silently drops extra cells.
_CELL = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
_TOO_MANY_CELLS = rf"^(?:{_CELL},){{{len(EVENT_FIELDS)}}}"

_HEADER = r"^﻿?" + ",".join(f'"?{name}"?' for name in EVENT_FIELDS) + "$"

# Accept only decimal notation, as Java also parses 7d, 12f and 0x1p3 as numbers.
_DECIMAL = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+$"

_MAX_LOGGED_MISMATCHES = 20


def with_line_kind(lines: DataFrame) -> DataFrame:
    """Classify each line in a ``kind`` column, so that later counts and checks need not scan its text."""
    text = F.col("line_text")
    kind = (
        F.when(F.zeroifnull(F.octet_length(text)) == 0, "empty")
        .when(text.rlike(_TOO_MANY_CELLS), "too_many_cells")
        .when(text.rlike(_HEADER), "header")
    )
    return lines.withColumn("kind", kind.otherwise("record"))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and the first line of each file.

    A line with too many cells is flagged as ``rejected``, since its cells cannot be mapped to fields.
    """
    data_lines = lines.filter((F.col("line_no") != 0) & (F.col("kind") != "empty"))
    return data_lines.withColumn("rejected", F.col("kind") == "too_many_cells")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the event fields, which are all null if the line has too many cells.

    Otherwise a missing, empty or wrongly typed cell nulls only its own field.
    """
    cells = F.from_csv(
        "line_text", to_ddl(EVENT_FIELDS | {"price": "string"}), _CSV_OPTIONS
    )
    record = evaluate_once(F.when(F.col("kind") != "too_many_cells", cells))
    price = F.when(
        F.col("price").rlike(_DECIMAL),
        finite_or_null(F.col("price").try_cast("double")),
    )
    parsed = lines.withColumn("record", record).select(*lines.columns, "record.*")
    return parsed.withColumn("price", price)


def read_csv_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV exports at ``path``, returning each data line's location, raw text and fields."""
    return parse_csv_lines(filter_data_lines(read_checked_lines(spark, path))).drop(
        "kind"
    )


def read_checked_lines(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read lines with ``read_lines``, adding ``kind`` and warning about files with unexpected headers.

    Cells are read by position, so such a file may have its values in the wrong fields.
    """
    lines = read_lines(
        spark, path, lambda raw_lines: transform(with_line_kind(raw_lines))
    )
    header_mismatches = lines.filter(
        (F.col("line_no") == 0) & (F.col("kind") != "header")
    )
    files_to_log = (
        header_mismatches.select("file_name")
        .orderBy("file_name")
        .take(_MAX_LOGGED_MISMATCHES)
    )
    for (file_name,) in files_to_log:
        log.warning(
            "%s does not start with the header %s", file_name, ",".join(EVENT_FIELDS)
        )
    if len(files_to_log) == _MAX_LOGGED_MISMATCHES:
        log.warning(
            "In all, %d files have an unexpected header", header_mismatches.count()
        )
    return lines
