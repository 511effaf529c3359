"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shoptide.events.cleaning import filter_valid_events
from shoptide.operators.cooccurrence import SHORT_GROUP_SETTING
from shoptide.operators.joins import BROADCAST_BYTES_SETTING
from shoptide.operators.skew import SLICE_ROWS_SETTING, SMALL_INPUT_SETTING
from shoptide.plans.statements import prepend_input_ctes
from shoptide.schemas import EVENT_FIELDS
from shoptide.sources.tables import TABLE_SCHEMAS, table_path

# Lower every size threshold so small inputs exercise the code paths for large, skewed data.
LARGE_INPUT_CONF = {
    SLICE_ROWS_SETTING: 32,
    SMALL_INPUT_SETTING: 0,
    BROADCAST_BYTES_SETTING: 0,
    SHORT_GROUP_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def get_shared_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(text: str) -> datetime:
    """Parse a naive UTC timestamp to match collected rows. The date defaults to 2024-03-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-01 {text}")


def create_arrow_table(schema: str, records: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts and a schema like ``"a int, b string"``."""
    fields = dict(field.split() for field in schema.split(","))
    rows = [
        r if isinstance(r, dict) else dict(zip(fields, r, strict=True)) for r in records
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({k: _ARROW_TYPES[v] for k, v in fields.items()})
    )


def create_df(spark: SparkSession, schema: str, records: list) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(TABLE_SCHEMAS.get(schema, schema), records)
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def write_csv(path: Path, *lines: str) -> str:
    """Write a CSV file with the standard event header and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(EVENT_FIELDS), *lines]))
    return str(path)


def make_event(time: str, event_type: str | None = "view", **fields) -> dict:
    return {"event_time": f"{at(time)} UTC", "event_type": event_type, **fields}


def create_history_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Assign sequence numbers in input order and return the valid events."""
    records = [{"seq": seq, **fields} for seq, fields in enumerate(events)]
    return filter_valid_events(create_df(spark, "shop_events", records))


def make_messages(
    payloads: list, appended_at: str = "2024-03-02 00:00", first_offset: int = 0
) -> list:
    """Build topic message rows from event dicts or raw bytes."""
    return [
        {
            "partition_id": 0,
            "msg_offset": offset,
            "appended_at": at(appended_at),
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
        }
        for offset, value in enumerate(payloads, first_offset)
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query and return sorted rows. The query may use the derived input CTEs."""
    return collect_sorted_rows(run_sql(data_dir, prepend_input_ctes(statement)))


def read_parquet_cross_checked(
    spark: SparkSession, folder: Path | str, columns: str
) -> list[tuple]:
    """Read columns from a Parquet directory, asserting Spark's native reader and DuckDB agree."""
    spark_rows = collect_sorted_rows(
        spark.read.parquet(str(folder)).selectExpr(*columns.split(", "))
    )
    duckdb_table = duckdb.sql(
        f"SELECT {columns} FROM '{folder}/**/*.parquet'"
    ).to_arrow_table()
    assert spark_rows == collect_sorted_rows(duckdb_table)
    return spark_rows


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps and NaN as a string so it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the output of ``collect_rows``, sorted with nulls first."""
    return sorted(collect_rows(result), key=_sort_key)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and rounding error in sums of doubles."""
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture a block's task metrics. The yielded list is filled from Spark's event log on exit."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        jvm.org.apache.spark.SparkConf(False)
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> list:
    return [(value is not None, type(value).__name__, value) for value in row]
