"""Helpers for running NumPy code over size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptide.functions.columns import evaluate_once

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays take about 30x the batch size, so Spark's 64 MB default is too large.
DEFAULT_BATCH_BYTES = 3 * 2**20

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Maps each column name to a NumPy array, an Arrow array or a list.
Columns = dict[str, object]


def sanitize_utf8(column: str = "text") -> Column:
    """Prepare text for Python by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_key() -> Column:
    """Return a 128-bit digest of the text for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid4().int}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, overwriting any with the same names."""
    struct_col = temp_column_name("fields")
    df = df.withColumn(struct_col, evaluate_once(struct))
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_computed_columns(
    df: DataFrame, batch_fn: Callable[..., Columns], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each batch of ``input_cols``.

    Other columns stay in the JVM, so column pruning still applies to them.
    """
    _set_default_batch_bytes(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(*columns), arrow_schema).to_struct_array()

    return with_struct_fields(df, F.arrow_udf(process_batch, return_type)(*input_cols))


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches and return the resulting rows."""
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema) for columns in partition_fn(batches)
        )

    return df.mapInArrow(process_partition, schema)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object defined in this package. The caller must ensure it is small enough."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as its value, even where the value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
