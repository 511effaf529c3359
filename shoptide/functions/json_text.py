"""Strict parsing of text that should contain exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shoptide.functions.columns import ColumnOrName, as_column, evaluate_once

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed_text"}
_MARKER = "_mark"

# Matches text whose strings are all terminated and have no control characters or invalid escapes.
_WELL_FORMED_STRINGS = (
    r'^(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'
)

# A number with a fraction or an exponent, in JSON syntax and in Java's double format.
_JSON_FRACTION = r"-?\d++(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
_JAVA_DOUBLE = r"^-?\d++\.\d++(?:E-?\d++)?\z"


def with_json_object(
    df: DataFrame, name: str, text: ColumnOrName, schema: str
) -> DataFrame:
    """Parse ``text`` into column ``name``, using the struct or map type given by ``schema``.

    The result is null unless the text is one complete object. A type mismatch nulls only its field.

    ``from_json`` stops after the first object, so it would accept two concatenated records. To
    detect this, the text is parsed in an array between two sentinels that must both be found. The
    sentinel is the text's hash, so it does not occur in the text. The parser also tolerates
    malformed strings like type mismatches, so the few corrupt records have their strings validated.
    """
    text = as_column(text)
    data_type = DataType.fromDDL(schema)
    is_struct = isinstance(data_type, StructType)
    sentinel = F.xxhash64(text).cast("string")
    prefix = F.concat(F.lit(f'{{"objects":[{{"{_MARKER}":"'), sentinel, F.lit('"},'))
    suffix = F.concat(F.lit(f',{{"{_MARKER}":"'), sentinel, F.lit('"}]}'))
    element_type = data_type.add(_MARKER, "string") if is_struct else data_type
    envelope_schema = (
        f"objects array<{element_type.simpleString()}>, flawed_text string"
    )
    envelope = F.from_json(F.concat(prefix, text, suffix), envelope_schema, _OPTIONS)

    objects = F.col(name)["objects"]
    corrupt_record = F.col(name)["flawed_text"]
    first, payload, last = (F.get(objects, index) for index in range(3))
    is_single_object = (
        (first[_MARKER] == sentinel)
        & (last[_MARKER] == first[_MARKER])
        & (corrupt_record.isNull() | corrupt_record.rlike(_WELL_FORMED_STRINGS))
    )
    value = F.when(
        is_single_object, payload.dropFields(_MARKER) if is_struct else payload
    )
    return df.withColumn(name, evaluate_once(envelope)).withColumn(
        name, evaluate_once(value)
    )


def preserve_number_text(field: str, text: Column) -> Column:
    """Restore the original formatting of a number parsed from JSON ``text`` into a string field.

    Spark's parser converts fractional numbers to doubles, so 12345678.9 becomes 1.23456789E7.
    """
    value = F.col(field)
    original = F.regexp_extract(text, rf'"{field}"\s*+:\s*+({_JSON_FRACTION})', 1)
    is_number = value.rlike(_JAVA_DOUBLE) & (
        original.try_cast("double") == value.try_cast("double")
    )
    return F.when(is_number, original).otherwise(value)
