"""JSON encoding and decoding of order-line events, kept inside the JVM.

Producers written in Python emit a bare ``NaN`` token for missing values.
Spark's JSON reader turns that into the text ``"NaN"`` in a string field and
into NaN in a double field, where it then passes ``> 0`` checks. The decoder
therefore rewrites bare ``NaN`` tokens that stand outside string literals to
``null`` before parsing, so a missing value is null in every column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, schema_from_fields

# A bare NaN token: the word NaN followed by text with balanced string literals
# up to the end, which means the token itself is not inside a string.
BARE_NAN_PATTERN = r'\bNaN\b(?=(?:[^"\\]++|\\.)*+(?:"(?:[^"\\]++|\\.)*+"(?:[^"\\]++|\\.)*+)*+$)'

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Timestamps are written with microseconds; Spark's default keeps milliseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def without_bare_nan(text: Column) -> Column:
    """JSON text with every bare ``NaN`` token outside strings replaced by ``null``."""
    return F.when(text.contains("NaN"), F.regexp_replace(text, BARE_NAN_PATTERN, "null")).otherwise(text)


def _finite_or_null(value: Column, data_type: T.DataType) -> Column:
    # After bare NaN tokens are gone, a NaN or infinite double can only come
    # from a JSON string such as "NaN"; a string is not a number, so it is null.
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value


def with_quoted_numbers(text: Column, schema: T.StructType) -> Column:
    """JSON text in which the numbers of text fields are strings, so that they keep their digits.

    Spark would parse such a number and print it again: 12.50 would become 12.5.
    Quotes within a string are escaped, so what the pattern finds is never within one.
    """
    names = "|".join(re.escape(f.name) for f in schema.fields if isinstance(f.dataType, T.StringType))
    if not names:
        return text
    return F.regexp_replace(text, rf'"({names})"(\s*:\s*)({JSON_NUMBER_PATTERN})(?=[\s,}}])', '"$1"$2"$3"')


def parse_json_struct(text: Column, schema: T.StructType) -> Column:
    """Parse JSON object text against ``schema`` (case-sensitive names, unknown fields ignored).

    Malformed, truncated, empty or non-object text gives a null struct. A text
    field takes a number's literal text.
    """
    return F.from_json(with_quoted_numbers(without_bare_nan(text), schema), schema, {"mode": "PERMISSIVE"})


def decode_struct_fields(df: DataFrame, text: Column, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Decode ``text`` against ``schema`` into flat typed columns, after the ``keep`` columns.

    The parsed struct is expanded with ``inline_outer`` over a one-element
    array, which yields exactly one row per input row (all nulls for an
    undecodable one). The generator also stops Catalyst from pushing later
    filters on decoded fields below the parse, where each filter would parse
    the JSON text again.
    """
    parsed = df.select(*keep, F.inline_outer(F.array(parse_json_struct(text, schema))))
    fields = [_finite_or_null(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    return parsed.select(*keep, *fields)


def decode_events(messages: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message's UTF-8 JSON ``value`` into the 16 typed event columns.

    Fields fill columns by exact name; unknown fields are ignored and a missing
    field is null. ``quantity`` takes only a JSON integer in int range; double
    columns take any JSON number and give null for a JSON string. A bare
    ``NaN`` is null everywhere. An undecodable value gives 16 nulls.
    """
    return decode_struct_fields(messages, F.col(value_col).cast("string"), EVENT_SCHEMA, keep)


def decode_typed_records(
    df: DataFrame, column: str, fields: Iterable[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Decode a JSON text (or UTF-8 binary) column against (field name, type name) pairs.

    Type names are those of ``orderlens.schemas.TYPE_NAMES``: string, int, long,
    short, double, float, boolean, date, timestamp, binary, array_int and
    array_string. Values that do not fit their type are null.
    """
    schema = schema_from_fields(fields)
    return decode_struct_fields(df, F.col(column).cast("string"), schema, keep)


def encode_events(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One UTF-8 JSON object per row in a binary ``value`` column.

    Missing values, NaN included, are written as JSON ``null``; numbers keep full precision.
    """
    fields = [_finite_or_null(F.col(c), events.schema[c].dataType).alias(c) for c in columns]
    payload = F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS)
    return events.select(payload.cast("binary").alias("value"))
