"""Lenient decoding of message text into typed columns.

Producers send ids either as JSON numbers or as strings holding them, and some
messages are truncated. JSON is decoded once, every field as text, and each
field is then converted with ``try_cast`` so bad values become null instead of
failing the job (ANSI mode raises on bad casts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of text fields; anything but one valid JSON object gives a null struct.

    Parsed as the only element of an array, a text that breaks off or goes on
    after its object is no valid JSON.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # Through a lambda, as naming the parsed value twice would parse twice.
    return F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 1, p[0]))[0]


def with_json(rows: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``, the decoded JSON of column ``text``.

    The value passes through a generator. Spark would otherwise copy the parser
    into every filter and expression that uses one of the fields.
    """
    return rows.select("*", F.explode_outer(F.array(decode_json(F.col(text), schema))).alias(name))


def integer_text(text: Column) -> Column:
    """Bigint from text holding a whole number (``"31"``), else null."""
    return text.try_cast("bigint")


def integral_number_text(text: Column) -> Column:
    """Bigint from numeric text whose value is whole (``"12"`` or ``"12.0"``), else null."""
    value = F.trim(text).try_cast("decimal(38,6)")
    return F.when(value == F.floor(value), value.cast("bigint"))


def double_text(text: Column) -> Column:
    return text.try_cast("double")


def utc_timestamp_text(text: Column) -> Column:
    """Timestamp from zone-less ISO-8601 text read as UTC, whatever the session zone."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")
