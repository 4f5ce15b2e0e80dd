"""Strict parsing of CSV text into typed values. Invalid input yields null.

The expressions are deliberately small: the JVM does not JIT-compile generated methods larger than
8,000 bytes, so a dozen complex column expressions in one stage can run ten times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    timestamp_add,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

# An RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_LOCAL_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_OFFSET = r"[+-][0-9]{2}(?::[0-9]{2})?"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if its quoting is malformed."""

    def unquote(token: Column) -> Column:
        unescaped = replace(
            token.substr(lit(2), length(token) - 2), lit('""'), lit('"')
        )
        return when(token.startswith('"'), unescaped).otherwise(token)

    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(tokens, unquote)
    )


def utc_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]` with an optional offset (e.g. +09, -05:00) to UTC."""
    # Casting directly to TIMESTAMP_NTZ would drop the offset, and casting from TIMESTAMP_LTZ
    # would depend on the session time zone.
    epoch_micros = unix_micros(text.try_cast("timestamp_ltz"))
    utc_timestamp = timestamp_add(
        "microsecond", epoch_micros, expr("timestamp_ntz '1970-01-01'")
    )
    return when(text.rlike(rf"\A{_LOCAL_TIME}\z"), text.try_cast("timestamp_ntz")).when(
        text.rlike(rf"\A{_LOCAL_TIME}{_OFFSET}\z"), utc_timestamp
    )


def parse_finite_number(text: Column, data_type: DataType) -> Column:
    """Parse a decimal number, rejecting overflow. A plain cast would also accept `NaN` and `12f`."""
    value = text.try_cast(data_type)
    return when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, rejecting padding, overflow, fractions and invalid dates."""
    if isinstance(data_type, TimestampNTZType):
        return utc_time(text)
    is_valid = (
        text.rlike(_INTEGER) if isinstance(data_type, IntegralType) else text != ""
    )
    return when(is_valid, text.try_cast(data_type))
