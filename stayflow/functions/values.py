"""Strict conversion of text fields to the search schema's types.

A field converts only when its whole text is a valid value of the column's
type; anything else (surrounding spaces, words, out-of-range numbers,
impossible dates, NaN) becomes null. The checks are regular expressions and
``try_*`` casts, so they stay in generated code instead of Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.schema import SEARCH_COLUMNS

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _guarded(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, whatever the session time zone; else null."""
    return _guarded(
        text,
        _TIMESTAMP,
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def parse_date(text: Column) -> Column:
    """An existing calendar date written ``yyyy-MM-dd``; else null."""
    return _guarded(text, _DATE, F.try_to_date(text, "yyyy-MM-dd"))


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Convert one text field to ``data_type``, null when not wholly valid."""
    if isinstance(data_type, T.TimestampType):
        return parse_utc_timestamp(text)
    if isinstance(data_type, T.DateType):
        return parse_date(text)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return _guarded(text, _INTEGER, text.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _guarded(text, _DECIMAL, text.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return text
    raise TypeError(f"no text conversion for {data_type.simpleString()}")


def invalid_value(text: Column, data_type: T.DataType) -> Column:
    """True when a non-empty field is not a valid value of ``data_type``."""
    return (F.coalesce(text, F.lit("")) != "") & typed_value(text, data_type).isNull()


def typed_search_columns(field: "callable") -> list[Column]:
    """The 24 typed search columns, taking each field's text from ``field(name, position)``."""
    return [
        typed_value(field(name, i), dtype).alias(name)
        for i, (name, dtype) in enumerate(SEARCH_COLUMNS)
    ]


def search_value_text(name: str, data_type: T.DataType) -> Column:
    """Text form of a typed search column, as the publisher writes it; null becomes ``""``."""
    c = F.col(name)
    if isinstance(data_type, T.TimestampType):
        # Shifting by the session zone renders the UTC wall clock in any session.
        text = F.date_format(
            F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss"
        )
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))
