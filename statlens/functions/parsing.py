"""Strict parsers for numeric strings. Malformed input returns null and never raises an error.

Spark's own casts are too lenient for this: they accept padding, ``NaN`` and suffixes such as ``8d``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
)

from statlens.functions.columns import ColumnLike, column, finite_or_null


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: ColumnLike, data_type: DataType | str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits. The value must fit in ``data_type``."""
    return _full_match_or_null(column(text), "[+-]?[0-9]+").try_cast(data_type)


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent, ignoring surrounding spaces."""
    pattern = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    return finite_or_null(
        _full_match_or_null(trim(column(text)), pattern).try_cast("double")
    )


def parse_decimal_comma(text: ColumnLike) -> Column:
    """Parse a number with a decimal comma, such as ``-7,25``."""
    return translate(
        _full_match_or_null(column(text), "[+-]?[0-9]+(?:,[0-9]+)?"), ",", "."
    ).try_cast("double")


def parse_currency(text: ColumnLike, symbol: str = "$", rate: float = 1.0) -> Column:
    """Parse an amount such as ``$7,250.50`` and apply an exchange rate. The symbol and commas are optional."""
    stripped = regexp_replace(trim(column(text)), rf"\A{re.escape(symbol)}|,", "")
    return (
        _full_match_or_null(stripped, r"[0-9]+(?:\.[0-9]+)?").try_cast("double") * rate
    )


def parse_quantity(text: ColumnLike, unit: str) -> Column:
    """Parse an integer quantity of up to nine digits, such as ``85,000 km``. Unit, commas and spaces are optional."""
    stripped = regexp_replace(
        translate(column(text), ", ", ""), rf"{re.escape(unit)}\z", ""
    )
    return _full_match_or_null(stripped, "[0-9]{1,9}").cast("int")


def parse_as(text: ColumnLike, data_type: DataType, decimal: str = ".") -> Column:
    """Parse a field from a text file as the declared data type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, (FloatType, DoubleType)):
        return (
            parse_decimal_comma(text) if decimal == "," else parse_number(text)
        ).cast(data_type)
    if isinstance(data_type, DecimalType):
        return translate(column(text), decimal, ".").try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return _full_match_or_null(column(text), "(?i)true|false").cast(data_type)
    return column(text).try_cast(data_type)
