"""Strict conversions between strings and numbers. Invalid input returns null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit in a bigint.
_DIGITS = "[0-9]{1,18}"


def is_integer(text: Column) -> Column:
    """Check whether `text` is an optional minus sign followed by 1 to 18 digits."""
    return text.rlike(rf"\A-?{_DIGITS}\z")


def is_decimal(text: Column) -> Column:
    """Check whether `text` is digits with an optional minus sign, fraction and exponent."""
    return text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z")


def parse_integer(text: Column) -> Column:
    """Parse an integer: ``0612`` is 612, while ``612.0`` and `` 612`` are null."""
    return F.when(is_integer(text), text).try_cast("long")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number. Unlike a cast, this rejects ``NaN``, ``1d`` and padded text."""
    return F.when(is_decimal(text), text).try_cast("double")


def parse_serial(text: Column, prefix: str = "") -> Column:
    """Parse an unsigned serial number with an optional `prefix`: ``id007`` and ``7`` are 7."""
    digits = F.regexp_extract(text, rf"\A(?:{re.escape(prefix)})?({_DIGITS})\z", 1)
    return digits.try_cast("long")


def leading_integer(text: Column) -> Column:
    """Extract the leading integer of a free-text quantity: ``12 pcs`` and ``12.0`` are 12."""
    return F.regexp_extract(text, rf"\A({_DIGITS})(?![0-9])", 1).try_cast("long")


def encode_flag(text: Column, no: str = "N", yes: str = "Y") -> Column:
    """Encode a binary flag as 0 or 1."""
    return F.when(text == no, 0).when(text == yes, 1)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def floor_div(number: Column, divisor: int) -> Column:
    """Floor-divide an integer. The result is exact even where a double would lose precision."""
    quotient = F.call_function("div", number, F.lit(divisor))
    return quotient - (number % divisor < 0).cast("int")


def format_fixed(number: Column, decimals: int = 6) -> Column:
    """Format a number with fixed decimal places and no exponent or thousands separators."""
    return F.when(number.isNotNull(), F.format_string(f"%.{decimals}f", number))
