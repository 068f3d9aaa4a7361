"""Numeric parsing, formatting, validation and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, when

from tallyframe.functions.text import as_column

_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"
# Enough optional decimal places to represent the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 339


def parse_number(text: Column | str) -> Column:
    """Parse ASCII digits with an optional minus sign and fraction as a double; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer as a double; null for decimals and other invalid input."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("double"))


def format_plain_decimal(number: Column | str) -> Column:
    """Format a number without scientific notation so it round-trips through ``parse_number``."""
    return call_function("format_number", as_column(number), lit(_PLAIN_FORMAT))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))


def round_half_up(number: Column) -> Column:
    """Round to the nearest integer, with ties rounded towards positive infinity."""
    return floor(number + 0.5)


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, unlike Spark's ``div``, which truncates."""
    return number if divisor == 1 else floor(number / divisor).cast("int")
