"""Column expressions that turn raw text fields into checked numbers.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a leading
# point), and an optional exponent. NaN, Infinity and empty text do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integers short enough to cast straight to a 64-bit value.
SHORT_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}$"
INF = float("inf")


def trimmed(field: Column) -> Column:
    """Strip white space, carriage returns included, from both ends."""
    return F.regexp_replace(field, r"^\s+|\s+$", "")


def fields(line: Column) -> Column:
    """Split a comma-separated line into its raw fields."""
    return F.split(line, ",", -1)


def field(parts: Column, index: int) -> Column:
    """The trimmed field at ``index`` (0-based), or null when the line is shorter."""
    return trimmed(F.get(parts, index))


def is_finite(value: Column) -> Column:
    """True for non-null values other than NaN and the infinities."""
    return value.isNotNull() & (F.abs(value) < F.lit(INF))


def positive_zero(value: Column) -> Column:
    """Map -0.0 to 0.0 and leave every other value alone."""
    return value + F.lit(0.0)


def parse_double(text: Column) -> Column:
    """Parse trimmed text as a finite double, else null."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), positive_zero(value))


def parse_integral(text: Column) -> Column:
    """Parse trimmed text as an integral number within 64 bits, else null.

    ``12`` and ``12.0`` (or ``1.2e1``) give 12; ``12.5``, ``1e40`` and numbers
    past the 64-bit range give null.
    """
    short = text.rlike(SHORT_INTEGER_PATTERN)
    # The digits decide: the number is whole if its last digit other than 0 stands left of
    # the decimal point, after the exponent has moved the point.
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1), r"\.", "")
    kept = F.regexp_replace(digits, r"0+$", "")
    is_whole = (kept == "") | (exponent - F.length(fraction) + F.length(digits) - F.length(kept) >= 0)
    number = F.when(text.rlike(NUMBER_PATTERN) & is_whole, text.try_cast("decimal(38,0)"))
    return F.when(short, text.try_cast("bigint")).otherwise(number.try_cast("bigint"))
