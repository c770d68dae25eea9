"""Column expressions that validate and parse text fields without leaving the JVM.

Spark's string-to-double cast also accepts forms such as ``Infinity``, ``1.0d`` or hex
floats, so every numeric field is first matched against a strict decimal pattern and then
cast with ``try_cast``; overflowing exponents become infinities and are rejected by
:func:`is_finite`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer token, used for LibSVM feature indices.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# White space that the line formats treat as separators or padding.
WHITESPACE_RUN = r"\s+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, carriage returns, ...)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def split_ws(trimmed: Column) -> Column:
    """Split an already trimmed string on runs of white space; an empty string gives []."""
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_RUN)
    )


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def parse_decimal(token: Column) -> Column:
    """The token's value as a double, or null unless it is a finite decimal number."""
    value = F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))
    return F.when(is_finite(value), value)


def parse_decimal_array(tokens: Column) -> Column:
    """Element-wise :func:`parse_decimal`; invalid elements become null."""
    return F.transform(tokens, parse_decimal)


def all_not_null(arr: Column) -> Column:
    """True when no element of the array is null (an empty array qualifies)."""
    return F.forall(arr, lambda v: v.isNotNull())


def is_whole_non_negative(x: Column) -> Column:
    """True for a finite value that is a non-negative whole number."""
    return x.isNotNull() & (x >= 0) & (x == F.rint(x))
