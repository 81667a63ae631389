"""Reading price text as numbers.

The history API and the bulk loader both deliver prices as text.  A price is
read only when the trimmed text is a plain decimal number (optional sign,
digits, optional point, optional exponent) or one of the special words for
NaN and the infinities.  Everything else -- ``n/a``, ``null``, ``1,234.50``,
``1d`` or hexadecimal -- reads as null.  All of it is built-in Spark
expressions, so it runs inside whole-stage code generation and never raises
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts accepted as decimal numbers: sign, digits with an optional point, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same texts with surrounding white space allowed, matched on the raw text.
# Spark's cast trims the same ASCII white space, so no trimmed copy is built.
PADDED_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
PADDED_NAN_PATTERN = r"(?i)^\s*[+-]?nan\s*$"
PADDED_POSITIVE_INFINITY_PATTERN = r"(?i)^\s*\+?infinity\s*$"
PADDED_NEGATIVE_INFINITY_PATTERN = r"(?i)^\s*-infinity\s*$"
BLANK_PATTERN = r"^\s*$"

# Reasons a raw point is set aside, in the order the rules are applied.
PROBLEM_TIME_MISSING = "time_missing"
PROBLEM_PRICE_MISSING = "price_missing"
PROBLEM_PRICE_UNREADABLE = "price_unreadable"
PROBLEM_PRICE_NOT_FINITE = "price_not_finite"
PROBLEM_PRICE_NOT_POSITIVE = "price_not_positive"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_text(text: str | Column) -> Column:
    """The text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_price_text(text: str | Column) -> Column:
    """Price text to a double: null when missing or unreadable, NaN/±inf for the special words.

    Every test runs on the raw text, so when Catalyst copies this expression into
    a filter, each copy costs one regular-expression match and one cast.
    """
    t = _col(text)
    return (
        F.when(t.rlike(PADDED_DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(PADDED_NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(PADDED_POSITIVE_INFINITY_PATTERN), F.lit(float("inf")))
        .when(t.rlike(PADDED_NEGATIVE_INFINITY_PATTERN), F.lit(float("-inf")))
    )


def is_finite(value: str | Column) -> Column:
    v = _col(value)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def is_valid_price(value: str | Column) -> Column:
    """True for a known, finite price strictly above zero; false (never null) otherwise.

    NaN sorts above infinity, so two comparisons suffice.  Each use of ``value`` in a
    filter may read the price text anew.
    """
    v = _col(value)
    return F.coalesce((v > F.lit(0.0)) & (v < F.lit(float("inf"))), F.lit(False))


def price_problem(time: str | Column, price_text: str | Column) -> Column:
    """The first rule a raw point breaks, or null for a valid point."""
    t = _col(price_text)
    value = parse_price_text(t)
    return (
        F.when(_col(time).isNull(), F.lit(PROBLEM_TIME_MISSING))
        .when(t.isNull() | t.rlike(BLANK_PATTERN), F.lit(PROBLEM_PRICE_MISSING))
        .when(value.isNull(), F.lit(PROBLEM_PRICE_UNREADABLE))
        .when(~is_finite(value), F.lit(PROBLEM_PRICE_NOT_FINITE))
        .when(value <= F.lit(0.0), F.lit(PROBLEM_PRICE_NOT_POSITIVE))
    )
