"""Parsing of text values: numbers, strict timestamps and inferred value classes.

Ledger payload leaves arrive as text, so every numeric metric first reads the
text as a number with ``num`` and every date with ``strict_timestamp``.  Both
are plain Catalyst expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal literal with an optional exponent: 12, -3.5, +.5, 1., 0E-19.
DECIMAL_LITERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Value classes of the data-type metric, tested in this order after Unknown (null).
INTEGRAL = r"^[-+]?[0-9]+$"
FRACTIONAL = r"^[-+]?([0-9]+[.][0-9]*|[.][0-9]+)$"
BOOLEAN_VALUES = ("true", "false")
VALUE_CLASSES = ("Unknown", "Integral", "Fractional", "Boolean", "String")

# Timestamps in records: milliseconds and a +hhmm or -hhmm offset, nothing else.
STRICT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
STRICT_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}[+-][0-9]{4}$"


def num(c: Column) -> Column:
    """Text trimmed of spaces as a double when it is a decimal literal, else null.

    Empty text, ``NaN`` and ``1,250.00`` give null.  Non-text columns are cast
    to text first, so the rule is the same for every input type.
    """
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(DECIMAL_LITERAL), t.cast("double"))


def decimal_or_null(c: Column, precision: int = 38, scale: int = 19) -> Column:
    """Text as an exact decimal when it is a decimal literal that fits, else null."""
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast(f"decimal({precision},{scale})"))


def strict_timestamp(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS+hhmm`` text as an instant; any other text gives null.

    The shape test rejects a ``Z`` offset, date-only text and trailing text;
    the parser rejects impossible dates such as month 13.
    """
    t = c.cast("string")
    return F.when(t.rlike(STRICT_TIMESTAMP_SHAPE), F.try_to_timestamp(t, F.lit(STRICT_TIMESTAMP_FORMAT)))


def value_class(c: Column) -> Column:
    """The inferred class of a value: Unknown, Integral, Fractional, Boolean or String."""
    t = c.cast("string")
    return (F.when(c.isNull(), F.lit("Unknown"))
            .when(t.rlike(INTEGRAL), F.lit("Integral"))
            .when(t.rlike(FRACTIONAL), F.lit("Fractional"))
            .when(t.isin(*BOOLEAN_VALUES), F.lit("Boolean"))
            .otherwise(F.lit("String")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
