"""Column expressions for sales lines: parsing, revenue and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line types whose qty x price counts as revenue; TAX and TENDER (and anything
# else) contribute 0.
REVENUE_LINE_TYPES = ("SALE", "RETURN", "DISCOUNT", "VOID")

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Epoch seconds accepted up to the end of year 9999.
_MAX_EPOCH = 253402300799


# Characters trimmed from both ends of a field: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space, tabs included (plain ``trim`` keeps tabs)."""
    return F.trim(col, F.lit(WHITESPACE))


def int_or_null(col: Column) -> Column:
    """Integer text to bigint; anything else (words, decimals, empty) to null. White space around it is no matter."""
    return F.when(col.rlike(_INT_TEXT), col.try_cast("bigint"))


def decimal_or_null(col: Column, precision: int, scale: int) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``; unparseable or too large to null."""
    return F.when(col.rlike(_DECIMAL_TEXT), col.try_cast(f"decimal({precision},{scale})"))


# Timestamp texts accepted besides integer epoch seconds: year or day first.
# There is no year 0. Spark casts such texts much faster than it parses them by
# a format, once the day is put last.
_YEAR_FIRST = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_FIRST = r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_ts(text: Column) -> Column:
    """Trimmed text as a time: integer epoch seconds, else a date and time as in ``_YEAR_FIRST`` or ``_DAY_FIRST``, read
    as UTC whatever the session time zone; else null."""
    epoch = text.try_cast("bigint")
    part = lambda start, length: F.substring(text, start, length)
    turned = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), part(11, 9))
    # The trailing Z pins the wall-clock text to UTC.
    utc = lambda written: F.concat(written, F.lit("Z")).try_cast("timestamp")
    return (
        F.when(text.rlike(_YEAR_FIRST), utc(text))
        .when(text.rlike(_DAY_FIRST), utc(turned))
        .when(text.rlike(r"^[+-]?[0-9]+$"), F.when(F.abs(epoch) <= _MAX_EPOCH, F.timestamp_seconds(epoch)))
    )


def line_revenue(qty: Column, price: Column, line_type: Column, types=REVENUE_LINE_TYPES) -> Column:
    """qty x price for revenue line types, exact decimal; 0 for other types.

    A null factor makes the product null, which sums then skip.
    """
    return F.when(line_type.isin(*types), qty * price).otherwise(F.lit(0).cast("decimal(25,5)"))


def date_sk(date: Column) -> Column:
    """Integer date key yyyymmdd."""
    return F.date_format(date, "yyyyMMdd").cast("int")


def weekday_name(date: Column) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(date, "EEEE")


def month_name(date: Column) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(date, "MMMM")


def money(col: Column, precision: int = 38) -> Column:
    """Round a revenue sum to 2 places as ``decimal(precision, 2)``."""
    return F.round(col, 2).cast(f"decimal({precision},2)")
