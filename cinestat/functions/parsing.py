"""Strict field parsing for delimited feed lines.

A feed line is accepted or rejected whole. These helpers never raise: a
field that does not parse becomes NULL, and the caller's validity predicate
turns any NULL into a rejection. That keeps ANSI mode from aborting a job on
one bad line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only. Spark's own cast
# trims white space and accepts it, so the shape is checked first.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A calendar date written day-month-year: one- or two-digit day, an English
# month name (abbreviated or full, any case) and a four-digit year.
DATE_SHAPE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]+-[0-9]{4}\z"


def literal_split(value: Column | str, delimiter: str) -> Column:
    """Split on one literal character, keeping empty fields (no trimming)."""
    return F.split(value, re.escape(delimiter), -1)


def is_strict_integer(field: Column) -> Column:
    return field.rlike(INTEGER_PATTERN)


def strict_int(field: Column) -> Column:
    """32-bit integer or NULL; rejects padding, decimals, empties and overflow."""
    return F.when(is_strict_integer(field), field.try_cast("int"))


def strict_long(field: Column) -> Column:
    """64-bit integer or NULL, by the same rule as :func:`strict_int`."""
    return F.when(is_strict_integer(field), field.try_cast("bigint"))


def day_month_year_date(field: Column) -> Column:
    """Parse ``4-Feb-1971`` / ``04-FEBRUARY-1971`` to a DATE, else NULL.

    The parser is strict about the calendar, so ``31-Feb-1995`` is NULL.
    Two-digit years and ISO dates fail the shape check.
    """
    shaped = field.rlike(DATE_SHAPE_PATTERN)
    parsed = F.coalesce(
        F.try_to_date(field, "d-MMM-yyyy"),
        F.try_to_date(field, "d-MMMM-yyyy"),
    )
    return F.when(shaped, parsed)


def reject_message(value: Column, delimiter: str, prefix: str) -> Column:
    """The warning text for a dropped line: its fields joined with ``|``.

    Trailing empty fields are dropped first, as a split that discards them
    would; a blank line gives the prefix alone.
    """
    trimmed = F.regexp_replace(value, "(?:" + re.escape(delimiter) + ")+\\z", "")
    if delimiter != "|":
        trimmed = F.translate(trimmed, delimiter, "|")
    return F.concat(F.lit(prefix), trimmed)
