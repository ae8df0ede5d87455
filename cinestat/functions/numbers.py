"""Numeric expressions used by the aggregations and the document shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Mean to two decimals: ``rint(total / count * 100) / 100`` in doubles.

    The order of operations and the half-to-even rounding matter: 51 / 40
    gives 1.27 here, while ``round`` and ``bround`` give 1.28.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.rint(total.cast("double") / count.cast("double") * F.lit(100.0)) / F.lit(100.0)


def epoch_day_millis(day: Column) -> Column:
    """UTC midnight of a DATE in epoch milliseconds, independent of the session zone."""
    return F.unix_date(day).cast("bigint") * F.lit(86_400_000).cast("bigint")
