"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from cinestat.functions.parsing import (
    day_month_year_date,
    literal_split,
    reject_message,
    strict_int,
    strict_long,
    is_strict_integer,
)
from cinestat.functions.numbers import rounded_mean, epoch_day_millis
from cinestat.functions.genres import CATALOG_GENRES, COMPAT_GENRES, N_GENRES

__all__ = [
    "day_month_year_date",
    "literal_split",
    "reject_message",
    "strict_int",
    "strict_long",
    "is_strict_integer",
    "rounded_mean",
    "epoch_day_millis",
    "CATALOG_GENRES",
    "COMPAT_GENRES",
    "N_GENRES",
]
