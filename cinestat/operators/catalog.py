"""The current movie catalog, merged from catalog and correction files.

A catalog row remembers the file and line it came from. Merging keeps, per
movie id, the accepted line that comes last by (file name, line number), so
the merge is order-independent and idempotent: merging files in any order,
or one file twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.ingest import MOVIE_COLUMNS, parse_movies

PROVENANCE = ["file_name", "line_no"]


def catalog_rows(movie_lines: DataFrame) -> DataFrame:
    """Accepted movie lines with the file and line they came from."""
    return parse_movies(movie_lines, keep=PROVENANCE).where("_ok").select(*PROVENANCE, *MOVIE_COLUMNS)


def merge_catalog(current: DataFrame | None, movie_lines: DataFrame) -> DataFrame:
    """Merge new catalog lines into ``current`` (a table from an earlier merge).

    Both inputs are reduced to one row per movie id with ``max`` over a
    (file, line, columns) struct, a map-side partial aggregate, so the
    shuffle carries one row per movie and task.
    """
    incoming = catalog_rows(movie_lines)
    rows = incoming if current is None else current.select(*PROVENANCE, *MOVIE_COLUMNS).unionByName(incoming)
    rest = MOVIE_COLUMNS[1:]
    last = F.max(F.struct(*PROVENANCE, *rest))
    return rows.groupBy("movie_id").agg(last.alias("_last")).select(
        *[F.col("_last." + c).alias(c) for c in PROVENANCE], "movie_id", *[F.col("_last." + c).alias(c) for c in rest]
    )


def current_catalog(movie_lines: DataFrame) -> DataFrame:
    """One row per accepted movie id: the columns of its last accepted line."""
    return merge_catalog(None, movie_lines).select(*MOVIE_COLUMNS)
