"""Line parsers for the raw feeds, expressed as DataFrame projections.

Each parser adds an ``_ok`` flag that is never NULL, so the accepted rows
(``_ok``) and the quarantined rows (``NOT _ok``) always add up to the input.
The whole-line shape is checked with one anchored regular expression, which
keeps the per-row work to a single pass over the line; the integer casts
then only have to catch overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.genres import (
    CATALOG_GENRES,
    COMPAT_GENRES,
    N_GENRES,
)
from cinestat.functions.parsing import (
    day_month_year_date,
    literal_split,
    reject_message,
    strict_int,
)

RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]
MOVIE_COLUMNS = ["movie_id", "title", "release", "video_release", "imdb_url", "genres"]
USER_COLUMNS = ["user_id", "age", "gender", "occupation", "zip"]

RATING_REJECT_PREFIX = "corrupted rating record: "
MOVIE_REJECT_PREFIX = "corrupted movie record: "

_INT = r"[+-]?[0-9]+"
# Four tab-separated integers, then optionally more fields that are ignored.
RATING_LINE_PATTERN = rf"(?s)^{_INT}\t{_INT}\t{_INT}\t{_INT}(?:\t.*)?\z"
# Id, title, release, video release, URL, then nineteen integer flags.
MOVIE_LINE_PATTERN = (
    rf"(?s)^{_INT}\|[^|]*\|[0-9]{{1,2}}-[A-Za-z]+-[0-9]{{4}}\|[^|]*\|[^|]*"
    rf"(?:\|{_INT}){{{N_GENRES}}}(?:\|.*)?\z"
)


def _rating_fields(value: Column) -> tuple[Column, list[Column]]:
    """The acceptance test of a rating line and its four typed fields.

    Only code-generated expressions are used: the filter evaluates the line
    regular expression once and stops at the first failing test, and in a
    projection Spark computes the shared split once for all four fields.
    """
    fields = literal_split(value, "\t")
    typed = [
        F.get(fields, 0).try_cast("int"),
        F.get(fields, 1).try_cast("int"),
        F.get(fields, 2).try_cast("int"),
        F.get(fields, 3).try_cast("bigint"),
    ]
    ok = value.rlike(RATING_LINE_PATTERN)
    for c in typed:
        ok = ok & c.isNotNull()
    return F.coalesce(ok, F.lit(False)), typed


def parse_ratings(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed rating columns plus ``_ok``; ``keep`` names raw columns to carry along.

    The typed columns are meaningful only where ``_ok`` is true.
    """
    ok, typed = _rating_fields(F.col("value"))
    return lines.select(
        *(keep or []),
        F.col("value"),
        *[c.alias(name) for c, name in zip(typed, RATING_COLUMNS)],
        ok.alias("_ok"),
    )


def ingest_ratings(lines: DataFrame) -> DataFrame:
    """Accepted ratings: ``user_id, movie_id, rating, timestamp``; repeats stay."""
    ok, typed = _rating_fields(F.col("value"))
    return lines.where(ok).select(*[c.alias(name) for c, name in zip(typed, RATING_COLUMNS)])


def rejected_ratings(lines: DataFrame) -> DataFrame:
    """Every rating line the ingest drops, with the warning message it logs."""
    return (
        parse_ratings(lines)
        .where(~F.col("_ok"))
        .select(
            F.col("value").alias("raw_line"),
            reject_message(F.col("value"), "\t", RATING_REJECT_PREFIX).alias("message"),
        )
    )


def _movie_fields(value: Column, compat: bool, labels: Column | None) -> tuple[Column, dict[str, Column]]:
    """The acceptance test of a movie line and its typed columns.

    The nineteen flags are cast one by one and the labels of flags equal
    to 1 are concatenated in flag order, so everything stays inside
    generated code; the line's regular expression runs once, first, and
    rejects most bad lines before any cast.
    """
    fields = literal_split(value, "|")
    movie_id = F.get(fields, 0).try_cast("int")
    release = day_month_year_date(F.get(fields, 2))
    flags = [F.get(fields, 5 + i).try_cast("int") for i in range(N_GENRES)]
    ok = value.rlike(MOVIE_LINE_PATTERN) & movie_id.isNotNull() & release.isNotNull()
    for flag in flags:
        ok = ok & flag.isNotNull()
    if labels is None:
        names = COMPAT_GENRES if compat else CATALOG_GENRES
        label_at = [F.lit(n) for n in names]
    else:
        label_at = [F.get(labels, i) for i in range(N_GENRES)]
    no_label = F.array().cast("array<string>")
    genres = F.concat(*[F.when(flag == 1, F.array(label)).otherwise(no_label) for flag, label in zip(flags, label_at)])
    columns = {
        "movie_id": movie_id,
        "title": F.get(fields, 1),
        "release": release,
        "video_release": release if compat else day_month_year_date(F.get(fields, 3)),
        "imdb_url": F.get(fields, 4),
        "genres": genres,
    }
    return F.coalesce(ok, F.lit(False)), columns


def parse_movies(
    lines: DataFrame, compat: bool = False, labels: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed movie columns plus ``_ok``; the typed columns mean something only where ``_ok``.

    ``compat`` reproduces the original exporter: the video date copies the
    release date and two genre labels use its spelling. ``labels`` overrides
    the label array (an array column of nineteen names in flag order).
    """
    ok, columns = _movie_fields(F.col("value"), compat, labels)
    return lines.select(
        *(keep or []),
        F.col("value"),
        *[c.alias(name) for name, c in columns.items()],
        ok.alias("_ok"),
    )


def ingest_movies(lines: DataFrame, compat: bool = False, labels: Column | None = None) -> DataFrame:
    """Accepted movies with decoded genre lists; repeated ids all stay."""
    ok, columns = _movie_fields(F.col("value"), compat, labels)
    return lines.where(ok).select(*[columns[c].alias(c) for c in MOVIE_COLUMNS])


def rejected_movies(lines: DataFrame) -> DataFrame:
    """Every movie line the ingest drops, with the warning message it logs."""
    return (
        parse_movies(lines)
        .where(~F.col("_ok"))
        .select(
            F.col("value").alias("raw_line"),
            reject_message(F.col("value"), "|", MOVIE_REJECT_PREFIX).alias("message"),
        )
    )


def parse_release_dates(lines: DataFrame) -> DataFrame:
    """Per movie line: the raw release field, its parsed date (or NULL) and year."""
    raw = F.get(literal_split(F.col("value"), "|"), 2)
    return lines.select("file_name", "line_no", raw.alias("raw_release")).select(
        "file_name",
        "line_no",
        "raw_release",
        day_month_year_date(F.col("raw_release")).alias("release"),
    ).withColumn("release_year", F.year("release"))


USER_REJECT_PREFIX = "corrupted user record: "


def _user_fields(lines: DataFrame) -> tuple[DataFrame, Column]:
    staged = lines.select("value", literal_split(F.col("value"), "|").alias("_f"))
    ok = F.coalesce((F.size("_f") >= 5) & strict_int(F.get(F.col("_f"), 0)).isNotNull(), F.lit(False))
    return staged, ok


def rejected_users(lines: DataFrame) -> DataFrame:
    """Every profile line the user ingest drops (blank, short or without an integer id)."""
    staged, ok = _user_fields(lines)
    return staged.where(~ok).select(
        F.col("value").alias("raw_line"),
        reject_message(F.col("value"), "|", USER_REJECT_PREFIX).alias("message"),
    )


def ingest_users(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted user profiles; zip codes stay text, a bad age becomes NULL.

    ``keep`` names raw columns to carry along.
    """
    fields = literal_split(F.col("value"), "|")
    return (
        lines.select(*(keep or []), fields.alias("_f"))
        .where(F.size("_f") >= 5)
        .select(
            *(keep or []),
            strict_int(F.get(F.col("_f"), 0)).alias("user_id"),
            strict_int(F.get(F.col("_f"), 1)).alias("age"),
            F.get(F.col("_f"), 2).alias("gender"),
            F.get(F.col("_f"), 3).alias("occupation"),
            F.get(F.col("_f"), 4).alias("zip"),
        )
        .where(F.col("user_id").isNotNull())
    )


def ingest_genres(lines: DataFrame) -> DataFrame:
    """Genre names and flag positions; the trailing blank line is dropped."""
    fields = literal_split(F.col("value"), "|")
    return (
        lines.select(F.get(fields, 0).alias("name"), strict_int(F.get(fields, 1)).alias("position"))
        .where(F.col("position").isNotNull())
    )


def genre_label_array(genres: DataFrame) -> Column:
    """The genre list as one array column in flag order, as a scalar subquery.

    Positions outside the nineteen flags are ignored and a position listed
    twice keeps its smallest name, so the array never exceeds nineteen
    entries whatever the input holds.
    """
    positions = (
        genres.where(F.col("position").between(0, N_GENRES - 1))
        .groupBy("position")
        .agg(F.min("name").alias("name"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "name"))).alias("entries"))
    )
    lookup = positions.select(
        F.transform(
            F.sequence(F.lit(0), F.lit(N_GENRES - 1)),
            lambda i: F.get(F.filter("entries", lambda e: e["position"] == i), 0)["name"],
        )
    )
    return lookup.scalar()


def decode_genres(movie_lines: DataFrame, genre_lines: DataFrame) -> DataFrame:
    """Per accepted movie line: its genre labels, named by the genre list."""
    labelled = movie_lines.withColumn("_labels", genre_label_array(ingest_genres(genre_lines)))
    return ingest_movies(labelled, labels=F.col("_labels")).select("movie_id", "genres")
