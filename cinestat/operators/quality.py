"""Data-quality and reconciliation reports over the parsed feeds.

Where a report joins ratings to another table, the ratings are first
reduced to one row per join key (map-side partial aggregation), so the
join input is one row per movie or user, never one per rating, and a hot
key cannot overload a join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.numbers import rounded_mean
from cinestat.operators.ingest import RATING_COLUMNS, parse_ratings

UNRATED_COLUMNS = ["movie_id", "n_lines"]

# A rating shifted into 0 .. 2^32 - 1, so that it fits below a timestamp in one number.
RATING_SHIFT, RATING_SPAN = 1 << 31, 1 << 32


def _strip(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def normalised(c: Column, upper: bool) -> Column:
    """A profile field without surrounding white space, in one letter case."""
    return F.upper(_strip(c)) if upper else F.lower(_strip(c))


def avg_rating_by_profile(ratings: DataFrame, users: DataFrame, attribute: str, upper: bool) -> DataFrame:
    """Mean rating per normalised profile attribute (bag join on user id)."""
    per_user = ratings.groupBy("user_id").agg(
        F.sum("rating").cast("bigint").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )
    profiles = users.select("user_id", normalised(F.col(attribute), upper).alias(attribute))
    return (
        profiles.join(per_user, "user_id")
        .groupBy(attribute)
        .agg(F.sum("n_ratings").cast("bigint").alias("n_ratings"),
             F.sum("rating_sum").cast("bigint").alias("rating_sum"))
        .select(attribute, "n_ratings", rounded_mean("rating_sum", "n_ratings").alias("avg_rating"))
    )


def users_without_profile(ratings: DataFrame, users: DataFrame) -> DataFrame:
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return per_user.join(users.select("user_id"), "user_id", "left_anti")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids named by ratings but by no accepted movie line."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    lines = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"))
    # Distinct first: Spark cannot split the right side of an anti join when one movie has most ratings.
    rated = ratings.select("movie_id").distinct()
    return lines.join(rated, "movie_id", "left_anti").select(*UNRATED_COLUMNS)


def duplicate_titles(movies: DataFrame) -> DataFrame:
    return (
        movies.groupBy("title")
        .agg(F.count_distinct("movie_id").alias("n_ids"),
             F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
        .where(F.col("n_ids") >= 2)
    )


def title_year_mismatch(movies: DataFrame) -> DataFrame:
    title_year = F.regexp_extract(F.col("title"), r"\(([0-9]{4})\)\s*\z", 1)
    return (
        movies.select(
            "movie_id", "title",
            F.when(title_year != "", title_year.cast("int")).alias("title_year"),
            F.year("release").alias("release_year"),
        )
        .where(F.col("title_year").isNotNull() & (F.col("title_year") != F.col("release_year")))
    )


def repeated_movie_ids(movies: DataFrame) -> DataFrame:
    version = F.struct("title", "release", "video_release", "imdb_url", "genres")
    return (
        movies.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(version).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
    )


def duplicate_rating_lines(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def latest_rating() -> Column:
    """Aggregate for the rating with the greatest timestamp, then the greatest value.

    Both are packed in one decimal that sorts as the pair does. Spark can
    aggregate a decimal by hashing, whereas a struct would need sorted input.
    """
    span, shift = F.lit(RATING_SPAN).cast("decimal(10,0)"), F.lit(RATING_SHIFT).cast("decimal(10,0)")
    return F.max(F.col("timestamp").cast("decimal(20,0)") * span + F.col("rating").cast("decimal(10,0)") + shift)


def unpacked_rating(packed: str) -> tuple[Column, Column]:
    """The rating and the timestamp that :func:`latest_rating` packed."""
    span = F.lit(RATING_SPAN).cast("decimal(10,0)")
    low = F.pmod(F.col(packed), span)
    rating = (low.cast("bigint") - F.lit(RATING_SHIFT)).cast("int")
    return rating, F.call_function("div", F.col(packed) - low, span)


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated with two or more values, with the latest value.

    The latest rating is the one with the greatest timestamp, the greatest
    rating breaking ties.
    """
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("rating").alias("n_values"),
            latest_rating().alias("_last"),
        )
        .where(F.col("n_values") >= 2)
        .select("user_id", "movie_id", "n_ratings", "n_values", unpacked_rating("_last")[0].alias("latest_rating"))
    )


def merge_current_ratings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of ratings into a current-ratings table by (user, movie).

    Per pair the row with the greatest (timestamp, rating) wins, whichever
    side it comes from. ``max`` is commutative and idempotent, so merging
    batches in any order, or one batch twice, gives the same table; the
    partial aggregate keeps one row per pair and task before the shuffle.
    """
    rows = batch.select(*RATING_COLUMNS)
    if current is not None:
        rows = current.select(*RATING_COLUMNS).unionByName(rows)
    latest = rows.groupBy("user_id", "movie_id").agg(latest_rating().alias("_last"))
    rating, timestamp = unpacked_rating("_last")
    return latest.select("user_id", "movie_id", rating.alias("rating"), timestamp.alias("timestamp"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating per (user, movie): latest timestamp, then greatest rating."""
    return merge_current_ratings(None, ratings)


def _arrival_seconds(file_time: Column) -> Column:
    """File arrival in epoch seconds, rounded down to a whole second."""
    return F.floor(F.unix_micros(file_time) / F.lit(1_000_000)).cast("bigint")


def _accepted_lines(lines: DataFrame) -> DataFrame:
    keep = ["file_name", "line_no", "file_time"]
    return parse_ratings(lines, keep=keep).where("_ok").withColumn(
        "arrival", _arrival_seconds(F.col("file_time"))
    )


def late_rating_lines(lines: DataFrame, max_delay_seconds: int = 86_400) -> DataFrame:
    """Accepted lines whose rating time is more than a day before their file arrived."""
    return (
        _accepted_lines(lines)
        .where(F.col("timestamp") < F.col("arrival") - F.lit(max_delay_seconds))
        .select("file_name", "line_no", *RATING_COLUMNS,
                F.try_subtract("arrival", "timestamp").alias("lateness_seconds"))
    )


def future_rating_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines whose rating time lies after their file arrived."""
    return (
        _accepted_lines(lines)
        .where(F.col("timestamp") > F.col("arrival"))
        .select("file_name", "line_no", "timestamp",
                F.try_subtract("timestamp", "arrival").alias("seconds_ahead"))
    )


def out_of_range_ratings(lines: DataFrame) -> DataFrame:
    return (
        _accepted_lines(lines)
        .where((F.col("rating") < 1) | (F.col("rating") > 5))
        .select("file_name", "line_no", "user_id", "movie_id", "rating")
    )


def ingest_quality_by_file(lines: DataFrame, max_delay_seconds: int = 86_400) -> DataFrame:
    """Per feed file: lines read, accepted, rejected and accepted-but-late."""
    parsed = parse_ratings(lines, keep=["file_name", "file_time"])
    late = F.col("_ok") & (
        F.col("timestamp") < _arrival_seconds(F.col("file_time")) - F.lit(max_delay_seconds)
    )
    return parsed.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_ok")).alias("n_accepted"),
        F.count_if(~F.col("_ok")).alias("n_rejected"),
        F.count_if(late).alias("n_late"),
    )


def catalog_quality_by_file(movie_lines: DataFrame) -> DataFrame:
    """Per catalog file: lines read, accepted and rejected, to spot bad deliveries."""
    from cinestat.operators.ingest import parse_movies

    parsed = parse_movies(movie_lines, keep=["file_name"])
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_ok")).alias("n_accepted"),
        F.count_if(~F.col("_ok")).alias("n_rejected"),
    )


# Age bands of the user profiles, as (label, lowest age, highest age); an
# empty, zero or negative age falls in "unknown".
AGE_BANDS = [
    ("under 18", 1, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
    ("45-49", 45, 49), ("50-55", 50, 55), ("56+", 56, 2_147_483_647),
]


def age_band(age: Column) -> Column:
    band = F.lit("unknown")
    for label, low, high in reversed(AGE_BANDS):
        band = F.when(age.between(low, high), F.lit(label)).otherwise(band)
    return band


def avg_rating_by_age_group(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean rating and rating count per age band of the rating user (bag join on user id)."""
    per_user = ratings.groupBy("user_id").agg(
        F.sum("rating").cast("bigint").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )
    profiles = users.select("user_id", age_band(F.col("age")).alias("age_group"))
    return (
        profiles.join(per_user, "user_id")
        .groupBy("age_group")
        .agg(F.sum("n_ratings").cast("bigint").alias("n_ratings"),
             F.sum("rating_sum").cast("bigint").alias("rating_sum"))
        .select("age_group", "n_ratings", rounded_mean("rating_sum", "n_ratings").alias("avg_rating"))
    )
