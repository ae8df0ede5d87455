"""The wide ratings table that reports start from, and a report with all its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions.numbers import rounded_mean
from cinestat.operators.ingest import USER_COLUMNS, ingest_users
from cinestat.operators.quality import normalised

MART_COLUMNS = [
    "user_id", "movie_id", "rating", "timestamp", "title", "release", "genres", "age", "gender", "occupation", "zip",
]


def current_profiles(user_lines: DataFrame) -> DataFrame:
    """One profile per user id: that of its last accepted line by file name, then line number."""
    rest = USER_COLUMNS[1:]
    last = F.max(F.struct("file_name", "line_no", *rest)).alias("last")
    rows = ingest_users(user_lines, keep=["file_name", "line_no"])
    return rows.groupBy("user_id").agg(last).select("user_id", *[F.col(f"last.{c}").alias(c) for c in rest])


def ratings_mart(ratings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every rating with its movie and its user, null where the catalog or the profiles lack them.

    ``catalog`` and ``profiles`` hold one row per id, so the joins add no rows. The ratings are the preserved side
    of both joins, which lets Spark split the partition of a movie or user that has very many.
    """
    movies = catalog.select("movie_id", "title", "release", "genres")
    return ratings.join(movies, "movie_id", "left").join(profiles, "user_id", "left").select(*MART_COLUMNS)


def rating_subtotals(ratings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rating counts and means by genre, release decade and gender, with every subtotal and the grand total.

    Null in one of these columns means all its values together. A rating counts for each genre of its
    movie, and once where genre is null. Ratings are summed per movie and gender before they meet the
    catalog, and per list of genres before the subtotals, so both steps read few rows.
    """
    genders = profiles.select("user_id", normalised(F.col("gender"), upper=True).alias("gender"))
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    per_movie = (
        ratings.select("user_id", "movie_id", F.lit(1).cast("bigint").alias("n"), F.col("rating").cast("bigint").alias("total"))
        .groupBy("user_id", "movie_id").agg(*sums)
        .join(genders, "user_id")
        .groupBy("movie_id", "gender").agg(*sums)
    )
    decade = F.year("release") - F.year("release") % 10
    cells = (
        per_movie.join(catalog.select("movie_id", "genres", decade.alias("decade")), "movie_id")
        .groupBy("genres", "decade", "gender").agg(*sums)
    )
    all_genres = cells.cube("decade", "gender").agg(*sums).withColumn("genre", F.lit(None).cast("string"))
    labelled = cells.select(F.explode("genres").alias("genre"), "decade", "gender", "n", "total")
    sets = [["genre", "decade", "gender"], ["genre", "decade"], ["genre", "gender"], ["genre"]]
    by_genre = labelled.groupingSets([[F.col(c) for c in s] for s in sets], "genre", "decade", "gender").agg(*sums)
    return by_genre.unionByName(all_genres).select(
        "genre", "decade", "gender", F.col("n").alias("n_ratings"), rounded_mean("total", "n").alias("avg_rating")
    )
