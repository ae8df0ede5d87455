"""The ratings analytics: projections, the yearly join and its aggregates.

Aggregates are plain ``groupBy``/``agg`` so Spark runs a partial aggregate
before the shuffle; the shuffle then carries one row per key and map task,
which is what keeps hot keys (one movie holding a tenth of all ratings) from
landing on one reducer. The movie side of the yearly join is small next to
the ratings, and Spark broadcasts it when its measured size is under the
broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numbers import rounded_mean


def movie_rating_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.select("movie_id", "rating")


def movie_release_years(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.year("release").alias("release_year"))


def join_year_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join on movie id with bag semantics: repeated movie ids multiply."""
    years = movie_release_years(movies)
    pairs = movie_rating_pairs(ratings)
    return pairs.join(years, "movie_id", "inner").select("movie_id", "release_year", "rating")


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def rank_rows(df: DataFrame, *order) -> DataFrame:
    """Add a 1-based ``position`` in the given order.

    Only for inputs with few rows (one per rating value or release year):
    the window has no partition key and runs in a single task.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def rating_distribution_sorted(ratings: DataFrame) -> DataFrame:
    ranked = rank_rows(rating_distribution(ratings), F.desc("rating"))
    return ranked.select("position", "rating", "n_ratings")


def _movie_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Per movie id (and ``keys``): rating sum and count, combined map-side."""
    return ratings.groupBy("movie_id", *keys).agg(
        F.sum("rating").cast("bigint").alias("rating_sum"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def year_rating_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Sum and count of joined ratings per release year.

    Equal to aggregating :func:`join_year_ratings`, but the ratings are
    first reduced to one row per movie id, so the join carries one row per
    movie instead of one per rating and a hot movie cannot skew it. A movie
    id on two catalog lines still counts its ratings twice.
    """
    per_movie = _movie_rating_totals(ratings)
    return (
        movie_release_years(movies)
        .join(per_movie, "movie_id")
        .groupBy("release_year")
        .agg(
            F.sum("rating_sum").cast("bigint").alias("rating_sum"),
            F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        )
    )


def avg_rating_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    totals = year_rating_totals(movies, ratings)
    return totals.select("release_year", rounded_mean("rating_sum", "n_ratings").alias("avg_rating"))


def best_rated_years(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Release years by rounded mean rating, best first; ties by year."""
    return rank_years(avg_rating_by_year(movies, ratings))


def rank_years(yearly: DataFrame) -> DataFrame:
    ranked = rank_rows(yearly, F.desc("avg_rating"), F.asc("release_year"))
    return ranked.select("position", "release_year", "avg_rating")


def rating_distribution_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    per_movie = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (
        movie_release_years(movies)
        .join(per_movie, "movie_id")
        .groupBy("release_year", "rating")
        .agg(F.sum("n").cast("bigint").alias("n_ratings"))
    )


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    return movie_release_years(movies).groupBy("release_year").agg(F.count(F.lit(1)).alias("n_movies"))


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    return (
        movies.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def avg_rating_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre label over every joined rating.

    Ratings are first reduced to one (sum, count) row per movie id, so the
    join and the genre explosion touch one row per movie, not per rating;
    the result equals exploding every joined rating.
    """
    per_movie = _movie_rating_totals(ratings)
    labelled = movies.select("movie_id", F.explode("genres").alias("genre"))
    return (
        labelled.join(per_movie, "movie_id")
        .groupBy("genre")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
        .select("genre", "n_ratings", rounded_mean("rating_sum", "n_ratings").alias("avg_rating"))
    )


def avg_rating_by_genre_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    per_movie = _movie_rating_totals(ratings)
    labelled = movies.select(
        "movie_id", F.year("release").alias("release_year"), F.explode("genres").alias("genre")
    )
    return (
        labelled.join(per_movie, "movie_id")
        .groupBy("genre", "release_year")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
        .select(
            "genre", "release_year", "n_ratings",
            rounded_mean("rating_sum", "n_ratings").alias("avg_rating"),
        )
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("rating").cast("bigint").alias("rating_sum"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).select(
        "movie_id", "n_ratings", "n_users", "rating_sum",
        rounded_mean("rating_sum", "n_ratings").alias("avg_rating"),
        "first_timestamp", "last_timestamp",
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.sum("rating").cast("bigint").alias("rating_sum"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).select(
        "user_id", "n_ratings", "n_movies",
        rounded_mean("rating_sum", "n_ratings").alias("avg_rating"),
        "first_timestamp", "last_timestamp",
    )


def most_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` catalog movies with the most ratings; ties by movie id.

    A movie listed on several catalog lines counts its ratings once. The
    top-k runs as Spark's ``TakeOrderedAndProject``: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    catalog_ids = movies.select("movie_id").distinct()
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = counts.join(catalog_ids, "movie_id", "left_semi").orderBy(
        F.desc("n_ratings"), F.asc("movie_id")
    ).limit(k)
    return rank_rows(top, F.desc("n_ratings"), F.asc("movie_id")).select(
        "position", "movie_id", "n_ratings"
    )


def top_movies_per_release_year(movies: DataFrame, ratings: DataFrame, k: int = 3,
                                buckets: int = 64) -> DataFrame:
    """Per release year, the ``k`` movie ids with the most joined ratings.

    Counts are taken per movie id before the join; a movie id on two catalog
    lines of one year counts twice, and one with lines of two years appears
    in both. The window then sees one row per (year, movie).
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        movie_release_years(movies)
        .join(per_movie, "movie_id")
        .groupBy("release_year", "movie_id")
        .agg(F.sum("n").cast("bigint").alias("n_ratings"))
    )
    order = (F.desc("n_ratings"), F.asc("movie_id"))
    # Ranking runs in two steps so that no year's movies sort in one task:
    # first within (year, hash bucket of the movie), then per year over at
    # most k * buckets candidates. Each year's top k is among the bucket
    # winners, so the result is exact.
    bucket = F.pmod(F.xxhash64("movie_id"), F.lit(buckets))
    by_bucket = Window.partitionBy("release_year", "_bucket").orderBy(*order)
    candidates = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(by_bucket))
        .where(F.col("_rank") <= k)
    )
    by_year = Window.partitionBy("release_year").orderBy(*order)
    return (
        candidates.withColumn("position", F.row_number().over(by_year))
        .where(F.col("position") <= k)
        .select("release_year", "position", "movie_id", "n_ratings")
    )


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Lines, distinct users and movies per UTC calendar month of the rating time."""
    in_range = ratings.where(
        (F.col("timestamp") >= 0) & (F.col("timestamp") < F.lit(253402300800))
    )
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    return (
        in_range.withColumn("month", F.trunc(day, "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.sum("rating").cast("bigint").alias("rating_sum"),
        )
    )


def user_retention(ratings: DataFrame) -> DataFrame:
    """Users by the UTC month they began rating in and the months later they rated again.

    Ratings are reduced to one row per user and month before anything else,
    so a user with very many ratings is no burden.
    """
    in_range = ratings.where((F.col("timestamp") >= 0) & (F.col("timestamp") < F.lit(253402300800)))
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    active = in_range.select("user_id", F.trunc(day, "month").alias("month")).distinct()
    began = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    return (
        active.withColumn("cohort_month", began)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Movie lines per pair of labels carried together, lower flag position first.

    A genre list is already in flag order and holds at most nineteen labels,
    so the pairs of one movie are built inside its own row (at most 171)
    with array functions; nothing is joined or grouped to find them.
    """
    g = F.col("genres")
    n = F.size(g)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda j: F.struct(F.get(g, i).alias("genre_a"), F.get(g, j).alias("genre_b")),
            ),
        )
    )
    return (
        movies.where(n >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Each distinct (user, movie, rating, timestamp) once; re-rates stay."""
    return ratings.select("user_id", "movie_id", "rating", "timestamp").distinct()
