"""Viewers grouped by taste: how they rate each genre against their own average."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.genres import CATALOG_GENRES
from cinestat.operators.model import training_pairs
from cinestat.session import checkpoint_dir


def genre_profiles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id`` and ``profile``: per genre the mean of the user's ratings there minus the mean of all.

    Only the latest rating of 1 to 5 stars of a (user, movie) pair counts, and only movies of the catalog.
    A genre that a user never rated counts as 0. All sums are taken in one aggregation by user.
    """
    rated = training_pairs(ratings).join(catalog.select("movie_id", "genres"), "movie_id")
    has = [F.array_contains("genres", label) for label in CATALOG_GENRES]
    sums = rated.groupBy("user_id").agg(
        F.avg("rating").alias("mean"), *[F.avg(F.when(h, F.col("rating"))).alias(f"mean_{i}") for i, h in enumerate(has)]
    )
    apart = [F.coalesce(F.col(f"mean_{i}") - F.col("mean"), F.lit(0.0)) for i in range(len(has))]
    return sums.select("user_id", F.array(*apart).alias("profile"))


def segment_viewers(ratings: DataFrame, catalog: DataFrame, segments: int = 5, tries: int = 3) -> DataFrame:
    """``user_id`` and ``segment``, a number from 0, of every user with a profile.

    Profiles are clustered by k-means from several starts, of which the one with the least squared
    distance to the centres wins. With fewer different profiles than segments, some numbers stay unused.
    """
    checkpoint_dir(ratings.sparkSession)
    # Fitting reads the profiles many times.
    profiles = genre_profiles(ratings, catalog).checkpoint()
    kinds = profiles.select("profile").distinct().limit(segments + 1)
    if kinds.count() <= segments:
        # Each kind of profile is a segment; k-means needs more of them than centres.
        numbers = kinds.select("profile", (F.row_number().over(Window.orderBy("profile")) - 1).alias("segment"))
        return profiles.join(numbers, "profile").select("user_id", "segment")
    points = profiles.select("user_id", array_to_vector("profile").alias("features"))
    models = [KMeans(k=segments, maxIter=40, initSteps=5, seed=seed).fit(points) for seed in range(tries)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("user_id", F.col("prediction").alias("segment"))
