"""Approximate aggregates with stated error bounds.

Each estimate is built from mergeable summaries computed map-side, so the
shuffle carries one small summary per key and task rather than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.analytics import movie_release_years

# HyperLogLog precision: 2^14 registers give a relative standard error near
# 0.8%, so a 5% bound sits about six standard errors out.
HLL_LG_K = 14

POPULARITY_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_raters_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per release year of the rated movie.

    One HyperLogLog sketch of user ids is built per movie id (partial
    aggregation keeps it one sketch per movie and task), joined to the
    movies' release years, and the sketches of a year are merged. The join
    therefore carries one row per movie, not one per rating, and the
    estimate of a union is exact to merge, so a movie listed twice cannot
    inflate it.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"))
    years = movie_release_years(movies).distinct()
    return (
        years.join(per_movie, "movie_id")
        .groupBy("release_year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("release_year", F.hll_sketch_estimate("sketch").cast("double").alias("n_users_estimate"))
    )


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movie ids holding at least ``share`` of all ratings, with their rating counts.

    Per-movie counts are combined map-side, so one pass over the ratings
    and one shuffle of per-task partial counts give every count exactly.
    The total is the sum of those counts, a scalar subquery over the same
    aggregate, so Spark reuses its shuffle instead of scanning again.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings_estimate"))
    total = counts.agg(F.sum("n_ratings_estimate")).scalar()
    return counts.where(F.col("n_ratings_estimate") >= F.lit(share) * total)


def movie_popularity_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ratings per movie, with rank error at most ``1 / accuracy``."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    qs = F.array(*[F.lit(q) for q in POPULARITY_QUANTILES])
    est = per_movie.agg(F.percentile_approx("n_ratings", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("n_ratings"))).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.n_ratings").cast("bigint").alias("n_ratings"))
