"""Estimates stay within their stated error of the exact answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinestat import jobs
from cinestat.operators import analytics as A
from cinestat.operators import sketches as S

FOLDER = "sf0.01"


def test_distinct_raters_within_five_percent(spark, data_root):
    source = os.path.join(data_root, FOLDER)
    movies, ratings = jobs._movies(spark, source), jobs._ratings(spark, source)
    exact = (
        A.movie_release_years(movies).join(ratings.select("movie_id", "user_id"), "movie_id")
        .groupBy("release_year").agg(F.count_distinct("user_id").alias("n"))
    )
    est = {r.release_year: r.n_users_estimate for r in S.approx_distinct_raters_by_year(movies, ratings).collect()}
    truth = {r.release_year: r.n for r in exact.collect()}
    assert set(est) == set(truth)
    assert all(abs(est[y] - truth[y]) <= 0.05 * truth[y] for y in truth)


def test_heavy_hitters(spark, data_root):
    ratings = jobs._ratings(spark, os.path.join(data_root, FOLDER))
    n = ratings.count()
    exact = {r.movie_id: r["count"] for r in ratings.groupBy("movie_id").count().collect()}
    got = {r.movie_id: r.n_ratings_estimate for r in S.heavy_hitter_movies(ratings).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_popularity_quantiles_rank_error(spark, data_root):
    ratings = jobs._ratings(spark, os.path.join(data_root, FOLDER))
    counts = [r["count"] for r in ratings.groupBy("movie_id").count().collect()]
    n = len(counts)
    for r in S.movie_popularity_quantiles(ratings).collect():
        q, v = r.quantile, r.n_ratings
        assert sum(c <= v for c in counts) >= (q - 0.01) * n
        assert sum(c >= v for c in counts) >= (1 - q - 0.01) * n
