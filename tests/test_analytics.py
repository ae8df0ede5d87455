"""Joins, aggregates, rounding, ranking and the report lines, on small made-up tables."""

from __future__ import annotations

import datetime
import os

from cinestat import jobs
from cinestat.functions.numbers import rounded_mean
from cinestat.operators import analytics as A
from cinestat.operators import catalog as C
from cinestat.operators import quality as Q

MOVIES = "movie_id INT, title STRING, release DATE, video_release DATE, imdb_url STRING, genres ARRAY<STRING>"
RATINGS = "user_id INT, movie_id INT, rating INT, timestamp BIGINT"


def movies(spark, rows):
    return spark.createDataFrame(
        [(m, t, datetime.date(y, 1, 1), None, "", g) for m, t, y, g in rows], MOVIES)


def ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def test_rounding_order_of_operations(spark):
    df = spark.createDataFrame([(51, 40), (9, 8), (7, 2), (10, 3)], "s BIGINT, n BIGINT")
    got = [r.m for r in df.select(rounded_mean("s", "n").alias("m")).collect()]
    assert got == [1.27, 1.12, 3.5, 3.33]


def test_yearly_means_weigh_each_rating(spark):
    m = movies(spark, [(1, "a", 1995, []), (2, "b", 1995, []), (3, "c", 1971, [])])
    r = ratings(spark, [(1, 1, 5, 0), (2, 1, 5, 0), (3, 1, 5, 0), (1, 2, 1, 0), (1, 3, 4, 0), (9, 77, 1, 0)])
    got = sorted(tuple(x) for x in A.avg_rating_by_year(m, r).collect())
    assert got == [(1971, 4.0), (1995, 4.0)]
    ranked = [tuple(x) for x in A.best_rated_years(m, r).orderBy("position").collect()]
    assert ranked == [(1, 1971, 4.0), (2, 1995, 4.0)]


def test_repeated_movie_id_doubles_its_ratings(spark):
    m = movies(spark, [(1, "a", 1990, ["Drama"]), (1, "a2", 1990, ["Drama", "War"])])
    r = ratings(spark, [(1, 1, 4, 0), (2, 1, 2, 0)])
    assert A.join_year_ratings(m, r).count() == 4
    assert [tuple(x) for x in A.year_rating_totals(m, r).collect()] == [(1990, 12, 4)]
    genres = {x.genre: (x.n_ratings, x.avg_rating) for x in A.avg_rating_by_genre(m, r).collect()}
    assert genres == {"Drama": (4, 3.0), "War": (2, 3.0)}


def test_top_movies_per_year_ties_by_id(spark):
    m = movies(spark, [(i, str(i), 2000, []) for i in range(1, 6)])
    r = ratings(spark, [(u, i, 3, 0) for i in range(1, 6) for u in range(10 if i < 3 else 5)])
    got = [(x.position, x.movie_id) for x in A.top_movies_per_release_year(m, r).orderBy("position").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_most_rated_counts_catalog_movies_once(spark):
    m = movies(spark, [(1, "a", 2000, []), (1, "b", 2001, []), (2, "c", 2000, [])])
    r = ratings(spark, [(1, 1, 3, 0), (2, 1, 3, 0), (1, 2, 3, 0), (1, 9, 3, 0), (2, 9, 3, 0), (3, 9, 3, 0)])
    got = [tuple(x) for x in A.most_rated_movies(m, r).orderBy("position").collect()]
    assert got == [(1, 1, 2), (2, 2, 1)]


def test_genre_pairs_follow_flag_order(spark):
    m = movies(spark, [(1, "a", 2000, ["Action", "Drama", "War"]), (2, "b", 2000, ["Action", "War"]),
                       (3, "c", 2000, ["Drama"])])
    got = sorted(tuple(x) for x in A.genre_pair_counts(m).collect())
    assert got == [("Action", "Drama", 1), ("Action", "War", 2), ("Drama", "War", 1)]


def test_current_rating_ties_and_rerates(spark):
    r = ratings(spark, [(1, 1, 3, 10), (1, 1, 5, 10), (1, 1, 1, 5), (2, 1, 4, 1), (2, 1, 4, 1)])
    current = sorted(tuple(x) for x in Q.current_ratings(r).collect())
    assert current == [(1, 1, 5, 10), (2, 1, 4, 1)]
    rerated = [tuple(x) for x in Q.rerated_pairs(r).collect()]
    assert rerated == [(1, 1, 3, 3, 5)]


def test_catalog_merge_is_order_free_and_idempotent(spark):
    flags = "|".join(["0"] * 19)
    a = spark.createDataFrame([(f"1|Old|01-Jan-1995|||{flags}", "a.item", 1),
                               (f"2|Two|01-Jan-1995|||{flags}", "a.item", 2)], "value STRING, file_name STRING, line_no INT")
    b = spark.createDataFrame([(f"1|New|01-Jan-1995|||{flags}", "b.item", 1)], "value STRING, file_name STRING, line_no INT")
    ab = C.merge_catalog(C.merge_catalog(None, a), b)
    ba = C.merge_catalog(C.merge_catalog(None, b), a)
    again = C.merge_catalog(ab, b)
    rows = lambda df: sorted((x.movie_id, x.title) for x in df.collect())
    assert rows(ab) == rows(ba) == rows(again) == [(1, "New"), (2, "Two")]


def test_current_ratings_merge_is_order_free_and_idempotent(spark):
    a = ratings(spark, [(1, 1, 3, 10), (1, 2, 4, 1)])
    b = ratings(spark, [(1, 1, 5, 10), (1, 1, 1, 5), (2, 1, 4, 1)])
    ab = Q.merge_current_ratings(Q.merge_current_ratings(None, a), b)
    ba = Q.merge_current_ratings(Q.merge_current_ratings(None, b), a)
    again = Q.merge_current_ratings(ab, b)
    rows = lambda df: sorted(tuple(x) for x in df.collect())
    assert rows(ab) == rows(ba) == rows(again) == [(1, 1, 5, 10), (1, 2, 4, 1), (2, 1, 4, 1)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_reduce_before_they_shuffle(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for found in (Q.current_ratings(jobs.ingest_ratings(spark, source)), jobs.rerated_pairs(spark, source)):
        plan = plan_of(found)
        assert "HashAggregate" in plan and "SortAggregate" not in plan
    # Both sides of the anti join are aggregated, so no movie's ratings travel one by one.
    assert plan_of(jobs.unrated_movies(spark, source)).count("HashAggregate") >= 4


def test_retention_counts_users_once_a_month(spark):
    day = 86_400
    ratings = [(1, 1, 5, 0), (1, 2, 5, day), (1, 1, 4, 32 * day), (2, 1, 3, 30 * day), (3, 1, 3, 31 * day), (4, 1, 1, -1)]
    frame = spark.createDataFrame(ratings, "user_id INT, movie_id INT, rating INT, timestamp BIGINT")
    got = {(str(r.cohort_month), r.months_later): r.n_users for r in A.user_retention(frame).collect()}
    assert got == {("1970-01-01", 0): 2, ("1970-01-01", 1): 1, ("1970-02-01", 0): 1}


def test_latest_rating_survives_extreme_values(spark):
    low, high = -(1 << 63), (1 << 63) - 1
    ratings = [(1, 1, -(1 << 31), high), (1, 1, 3, low), (2, 1, (1 << 31) - 1, low), (2, 1, -5, low)]
    frame = spark.createDataFrame(ratings, "user_id INT, movie_id INT, rating INT, timestamp BIGINT")
    got = sorted(tuple(r) for r in Q.current_ratings(frame).collect())
    assert got == [(1, 1, -(1 << 31), high), (2, 1, (1 << 31) - 1, low)]
