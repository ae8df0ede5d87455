"""Sessions, bursts, segments and the backtest, on made-up ratings."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinestat.operators import activity, model, segments

from row_bags import bag
from shuffles import shuffles

SCHEMA = "user_id INT, movie_id INT, rating INT, timestamp BIGINT"


def test_sessions_equal_a_plain_grouping(spark):
    rng = random.Random(3)
    rows = {(u, rng.randrange(9), rng.randrange(1, 6), rng.randrange(-90_000, 400_000)) for u in (1, 2) for _ in range(500)}
    # Exactly at and just over the gap, through midnight, a sitting of several days, and the ends of the range.
    rows |= {(3, 1, 5, t) for t in (0, 1800, 3601, 86_399, 86_401, -2**63, 2**63 - 1, 2**63 - 1801, 2**63 - 1802)}
    rows |= {(4, i % 7, 3, 1_700_000_000 + 1500 * i) for i in range(300)}
    want = []
    for user in (1, 2, 3, 4):
        mine, session = sorted((t, m) for u, m, _, t in rows if u == user), []
        for t, m in [*mine, (2**70, 0)]:
            if session and t - session[-1][0] > 1800:
                want.append((user, session[0][0], session[-1][0], len(session), len({x for _, x in session})))
                session = []
            session.append((t, m))
    found = activity.rating_sessions(spark.createDataFrame(sorted(rows), SCHEMA).repartition(4))
    assert bag(found.collect()) == bag(want)


def test_more_ratings_make_more_session_tasks(spark, monkeypatch):
    monkeypatch.setattr(activity, "TASK_RATINGS", 100)
    ratings = spark.range(3000).selectExpr(
        "CAST(id % 50 AS INT) AS user_id", "CAST(id AS INT) AS movie_id", "3 AS rating", "id * 7000 AS timestamp"
    )
    spark.sparkContext.setJobGroup("sessions", "find the sessions")
    try:
        assert len(activity.rating_sessions(ratings).collect()) == 3000
    finally:
        spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("sessions") for s in tracker.getJobInfo(job).stageIds}
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) == 31


def test_sessions_within_a_day_are_shuffled_once(spark):
    # A sitting at noon on every day; only user 0 also rates through one midnight.
    noon = spark.range(2000).selectExpr("CAST(id % 20 AS INT) AS user_id", "CAST(id AS INT) AS movie_id", "3 AS rating",
                                        "id % 100 * 86400 + 43200 + id % 7 AS timestamp")
    midnight = spark.createDataFrame([(0, m, 3, 86_400 * 200 + 600 * m) for m in range(-3, 4)], SCHEMA)
    found = activity.rating_sessions(noon.unionByName(midnight))
    assert (0, 86_400 * 200 - 1800, 86_400 * 200 + 1800, 7, 7) in bag(found.collect())
    assert 2007 <= sum(rows for rows, _ in shuffles(found)) < 2100


def test_sessions_of_odd_rows(spark):
    # Ratings without a user or time take no part, no movie counts as one movie, and equal rows all count.
    rows = [(None, 1, 3, 50_000), (1, 1, 3, None), (None, None, None, None)]
    for start in (50_000, 86_390):
        rows += [(1, None, 3, start), (1, None, 4, start + 20), (1, 2, None, start + 20), (1, 2, None, start + 20)]
    found = activity.rating_sessions(spark.createDataFrame(rows, SCHEMA))
    assert bag(found.collect()) == bag([(1, 50_000, 50_020, 4, 2), (1, 86_390, 86_410, 4, 2)])
    assert activity.rating_sessions(spark.createDataFrame(rows[:3], SCHEMA)).collect() == []


def test_planted_burst_is_found(spark):
    day = 86_400
    quiet = [(u, 1, 3, d * day) for d in range(200, 260) for u in range(2)]
    surge = [(u, 1, 1, 250 * day + u) for u in range(100, 140)]
    steady = [(u, 2, 3, d * day + u) for d in range(200, 260) for u in range(5)]
    out_of_range = [(u, 3, 3, t) for u in range(50) for t in (-1, 253402300800)]
    found = activity.rating_bursts(spark.createDataFrame(quiet + surge + steady + out_of_range, SCHEMA)).collect()
    days = {m: {(r.day.toordinal() - 719163) for r in found if r.movie_id == m} for m in (1, 2, 3)}
    # Movie 2 starts from nothing, which counts as a surge until three weeks of ratings lie behind it.
    assert days[1] == set(range(250, 257)) and max(days[2]) < 230 and not days[3]
    assert {(r.n_week, r.n_before) for r in found if r.movie_id == 1} == {(54, 56)}


def test_bursts_shuffle_movie_day_and_count_only(spark):
    # Ratings without a movie count as one movie's, equal rows all count, and those without a time take no part.
    rows = [(1, m, 3, 86_400 * d) for m in (None, 5) for d in (10, 11) for _ in range(12)] + [(1, 5, 3, None)] * 30
    found = activity.rating_bursts(spark.createDataFrame(rows, SCHEMA))
    assert bag(found.collect()) == bag([(m, datetime.date(1970, 1, 12), 24, 0) for m in (None, 5)])
    assert {columns for _, columns in shuffles(found)} == {3}


@pytest.fixture(scope="module")
def tastes(spark):
    """Five groups of viewers, each fond of one genre and averse to another."""
    rng = random.Random(5)
    genres = ["Drama", "Comedy", "Horror", "War", "Western"]
    catalog = [(m, [genres[m % 5]]) for m in range(60)]
    ratings = []
    for u in range(250):
        for t, m in enumerate(rng.sample(range(60), 30)):
            stars = 5 if m % 5 == u % 5 else 1 if m % 5 == (u + 1) % 5 else 3
            ratings.append((u, m, stars, 1_000_000 + t))
    ratings += [(0, 1, 77, 5), (999, 500, 4, 5)]
    return spark.createDataFrame(ratings, SCHEMA).checkpoint(), spark.createDataFrame(catalog, "movie_id INT, genres ARRAY<STRING>")


def test_viewers_of_one_taste_share_a_segment(tastes):
    found = {r.user_id: r.segment for r in segments.segment_viewers(*tastes).collect()}
    assert set(found) == set(range(250)) and set(found.values()) <= set(range(5))
    by_taste = defaultdict(set)
    for user, segment in found.items():
        by_taste[user % 5].add(segment)
    assert sorted(map(sorted, by_taste.values())) == [[i] for i in range(5)]


def test_segments_without_viewers(tastes):
    assert segments.segment_viewers(tastes[0].limit(0), tastes[1]).collect() == []
    one = segments.segment_viewers(tastes[0].filter("user_id = 3"), tastes[1]).collect()
    assert [r.user_id for r in one] == [3] and 0 <= one[0].segment < 5


def test_last_ratings_are_held_out(spark):
    rows = [(1, 1, 5, 10), (1, 2, 4, 30), (1, 3, 3, 30), (2, 1, 2, 5), (3, 1, 1, 9), (3, 2, 2, 1)]
    earlier, last = model.last_ratings(spark.createDataFrame(rows, SCHEMA))
    assert bag(last.collect()) == [(1, 3, 3), (3, 1, 1)]
    assert bag(earlier.collect()) == [(1, 1, 5), (1, 2, 4), (2, 1, 2), (3, 2, 2)]


def test_backtest_beats_the_mean_and_reports_both(tastes):
    predictions, errors = model.backtest(tastes[0])
    assert predictions.count() == 250
    assert predictions.filter(F.col("prediction").isNull() | ~F.col("prediction").between(1, 5)).isEmpty()
    found = {r.method: r for r in errors.collect()}
    assert found["model"].n_pairs == found["mean"].n_pairs == 250
    assert found["model"].rmse < 0.8 * found["mean"].rmse
