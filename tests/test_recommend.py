"""Recommendations equal a brute-force ranking of every unseen movie per user.

The catalog and ratings are made up for the test. They include a resent
line, a re-rate, an out-of-range value, a rating of a movie missing from
the catalog, a movie id on two catalog lines, a movie without genres, a
user who rated only that movie, and a user who rated nearly all of their
group's ranking.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from cinestat.operators import recommend as RM

GENRES = ["Action", "Comedy", "Drama", "Horror"]


def _catalog():
    rows = []
    for m in range(1, 41):
        picked = sorted({GENRES[m % 4], GENRES[(m * 7) % 4]}) if m != 40 else []
        rows.append((m, f"Movie {m}", picked))
    rows.append((7, "Movie 7 (again)", ["Horror"]))
    return rows


def _ratings():
    rng = random.Random(11)
    rows = []
    for u in range(1, 31):
        for m in rng.sample(range(1, 41), rng.randint(3, 15)):
            rows.append((u, m, rng.randint(1, 5), 1_000 + m))
    rows.append(rows[0])
    rows.append((rows[1][0], rows[1][1], 5, rows[1][3] + 10))
    rows.append((2, 3, 9, 5_000))
    rows.append((3, 777, 5, 5_000))
    rows.append((31, 40, 4, 2_000))
    rows.append((33, 5, 10, 2_000))
    rows += [(32, m, 5, 3_000) for m in range(1, 39)]
    return rows


def _brute_force(catalog, ratings, k, prior):
    latest = {}
    for u, m, r, t in ratings:
        key = (u, m)
        if not 1 <= r <= 5:
            continue
        if key not in latest or (t, r) > latest[key]:
            latest[key] = (t, r)
    pairs = [(u, m, r) for (u, m), (t, r) in latest.items()]
    mean = sum(r for _, _, r in pairs) / len(pairs)
    genres = defaultdict(set)
    titles = {}
    for m, title, gs in catalog:
        genres[m] |= set(gs)
        titles[m] = min(titles.get(m, title), title)
    liked = defaultdict(Counter)
    for u, m, _ in pairs:
        for g in genres.get(m, ()):
            liked[u][g] += 1
    group = {}
    for u in {u for u, _, _, _ in ratings}:
        counts = liked[u]
        group[u] = min(counts, key=lambda g: (-counts[g], g)) if counts else RM.ALL_USERS
    sums = defaultdict(lambda: [0, 0])
    for u, m, r in pairs:
        for g in {group[u], RM.ALL_USERS}:
            sums[(g, m)][0] += r
            sums[(g, m)][1] += 1
    seen = defaultdict(set)
    for u, m, _, _ in ratings:
        seen[u].add(m)
    out = []
    for u, g in group.items():
        scored = []
        for m in {m for _, m in sums if m in titles}:
            own = g != RM.ALL_USERS and (g, m) in sums
            s, n = sums[(g if own else RM.ALL_USERS, m)]
            scored.append((not own, -(s + prior * mean) / (n + prior), m))
        unseen = [(-s, m) for _, s, m in sorted(scored) if m not in seen[u]][:k]
        for pos, (s, m) in enumerate(unseen, 1):
            out.append((u, pos, m, titles[m], round(s, 4), g))
    return sorted(out)


def test_recommendations_equal_brute_force(spark):
    catalog, ratings = _catalog(), _ratings()
    movies = spark.createDataFrame(catalog, "movie_id INT, title STRING, genres ARRAY<STRING>")
    rated = spark.createDataFrame(ratings, "user_id INT, movie_id INT, rating INT, timestamp BIGINT")
    got = RM.recommend_movies(movies, rated, k=5).collect()
    assert sorted(tuple(r) for r in got) == _brute_force(catalog, ratings, k=5, prior=10.0)
    users = {r.user_id for r in got}
    assert users == {u for u, _, _, _ in ratings}
    assert not {(r.user_id, r.movie_id) for r in got} & {(u, m) for u, m, _, _ in ratings}
    assert not any(r.movie_id == 777 for r in got)


def test_user_who_rated_almost_everything_gets_the_rest(spark):
    catalog, ratings = _catalog(), _ratings()
    movies = spark.createDataFrame(catalog, "movie_id INT, title STRING, genres ARRAY<STRING>")
    rated = spark.createDataFrame(ratings, "user_id INT, movie_id INT, rating INT, timestamp BIGINT")
    got = RM.recommend_movies(movies, rated, k=5).where("user_id = 32").collect()
    assert {r.movie_id for r in got} <= {39, 40}
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(1, len(got) + 1))
