"""Partners of movies against a comparison of all pairs, on made-up factors and ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinestat.operators import similar


def plain_partners(vectors, count):
    likeness = vectors @ vectors.T
    np.fill_diagonal(likeness, -np.inf)
    return np.argsort(-likeness, axis=1, kind="stable")[:, :count]


def table(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "movie_id INT, features ARRAY<DOUBLE>").repartition(4)


@pytest.mark.parametrize("part_movies", [2000, 50])
def test_nine_of_ten_nearest_movies_are_found(spark, monkeypatch, part_movies):
    monkeypatch.setattr(similar, "CELL_MOVIES", 60)
    monkeypatch.setattr(similar, "PART_MOVIES", part_movies)
    vectors = np.random.default_rng(4).standard_normal((3000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = similar.nearest_movies(table(spark, vectors)).toPandas()
    assert (found.groupby("movie_id").size() == 10).all() and found.movie_id.nunique() == len(vectors)
    assert not (found.movie_id == found.similar_movie_id).any()
    assert np.allclose((vectors[found.movie_id] * vectors[found.similar_movie_id]).sum(axis=1), found.similarity)
    want = {(i, int(j)) for i, row in enumerate(plain_partners(vectors, 10)) for j in row}
    assert len(want & set(zip(found.movie_id, found.similar_movie_id))) >= 0.9 * len(want)


def test_distances_between_centres_stay_off_the_driver(spark, monkeypatch):
    monkeypatch.setattr(similar, "CELL_MOVIES", 8)
    vectors = np.random.default_rng(5).standard_normal((3200, 8))
    spark.sparkContext.setJobGroup("cells", "fit the cells")
    try:
        assert similar.cell_centres(table(spark, vectors)).shape == (400, 8)
    finally:
        spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("cells") for s in tracker.getJobInfo(job).stageIds}
    # Spark takes such distances in one task per centre.
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 100


def test_small_catalog_is_compared_whole(spark):
    vectors = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 0.0]])
    found = similar.nearest_movies(table(spark, vectors), partners=2).orderBy("movie_id", "position").collect()
    assert [(r.movie_id, r.similar_movie_id) for r in found] == [(0, 2), (0, 3), (1, 0), (1, 2), (2, 0), (2, 3), (3, 0), (3, 2)]
    assert similar.nearest_movies(table(spark, vectors[:1])).collect() == []
    assert similar.nearest_movies(table(spark, vectors).limit(0)).collect() == []


def test_movies_of_one_kind_are_alike(spark):
    rng = random.Random(6)
    ratings = [(u, m, 5 if m % 3 == u % 3 else 1, 1) for u in range(150) for m in rng.sample(range(45), 25)]
    catalog = spark.range(44).selectExpr("CAST(id AS INT) AS movie_id")
    found = similar.similar_movies(
        spark.createDataFrame(ratings, "user_id INT, movie_id INT, rating INT, timestamp BIGINT"), catalog, partners=5
    ).collect()
    assert {r.movie_id for r in found} == set(range(44)) and all(r.similar_movie_id != 44 for r in found)
    assert np.mean([r.movie_id % 3 == r.similar_movie_id % 3 for r in found]) > 0.95
