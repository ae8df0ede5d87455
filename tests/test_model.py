"""The rating model learns structure and predicts every held-out pair.

The ratings are made up for the test: users prefer one of two kinds of
movie, so a model that finds the kinds beats the overall mean clearly.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinestat.operators import model as M


def _planted_ratings(spark, n_users=120, n_movies=60, per_user=30, seed=3):
    rng = random.Random(seed)
    rows = []
    for u in range(1, n_users + 1):
        likes = u % 2
        for m in rng.sample(range(1, n_movies + 1), per_user):
            base = 5 if (m % 2) == likes else 1
            rating = min(5, max(1, base + rng.choice([-1, 0, 0, 1])))
            rows.append((u, m, rating, 1_000 + m))
    # A resent line and an out-of-range value, both left out of training.
    rows.append(rows[0])
    rows.append((1, 999, 10, 5))
    return spark.createDataFrame(rows, "user_id INT, movie_id INT, rating INT, timestamp BIGINT")


def test_held_out_error_beats_the_mean(spark):
    ratings = _planted_ratings(spark)
    out = M.held_out_predictions(ratings, fraction=0.2).cache()
    n_pairs = M.training_pairs(ratings).count()
    train, held = M.split_held_out(M.training_pairs(ratings), 0.2)
    assert out.count() == held.count() > 0
    assert train.count() + held.count() == n_pairs
    assert out.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert out.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0
    mean = out.agg(F.avg("rating")).first()[0]
    rmse = out.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    base = out.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < 0.6 * base


def test_out_of_range_and_repeats_not_trained_on(spark):
    ratings = _planted_ratings(spark)
    pairs = M.training_pairs(ratings)
    assert pairs.where(~F.col("rating").between(1, 5)).count() == 0
    assert pairs.count() == pairs.select("user_id", "movie_id").distinct().count()
