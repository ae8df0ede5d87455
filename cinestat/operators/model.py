"""A rating model: learn from accepted ratings, predict the rating of a (user, movie) pair.

The model is an overall mean plus shrunk per-movie and per-user offsets,
with Spark ML's alternating least squares factorising what they leave
unexplained; the factorisation runs in blocks spread over the cluster. It learns
from the current rating of each (user, movie) pair, so resent lines and
superseded re-rates do not weigh twice, and only from star values 1 to 5:
out-of-range values are feed errors, not opinions. Pairs the factors
cannot score (a user or movie absent from training) keep the overall
mean plus the shrunk movie and user offsets, so every requested pair gets
a prediction.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.operators.quality import current_ratings
from cinestat.session import checkpoint_dir

PAIR = ["user_id", "movie_id"]


def training_pairs(ratings: DataFrame) -> DataFrame:
    """The latest rating of 1 to 5 stars of each (user, movie) pair that has one.

    Other values are left out first, so a later feed error never hides an
    earlier opinion.
    """
    return current_ratings(ratings.where(F.col("rating").between(1, 5))).select(*PAIR, "rating")


def split_held_out(pairs: DataFrame, fraction: float = 0.1, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Split pairs into (train, held out) by a hash of the pair, the same on every run."""
    bucket = F.pmod(F.xxhash64("user_id", "movie_id", F.lit(seed)), F.lit(10_000))
    held = bucket < F.lit(int(fraction * 10_000))
    return pairs.where(~held), pairs.where(held)


def rating_biases(train: DataFrame, shrink: float = 25.0) -> tuple[Column, DataFrame, DataFrame]:
    """Overall mean, per-movie and per-user offsets, each shrunk toward zero.

    A movie's offset is the sum of its deviations from the mean divided by
    its count plus ``shrink``, so a movie with few ratings stays near the
    mean; the user offset is taken the same way after the movie offset.
    All three are plain aggregates; the mean is a scalar subquery.
    """
    mean = train.agg(F.avg("rating")).scalar()
    with_mean = train.withColumn("_mean", mean)
    movie = with_mean.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.col("_mean")) / (F.count(F.lit(1)) + F.lit(shrink))).alias("_movie_bias")
    )
    user = (
        with_mean.join(movie, "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - F.col("_mean") - F.col("_movie_bias"))
              / (F.count(F.lit(1)) + F.lit(shrink))).alias("_user_bias"))
    )
    return mean, movie, user


def _with_biases(pairs: DataFrame, mean: Column, movie: DataFrame, user: DataFrame) -> DataFrame:
    return (
        pairs.withColumn("_mean", mean)
        .join(movie, "movie_id", "left")
        .join(user, "user_id", "left")
        .withColumn("_baseline", F.col("_mean") + F.coalesce("_movie_bias", F.lit(0.0))
                    + F.coalesce("_user_bias", F.lit(0.0)))
    )


def fit_rating_model(train: DataFrame, rank: int = 12, reg: float = 0.5, max_iter: int = 10,
                     seed: int = 7, shrink: float = 25.0) -> tuple[ALSModel, tuple[Column, DataFrame, DataFrame]]:
    """Fit the offsets, then factors on what the offsets leave unexplained.

    Iterations checkpoint to the shared folder to cut the lineage.
    """
    checkpoint_dir(train.sparkSession)
    biases = rating_biases(train, shrink)
    residual = _with_biases(train, *biases).select(
        *PAIR, (F.col("rating") - F.col("_baseline")).cast("float").alias("residual")
    )
    als = ALS(
        userCol="user_id", itemCol="movie_id", ratingCol="residual", rank=rank, regParam=reg,
        maxIter=max_iter, seed=seed, coldStartStrategy="nan", checkpointInterval=5,
    )
    return als.fit(residual), biases


def predict_ratings(model: ALSModel, biases: tuple[Column, DataFrame, DataFrame], pairs: DataFrame) -> DataFrame:
    """``pairs`` with a ``prediction`` column, clipped to 1..5, never NULL or NaN.

    A pair the factors cannot score (its user or movie was not in training)
    keeps the offsets alone.
    """
    scored = model.transform(_with_biases(pairs, *biases))
    factor = F.when(~F.isnan("prediction"), F.col("prediction").cast("double")).otherwise(F.lit(0.0))
    guess = F.col("_baseline") + factor
    clipped = F.least(F.greatest(guess, F.lit(1.0)), F.lit(5.0))
    return scored.select(*pairs.columns, clipped.alias("prediction"))


def last_ratings(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current ratings into (earlier, last): the last one of each user who has several.

    The last has the greatest timestamp, then the greatest movie id. What is left to learn from
    holds nothing of a user's last pair, so no later knowledge leaks in.
    """
    last = current.groupBy("user_id").agg(
        F.max(F.struct("timestamp", "movie_id", "rating")).alias("last"), F.count(F.lit(1)).alias("n")
    )
    held = last.where(F.col("n") > 1).select("user_id", "last.movie_id", "last.rating")
    return current.join(held, PAIR, "left_anti").select(*PAIR, "rating"), held


def backtest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn from all but each user's last rating and predict that one.

    Returns the predictions, ``user_id, movie_id, rating, prediction``, and a table of errors with one row
    each for the model and for always predicting the mean of the ratings learned from: ``method, n_pairs, rmse``.
    """
    checkpoint_dir(ratings.sparkSession)
    current = current_ratings(ratings.where(F.col("rating").between(1, 5))).checkpoint()
    train, held = (part.checkpoint() for part in last_ratings(current))
    if held.isEmpty():
        predictions = held.select(*PAIR, "rating", F.lit(None).cast("double").alias("prediction"))
    else:
        model, biases = fit_rating_model(train, rank=8, reg=0.12, max_iter=12, shrink=5.0)
        predictions = predict_ratings(model, biases, held).select(*PAIR, "rating", "prediction").checkpoint()
    guesses = F.array(
        F.struct(F.lit("model").alias("method"), F.col("prediction").alias("guess")),
        F.struct(F.lit("mean").alias("method"), train.agg(F.avg("rating")).scalar().alias("guess")),
    )
    errors = (
        predictions.select("rating", F.explode(guesses).alias("g")).groupBy("g.method")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sqrt(F.avg(F.pow(F.col("g.guess") - F.col("rating"), 2))).alias("rmse"))
    )
    return predictions, errors


def held_out_predictions(ratings: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Fit on all but a held-out share of pairs and predict that share.

    Columns ``user_id, movie_id, rating, prediction``: the held-out rating
    next to the model's prediction, ready for an error measure. Fitting reads
    the pairs many times, so they are checkpointed once to the shared folder.
    """
    checkpoint_dir(ratings.sparkSession)
    train, held = split_held_out(training_pairs(ratings).checkpoint(), fraction)
    model, biases = fit_rating_model(train)
    return predict_ratings(model, biases, held).select(*PAIR, "rating", "prediction")
