"""Recommend unseen movies to each user from the ratings of users with the same taste.

Scoring every movie for every user is a user x movie product that grows
with both tables. Instead, each user joins one taste group: the genre they
rated most often. Each group ranks the catalog movies by the ratings its
members gave, then those it has not rated by all users' ratings. A user's recommendations are the first ``k`` movies of
their group's ranking that they have not rated.

Those first ``k`` unseen movies are found from the ranks of the movies the
user did rate, without listing the movies skipped. If ``d`` is the number
of unseen ranks ahead of a rated movie, then the ``j``-th unseen rank is
``j`` plus the number of rated movies with ``d < j``. Each user therefore
needs at most ``k`` counts, and the work stays linear in the ratings plus
``k`` rows per user.

Every shuffle is keyed by user, (group, movie) or (group, rank), and
aggregates combine map-side, so a user or group holding a large share of
the ratings is first reduced to one row per (user, movie) or
(group, movie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.model import training_pairs
from cinestat.session import checkpoint_dir

# Ranking used by users whose rated movies carry no genre: every user's ratings.
ALL_USERS = "*"


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie id, genre) over all catalog lines of that id."""
    return movies.select("movie_id", F.explode("genres").alias("genre")).distinct()


def taste_groups(pairs: DataFrame, genres: DataFrame) -> DataFrame:
    """Each rating user's group: the genre they gave most star ratings, ties to the first name.

    A user without a star rating of a movie with genres goes to the group of
    all users.
    """
    per_genre = pairs.where("rating IS NOT NULL").join(genres, "movie_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n")
    )
    favourite = per_genre.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("genre").alias("genre")))["genre"].alias("genre")
    )
    users = pairs.select("user_id").distinct()
    return users.join(favourite, "user_id", "left").select(
        "user_id", F.coalesce("genre", F.lit(ALL_USERS)).alias("taste_genre")
    )


def group_scores(pairs: DataFrame, groups: DataFrame, catalog_ids: DataFrame, prior: float = 10.0) -> DataFrame:
    """Per taste group, every rated catalog movie with its shrunk mean rating.

    A movie's score is its rating sum plus ``prior`` ratings at the overall
    mean, divided by their count plus ``prior``, so a movie few users rated
    stays near the overall mean. Movies that the group rated are its
    ``own`` and score from its members' ratings; the others score from all
    users' and follow them.
    """
    mean = pairs.agg(F.avg("rating")).scalar()
    starred = pairs.where("rating IS NOT NULL")
    sums = [F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n")]
    everyone = starred.groupBy("movie_id").agg(*sums).join(catalog_ids, "movie_id")
    # One row per genre label and movie; the labels are a short fixed list.
    labels = groups.agg(F.collect_set("taste_genre")).scalar()
    offered = everyone.select(F.explode(labels).alias("taste_genre"), "movie_id", "total", "n")
    members = starred.join(groups.where(F.col("taste_genre") != F.lit(ALL_USERS)), "user_id")
    own = members.groupBy("taste_genre", "movie_id").agg(*sums).select(
        "taste_genre", "movie_id", F.col("total").alias("own_total"), F.col("n").alias("own_n")
    )
    score = (F.coalesce("own_total", "total") + F.lit(prior) * mean) / (F.coalesce("own_n", "n") + F.lit(prior))
    return offered.join(own, ["taste_genre", "movie_id"], "left").select(
        "taste_genre", "movie_id", F.col("own_n").isNotNull().alias("own"), score.alias("score")
    )


def ranked(scores: DataFrame) -> DataFrame:
    """Adds each movie's ``rank`` in its group: own movies first, best score first, ties by movie id.

    Rows are dealt out by ranges of that order, and each range counts on from
    those before it, so no task sorts a whole group.
    """
    order = [F.desc("own"), F.desc("score"), F.asc("movie_id")]
    dealt = scores.repartitionByRange("taste_genre", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("taste_genre").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("taste_genre", "part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("taste_genre", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("taste_genre", "part").orderBy(*order))
    return dealt.withColumn("within", within).join(starts, ["taste_genre", "part"]).select(
        "taste_genre", (F.col("start") + F.col("within")).alias("rank"), "movie_id", "score"
    )


def first_unseen_ranks(rated: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """For each user, the ranks of the first ``k`` unseen movies of their ranking.

    ``rated`` holds ``user_id, rank`` for the movies the user rated that are
    in their group's ranking; ``users`` holds every user to recommend to.
    Returns ``user_id, position, rank``.
    """
    by_rank = Window.partitionBy("user_id").orderBy("rank")
    # Unseen ranks ahead of each rated movie; only those below k matter.
    ahead = (
        rated.withColumn("unseen_ahead", F.col("rank") - F.row_number().over(by_rank))
        .where(F.col("unseen_ahead") < k)
        .groupBy("user_id", "unseen_ahead")
        .agg(F.count(F.lit(1)).alias("n_rated"))
    )
    slots = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("position"))
    counted = slots.join(
        ahead.withColumnRenamed("unseen_ahead", "_ahead"),
        (slots["user_id"] == ahead["user_id"]) & (F.col("_ahead") == F.col("position") - 1),
        "left",
    ).select(slots["user_id"], "position", F.coalesce("n_rated", F.lit(0)).alias("n_rated"))
    by_position = Window.partitionBy("user_id").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counted.select(
        "user_id", "position", (F.col("position") + F.sum("n_rated").over(by_position)).alias("rank")
    )


def recommend_movies(movies: DataFrame, ratings: DataFrame, k: int = 10,
                     prior: float = 10.0) -> DataFrame:
    """Up to ``k`` unseen catalog movies per rating user, best first.

    Learns from the latest rating of 1 to 5 stars of each (user, movie) pair.
    A rating of any other value is no opinion, but the movie still counts as
    seen. A user is recommended the first movies of their taste group's
    ranking that they have not rated, then those that only other groups
    rated; a user who has rated nearly every ranked movie gets fewer than
    ``k``. Columns ``user_id, position, movie_id, title, score,
    taste_genre``; a movie id on several catalog lines shows its first title.

    The pairs, the groups, the rankings and the ranks asked for are each read
    several times, so each is checkpointed once to the shared folder.
    """
    checkpoint_dir(ratings.sparkSession)
    seen = ratings.select("user_id", "movie_id").distinct()
    pairs = seen.join(training_pairs(ratings), ["user_id", "movie_id"], "left").checkpoint()
    catalog = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    groups = taste_groups(pairs, movie_genres(movies)).checkpoint()
    ranking = ranked(group_scores(pairs, groups, catalog.select("movie_id"), prior)).checkpoint()
    rated = (
        pairs.join(groups, "user_id")
        .join(ranking, ["taste_genre", "movie_id"])
        .select("user_id", "rank")
    )
    slots = first_unseen_ranks(rated, groups.select("user_id"), k).join(groups, "user_id").checkpoint()
    # Most users ask for the same few ranks: only those rows of the rankings take part in the join.
    asked = slots.select("taste_genre", "rank").distinct()
    offers = ranking.join(asked, ["taste_genre", "rank"]).join(catalog, "movie_id")
    return slots.join(offers, ["taste_genre", "rank"]).select(
        "user_id", "position", "movie_id", "title", F.round("score", 4).alias("score"), "taste_genre"
    )
