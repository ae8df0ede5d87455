"""Movies that are alike by the ratings users gave them.

Movies are compared by the factors of the rating model, not by the pairs of movies that a user
rated, whose number grows with the square of a user's ratings. The factors are laid out in cells,
and a movie is compared only with the movies in the cells nearest to it. A cell holds about as
many movies at every size of the catalog, so the work grows in proportion to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.model import fit_rating_model, training_pairs
from cinestat.session import checkpoint_dir

#: Movies in a cell, about, and nearest cells in which a movie looks for partners.
CELL_MOVIES, NEAREST_CELLS = 400, 12
#: Movies at most that the cells are fitted on; all are placed in them.
SAMPLE_MOVIES = 100_000
#: Cells at most; beyond them the cells grow and are compared in parts.
MOST_CELLS, PART_MOVIES = 4096, 2000


def movie_factors(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``movie_id`` and ``features``, the factors of each rated catalog movie at unit length."""
    checkpoint_dir(ratings.sparkSession)
    # Fitting reads the pairs many times.
    pairs = training_pairs(ratings).checkpoint()
    model, _ = fit_rating_model(pairs, rank=8, reg=0.12, shrink=5.0)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    scaled = model.itemFactors.select(F.col("id").alias("movie_id"), "features", length.alias("length")).where("length > 0")
    unit = scaled.select("movie_id", F.transform("features", lambda x: x / F.col("length")).alias("features"))
    return unit.join(catalog.select("movie_id"), "movie_id", "left_semi")


def cell_centres(factors: DataFrame) -> np.ndarray:
    """The centres of the cells, one row each, fitted on a bounded sample chosen by movie id."""
    movies = factors.count()
    cells = min(MOST_CELLS, movies // CELL_MOVIES)
    if cells < 2:
        return np.zeros((1, 1))
    share = F.pmod(F.xxhash64("movie_id"), F.lit(1_000_000)) < F.lit(1e6 * SAMPLE_MOVIES / movies)
    points = factors.where(share).select(array_to_vector("features").alias("features"))
    # The row solver would send the distances between all pairs of centres to the driver at every step.
    # Small blocks, since a block takes a distance to every centre for each of its points.
    model = KMeans(k=cells, maxIter=15, seed=3, solver="block", maxBlockSizeInMB=0.05).fit(points)
    return np.array(model.clusterCenters())


def nearest_movies(factors: DataFrame, partners: int = 10) -> DataFrame:
    """``movie_id, position, similar_movie_id, similarity``: the partners of every movie, best first.

    ``factors`` holds ``movie_id`` and ``features`` of unit length, one row per movie; similarity is the
    cosine. Ties go to the smaller id. A catalog of fewer movies gives fewer partners.
    """
    checkpoint_dir(factors.sparkSession)
    factors = factors.select("movie_id", F.col("features").cast("array<double>").alias("features")).checkpoint()
    centres = cell_centres(factors)
    nearest = min(NEAREST_CELLS, len(centres))

    @F.pandas_udf("array<int>")
    def cells_of(features: pd.Series) -> pd.Series:
        points = np.stack(features.to_list()) if len(features) else np.empty((0, centres.shape[1]))
        if len(centres) == 1:
            return pd.Series([[0]] * len(points))
        far = np.square(centres).sum(axis=1) - 2 * points @ centres.T
        return pd.Series(list(np.argsort(far, axis=1, kind="stable")[:, :nearest].astype(np.int32)))

    def compare(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(asking):
            ids, theirs = members["movie_id"].to_numpy(), np.stack(members["features"].to_list())
            order = np.argsort(ids)
            ids, theirs = ids[order], theirs[order]
            for start in range(0, len(asking), 1000):
                block = asking.iloc[start : start + 1000]
                likeness = np.stack(block["wanted"].to_list()) @ theirs.T
                own = block["asking_id"].to_numpy()
                likeness[own[:, None] == ids] = -np.inf
                best = np.argsort(-likeness, axis=1, kind="stable")[:, :partners]
                found.append(pd.DataFrame({
                    "movie_id": np.repeat(own, best.shape[1]), "similar_movie_id": ids[best].ravel(),
                    "similarity": np.take_along_axis(likeness, best, axis=1).ravel(),
                }))
        empty = pd.DataFrame({"movie_id": [], "similar_movie_id": [], "similarity": []})
        return pd.concat(found) if found else empty

    placed = factors.select("movie_id", "features", cells_of("features").alias("cells")).checkpoint()
    sizes = placed.groupBy(F.get("cells", F.lit(0)).alias("cell")).agg(F.ceil(F.count(F.lit(1)) / PART_MOVIES).alias("parts"))
    members = placed.withColumn("cell", F.get("cells", F.lit(0))).join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("movie_id"), F.col("parts")).alias("part"), "movie_id", "features"
    )
    asking = placed.select(
        F.col("movie_id").alias("asking_id"), F.col("features").alias("wanted"), F.explode("cells").alias("cell")
    ).join(sizes, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "asking_id", "wanted"
    )
    pairs = members.groupBy("cell", "part").cogroup(asking.groupBy("cell", "part")).applyInPandas(
        compare, "movie_id INT, similar_movie_id INT, similarity DOUBLE"
    )
    best_first = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    ranked = pairs.where(F.col("similarity") >= -2).withColumn("position", F.row_number().over(best_first))
    return ranked.where(F.col("position") <= partners).select("movie_id", "position", "similar_movie_id", "similarity")


def similar_movies(ratings: DataFrame, catalog: DataFrame, partners: int = 10) -> DataFrame:
    """The most similar catalog movies of every rated catalog movie."""
    return nearest_movies(movie_factors(ratings, catalog), partners)
