"""Jobs on the document store's typed collections: export into them and keep them in line with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import ingest as I
from cinestat.operators.catalog import current_catalog
from cinestat.operators.documents import MOVIE_DOC_COLUMNS, movies_from_documents
from cinestat.plans.versions import current_version, replace_table
from cinestat.sources.collections import Collection, append_documents, configured_collection, read_collection

MOVIE_FIELDS = "movie_id INT, title STRING, release DATE, video_release DATE, imdb_url STRING, genres ARRAY<STRING>"
RATING_FIELDS = "user_id INT, movie_id INT, rating INT, timestamp BIGINT"


def export_text_to_store(spark: SparkSession, movie_folder: str, rating_folder: str) -> dict[str, Collection]:
    """Append the movies, then the ratings, of two folders of text files to their typed collections.

    Each write is one narrow pass from text line to document. The collections ``movies`` and ``ratings`` come
    from the session settings and are returned. A rerun appends everything again.
    """
    collections = {name: configured_collection(spark, name) for name in ("movies", "ratings")}
    lines = {name: spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
             for name, folder in (("movies", movie_folder), ("ratings", rating_folder))}
    append_documents(I.ingest_movies(lines["movies"]), collections["movies"])
    append_documents(I.ingest_ratings(lines["ratings"]), collections["ratings"])
    return collections


def stored_documents(spark: SparkSession, collections: dict[str, Collection]) -> DataFrame:
    """Both collections as one table: ``collection`` and all fields, null where a kind of document has none."""
    movies = read_collection(spark, collections["movies"], MOVIE_FIELDS).withColumn("collection", F.lit("movies"))
    ratings = read_collection(spark, collections["ratings"], RATING_FIELDS).withColumn("collection", F.lit("ratings"))
    fields = I.MOVIE_COLUMNS + [c for c in I.RATING_COLUMNS if c not in I.MOVIE_COLUMNS]
    return movies.unionByName(ratings, allowMissingColumns=True).select("collection", *fields)


def synced_movies(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The movie collection after it is brought in line with the catalog, one row per document.

    Each catalog movie has one document with the catalog's values and the smallest ``_id`` stored for
    it, null if it is new; documents of other movies stay as they are. Only a movie's smallest ``_id`` reaches the
    join, so a movie stored very often is no burden there.
    """
    ids = stored.groupBy("movie_id").agg(F.min("_id").alias("_id"))
    current = catalog.join(ids, "movie_id", "left").select(*MOVIE_DOC_COLUMNS)
    others = stored.join(catalog.select("movie_id"), "movie_id", "left_anti").select(*MOVIE_DOC_COLUMNS)
    return current.unionByName(others)


def sync_movie_collection(
    spark: SparkSession, folder: str, movie_lines: DataFrame, movie_docs: DataFrame | None = None
) -> bool:
    """Bring the collection in ``folder`` in line with the catalog; returns whether anything changed.

    ``movie_docs`` are the documents to start from while the folder holds no version yet. All stored
    documents are validated as the new version is written beside the old one: a malformed one fails the
    job and leaves the collection as it was. A second run with the same catalog changes nothing.
    """
    present = current_version(spark, folder)
    if present is None and movie_docs is None:
        raise ValueError("the collection is empty and no documents to start from were given")
    stored = movies_from_documents(movie_docs) if present is None else present
    return replace_table(spark, folder, synced_movies(stored, current_catalog(movie_lines)))
