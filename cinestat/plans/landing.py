"""Jobs that land their results as tables in the shared folder.

Landing a table cuts the lineage: later steps read the written Parquet
files, not the plan that made them, so a lost executor costs one re-read
of a file instead of a recomputation from the raw feed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.parsing import reject_message
from cinestat.operators import documents as D
from cinestat.operators import ingest as I
from cinestat.session import fresh_dir, has_files, unnamed_collection
from cinestat.sources.documents import read_documents, write_documents


def land(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> str:
    """Write ``df`` as Parquet to a new folder under the shared folder; return its path."""
    path = fresh_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def _table_counts(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Rows per ``table_name`` partition of a landed dataset, zero for an empty one."""
    counts = spark.read.parquet(path).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = spark.range(len(names)).select(
        F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("id") + 1).cast("int")).alias("table_name")
    )
    return expected.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def _land_split(spark: SparkSession, parsed: DataFrame, accepted: list[str], message, good: str,
                bad: str) -> tuple[str, DataFrame]:
    """One pass over the parsed lines writes both the table and its quarantine.

    Accepted and rejected rows go to the ``table_name=<good>`` and
    ``table_name=<bad>`` partitions of one dataset, so the raw feed is read
    once; each partition folder is a table of its own.
    """
    ok = F.col("_ok")
    out = parsed.select(
        *[F.when(ok, F.col(c)).alias(c) for c in accepted],
        F.when(~ok, F.col("value")).alias("raw_line"),
        F.when(~ok, message).alias("message"),
        F.when(ok, F.lit(good)).otherwise(F.lit(bad)).alias("table_name"),
    )
    path = land(spark, out, good, partition_by="table_name")
    return path, _table_counts(spark, path, [good, bad])


def land_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own and read back from it."""
    return spark.read.schema(df.schema).parquet(land(spark, df, name))


def landed_table(spark: SparkSession, path: str, table_name: str, columns: list[str]) -> DataFrame:
    """One table of a dataset written by :func:`load_ratings` or :func:`load_movies`."""
    return spark.read.parquet(path).where(F.col("table_name") == table_name).select(*columns)


def load_ratings(spark: SparkSession, rating_lines: DataFrame) -> tuple[str, DataFrame]:
    """Land the typed ratings and the rejected lines; return the path and row counts."""
    parsed = I.parse_ratings(rating_lines)
    message = reject_message(F.col("value"), "\t", I.RATING_REJECT_PREFIX)
    return _land_split(spark, parsed, I.RATING_COLUMNS, message, "ratings", "rejected_ratings")


def load_movies(spark: SparkSession, movie_lines: DataFrame) -> tuple[str, DataFrame]:
    """Land the typed movies and the rejected lines; return the path and row counts."""
    parsed = I.parse_movies(movie_lines)
    message = reject_message(F.col("value"), "|", I.MOVIE_REJECT_PREFIX)
    return _land_split(spark, parsed, I.MOVIE_COLUMNS, message, "movies", "rejected_movies")


# --- document store -----------------------------------------------------------

EXPORT_CONF = "spark.cinestat.export"


def export_target(spark: SparkSession, collection: str) -> tuple[str | None, str, dict[str, str]]:
    """Target, format and options of one collection, from the session configuration.

    Keys ``spark.cinestat.export.<collection>.target``, ``.format`` (default
    ``text``, a folder of JSON lines) and ``.options_file``. The latter names
    a JSON file of writer options that only the job's account can read. A
    connection URI belongs there: Spark writes its own settings to its event
    log in clear text. Without a target, a text collection gets a new folder
    under the shared folder that lasts as long as the session.
    """
    prefix = f"{EXPORT_CONF}.{collection}."
    target = spark.conf.get(prefix + "target", None)
    fmt = spark.conf.get(prefix + "format", "text")
    options_file = spark.conf.get(prefix + "options_file", None)
    options = json.loads(spark.read.text(options_file, wholetext=True).first().value) if options_file else {}
    if target is None and fmt == "text":
        target = unnamed_collection(spark, collection)
    return target, fmt, options


def export_collections(spark: SparkSession, movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Append movie documents, then rating documents, to their two collections.

    Each write is one narrow pass (parse, shape, write) with no shuffle, and
    its document count is taken by an observation of that same pass. The
    writes are independent; a rerun appends everything again.
    """
    from pyspark.sql import Observation

    rows = []
    for collection, docs in (
        ("movies", D.movies_to_documents(I.ingest_movies(movie_lines))),
        ("ratings", D.ratings_to_documents(I.ingest_ratings(rating_lines))),
    ):
        seen = Observation(f"export_{collection}")
        target, fmt, options = export_target(spark, collection)
        write_documents(docs.observe(seen, F.count(F.lit(1)).alias("n")), target, fmt, options)
        rows.append((collection, int(seen.get["n"])))
    return spark.createDataFrame(rows, "collection STRING, n_documents BIGINT")


def import_collections(spark: SparkSession, movie_docs: DataFrame, rating_docs: DataFrame) -> tuple[dict[str, str], DataFrame]:
    """Validate both stored collections and land them as typed tables keyed by ``_id``.

    Any malformed document fails the job. Returns the landed paths and the
    number of documents read per collection.
    """
    paths = {
        "movies": land(spark, D.movies_from_documents(movie_docs), "imported-movies"),
        "ratings": land(spark, D.ratings_from_documents(rating_docs), "imported-ratings"),
    }
    movies, ratings = (
        spark.read.parquet(paths[c]).select(
            F.lit(c).alias("collection"), F.count(F.lit(1)).cast("bigint").alias("n_documents")
        )
        for c in ("movies", "ratings")
    )
    return paths, movies.unionByName(ratings)


def round_trip_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Append ``documents`` to a new, empty folder target and read what was stored."""
    target = fresh_dir(spark, "documents")
    write_documents(documents, target)
    return read_documents(spark, target).select(F.col("value").alias("document"))


def migrate_movie_collection(spark: SparkSession, movie_docs: DataFrame) -> DataFrame:
    """Validate stored movie documents, respell old genre labels, write them to a new target.

    Every document is read strictly (one malformed document fails the
    job), rewritten with its ``_id`` to the ``movies_migrated`` collection,
    and that collection is read back the same strict way. A folder that
    already holds files is refused, as it is not a new target.
    """
    target, fmt, options = export_target(spark, "movies_migrated")
    if fmt == "text" and has_files(spark, target):
        raise ValueError("the target of a migration must be new, but it already has content")
    migrated = D.migrate_movie_documents(D.movies_from_documents(movie_docs))
    write_documents(D.stored_movies_to_documents(migrated), target, fmt, options)
    stored = read_documents(spark, target, fmt, options)
    return D.movies_from_documents(stored)
