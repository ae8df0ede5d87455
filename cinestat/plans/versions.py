"""Tables that are replaced as a whole: each change is a new version beside the old one.

A version is complete once Spark has marked its folder as finished; until then readers see the one
before. So a job that fails or is stopped leaves the table as it was, and no reader ever meets half of
a change. Earlier versions stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.catalog import merge_catalog
from cinestat.operators.quality import merge_current_ratings
from cinestat.session import finished_folders, fresh_dir, has_files

#: Prefix of the session settings that name the folders of lasting tables.
TABLE_CONF = "spark.cinestat.table"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder of a lasting table: setting ``spark.cinestat.table.<name>``, or else a new one for this session."""
    return spark.conf.get(f"{TABLE_CONF}.{name}", None) or fresh_dir(spark, f"table-{name}")


def current_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest finished version of the table in ``folder``, or None before the first one."""
    versions = finished_folders(spark, folder, "version")
    return spark.read.parquet(f"{folder}/version={versions[-1]}") if versions else None


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, by one grouping of both."""
    tagged = left.select("*", F.lit(1).alias("_side")).unionByName(right.select("*", F.lit(-1).alias("_side")))
    return tagged.groupBy(*left.columns).agg(F.sum("_side").alias("_balance")).filter("_balance != 0").isEmpty()


def replace_table(spark: SparkSession, folder: str, rows: DataFrame) -> bool:
    """Make ``rows`` the table's new version, unless they equal the present one; returns whether they differ."""
    present = current_version(spark, folder)
    if present is not None and same_rows(present, rows):
        return False
    number = max(finished_folders(spark, folder, "version"), default=-1) + 1
    # What an interrupted run left under a number was never a version; it stays, and its number is passed over.
    while has_files(spark, f"{folder}/version={number}"):
        number += 1
    rows.write.parquet(f"{folder}/version={number}")
    return True


def merge_ratings(spark: SparkSession, folder: str, batch: DataFrame) -> bool:
    """Merge a batch of ratings into the table of current ratings in ``folder``; returns whether it changed."""
    return replace_table(spark, folder, merge_current_ratings(current_version(spark, folder), batch))


def merge_movies(spark: SparkSession, folder: str, movie_lines: DataFrame) -> bool:
    """Merge catalog files into the movie table in ``folder``; returns whether it changed.

    The table keeps the file and line of each movie, so a file that arrives late never undoes a newer one.
    """
    return replace_table(spark, folder, merge_catalog(current_version(spark, folder), movie_lines))
