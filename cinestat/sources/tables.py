"""The raw tables of the service, one Parquet dataset each under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = "value STRING, file_name STRING, line_no INT"

#: The fixed schema of each raw table.
RAW_TABLES = {
    "rating_lines": f"{LINES}, file_time TIMESTAMP",
    "movie_lines": LINES,
    "panel_lines": LINES,
    "user_lines": LINES,
    "genre_lines": LINES,
    "movie_docs": "value STRING",
    "rating_docs": "value STRING",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table, a raw one with its fixed schema; Spark prunes columns and pushes filters into the scan."""
    reader = spark.read.schema(RAW_TABLES[name]) if name in RAW_TABLES else spark.read
    return reader.parquet(table_path(source_dir, name))
