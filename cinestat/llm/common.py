"""Word splitting, row identity and row selection shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.sources.tables import table_path

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def content_key(*columns: Column) -> list[Column]:
    """Two columns, 96 bits together, that are equal where all given columns are equal.

    Hash functions skip nulls, so the null flags are hashed as well.
    """
    flags = [c.isNull() for c in columns]
    return [F.xxhash64(*columns, *flags).alias("key_a"), F.hash(*columns, *flags).alias("key_b")]


def document_key(docs: DataFrame) -> list[Column]:
    """The key of a document row: rows agree in it when id, source and text agree."""
    return content_key(docs["doc_id"], docs["source"], docs["text"])


def take_rows(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows of ``docs`` with all their columns, each as often as ``counts`` says.

    ``counts`` holds ``key_a, key_b, copies``, one row per document key. Rows
    with one key are interchangeable and stand for each other: together they
    appear ``copies`` times. They are combined before the shuffle, so a row
    repeated very often doesn't fill one task.
    """
    packed = docs.select(*document_key(docs), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    one_each = packed.groupBy("key_a", "key_b").agg(F.first("row").alias("row"))
    taken = one_each.join(counts.filter("copies > 0"), ["key_a", "key_b"])
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return repeated.select("row.*")
