"""Exact duplicates, white space aside, found by progressive refinement.

A text alone in its group of length and leading characters has no copy, so its
full content is never hashed to find one. Only texts in groups that survive
both steps get a SHA-256 and are grouped by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import SPACE, document_key, read_documents, take_rows
from cinestat.session import checkpoint_dir

#: Characters that the second refinement step hashes.
HEAD_CHARS = 64


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", "")


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Columns: ``doc_id``, the document key, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the text without
    white space. The digest is null for texts without a copy unless
    ``digest_all`` asks for it. Of equal texts the row with the most characters
    stays, then the smallest id, nulls last; of rows that repeat each other
    wholly just one is kept. A null text counts as empty.
    """
    checkpoint_dir(docs.sparkSession)
    plain = docs.select(
        "doc_id",
        *document_key(docs),
        F.length(F.coalesce(docs["text"], F.lit(""))).alias("n_chars"),
        without_space(docs["text"]).alias("plain"),
    )
    sized = plain.select(
        "*", F.length("plain").alias("size"), F.xxhash64(F.left("plain", F.lit(HEAD_CHARS))).alias("head")
    )
    if digest_all:
        # The digests are wanted anyway: taken in the scan, they travel in place of the texts.
        sized = sized.withColumn("text_sha256", F.sha2("plain", 256)).drop("plain").checkpoint()
    # Same length first, then same head; both counts come from one shuffle of small rows.
    heads = sized.groupBy("size", "head").agg(F.count("*").alias("texts"))
    surviving = heads.filter("texts > 1").select("size", "head", F.lit(True).alias("may_repeat"))
    joined = sized.join(surviving, ["size", "head"], "left")
    digest = F.col("text_sha256") if digest_all else F.when(F.col("may_repeat"), F.sha2("plain", 256))
    hashed = joined.select(
        "doc_id", "key_a", "key_b", "n_chars", F.coalesce("may_repeat", F.lit(False)).alias("may_repeat"),
        digest.alias("text_sha256"),
    ).checkpoint()

    alone = hashed.filter("not may_repeat").select(
        "doc_id", "key_a", "key_b", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    # Rows that repeat each other wholly are counted, not listed.
    classes = (
        hashed.filter("may_repeat").groupBy("text_sha256", "n_chars", "doc_id", "key_a", "key_b").agg(F.count("*").alias("rows"))
    )
    order = F.struct(
        "n_chars", F.col("doc_id").isNotNull().alias("has_id"), F.bitwise_not("doc_id").alias("least_id"), "key_a", "key_b"
    )
    groups = classes.groupBy("text_sha256").agg(F.sum("rows").alias("group_size"), F.max(order).alias("best"))
    members = classes.join(groups, "text_sha256").select(
        "doc_id", "key_a", "key_b", F.bitwise_not("best.least_id").alias("keep_id"), "group_size",
        ((F.col("key_a") == F.col("best.key_a")) & (F.col("key_b") == F.col("best.key_b"))).alias("is_best"),
        "text_sha256", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"),
    )
    members = members.withColumn("kept", F.col("is_best") & (F.col("copy") == 1))
    return alone.unionByName(members.select(alone.columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns of ``docs``."""
    kept = exact_duplicates(docs).filter("kept")
    return take_rows(docs, kept.select("key_a", "key_b", F.lit(1).alias("copies")))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stands for it after exact deduplication."""
    found = exact_duplicates(read_documents(spark, source_dir), digest_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
