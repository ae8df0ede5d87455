"""Dropping lines that many documents share.

Lines travel as hashes, never as text. They are partitioned by ranges of the
hash and sorted by document and position within them, so that a single pass
meets each document's first occurrence of a line. What comes back to a document
is a compressed bitmap of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinestat.llm.common import document_key, read_documents
from cinestat.session import checkpoint_dir

#: A line's occurrences are spread over so many groups by document, so that a very common line isn't one task's work.
SLICES = 1024
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    # lower() is much faster but also changes other letters; a line without any is safe.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Per document that loses lines: its key and ``dropped``, a bitmap of them.

    The bitmap maps the number of a run of 64 lines to its bits, and leaves out runs
    that stay whole. A line goes if its key has ``min_chars`` characters, at least
    ``min_docs`` ids hold it, and this document's id isn't the largest of them.
    """
    checkpoint_dir(docs.sparkSession)
    placed = docs.select("doc_id", *document_key(docs), F.posexplode(text_lines(docs["text"])).alias("at", "line"))
    keyed = placed.withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= min_chars)
    # Read three times: to find the ranges, to fill them and to mark the lines that go.
    hashed = keyed.select(
        "doc_id", "key_a", "key_b", "at",
        F.xxhash64("line").alias("line_a"), F.hash("line").alias("line_b"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"),
    ).checkpoint()
    runs = hashed.repartitionByRange("line_a", "slice")
    by_document = Window.partitionBy("line_a", "slice", "line_b").orderBy(F.desc("doc_id"), "key_a", "key_b", "at")
    first = F.row_number().over(by_document) == 1
    new_document = first | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(by_document))
    firsts = runs.withColumn("new_document", new_document).filter("new_document")
    common = firsts.groupBy("line_a", "line_b").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"), F.collect_set("slice").alias("slices")
    )
    # One row for each slice that holds the line, so that its occurrences stay spread in the join.
    common = common.filter(F.col("n_docs") >= min_docs).select("line_a", "line_b", "last_id", F.explode("slices").alias("slice"))
    gone = hashed.join(common, ["line_a", "line_b", "slice"]).filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
    bits = gone.groupBy("key_a", "key_b", F.floor(F.col("at") / 64).cast("int").alias("run")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits")
    )
    return bits.groupBy("key_a", "key_b").agg(F.map_from_entries(F.collect_list(F.struct("run", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines`` before, ``n_dropped`` and the ``kept`` text.

    A null or empty text is one empty line, and ``kept`` is empty then. Lines are counted by the
    distinct ids that hold them; null is an id of its own and counts as the smallest. Rows with the
    same id keep or lose a line together. An empty table gives no rows.
    """
    bitmaps = repeated_lines(docs, min_chars, min_docs)
    joined = docs.select("doc_id", "text", *document_key(docs)).join(bitmaps, ["key_a", "key_b"], "left")
    split = joined.select("doc_id", "dropped", text_lines(F.col("text")).alias("lines"))

    def stays(line: Column, at: Column) -> Column:
        bits = F.try_element_at("dropped", F.floor(at / 64).cast("int"))
        return F.coalesce(F.getbit(bits, at % 64), F.lit(0)) == 0

    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    return split.select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept.alias("left")).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("left")).alias("n_dropped"), F.array_join("left", "\n").alias("kept")
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses as common to five documents or more, and a digest of the rest."""
    left = drop_repeated_lines(read_documents(spark, source_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
