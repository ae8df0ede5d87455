"""Read a folder of delimited text files as lines with their file and position.

Spark's text source yields lines but not their position in the file. The position is rebuilt
without moving a line: each scan split reads a run of lines of one file, and a line's index in
its split, plus the lines of the file's earlier splits, is its place. A first pass counts the lines
of every split. The counts, one row per split, are sent to the tasks of the second pass, for a bounded
number of splits at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.session import checkpoint_dir

#: Splits whose counts are sent to all tasks together: about 30 MB, and 100 TB of text at 128 MB a split.
BROADCAST_SPLITS = 800_000


def scan_text_folder(
    spark: SparkSession, folder: str, recursive: bool = True, line_sep: str = "\n"
) -> DataFrame:
    """Rows ``(value, file_name, line_no)`` for every line of every file under ``folder``.

    ``file_name`` is the path relative to ``folder``; ``line_no`` is 1-based.
    Lines are split on ``line_sep`` only, so a carriage return stays part of
    its line, and nothing is trimmed or dropped.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    checkpoint_dir(spark)

    lines = (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", str(recursive).lower())
        .text(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
    )
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # What a row id has to be raised by to become the line number. A split is known by a hash of
    # its path and start, two numbers that take far less room than a path.
    key = [F.xxhash64("_path", "_block").alias("_a"), F.hash("_path", "_block").alias("_b")]
    # Compare path components only: "file:/x", "file:///x" and "hdfs://host/x" all name /x.
    path_only = F.regexp_replace(F.col("_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    below_folder = F.length("_path") - F.length(path_only) + len(prefix) + 1
    shifts = splits.select(
        *key,
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first_id") + 1).alias("_shift"),
        # Where the file's name begins in its path, found once per split and not for every line.
        F.when(F.startswith(path_only, F.lit(prefix)), below_folder).otherwise(1).alias("_name_at"),
    ).checkpoint()
    groups = max(1, -(-shifts.count() // BROADCAST_SPLITS))
    keyed = lines.select("value", "_path", "_row_id", *key)
    numbered = reduce(
        DataFrame.unionAll,
        [
            keyed.join(F.broadcast(shifts.where(F.pmod("_a", F.lit(groups)) == i)), ["_a", "_b"])
            for i in range(groups)
        ],
    )
    file_name = F.substring("_path", F.col("_name_at"), F.lit(1 << 30))
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return numbered.select(
        "value",
        F.when(F.contains(file_name, F.lit("%")), decoded).otherwise(file_name).alias("file_name"),
        (F.col("_row_id") + F.col("_shift")).cast("int").alias("line_no"),
    )
