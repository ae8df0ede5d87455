"""Whitening of embeddings: their main components, each scaled to variance one.

Spark sums the vectors and their products in one pass each; what leaves the tasks is as
large as the covariance, whatever the number of vectors. Entries are fixed-point whole
numbers, so those sums don't depend on the order of the tasks and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.feast import largest_pairs
from cinestat.session import checkpoint_dir
from cinestat.sources.tables import read_table

#: Fixed-point form of an entry ``c``: ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Vectors that a task holds in memory together.
BATCH_ROWS = 4096


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows whose vector is there and holds finite numbers only."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("embedding").isNotNull() & ~bad
    )


def vectors_of(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The vectors of a batch in fixed-point form, some thousand at a time."""
    for start in range(0, batch.num_rows, BATCH_ROWS):
        column = batch.column("embedding").slice(start, BATCH_ROWS)
        yield np.floor(SCALE * column.flatten().to_numpy().reshape(-1, size)).astype(np.int64) + OFFSET


def entry_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each entry; all must have one length."""
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().limit(2).collect()
    if len(lengths) > 1:
        raise ValueError("embeddings differ in length")
    size, rows = (lengths[0]["length"], lengths[0]["count"]) if lengths else (0, 0)
    if not size:
        return rows, np.empty(0, np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for x in vectors_of(batch, size):
                total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["entry", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "entry long, total long")
    sums = np.zeros(size, np.int64)
    for row in parts.groupBy("entry").agg(F.sum("total").alias("total")).collect():
        sums[row["entry"]] = row["total"]
    return rows, sums


def covariance(vectors: DataFrame, column: str, size: int, centre: np.ndarray, convert) -> np.ndarray:
    """Covariance with divisor n of what ``convert`` makes of batches, centred before it is multiplied.

    Each task gives the upper half of its sum of products, entry by entry, and Spark adds them up.
    """
    upper = np.triu_indices(size + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for x in convert(batch):
                # The column of ones counts the rows and adds up what rounding the centre left.
                y = np.hstack([x - centre, np.ones((len(x), 1))])
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["entry", "total"])

    parts = vectors.select(column).mapInArrow(multiply, "entry long, total double")
    sums = np.zeros((size + 1, size + 1))
    for row in parts.groupBy("entry").agg(F.sum("total").alias("total")).collect():
        i, j = upper[0][row["entry"]], upper[1][row["entry"]]
        sums[i, j] = sums[j, i] = row["total"]
    rows, rest = sums[-1, -1], sums[-1, :-1]
    return sums[:-1, :-1] / rows - np.outer(rest / rows, rest / rows)


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """One row per row of ``rows`` with a usable vector and per component of positive variance.

    ``rows`` needs ``vec_id`` and ``embedding``. A null vector, or one with a null, NaN or infinite entry, is
    left out everywhere. Columns: ``vec_id``, ``component`` (1 has most variance), ``n`` (vectors),
    ``deviation`` (squared distance to the mean times n squared, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``, how far the
    covariance of the whitened values, taken from these very values, is from the identity. Rows that
    repeat count as often as they are there. A table without variance gives no rows, and vectors of
    several lengths are an error. The covariance passes through the driver; its size is bound by the vectors' length.
    """
    checkpoint_dir(rows.sparkSession)
    vectors = usable(rows)
    n, sums = entry_sums(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    size, kept = len(sums), 0
    if size:
        spread = covariance(vectors, "embedding", size, sums // n, lambda batch: vectors_of(batch, size))
        values, axes = largest_pairs(spread, components)
        kept, scaled, total = len(values), axes / np.sqrt(values), float(np.trace(spread))
    if not kept:
        return rows.sparkSession.createDataFrame([], columns + ", identity_error double")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for x in vectors_of(batch, size):
                apart = x * n - sums
                rough = np.square(apart.astype(float)).sum(axis=1)
                exact = pa.array(np.square(apart).sum(axis=1), mask=rough > 9.2e18)
                turned = pa.array((apart / n @ scaled).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, kept * len(x) + 1, kept), pa.int32()), turned)
                ids = batch.column("vec_id").slice(start, len(x))
                yield pa.RecordBatch.from_arrays([ids, exact, lists], ["vec_id", "deviation", "whitened"])
                start += len(x)

    turned = vectors.mapInArrow(turn, "vec_id long, deviation long, whitened array<double>").checkpoint()

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column("whitened").flatten().to_numpy().reshape(-1, kept)

    error = np.abs(covariance(turned, "whitened", kept, np.zeros(kept), read) - np.eye(kept)).max()
    shares = F.array(*[F.lit(float(v) / total) for v in values])
    return turned.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first eight whitened components of all embeddings."""
    return whiten(read_table(spark, source_dir, "embeddings"), components=8)
