"""Near-duplicate documents by the overlap of their word shingles, found with MinHash.

One hash function cuts a document's shingle hashes into bins, and the least hash of each bin
makes the signature. An empty bin borrows from a random full one, always in the same order.
Groups of bins are bands, and documents that agree in a band share a bucket. A bucket is a
star: its members are compared with its centre only, on their full sets. Members that this leaves
outside the bucket's main component are centres in their turn; a short sketch of each set first rules out
most of these pairs. If they are very many, the bucket is split by the other bands of its members. What
such splits could miss is found by the rarest shingles: two sets that overlap enough share one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.llm.common import read_documents
from cinestat.llm.components import connected_components
from cinestat.session import checkpoint_dir

#: Two documents with similarity 0.8 agree in none of the bands once in 20,000 cases.
BANDS, BINS_PER_BAND = 25, 5
BINS = BANDS * BINS_PER_BAND
#: A bucket with more members outside its main component is split.
MOST_APART = 1024
#: Bits of the sketch that bounds how much two sets differ.
SKETCH_BITS = 1024
#: Members of a star that one task compares with its centre.
STAR_ROWS = 1000
#: Parts in which the sets with a common shingle are joined with its count.
SLICES = 256
#: Documents that a task works on together.
BATCH_ROWS = 256
#: What tells whether two rows can overlap enough, without their sets.
TRAITS = ["row", "n_shingles", "bits", "sketch"]


def mixed_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Both numbers in one 64-bit hash; the order matters."""
    state = (state ^ value) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return state ^ (state >> np.uint64(29))


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles, in order.

    Only A-Z are lower-cased, and words end at ASCII white space, which is what bytes.lower and
    bytes.split do. Fewer words are one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object))
    width = min(shingle, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mixed_hash(total, hashed[i : i + count])
    return np.unique(total)


@cache
def lending_order() -> np.ndarray:
    """For every bin, the place of each other bin in the random order in which it is asked for a value."""
    return np.random.default_rng(1).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a set that isn't empty; the high bits of a hash are its bin."""
    edges = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
    first = np.searchsorted(hashes, edges)
    filled = np.append(first[1:], len(hashes)) > first
    full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    first[empty] = first[full[lending_order()[np.ix_(empty, full)].argmin(axis=1)]]
    return hashes[first]


def bands_and_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each band of the signature, and one bit of each bin in two numbers.

    Sets with similarity s agree in about (1 + s) / 2 of the bits.
    """
    least = signature(hashes)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BINS_PER_BAND).T:
        keys = mixed_hash(keys, column)
    bits = np.zeros(128, np.uint8)
    bits[:BINS] = mixed_hash(least, np.arange(BINS, dtype=np.uint64)) >> np.uint64(63)
    return keys, np.packbits(bits).view(np.uint64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` groups of hashes, whether the set holds an odd number of them.

    What two sets share cancels out, so their sketches differ in no more bits than the sets have unshared hashes.
    """
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


SETS = (
    "row long, doc_id long, n_shingles long, set_key string, hashes array<int>, bands array<long>, bits array<long>, "
    "sketch array<long>"
)


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The shingle set of every row, with its bands and bits; empty lists for an empty set.

    Sets are counted and told apart by 64-bit hashes. Half of each is kept to compare two sets: what two
    sets don't share looks shared once in four billion pairs of shingles.
    """

    def lists(values: list[np.ndarray], kind: type) -> pa.Array:
        ends = np.cumsum([0, *map(len, values)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).astype(kind)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                sets = [shingle_set(text.as_py(), shingle) for text in batch.column("text")]
                found = [bands_and_bits(s) if len(s) else (none, none) for s in sets]
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"), batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(keys),
                        lists(sets, np.int32), lists([f[0] for f in found], np.int64), lists([f[1] for f in found], np.int64),
                        lists([parity_sketch(s) if len(s) else none for s in sets], np.int64),
                    ],
                    [column.split()[0] for column in SETS.split(", ")],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(mark, SETS)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets overlap enough.

    ``a`` can be the centre of a very large star, so its set is repeated for every part of the star.
    """
    pairs = pairs.distinct().checkpoint()
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_ROWS).alias("parts"))
    members = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    centres = parts.join(sets, parts["a"] == sets["row"]).select(
        "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("n_shingles").alias("n_centre"), F.col("hashes").alias("centre"),
    )
    both = members.join(sets, members["b"] == sets["row"]).join(centres, ["a", "part"])
    sizes = F.col("n_shingles") + F.col("n_centre")
    shared = both.select("a", "b", sizes.alias("sizes"), F.size(F.array_intersect("hashes", "centre")).alias("shared"))
    return shared.filter(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b").checkpoint()


def differing_bits(column: str, numbers: int) -> Column:
    """In how many bits the arrays ``column`` and ``other_column`` of 64-bit numbers differ."""
    pairs = [(F.get(column, F.lit(i)), F.get(f"other_{column}", F.lit(i))) for i in range(numbers)]
    return sum((F.bit_count(one.bitwiseXOR(other)) for one, other in pairs), F.lit(0))


def can_overlap(percent: int) -> Column:
    """Whether two rows' sketches leave it possible that their sets overlap enough; a pair that does is never ruled out."""
    unshared = (100 + percent) * differing_bits("sketch", SKETCH_BITS // 64)
    return unshared <= (100 - percent) * (F.col("n_shingles") + F.col("other_n_shingles"))


def alike(percent: int) -> Column:
    """As :func:`can_overlap`, and the rows' bits make it likely too.

    The sketches say little about long texts. For the bits, the bar is five standard deviations below what is
    expected at the limit.
    """
    expected = (1 - percent / 100) / 2
    most = BINS * expected + 5 * (BINS * expected * (1 - expected)) ** 0.5
    return can_overlap(percent) & (differing_bits("bits", 2) <= most)


def mixed_buckets(members: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their traits.

    Each has its ``root``, the ``main`` one of its bucket, the number of members ``apart`` from that, and
    the number of ``parts`` in which the bucket is compared.
    """
    placed = members.join(connected_components(links), F.col("row") == F.col("node"), "left")
    placed = placed.select(*members.columns, F.coalesce("root", "row").alias("root"))
    parts = placed.groupBy("bucket", "root").count()
    mixed = parts.groupBy("bucket").agg(F.sum("count").alias("members"), F.max(F.struct("count", "root")).alias("main"))
    mixed = mixed.select(
        "bucket", F.col("main.root").alias("main"), (F.col("members") - F.col("main.count")).alias("apart"),
        F.ceil(F.col("members") / STAR_ROWS).alias("parts"),
    )
    return placed.join(mixed.filter("apart > 0"), "bucket").join(sets.select(*TRAITS), "row").checkpoint()


def pairs_apart(mixed: DataFrame, possible: Column) -> DataFrame:
    """The ``possible`` pairs ``a, b`` of different components in each bucket.

    The members outside a bucket's main component go to all parts of the bucket.
    """
    others = mixed.select("bucket", F.pmod(F.xxhash64("row"), F.col("parts")).alias("part"), "root", "main", *TRAITS)
    apart = mixed.filter("root != main").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        *[F.col(c).alias(f"other_{c}") for c in ("root", *TRAITS)],
    )
    once = (F.col("root") == F.col("main")) | (F.col("row") < F.col("other_row"))
    pairs = others.join(apart, ["bucket", "part"]).filter((F.col("root") != F.col("other_root")) & once & possible)
    return pairs.select(F.col("other_row").alias("a"), F.col("row").alias("b"))


def rare_shingles(full_sets: DataFrame, percent: int) -> DataFrame:
    """``row, bucket``: the rarest shingles of each set, one more than it can have unshared in an overlap that is enough.

    Two sets that overlap enough therefore have one of these in common, whatever else they hold.
    """
    slice_ = F.pmod(F.xxhash64("row"), F.lit(SLICES)).alias("slice")
    shingles = full_sets.select("row", "n_shingles", slice_, F.explode(F.array_distinct("hashes")).alias("bucket"))
    # Counted by slice first, so that no task gets all sets with a common shingle.
    counts = shingles.groupBy("bucket", "slice").count().groupBy("bucket").agg(
        F.sum("count").alias("total"), F.collect_list("slice").alias("slices")
    )
    counts = counts.select("bucket", "total", F.explode("slices").alias("slice"))
    rarest_first = Window.partitionBy("row").orderBy("total", "bucket")
    ranked = shingles.join(counts, ["bucket", "slice"]).withColumn("place", F.row_number().over(rarest_first))
    # In whole numbers: places up to n - ceil(n * percent / 100) + 1.
    return ranked.filter(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n_shingles")).select("row", "bucket")


def near_links(marked: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all ``nodes``, rows of ``marked`` with distinct sets, that overlap enough."""
    sets = marked.select("bands", *TRAITS).join(nodes, F.col("row") == F.col("node"), "left_semi").checkpoint()
    members = sets.select("row", F.posexplode("bands").alias("band", "bucket"))
    full_sets, links, crowded = None, None, None
    while True:
        centres = members.groupBy("bucket").agg(F.min("row").alias("a"), F.max("row").alias("last")).filter("a < last")
        shared = members.join(centres.select("bucket", "a"), "bucket").checkpoint()
        if full_sets is None:
            # Documents that share no bucket are left behind here, and with them most of the data.
            wanted = shared.select("row").distinct()
            full_sets = marked.select("row", "n_shingles", "hashes").join(wanted, "row", "left_semi").checkpoint()
        found = confirmed(shared.filter("row != a").select("a", F.col("row").alias("b")), full_sets, percent)
        links = found if links is None else links.unionByName(found)
        mixed = mixed_buckets(shared.select("bucket", "band", "row"), links, sets)
        few = mixed.filter(F.col("apart") <= MOST_APART)
        links = links.unionByName(confirmed(pairs_apart(few, alike(percent)), full_sets, percent))
        large = mixed.filter(F.col("apart") > MOST_APART).select("row", "bucket", "band")
        if large.isEmpty():
            break
        if crowded is None:
            crowded = large.select("row").distinct()
        # Later bands only, so that every set of bands makes one bucket.
        split = large.join(sets, "row").select("row", "bucket", "band", F.posexplode("bands").alias("next", "key")).filter("next > band")
        members = split.select("row", F.col("next").alias("band"), F.xxhash64("bucket", "key").alias("bucket"))
    if crowded is None:
        return links
    # Two members of a large bucket may share no other band.
    rare = rare_shingles(full_sets.join(crowded, "row", "left_semi"), percent)
    rest = pairs_apart(mixed_buckets(rare, links, sets), can_overlap(percent))
    return links.unionByName(confirmed(rest, full_sets, percent))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle`` words in a row have at least ``percent``
    of their union in common, and linked documents form a component, named by its smallest
    ``doc_id``; the id is null if all of them are. One row of each component is ``kept``: that with the
    smallest id, nulls last. Equal sets are one node of the graph, so copies cost nothing there. Null
    and blank texts have an empty set and are linked with nothing. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    marked = shingle_sets(docs, shingle).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "set_key", "row")
    distinct = marked.filter("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("node"), F.min(order).alias("best")).checkpoint()
    roots = connected_components(near_links(marked, distinct.select("node"), percent)).withColumnRenamed("node", "linked")
    rooted = distinct.join(roots, distinct["node"] == roots["linked"], "left").select(
        "set_key", "best", F.coalesce("root", "node").alias("root")
    )
    chosen = rooted.groupBy("root").agg(F.min("best").alias("chosen"))
    names = rooted.join(chosen, "root").select("set_key", F.col("chosen.doc_id").alias("component_id"), F.col("chosen.row").alias("chosen"))
    rows = marked.select("row", "doc_id", "n_shingles", "set_key")
    linked = rows.filter("n_shingles > 0").join(names, "set_key").select(
        "doc_id", "n_shingles", "component_id", (F.col("row") == F.col("chosen")).alias("kept")
    )
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return linked.unionByName(alone)


def overlapping_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the component of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_documents(spark, source_dir), shingle=4, percent=80)
