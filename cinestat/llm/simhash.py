"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in few bits agree wholly in some of the blocks
they are cut into, so each one is looked up only among those that share such
blocks. Every group of them becomes a BK-tree: children hang on the Hamming
distance to their parent, and a search follows only the branches that can
still lie within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import document_key, read_documents, take_rows
from cinestat.llm.components import connected_components
from cinestat.session import checkpoint_dir

#: A group of more fingerprints is cut into shards; each pair of shards is one tree.
SHARD_SIZE = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Only A-Z are lower-cased, and words end at ASCII white space, which is what
    bytes.lower and bytes.split do. A text with fewer words is one shingle; a text
    without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, the document key and ``fp``, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", *document_key(docs), simhash("text").alias("fp"))


class BKTree:
    """A BK-tree over distinct fingerprints, built and searched in whole batches."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: dict[int, list[tuple[int, int]]] = {}
        waiting = [np.arange(len(values))]
        while waiting:
            branch = waiting.pop()
            node, rest = int(branch[0]), branch[1:]
            if not len(rest):
                continue
            distance = np.bitwise_count(values[rest] ^ values[node])
            for d in np.unique(distance):
                below = rest[distance == d]
                self.children.setdefault(node, []).append((int(d), int(below[0])))
                waiting.append(below)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Nodes with the positions of the queries within the radius of them."""
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asked = waiting.pop()
            distance = np.bitwise_count(queries[asked] ^ self.values[node]).astype(np.int64)
            yield node, asked[distance <= radius]
            for d, child in self.children.get(node, ()):
                near = asked[np.abs(distance - d) <= radius]
                if len(near):
                    waiting.append((child, near))


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the radius connects: one for each value at most, not all pairs."""
    label = np.arange(len(values))
    if len(values) == 2:
        if np.bitwise_count(values[0] ^ values[1]) <= radius:
            label[1] = 0
    else:
        for node, found in BKTree(values).search(values, radius):
            joined = np.unique(label[found])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def near_links(distinct: DataFrame, radius: int, total: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within the radius of each other.

    Cut into ``n`` blocks, two fingerprints at most ``radius`` bits apart agree in
    ``n - radius`` of them. More fingerprints get more and so longer keys, which
    keeps the groups small; the links found connect the same fingerprints for any
    ``n``. A group that is large all the same is cut into shards.
    """
    blocks = radius + 1
    while blocks < 2 * radius + 4 and total > 4 * 2 ** (64 * (blocks - radius) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    probes = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = distinct.select("fp", F.explode(probes).alias("probe")).select("fp", "probe.*")
    large = keyed.groupBy("mask", "bits").count().filter(F.col("count") > SHARD_SIZE)
    shards = large.select("mask", "bits", F.ceil(F.col("count") / SHARD_SIZE).alias("shards"))
    own = F.pmod(F.xxhash64("fp"), F.col("shards"))
    tiles = keyed.join(shards, ["mask", "bits"], "left").select(
        "mask", "bits", "fp",
        F.explode(
            F.when(F.col("shards").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
                F.transform(
                    F.sequence(F.lit(0).cast("long"), F.col("shards") - 1),
                    lambda other: F.least(own, other) * F.col("shards") + F.greatest(own, other),
                )
            )
        ).alias("tile"),
    )
    grouped = tiles.repartition("mask", "bits", "tile").sortWithinPartitions("mask", "bits", "tile", "fp")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = pd.concat([held, batch]) if held is not None else batch
            keys, fps = rows[["mask", "bits", "tile"]].to_numpy(), rows["fp"].to_numpy()
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            # The last group may go on in the next batch.
            last = int(ends[-1]) if len(ends) else 0
            yield linked(fps[:last], ends)
            held = rows.iloc[last:]
        if held is not None:
            yield linked(held["fp"].to_numpy(), np.array([len(held)]))

    def linked(fps: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        found = [spanning_links(fps[a:b].view(np.uint64), radius) for a, b in zip(starts, ends) if b - a > 1]
        sides = [np.concatenate([x[i] for x in found] or [np.empty(0, np.uint64)]) for i in (0, 1)]
        return pd.DataFrame({"a": sides[0].view(np.int64), "b": sides[1].view(np.int64)})

    return grouped.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its key, ``fp``, ``root`` and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    linked documents form a component, named by its smallest ``doc_id``; the id is
    null if all of them are. Where ids are null or repeated, components can share a
    name, but ``root``, a fingerprint in the component, is always its own. Equal fingerprints are one node of the graph, so
    copies cost nothing there. Null and empty texts share fingerprint zero.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = connected_components(near_links(distinct, radius, distinct.count()))
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(placed.join(names, "root").select("fp", "root", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component, that with the smallest id, with all columns of ``docs``."""
    found = near_duplicates(docs, shingle, radius)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key_a", "key_b")
    chosen = found.groupBy("root").agg(F.min(order).alias("row"))
    return take_rows(docs, chosen.select("row.key_a", "row.key_b", F.lit(1).alias("copies")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, source_dir), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
