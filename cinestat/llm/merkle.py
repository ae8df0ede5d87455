"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents are ranked within their language, and the rank's base-8 digits are the
path in the hash tree. Digits are grouped away from the lowest up, each step nesting the
child nodes in their parent, until one row holds a block of ``8 ** LEVELS`` leaves. The
blocks' digests are the leaves of the next, far smaller layer. On the way back each
nested row is exploded into its leaves with the siblings they need, so leaves are
never joined: only whole blocks meet their path in the layer above.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import read_documents
from cinestat.session import checkpoint_dir

#: Nodes that share a parent.
FANOUT = 8
#: Tree levels that one nested row holds.
LEVELS = 4

PATH = "array<struct<before:string,after:string>>"


def document_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """SHA-256 of a document's fields, each with its length, so that no two documents read alike."""

    def field(value: Column) -> Column:
        shown = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(shown).cast("string"), F.lit(":"), shown), F.lit("-"))

    return F.sha2(F.concat(*map(field, (doc_id, source, lang, n_chars, text))), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` as nodes ``tree, nodes, rank, digest, item``: a tree for each language.

    The table is sorted by language, id and digest in ranges, so a language that has most
    documents is spread over many tasks. A row's rank is its place in its range plus the
    rows of its language in earlier ranges, which a small table of counts holds.
    """
    item = F.struct(*[leaves[c] for c in leaves.columns])
    order = ["item.lang", "item.doc_id", "item.leaf"]
    ranges = leaves.select(item.alias("item")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranges.select("item", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).checkpoint()
    runs = placed.groupBy("part", F.col("item.lang").alias("lang")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    # One row per language and range, not per document.
    counts = runs.selectExpr(
        "part", "lang", "dense_rank() over (order by lang) - 1L as tree", "sum(rows) over (partition by lang) as nodes",
        "sum(rows) over (partition by lang order by part) - rows - first as shift",
    )
    same = (placed["part"] == counts["part"]) & placed["item.lang"].eqNullSafe(counts["lang"])
    return placed.join(counts, same).select(
        "tree", "nodes", (F.col("place") + F.col("shift")).alias("rank"), F.col("item.leaf").alias("digest"), "item"
    )


def nested(nodes: DataFrame) -> DataFrame:
    """One row ``tree, nodes, block, digest, below`` for each block, with its nodes nested in ``below``."""
    block = F.floor(F.col("rank") / FANOUT**LEVELS)
    digits = [F.floor(F.col("rank") / FANOUT**i) % FANOUT for i in range(LEVELS)]
    names = [f"digit_{i}" for i in range(LEVELS)]
    level = nodes.select(
        "tree", "nodes", block.alias("block"), *[d.alias(n) for d, n in zip(digits, names)], "digest", F.col("item").alias("below")
    ).repartition("tree", "block")
    for i, digit in enumerate(names):
        # The rows of a block are together already: none of these groupings moves them.
        children = F.array_sort(F.collect_list(F.struct(digit, "digest", "below")))
        grouped = level.groupBy("tree", "nodes", "block", *names[i + 1 :]).agg(children.alias("below"))
        joined = F.array_join(F.transform("below", lambda child: child["digest"]), "")
        # A level of a single node is the top: its digest stays as it is.
        digest = F.when(hashed(i), F.sha2(joined, 256)).otherwise(joined)
        level = grouped.select("*", digest.alias("digest"))
    return level


def hashed(level: int) -> Column:
    """Whether a tree has more than one node so many levels above its leaves."""
    return F.col("nodes") > FANOUT**level


def unnested(blocks: DataFrame) -> DataFrame:
    """The nodes in ``blocks`` again: ``item`` and ``above``, with their siblings put before ``path``."""
    rows = blocks
    for level in reversed(range(LEVELS)):
        digests = F.transform("below", lambda child: child["digest"])
        steps = F.transform(
            "below",
            lambda child, i: F.struct(
                child["below"].alias("below"),
                F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("after"),
            ),
        )
        exploded = rows.select("nodes", "path", "above", F.explode(steps).alias("step"))
        step = F.array(F.struct("step.before", "step.after"))
        path = F.when(hashed(level), F.concat(step, F.col("path"))).otherwise(F.col("path"))
        rows = exploded.select("nodes", path.alias("path"), "above", F.col("step.below").alias("below"))
    return rows.select(F.col("below").alias("item"), "path", "above")


def climbed(nodes: DataFrame, joined: bool = False) -> DataFrame:
    """``item, path, above`` of every node, ``above`` holding ``subroot`` and ``root``.

    ``joined`` says that the trees have already become the leaves of one tree.
    """
    blocks = nested(nodes).checkpoint()
    place = F.struct("tree", "block")
    upper = blocks.select("tree", F.ceil(F.col("nodes") / FANOUT**LEVELS).alias("nodes"), F.col("block").alias("rank"), "digest", place.alias("item"))
    most, trees = upper.agg(F.max("nodes"), F.count_distinct("tree")).first()
    if most and most > 1:
        found = climbed(upper, joined)
    elif joined or not trees:
        ends = F.struct(F.col("digest").alias("subroot"), F.col("digest").alias("root"))
        found = upper.select("item", F.array().cast(PATH).alias("path"), ends.alias("above"))
    else:
        tops = upper.select(F.lit(0).cast("long").alias("tree"), F.lit(trees).alias("nodes"), F.col("tree").alias("rank"), "digest", F.struct("item", "digest").alias("item"))
        ends = F.struct(F.col("item.digest").alias("subroot"), F.col("above.root").alias("root"))
        found = climbed(tops, joined=True).select("item.item", "path", ends.alias("above"))
    found = found.select(F.col("item.tree").alias("tree"), F.col("item.block").alias("block"), "path", "above")
    return unnested(blocks.join(found, ["tree", "block"]))


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``path``, its proof.

    ``leaves`` needs ``doc_id``, ``lang`` and ``leaf``; its other columns come along. Every
    language is a tree of its own with the leaves in order of ``doc_id``, nulls first, and ties
    in order of digest; the null language is one too, the first. The languages' roots, in order,
    are the leaves of the tree that gives ``root``. ``path`` lists the digests before and after the
    node at each level, from the leaf up. An empty table gives no rows.
    """
    checkpoint_dir(leaves.sparkSession)
    return climbed(ranked(leaves)).select("item.*", "above.subroot", "above.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to: the true one only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verified_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every third text is lower-cased."""
    docs = read_documents(spark, source_dir)
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate(docs["text"], string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(docs["doc_id"].cast("string")) % 3 == 0
    leaf = document_digest(*fields, docs["text"])
    leaves = docs.select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(changed, document_digest(*fields, lowered)).alias("changed_leaf")
    )
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    root = folded(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    return (
        with_proofs(leaves)
        .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), root.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
