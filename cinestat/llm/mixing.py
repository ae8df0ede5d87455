"""Mixing sources to target weights by balanced sampling.

Each source gets a target share of all words, and so each of its documents a
rate of use between 0 and 3. The whole part of the rate is taken for sure. The
rest is an inclusion probability, settled by the cube method: probabilities
move along directions that leave the expected word and document totals as they
are until all but a few are 0 or 1.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import SPACE, document_key, read_documents, take_rows
from cinestat.session import checkpoint_dir

#: Documents that one flight handles together.
BLOCK_ROWS = 2048
#: The smallest documents of a landing, for which every combination is tried.
LANDING_ROWS = 12
#: A document is used at most so often.
MAX_REPEATS = 3


def fill_targets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Shares the total size out by weight; no source gets over ``MAX_REPEATS`` times its size.

    What a full source can't take goes to the others by weight, until none is over.
    """
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > MAX_REPEATS * sizes[s]}
        for s in full or open_:
            targets[s] = float(MAX_REPEATS * sizes[s]) if full else unit * weights[s]
        left = max(left - sum(targets[s] for s in full), 0.0)
        open_ = open_ - full if full else set()
    return targets


def flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Moves probabilities of one source to 0 or 1 until at most two stay open.

    For three open documents the direction (s2-s3, s3-s1, s1-s2) changes neither
    the expected number of documents nor that of words. One of its two senses is
    chosen so that every document's own probability holds on average.
    """
    chances = list(chances)
    active: list[int] = []
    for i, p in enumerate(chances):
        if 0 < p < 1:
            active.append(i)
        while len(active) == 3:
            a, b, c = (sizes[j] for j in active)
            way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
            up = min((1 - chances[j]) / w if w > 0 else chances[j] / -w for j, w in zip(active, way) if w)
            down = min(chances[j] / w if w > 0 else (1 - chances[j]) / -w for j, w in zip(active, way) if w)
            step = up if rng.random() * (up + down) < down else -down
            for j, w in zip(active, way):
                moved = chances[j] + step * w
                chances[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            active = [j for j in active if 0 < chances[j] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Settles the last open documents of a source so that their words come near what is expected.

    The larger ones are settled first, each so that what is still wanted stays near half of what the
    rest holds. Of the smallest, the best combination is taken, by words and then by documents.
    """
    left = sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: (-sizes[i], i))
    wanted, rest, settled = sum(sizes[i] * chances[i] for i in left), sum(sizes[i] for i in left), {}
    large, left = left[:-LANDING_ROWS], left[-LANDING_ROWS:]
    for i in large:
        rest -= sizes[i]
        settled[i] = float(abs(wanted - sizes[i] - rest / 2) < abs(wanted - rest / 2))
        wanted -= settled[i] * sizes[i]
    words, taken = np.zeros(1), np.zeros(1)
    for i in left:
        words, taken = np.append(words, words + sizes[i]), np.append(taken, taken + 1)
    missed = np.abs(words - wanted).round(6)
    best = int(np.lexsort((np.abs(taken - sum(chances[i] for i in left)), missed))[0])
    settled |= {i: float(best >> k & 1) for k, i in enumerate(left)}
    return [settled.get(i, p) for i, p in enumerate(chances)]


def block_flight(seed: str) -> Callable[[tuple[int, int], pd.DataFrame], pd.DataFrame]:
    """The flight of one block, with the landing where the block holds all that a source has open.

    Such a block keeps some documents out of the flight, enough to make up for its largest one if that stays open.
    """

    def fly(key: tuple[int, int], block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["key_a", "key_b"])
        sizes, chances = block["size"].tolist(), block["chance"].tolist()
        last = bool(block["last"].iloc[0])
        aside = max(LANDING_ROWS, int(np.searchsorted(np.cumsum(sizes), 2 * max(sizes))) + 1) if last else 0
        flown = flight(sizes[aside:], chances[aside:], random.Random(f"{seed} {key[0]} {key[1]}"))
        chances = chances[:aside] + flown
        block["chance"] = land(sizes, chances) if last else chances
        return block[["stratum", "key_a", "key_b", "size", "chance"]]

    return fly


def settle(units: DataFrame, seed: int) -> DataFrame:
    """Gives every unit of ``stratum, key_a, key_b, size, chance`` a chance of 0 or 1.

    Each pass cuts the open units of every source into blocks by key and flies each
    block; a thousandth of them stays open for the next pass. When a source's open
    units fit one block, they land.
    """
    columns = "stratum int, key_a long, key_b int, size long, chance double"
    done, turn = None, 0
    while True:
        # One number per source. A join would deal the units by source, and its blocks would stay in one task.
        counts = dict(map(tuple, units.groupBy("stratum").count().collect()))
        if not counts:
            return units if done is None else done
        in_source = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in counts.items() for x in pair]), F.col("stratum").cast("long"))
        blocks = units.select(
            "stratum", "key_a", "key_b", "size", "chance",
            F.pmod(F.xxhash64("key_a", "key_b", F.lit(turn)), F.ceil(in_source / BLOCK_ROWS)).alias("block"),
            (in_source <= BLOCK_ROWS).alias("last"),
        )

        flown = blocks.groupBy("stratum", "block").applyInPandas(block_flight(f"{seed} {turn}"), columns).checkpoint()
        settled = flown.filter("chance in (0.0, 1.0)")
        done = settled if done is None else done.unionByName(settled)
        units = flown.filter("chance not in (0.0, 1.0)")
        turn += 1


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | Iterable[float], seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` goes into the mix.

    ``weights`` maps every source to its weight, or is a list of weights that the
    sources take in turn, ordered by name with null last. One row per row of
    ``docs``: ``doc_id``, its key, ``source``, ``size`` (words, 0 for null),
    ``source_size``, ``target`` and ``copies``. Rows that repeat each other wholly
    share their copies evenly. The result depends on data and seed only, not on
    the partitioning.
    """
    checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(f"[^{SPACE}]+")).cast("long")
    rows = docs.select("doc_id", "source", *document_key(docs), size.alias("size"))
    # Rows that repeat each other are one class of so many rows.
    classes = rows.groupBy("doc_id", "source", "key_a", "key_b", "size").agg(F.count("*").alias("rows")).checkpoint()
    totals = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("size"))
    # One row per source: as many as there are weights to state.
    sizes = {r["source"]: r["size"] for r in totals.collect()}
    named = sorted(sizes, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, dict):
        cycle = list(weights)
        weights = {s: cycle[i % len(cycle)] for i, s in enumerate(named)}
    targets = fill_targets(sizes, weights)
    plan = docs.sparkSession.createDataFrame(
        [(i, s, sizes[s], targets[s], targets[s] / sizes[s] if sizes[s] else 0.0) for i, s in enumerate(named)],
        "stratum int, source string, source_size long, target double, rate double",
    )
    planned = classes.join(plan, classes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    expected = F.round(F.col("rate") * F.col("rows"), 9)
    planned = planned.withColumn("sure", F.floor(expected)).withColumn("chance", expected - F.col("sure"))
    open_ = planned.filter("chance > 0 and size > 0").select("stratum", "key_a", "key_b", "size", "chance")
    settled = settle(open_, seed).select("key_a", "key_b", F.col("chance").cast("long").alias("more"))
    used = planned.join(settled, ["key_a", "key_b"], "left").withColumn("all", F.col("sure") + F.coalesce("more", F.lit(0)))
    each = used.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("turn"))
    copies = F.floor(F.col("all") / F.col("rows")) + (F.col("turn") <= F.col("all") % F.col("rows")).cast("long")
    return each.select("doc_id", "key_a", "key_b", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: dict[str | None, float] | Iterable[float], seed: int = 7) -> DataFrame:
    """The rows of the mix with all columns of ``docs``, each as often as it is used."""
    mixed = mix_sources(docs, weights, seed)
    return take_rows(docs, mixed.groupBy("key_a", "key_b").agg(F.sum("copies").alias("copies")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that every document adds to a mix with source weights 5, 2 and 1 in turn."""
    mixed = mix_sources(read_documents(spark, source_dir), (5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
