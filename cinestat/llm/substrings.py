"""Removing long byte strings that already occur earlier in the corpus.

Sorting every suffix of a corpus needs room many times its size. A difference
cover sorts a sample of positions first, so placed that any two suffixes meet a
sampled position at the same distance, and settles all others by the sample's
ranks. Here the sample follows the content: in each run of 32-byte grams that a
string of the sought length spans, the gram with the least hash is sampled. Equal
strings so have their sample at the same distance, and 1 position in 35 is
enough. Buckets of equal grams are sorted one at a time. The hash of a
sampled position's whole surroundings serves as its rank and settles long ties
at once; only where surroundings differ are single strings compared. Those around
a gram that very many places share are dealt out one by one, by their own digest,
so that no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import document_key, read_documents
from cinestat.session import fresh_dir

GRAM = 32
#: Bytes of a text that are searched together; stretches overlap by one string.
STRETCH = 1 << 22
#: Places to compare that share a gram; the strings of more are dealt out one by one.
CROWD = 1000
#: Parts that the places of one gram are dealt into where they are joined.
PARTS = 256
#: Single strings that a task combines at once.
STRINGS_AT_ONCE = 1 << 17
PLACE = "bucket long, gram long, context long, doc_id long, key_a long, at long, again boolean, shared boolean"
PLACE_COLUMNS = ["gram", "context", "doc_id", "key_a", "at"]
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWER, INVERSE = (powers(b, STRETCH + 1) for b in (BASE, pow(BASE, -1, 1 << 64)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Hashes of any part of a stretch of bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        terms = (data.astype(np.uint64) + np.uint64(1)) * POWER[: len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * INVERSE[start])


def sampled(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of one stretch, with the hashes of their grams and of their surroundings.

    The surroundings are all bytes of strings of ``length`` that hold the gram.
    """
    hashes, span = Hashes(data), length - GRAM + 1
    first = np.arange(len(data) - GRAM + 1)
    # The position takes the low bits, so that of equal grams the leftmost is the least.
    low = np.uint64(STRETCH * 2 - 1)
    least = (hashes.of(first, first + GRAM) & ~low) | first.astype(np.uint64)
    width = 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: -(span - width)], least[span - width :])
    at = np.unique(least & low).astype(np.int64)
    start, end = np.maximum(at - (span - 1), 0), np.minimum(at + length, len(data))
    # Surroundings cut off by an end of the text only equal others cut off alike.
    shape = ((at - start) * 1000 + (end - at)).astype(np.uint64)
    return at, hashes.of(at, at + GRAM), mixed(hashes.of(start, end) + shape * np.uint64(BASE))


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def sample_text(data: np.ndarray, length: int, owner: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The sampled positions of a text of any size, taken in overlapping stretches.

    ``owner`` is the text's id and key.
    """
    own = mixed(mixed(np.array(owner[:1], np.int64).view(np.uint64)) ^ np.array(owner[1:], np.int64).view(np.uint64))
    step = STRETCH - length + 1
    for start in range(0, len(data) - length + 1, step):
        part = data[start : start + STRETCH]
        at, gram, context = sampled(part, length)
        # Surroundings that the stretch cuts off, not the text, are no rank: they get a value that no other text has.
        cut = ((at < length) & (start > 0)) | ((at + length > len(part)) & (start + len(part) < len(data)))
        yield at + start, gram, np.where(cut, mixed(mixed((at + start).astype(np.uint64) ^ gram) ^ own), context)


def unite(arrays: list[tuple[np.ndarray, ...]], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate([a[i] for a in arrays]) for i, c in enumerate(columns)})


def sample_texts(docs: DataFrame, length: int) -> DataFrame:
    """The sampled positions of all texts as ``PLACE`` rows.

    Places meet by ``bucket``. Of equal surroundings in one batch all but the first
    are ``again``, repeats for certain, and get scattered buckets. Of different ones
    with the same gram, which are ``shared``, the first goes to the gram's bucket, and
    the others only meet their equals. So a batch adds one place at most to any bucket,
    however many copies there are.
    """

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, key, text in zip(batch["doc_id"], batch["key_a"], batch["text"]):
                for at, gram, context in sample_text(as_bytes(text), length, (doc_id, key)):
                    found.append((gram.view(np.int64), context.view(np.int64), np.full(len(at), doc_id), np.full(len(at), key), at))
            if found:
                rows = unite(found, PLACE_COLUMNS).sort_values(PLACE_COLUMNS, ignore_index=True).drop_duplicates()
                rows["again"] = rows.duplicated(["gram", "context"])
                heads = rows[~rows["again"]]
                rows["shared"] = heads.duplicated("gram", keep=False).reindex(rows.index, fill_value=False)
                apart = mixed((rows["gram"] ^ rows["context"]).to_numpy().view(np.uint64)).view(np.int64)
                rows["bucket"] = np.where(rows.duplicated("gram"), apart, rows["gram"])
                rows["bucket"] = np.where(rows["again"], rows["context"] ^ rows["key_a"] ^ rows["at"], rows["bucket"])
                yield rows

    return docs.mapInPandas(sample, PLACE)


def rank_places(places: DataFrame) -> DataFrame:
    """Sorts the buckets of places; returns repeated places and those left to compare.

    ``whole`` places have surroundings that occur earlier. The others come first with
    theirs, but share the gram with different ones. All the rest is unique and left out.
    """

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last bucket may go on in the next batch.
            last = int(np.searchsorted(rows["bucket"], rows["bucket"].iloc[-1]))
            yield ranked(rows[:last])
            held = rows[last:]
        if held is not None:
            yield ranked(held)

    def ranked(rows: pd.DataFrame) -> pd.DataFrame:
        shared = rows["bucket"].isin(rows.loc[rows["shared"], "bucket"])
        rows = rows.drop_duplicates(["bucket", *PLACE_COLUMNS, "again"])
        whole = rows["again"] | rows[~rows["again"]].duplicated(["bucket", "context"]).reindex(rows.index, fill_value=False)
        heads = rows[~whole]
        several = heads.duplicated("bucket", keep=False).reindex(rows.index, fill_value=False) | shared[rows.index]
        return rows.assign(whole=whole)[whole | several][["gram", "doc_id", "key_a", "at", "whole"]]

    ordered = places.repartition("bucket").sortWithinPartitions("bucket", "context", "doc_id", "key_a", "at")
    return ordered.mapInPandas(rank, "gram long, doc_id long, key_a long, at long, whole boolean")


def joined(found: pd.DataFrame, length: int) -> pd.DataFrame:
    """Strings as the stretches ``doc_id, key_a, start, end`` that they cover without a gap between starts."""
    found = found.sort_values(["doc_id", "key_a", "start"])
    step = (found[["doc_id", "key_a", "start"]].diff() != [0, 0, 1]).any(axis=1).to_numpy()
    ends = np.append(np.flatnonzero(step)[1:], len(found)) - 1 if len(found) else []
    runs = found[step]
    return pd.DataFrame(
        {"doc_id": runs["doc_id"], "key_a": runs["key_a"], "start": runs["start"], "end": found["start"].to_numpy()[ends] + length}
    )


def cut_strings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The strings around ``places``, with the ``bucket`` in which equal ones meet.

    Most rows hold a place's whole surroundings as ``bytes``, and meet by its gram. Where
    more than ``CROWD`` places share the gram, each string is a row without bytes, and
    meets by its digest. Those that a task has already seen earlier are repeats for
    certain: they come as finished stretches, with an ``end``, and in scattered buckets.
    """
    reach = length - GRAM

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, single = [], []
            for doc_id, key, text, places, crowded in batch.itertuples(index=False):
                data = as_bytes(text).tobytes()
                for at in places:
                    start = max(at - reach, 0)
                    rows.append((data[at : at + GRAM], doc_id, key, start, 0, data[start : at + length]))
                next_start = 0
                for at in sorted(crowded):
                    # Neighbouring places of one text share strings; each counts once.
                    starts = range(max(at - reach, next_start), min(at, len(data) - length) + 1)
                    next_start = max(next_start, starts.stop)
                    single += [(xxhash.xxh3_128_digest(data[i : i + length]), doc_id, key, i) for i in starts]
                    if len(single) >= STRINGS_AT_ONCE:
                        yield from combined(single)
                        single = []
            yield pd.DataFrame(rows, columns=["bucket", "doc_id", "key_a", "start", "end", "bytes"])
            yield from combined(single)

    def combined(single: list[tuple[bytes, int, int, int]]) -> Iterator[pd.DataFrame]:
        if single:
            strings = pd.DataFrame(single, columns=["bucket", "doc_id", "key_a", "start"]).drop_duplicates()
            strings = strings.sort_values(["doc_id", "key_a", "start"])
            again = strings.duplicated("bucket")
            yield strings[~again].assign(end=0, bytes=b"")
            known = joined(strings[again], length)
            yield known.assign(bucket=[row.tobytes() for row in known[["doc_id", "key_a", "start"]].to_numpy()], bytes=b"")

    crowds = places.groupBy("gram").count().filter(F.col("count") > CROWD).select(
        "gram", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"), F.lit(True).alias("crowd")
    )
    dealt = places.withColumn("part", F.pmod(F.xxhash64("doc_id", "key_a", "at"), F.lit(PARTS)))
    wanted = dealt.join(crowds, ["gram", "part"], "left").groupBy("doc_id", "key_a").agg(
        F.collect_list(F.when(F.col("crowd").isNull(), F.col("at"))).alias("places"),
        F.collect_list(F.when(F.col("crowd"), F.col("at"))).alias("crowded"),
    )
    texts = docs.join(wanted, ["doc_id", "key_a"]).select("doc_id", "key_a", "text", "places", "crowded")
    return texts.mapInPandas(cut, "bucket binary, doc_id long, key_a long, start long, end long, bytes binary")


def compare_strings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The stretches ``doc_id, key_a, start, end`` of strings around ``places`` that occur earlier."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = None
        for batch in batches:
            known = batch["end"] > 0
            yield batch.loc[known, ["doc_id", "key_a", "start", "end"]]
            batch = batch[~known]
            if batch.empty:
                continue
            hashes = Hashes(np.frombuffer(b"".join(batch["bytes"]), np.uint8))
            sizes = batch["bytes"].map(len).to_numpy()
            # A string without bytes is alone in its bucket with its equals, so an empty hash will do.
            counts = np.where(sizes == 0, 1, np.maximum(sizes - length + 1, 0))
            row = np.repeat(np.arange(len(batch)), counts)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = np.repeat(np.cumsum(sizes) - sizes, counts) + shift
            strings = batch[["doc_id", "key_a"]].iloc[row].reset_index(drop=True)
            strings["string"] = hashes.of(first, first + np.minimum(sizes[row], length))
            strings["start"] = batch["start"].to_numpy()[row] + shift
            strings["bucket"], strings["old"] = pd.factorize(batch["bucket"])[0][row], False
            if seen is not None and batch["bucket"].iloc[0] == seen[0]:
                strings = pd.concat([seen[1].assign(bucket=0, old=True), strings], ignore_index=True)
            # Neighbouring places of one text share strings; each counts once.
            strings = strings.drop_duplicates(["bucket", "doc_id", "key_a", "start"])
            strings = strings.sort_values(["bucket", "doc_id", "key_a", "start"])
            again = strings.duplicated(["bucket", "string"])
            last = strings[~again & (strings["bucket"] == strings["bucket"].max())]
            seen = batch["bucket"].iloc[-1], last
            yield joined(strings[again & ~strings["old"]], length)

    ordered = cut_strings(docs, places, length).repartition("bucket").sortWithinPartitions("bucket", "doc_id", "key_a", "start")
    return ordered.mapInPandas(compare, "doc_id long, key_a long, start long, end long")


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs``, without the bytes of strings that start earlier.

    A string is ``length`` UTF-8 bytes within one text. It starts earlier in a
    smaller ``doc_id``, or before in the same text; nulls come first, and texts
    with one id follow in an order set by their content. Rows that repeat each
    other wholly count as one text. Columns: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept``, the remaining bytes. Null counts as empty.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), document_key(docs)[0], "text")
    path = fresh_dir(spark, "repeated-places")
    rank_places(sample_texts(keyed, length)).write.parquet(path)
    places = spark.read.parquet(path)
    reach = length - GRAM
    whole = places.filter("whole").select(
        "doc_id", "key_a", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + length).alias("end")
    )
    spans = whole.unionByName(compare_strings(keyed, places.filter("not whole"), length))
    by_text = spans.groupBy("doc_id", "key_a").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
                data = as_bytes(text)
                change = np.zeros(len(data) + 1, np.int64)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.minimum(ends, len(data)), -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(by_text, ["doc_id", "key_a"], "left").select("doc_id", "text", "starts", "ends")
    left = joined.mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes each document loses as parts of earlier 100-byte strings, and a digest of the rest."""
    left = remove_repeated_strings(read_documents(spark, source_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
