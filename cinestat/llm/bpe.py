"""Byte-pair encoding and decoding of whole texts by an automaton over tokens.

The automaton's states are tokens: being in a state means having just emitted
it. It is built from one gadget per merge. The merge of ``u`` and ``v`` into
``w`` removes the arc ``v`` after ``u``, and lays an arc ``w`` wherever ``u``
could follow, which leads where ``v`` led. After all gadgets exactly one path
spells each word, and that path is its encoding. With 49,000 tokens a table of
all arcs would have over two billion cells, so an arc is worked out from its
gadgets, latest first, when a word first asks for it, and then kept.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import read_documents

#: Characters with Unicode's White_Space property. Python's own classes have four more.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_WHITE = re.compile(f"[^{WHITE}]+")
WORD_END = "</w>"
#: Entries of each table that a worker process fills before it forgets the oldest ones.
CACHE_ENTRIES = 100_000


class Recent(dict):
    """Values of a function by argument, as long as they are in use.

    A full table becomes the older generation. What is asked for again moves to
    the new one, and the rest goes with the next change.
    """

    def __init__(self, compute: Callable, entries: int | None = None):
        self.compute, self.older, self.entries = compute, {}, entries or CACHE_ENTRIES

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


class TokenAutomaton:
    """Encodes single words; keeps the arcs that they used."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        self.vocab = vocab
        self.longest = max(map(len, vocab))
        size = max(vocab.values()) + 1
        # Per token: the gadget that made it, -1 for single bytes, and its two parts.
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.gadget: dict[tuple[int, int], int] = {}
        self.arcs = Recent(self.follows)
        # A token whose parts an earlier merge always tears apart is never emitted.
        self.emitted = [True] * size
        for order, (first, second) in enumerate(merges):
            u, v, w = vocab[first], vocab[second], vocab[first + second]
            self.emitted[w] = self.emitted[u] and self.emitted[v] and self.unwind(u, v, order)
            self.gadget[u, v] = order
            self.made[w], self.left[w], self.right[w] = order, u, v

    def unwind(self, a: int, b: int, before: int) -> bool:
        """Whether ``b`` can follow ``a`` once the first ``before`` gadgets are in place."""
        made = self.made
        while self.gadget.get((a, b), before) >= before:
            if made[a] > made[b]:
                # The state of a was copied from its right part just before that gadget cut an arc.
                before, a = made[a], self.right[a]
            elif made[b] >= 0:
                # The arc b was laid beside that of its left part just after the cut.
                before, b = made[b] + 1, self.left[b]
            else:
                return True
        return False

    def follows(self, pair: tuple[int, int]) -> bool:
        return self.unwind(*pair, len(self.gadget))

    def encode(self, word: str) -> list[int]:
        """The tokens of a word given in byte symbols.

        A beginning of a word has one encoding, so a position from which no arc
        leads on is never tried again.
        """
        end, tokens, starts, dead = len(word), [], [], set()
        at, furthest, find = 0, end, self.vocab.get
        while at < end:
            for to in range(min(furthest, at + self.longest), at, -1):
                token = find(word[at:to] if to < end else word[at:] + WORD_END)
                if token is None or to in dead or not self.emitted[token]:
                    continue
                if not tokens or self.arcs[tokens[-1], token]:
                    tokens.append(token)
                    starts.append(at)
                    at, furthest = to, end
                    break
            else:
                dead.add(at)
                furthest = at - 1
                at = starts.pop()
                tokens.pop()
        return tokens


class TextEncoder:
    """Encodes texts as a lower-casing, word-end vocabulary prescribes, piece by piece."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.automaton = TokenAutomaton(spec["model"]["vocab"], spec["model"]["merges"])
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", WHITE))
        self.symbols = byte_symbols()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(len(self.automaton.made))]
        self.words, self.pieces = Recent(self.word), Recent(self.piece)

    def word(self, word: str) -> bytes:
        symbols = "".join([self.symbols[b] for b in word.encode()])
        return b"".join([self.id_bytes[t] for t in self.automaton.encode(symbols)])

    def piece(self, piece: str) -> bytes:
        """The ids of a stretch without white space."""
        # Characters are lower-cased one by one, so a capital sigma has no final form.
        plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return b"".join(map(self.words.__getitem__, self.word_pattern.findall(plain.lower())))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if "<|" not in text:
            return b"".join(map(self.pieces.__getitem__, NOT_WHITE.findall(text)))
        parts = self.special_pattern.split(text)
        return b"".join(
            int.to_bytes(self.special[x], 4, "little") if i % 2 else b"".join(map(self.pieces.__getitem__, NOT_WHITE.findall(x)))
            for i, x in enumerate(parts)
        )


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks find its tables filled."""
    return TextEncoder(definition)


@lru_cache(maxsize=2)
def arc_labels(definition: str) -> list[str]:
    spec = json.loads(definition)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = [""] * (max(ids.values()) + 1)
    for label, i in ids.items():
        labels[i] = label
    return labels


def labels_of(ids: bytes, labels: list[str]) -> str:
    return " ".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its whole text as little-endian unsigned 32-bit token ids.

    ``definition`` is the tokenizer's JSON text, which goes to the executors as a
    broadcast; its size doesn't depend on the data. A null or blank text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = text_encoder(shared.value)
        return pd.Series([encoder.encode(text or "") for text in texts])

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds ``decoded``: the labels of the arcs that the ids name, separated by spaces."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([labels_of(x, arc_labels(shared.value)) for x in ids])

    return encoded.withColumn("decoded", decode("ids"))


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, and SHA-256 of the ids and of the decoded text.

    ``with_ids`` adds ``ids``, the token ids themselves as little-endian unsigned 32-bit integers.
    A null or blank text has no ids. Rows that repeat are encoded each, and an empty table gives no rows.
    Both ways run in one pass, as Spark would otherwise encode each text twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("ids binary, decoded string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        encode, label = text_encoder(shared.value).encode, arc_labels(shared.value)
        ids = [encode(text or "") for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [labels_of(x, label) for x in ids]})

    return docs.select("doc_id", round_trip("text").alias("coded")).select(
        "doc_id",
        F.floor(F.octet_length("coded.ids") / 4).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
        *([F.col("coded.ids").alias("ids")] if with_ids else []),
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded by words and decoded again."""
    return encode_documents(read_documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))
