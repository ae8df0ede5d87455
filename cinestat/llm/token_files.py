"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A file is a Parquet dataset of segments in ascending order of document id. A segment
holds the ids of some consecutive documents end to end, two bytes each where
the vocabulary allows it, and where each document begins. Spark's own writer
puts it on any store, and a lost task leaves nothing half written.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinestat.llm.bpe import WHITE, Recent, byte_symbols, tokenizer_file
from cinestat.llm.common import document_key, read_documents
from cinestat.llm.elias_fano import EliasFano
from cinestat.session import fresh_dir

#: How byte-level tokenizers split text before they merge.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|[\s]+"
#: Pieces, and words, whose ids a worker process remembers before it forgets those out of use.
ENTRIES = 300_000
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 20
SEGMENT_COLUMNS = ["part", "before", "id_bytes", "n_tokens", "doc_ids", "boundaries", "ids"]
#: ``before`` counts the ids in earlier segments of the same part.
SEGMENT = "part int, before long, id_bytes int, n_tokens long, doc_ids array<long>, boundaries binary, ids binary"


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    Such tokenizers never join tokens across the words and runs of white space
    that they first split a text into. So a text's ids are those of its pieces
    end to end, and the library's model only sees words that are new. Texts that
    hold a special token go to the library whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.pattern = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
        self.word_pattern = regex.compile(WORD_SPLIT.replace(r"\s", WHITE))
        self.symbols = dict(enumerate(byte_symbols()))
        self.model = self.tokenizer.model
        self.words = Recent(self.encode_word, ENTRIES)
        self.pieces = Recent(self.encode_piece, ENTRIES)

    def pack(self, ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(self.width, "little") for i in ids])

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def encode_piece(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():
            return self.words[piece]
        return b"".join(map(self.words.__getitem__, self.word_pattern.findall(piece)))

    def encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            symbols = word.replace(" ", self.symbols[ord(" ")])
        else:
            symbols = word.encode().decode("latin-1").translate(self.symbols)
        return self.pack([token.id for token in self.model.tokenize(symbols)])


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find its table filled."""
    return PieceEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encodes every whole text, ends each document with ``end_id`` and writes token files.

    Documents come in ascending order of id, nulls first; rows with the same id
    follow each other in an order set by their content. A null text counts as
    empty, so only ``end_id`` stands for it. ``definition`` is the tokenizer's
    JSON text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(shared.value)
        end, part, before = encoder.pack([end_id]), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        codes: list[bytes] = []
        size = 0

        def finished() -> pd.DataFrame:
            starts = np.cumsum([0, *(len(c) // encoder.width for c in codes)])
            row = (part, before, encoder.width, int(starts[-1]), doc_ids, EliasFano.of(starts).to_bytes(), b"".join(codes))
            return pd.DataFrame([row], columns=SEGMENT_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                codes.append(encoder.encode(text or "") + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(codes[-1]) // encoder.width
                if size >= SEGMENT_IDS:
                    yield finished()
                    before, size, doc_ids, codes = before + size, 0, [], []
        if codes:
            yield finished()

    ordered = docs.select("doc_id", "text", *document_key(docs))
    ordered = ordered.repartitionByRange("doc_id", "key_a", "key_b").sortWithinPartitions("doc_id", "key_a", "key_b")
    ordered.select("doc_id", "text").mapInPandas(encode, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments of token files with ``base``, the number of ids in all segments before.

    Segments stay where they are read: only one offset for each part is sent to them.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each task that wrote files: Spark's driver already knows as many.
    parts = sorted(map(tuple, segments.groupBy("part").agg(F.sum("n_tokens")).collect()))
    bases = np.cumsum([0, *(n for _, n in parts)]).tolist()
    offsets = spark.createDataFrame([(part, base) for (part, _), base in zip(parts, bases)], "part int, part_base long")
    return segments.join(F.broadcast(offsets), "part").withColumn("base", F.col("part_base") + F.col("before"))


def documents_in(segments: DataFrame) -> DataFrame:
    """Per document of the segments: ``doc_id``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """

    def open_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bounds = EliasFano.from_bytes(row.boundaries).values()
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                        "start": row.base + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": sums,
                    }
                )

    columns = ["base", "id_bytes", "doc_ids", "boundaries", "ids"]
    return segments.select(columns).mapInPandas(open_segments, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token files, then lists from them where each document lies."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return documents_in(read_token_files(spark, path))
