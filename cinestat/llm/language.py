"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's
dictionary is raw text of it, given to zstandard as earlier content.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import read_documents

#: Documents that a language's dictionary is made of, about, and characters from each.
SAMPLE_DOCS, SAMPLE_CHARS = 150, 800
#: A smaller relative gap between the best two sizes is too narrow to trust.
MIN_MARGIN = 0.005


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text of every language in ``text, lang``, from a bounded sample of distinct texts.

    Texts are chosen by their hash, so the sample is the same in any run, and each
    counts once, however many copies it has. Rows without a language or a letter are
    left out.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # The hash stands for the text; only its beginning is ever used.
    start = F.left("text", F.lit(SAMPLE_CHARS)).alias("text")
    hashed = usable.select("lang", F.xxhash64("text").alias("hash"), start)
    counts = hashed.select("lang", "hash").distinct().groupBy("lang").count().collect()
    if not counts:
        return {}
    # A filter, not a join by language, which would bring all texts of one into one task.
    shares = F.create_map(*[F.lit(x) for lang, count in counts for x in (lang, SAMPLE_DOCS / count)])
    chosen = hashed.filter(F.pmod("hash", F.lit(10**12)) < F.lit(1e12) * F.try_element_at(shares, F.col("lang")))
    sample = chosen.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, sample)):
        texts.setdefault(lang, []).append(text.lower())
    return {lang: "\n".join(own).encode() for lang, own in texts.items()}


@lru_cache(maxsize=1)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, text in dictionaries:
        content = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=3)
        made.append((lang, zstandard.ZstdCompressor(dict_data=content, write_content_size=False)))
    return made


def identify(text: str | None, by_language: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """The language whose dictionary makes the whole text smallest, and its lead over the next one."""
    if not text or not by_language or not any(map(str.isalpha, text)):
        return "und", 0.0
    data = text.lower().encode("utf-8", "replace")
    sizes = sorted((len(c.compress(data)), lang) for lang, c in by_language)
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the margin, from 0 to 1, and ``accepted`` says whether it is wide
    enough. A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        by_language = compressors(shared.value)
        return pd.DataFrame([identify(t, by_language) for t in texts], columns=["lang", "score"])

    found = docs.select("doc_id", predict("text").alias("found"))
    return found.select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score", (F.col("found.score") >= MIN_MARGIN).alias("accepted")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is held out from learning."""
    docs = read_documents(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = language_dictionaries(docs.filter(~held_out).select("text", "lang"))
    found = identify_languages(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
