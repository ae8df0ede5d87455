from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from cinestat.llm import language

#: Made-up vocabularies with the common words of four languages.
WORDS = {
    "en": "the of and to in is was that for it with as his on be at by had not are but from or have they which one you were",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec mais nous cette",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre",
}


def test_held_out_texts_are_recognised(spark, make_docs):
    rng = random.Random(8)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))
    learned = [(text(lang, 60), lang) for lang in WORDS for _ in range(60)] + [(None, "en"), ("no language", None), ("123", "de")]
    dictionaries = language.language_dictionaries(spark.createDataFrame(learned, "text string, lang string"))
    assert set(dictionaries) == set(WORDS)
    asked = [(i, text(lang, 40), lang) for i, lang in enumerate(list(WORDS) * 25)]
    found = {r.doc_id: r for r in language.identify_languages(make_docs(asked), dictionaries).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in asked) >= 95
    assert all(0 <= r.score <= 1 for r in found.values())


def test_held_out_documents_teach_nothing(spark, make_docs, tmp_path):
    """A language that only held-out documents have is never predicted."""
    rng = random.Random(9)
    held = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    rows = [(i, " ".join(rng.choice(WORDS["fr" if held(i) else "en"].split()) for _ in range(50))) for i in range(200)]
    docs = make_docs([*rows, (None, "of the")])
    marked = docs.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "fr").otherwise("en"))
    marked.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.held_out, r.lang_pred) for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert found == {None: (False, "en"), **{i: (held(i), "en") for i, _ in rows}}


def test_empty_table(make_docs):
    docs = make_docs([(1, "x")]).limit(0)
    assert language.language_dictionaries(docs) == {}
    assert language.identify_languages(docs, {"fr": b"un"}).count() == 0


def test_copies_of_a_text_count_once(spark):
    texts = [f"text number {i}" for i in range(language.SAMPLE_DOCS)]
    rows = [(t, "en") for t in texts] + [(texts[3], "en")] * 1000
    dictionaries = language.language_dictionaries(spark.createDataFrame(rows, "text string, lang string").repartition(4))
    assert dictionaries["en"].decode().split("\n") == sorted(texts)


def test_texts_without_letters_and_without_learning(make_docs, odd_rows):
    docs = make_docs([(1, None), (2, ""), (3, "12 !? _"), (4, "été"), (5, "½ ² Ⅷ ①")])
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in language.identify_languages(docs, {"fr": b"un ete"}).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("fr", True), 5: ("und", False)}
    assert {r.lang_pred for r in language.identify_languages(make_docs(odd_rows), {}).collect()} == {"und"}
