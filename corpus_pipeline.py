"""The corpus pipeline: from raw documents to token ids, ready for training.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``. Each
stage is written to the shared folder and read back before the next one
starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.llm.bpe import encode_documents, tokenizer_file
from cinestat.llm.common import read_documents
from cinestat.llm.exact_dedup import drop_exact_duplicates
from cinestat.llm.mixing import mixed_documents
from cinestat.llm.quality import keep_good_documents
from cinestat.llm.simhash import drop_near_duplicates
from cinestat.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that weak quality rules together find good."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within four bits of each other."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources, weighted 5, 2 and 1 in turn, uses them."""
    return mixed_documents(docs, (5, 2, 1))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the last one's table."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
