"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame, which is written as Parquet and read again as the next
step's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import exact, langid, minhash, mixing, packing
from contrail.llm.jobs import tokenizer_file
from contrail.llm.work import read, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages labelled in the corpus, such as random letters."""
    return langid.in_known_language(docs, langid.learn_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return minhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    _, limits = mixing.mix_sources(docs)
    return mixing.take_mix(docs, limits)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the mix into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
