"""The corpus operators applied to the tables of a data folder, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    cross_polytope, exact, langid, main_text, minhash, mixing, packing, passages, personal_data, repeats, resampling,
    url_filter, vector_codes,
)
from contrail.llm.work import read


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.95 or more."""
    return cross_polytope.link_vectors(read(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, percent=85)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers, accounts and logins in every document."""
    return personal_data.find_personal_data(read(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or nearly."""
    return passages.near_duplicate_passages(read(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact.exact_groups(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels were not used, for measuring accuracy.
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = langid.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once."""
    return repeats.remove_repeats(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with sources weighted 3, 1, 2 in turn."""
    decisions, _ = mixing.mix_sources(read(spark, data_dir, "documents"))
    return decisions


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that are most like the benchmark texts, drawn at random by likeness."""
    return resampling.resampling_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


#: Which addresses are known to be wanted or not.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page, judged by its address alone."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error they make in all and by label."""
    codes, books = vector_codes.compress_vectors(read(spark, data_dir, "embeddings"))
    digest = F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", digest)
