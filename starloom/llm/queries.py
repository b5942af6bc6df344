"""Jobs over the shared tables: each takes ``(spark, source folder)`` and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import (
    collocations,
    fill_middle,
    language,
    mixing,
    packing,
    personal_data,
    sharding,
    shingle_join,
    text_quality,
    url_filter,
    vector_duplicates,
    vector_search,
)
from starloom.llm.url_filter import Rule
from starloom.sources.tables import read_table

#: Longest training sequence, in tokens.
SEQUENCE_TOKENS = 2048
#: Hosts and paths with a known verdict.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, digest and spans."""
    return personal_data.personal_data_report(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along a Hilbert curve over their metadata."""
    return sharding.shard_report(read_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, and when."""
    return mixing.mixture_report(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces with their place in training sequences."""
    documents = read_table(spark, source_dir, "documents")
    path = vocabulary("word_bpe_49k.json")
    pieces = packing.token_pieces(documents, path, SEQUENCE_TOKENS, keep_ids=False)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    return language.language_report(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict for every page's URL: by rule where one fits, else by the URL models."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every vector whose id is divisible by 100."""
    vectors = read_table(spark, source_dir, "embeddings")
    return vector_search.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, 10)


def vector_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of at least 0.95."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, source_dir, "documents"), words=4, percent=85)


def text_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    return text_quality.quality_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def strongest_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language whose words belong together most."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))


def fill_in_middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-the-middle example made from every document."""
    return fill_middle.fill_in_middle_report(read_table(spark, source_dir, "documents"))
