"""Turn raw documents into packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that its
predecessor kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.language import UNKNOWN, identified_language, learn_known_languages, train_language_model
from starloom.llm.mixing import mix_sources, word_count
from starloom.llm.packing import pack_in_order, stored_positions, token_pieces
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.queries import SEQUENCE_TOKENS, vocabulary
from starloom.llm.shingle_join import similar_documents
from starloom.session import stored
from starloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a recognisable language.

    A classifier learned from the labelled documents identifies the language of
    every text; the text stays if it is not too unusual in that language or in its labelled one.  Without
    any label all documents stay.  Labels too rare to learn from are believed.
    """
    known = learn_known_languages(docs, "text", "lang")
    if known is None:
        return docs
    model = train_language_model(docs, "doc_id", "text", "lang")
    found = docs.select("*", identified_language(F.col("text"), F.col("lang"), model, known).alias("_found"))
    believed = F.col("lang").cast("string").isin(known.rare_labels)
    usual = F.nanvl("_found.surprise", F.lit(float("inf"))) <= known.limit
    return found.where((F.col("_found.lang") != UNKNOWN) & (usual | believed)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near copies.

    Of rows that repeat an id, the first in the order of all columns stays.  Rows
    without an id stay.
    """
    groups = similar_documents(docs.where("doc_id is not null"))
    copies = stored(groups.where("component_id <> doc_id").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    rest = [c for c in docs.columns if c != "doc_id"]
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*rest)).alias("_row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select("doc_id", "_row.*"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows where there is one."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents repeat or leave, in training order.

    Documents are taken whole.  Rows that share an id share one decision.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    times = mix_sources(sized).where(F.size("positions") > 0).groupBy(F.col("doc_id").alias("_id")).agg(
        F.min("positions").alias("_times")
    )
    taken = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.select(*docs.columns, F.explode("_times").alias("_time")).orderBy("_time", "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and give every piece its place in a training sequence.

    Sequences follow the order in which the documents are stored, and none holds
    a document twice.
    """
    placed, rows = stored_positions(docs, "_position")
    pieces = token_pieces(placed, vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS, keep_ids=False, carry="_position")
    return pack_in_order(pieces, SEQUENCE_TOKENS, "_position", rows).drop("_position")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private_spans),
    ("mixture", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stage results are kept in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
