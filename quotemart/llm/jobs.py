"""The jobs on corpora: one function of (spark, tables folder) for each.

The folder holds the parquet datasets ``documents``, ``labels``, ``benchmark``
and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm import (
    contamination,
    credentials,
    languages,
    licences,
    mixing,
    near_copies,
    personal_data,
    pieces,
    quality,
    term_audit,
    tokens,
    vectors,
)
from quotemart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the tokenizer file TOKENIZER in the folder that TOKENIZER_DIR names."""
    return tokens.count_tokens(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    return languages.identify_languages(read_table(spark, tables, "documents"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.scan_licences(read_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts, digest and spans."""
    return credentials.scan_secrets(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables, "documents")
    return quality.score_quality(docs, quality.learn_quality(docs, read_table(spark, tables, "labels")))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, digest and spans."""
    return personal_data.summarise_personal_data(personal_data.find_personal_data(read_table(spark, tables, "documents")))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.link_near_copies(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often and when each document is to be read, so that small sources count for more."""
    docs = read_table(spark, tables, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_copies", "mix_slots", "mix_weight")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return contamination.find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vectors.nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and each source's typical terms."""
    return term_audit.audit_sources(read_table(spark, tables, "documents"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens under PIECE_MODEL, with digests of its ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = pieces.decode_ids(pieces.encode_texts(read_table(spark, tables, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        pieces.digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
