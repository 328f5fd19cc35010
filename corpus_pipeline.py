"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, and the folder of
tables for what else it needs. Every result is written and read again, and its
end is noted in the run's folder, so a stopped run can go on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm import contamination, credentials, mixing, near_copies, quality
from quotemart.sources.storage import new_run_dir, overwrite_table, table_exists
from quotemart.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier, learned from ``labels``, rejects."""
    model = quality.learn_quality(docs, read_table(spark, tables, "labels"))
    return docs.where(quality.quality_score(spark, model, F.col("text")) >= quality.THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents in which an item of ``benchmark`` occurs."""
    return docs.where(~contamination.is_contaminated(F.col("text"), read_table(spark, tables, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces credentials in texts; all documents stay."""
    return docs.withColumn("text", credentials.masked(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds how often and when each document is to be read."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The result of all stages over ``documents``.

    ``folder`` names the run, on storage that every executor can reach: a run
    that was given it before goes on after the last stage that ended. Without
    it the run starts afresh. Each try of a stage is written to a place of its
    own, so what a stopped one left behind is never read.
    """
    docs = read_table(spark, tables, "documents")
    folder = folder or new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        ended = f"{folder}/{i}"
        if not table_exists(spark, ended):
            written = new_run_dir(spark, "corpus-stage")
            overwrite_table(stage(spark, docs, tables), written)
            spark.range(1).coalesce(1).select(F.lit(written).alias("written")).write.mode("append").parquet(ended)
        docs = spark.read.parquet(spark.read.parquet(ended).first().written)
    return docs
