"""Structured Streaming jobs over folders of arriving files.

Each job reads a folder as a file stream, does its work per micro-batch in
``foreachBatch`` and keeps its progress in a checkpoint folder. A micro-batch
that is replayed after a restart keeps its batch id, and every write below is
keyed by that id (an overwrite of the batch's own folder) or is an
idempotent merge, so a restart neither loses nor repeats a file. With the
``availableNow`` trigger a job processes what is there and stops, which
suits a scheduled run; without it the same job runs continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.plans import landing, staging, star
from quotemart.plans.monitoring import distinct_requests
from quotemart.plans.refresh import FactStore
from quotemart.sources import storage
from quotemart.sources.tables import RAW_COLUMNS


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally those matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that keeps its progress in ``checkpoint``, made on its first start.

    Batches are numbered by each stream for itself; with this id in their
    names, streams that land in one table never touch each other's rows.
    """
    path = f"{checkpoint}/stream_id"
    if not storage.table_exists(spark, path):
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "id string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first().id


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()


def streaming_landing(
    responses: DataFrame, landing_table: str, rejects_table: str, checkpoint: str
) -> None:
    """Land each micro-batch of saved responses: accepted rows to the landing
    table, rejects with their reason, one folder per micro-batch."""

    name = f"stream-{stream_id(responses.sparkSession, checkpoint)}"

    def land(batch: DataFrame, batch_id: int) -> None:
        landing.land_payloads(batch, landing_table, rejects_table, f"{name}-{batch_id}", fail_on_reject=False)

    _run(responses, land, checkpoint)


def streaming_fact_refresh(
    spark: SparkSession,
    history: DataFrame,
    responses: DataFrame,
    seed: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> FactStore:
    """Keep the fact current from a stream of saved responses.

    The store starts as the fact over ``history`` (the raw landing table); if
    that load was stopped, the next start repeats it.
    Each micro-batch is landed, staged and merged so that every bar keeps its
    newest pull whatever the arrival order.
    """
    companies = storage.overwrite_table(star.dim_company(seed), f"{out_dir}/dim_company")
    store = FactStore(spark, f"{out_dir}/fact_daily_prices")
    if not store.is_loaded():
        store.load_history(star.fact_daily_prices(staging.stg_daily_prices(history.select(*RAW_COLUMNS)), companies))
    landing_table = f"{out_dir}/landed/daily_prices_raw"
    rejects_table = f"{out_dir}/landed/rejects"

    name = f"stream-{stream_id(spark, checkpoint)}"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"{name}-{batch_id}"
        landing.land_payloads(batch, landing_table, rejects_table, batch_name, fail_on_reject=False)
        landed = spark.read.parquet(landing.batch_folder(landing_table, batch_name))
        store.merge_newest(star.fact_daily_prices(staging.stg_daily_prices(landed), companies))

    _run(responses, refresh, checkpoint)
    return store


def hourly_request_counts(fetch_log: DataFrame) -> DataFrame:
    """Per hour of requested_at: distinct requests and those not 'ok'.

    As a stream, deduplication keeps every request id seen in its state
    (no watermark), so copies arriving in later micro-batches are dropped and
    late rows still count. The hourly counts are a stateful aggregate.
    """
    hour = F.window("requested_at", "1 hour")
    return (
        distinct_requests(fetch_log)
        .groupBy(hour.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("outcome") != "ok").alias("failures"),
        )
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "requests",
            "failures",
        )
    )


def streaming_fetch_monitor(fetch_log: DataFrame, result_table: str, checkpoint: str) -> None:
    """Maintain the hourly request counts of a streamed request log in ``result_table``.

    The complete result is rewritten after each micro-batch; it has one row
    per hour, so it stays small however long the log grows.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(result_table)

    writer = (
        hourly_request_counts(fetch_log)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
