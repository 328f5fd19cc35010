"""Screening and landing saved API responses.

A saved response is one file ``landing/<fetch day>/<SYMBOL>_<kind>_<time>_<id>.json``
with its fetch time and body. Screening parses each body once into a
variant and classifies it; landing appends the accepted bodies, unchanged, to
the raw landing table and writes the rejects with their reason. Nothing is
deduplicated here: copies are removed downstream, where the newest pull of
each bar wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.payload import REJECT_KEYS, SERIES_KEY
from quotemart.operators.intervals import summarise_answers
from quotemart.operators.tables import union_relations

ACCEPTED = "accepted"
REJECTED = "rejected"
SCREEN_COLUMNS = ("file_path", "symbol", "status", "reason", "bar_count")
LANDED_COLUMNS = ("symbol", "ingestion_date", "api_response")
# A request without an answer after this time has timed out.
REQUEST_TIMEOUT_SECONDS = 30


class LandingRejected(RuntimeError):
    """Raised after a landing batch is committed when some responses were rejected."""


def symbol_from_path(path) -> F.Column:
    """The file name (last path segment) up to its first underscore."""
    name = F.substring_index(path, "/", -1)
    return F.split_part(name, F.lit("_"), F.lit(1))


def _has_key(parsed, key: str) -> F.Column:
    # A key holding JSON null still yields a (variant null) value, so presence
    # does not depend on the value.
    return F.try_variant_get(parsed, f'$["{key}"]', "variant").isNotNull()


def screen(responses: DataFrame, body: str = "body", path: str = "file_path") -> DataFrame:
    """Classify each response. Adds symbol, status, reason and bar_count.

    Tests, first hit wins: 'unreadable' when the body is not one JSON object
    (empty, HTML, truncated, duplicate keys); 'error_message', 'note',
    'information' when that top-level key is present, whatever its value;
    'missing_series' without a top-level series key. An empty series is
    accepted. ``bar_count`` is the number of keys of the series object of an
    accepted response, NULL otherwise.
    """
    # Parsed as a field of another object: text after the body, which the
    # parser would pass over, then breaks that object or adds a field to it.
    around = F.try_parse_json(F.concat(F.lit('{"body":'), F.col(body), F.lit(',"end":0}')))
    fields = F.size(F.try_variant_get(around, "$", "map<string,variant>"))
    parsed = F.when(fields == 2, F.try_variant_get(around, "$.body", "variant"))
    is_object = F.coalesce(parsed.isNotNull() & F.col(body).rlike(r"^\s*\{"), F.lit(False))
    reason = F.when(~is_object, F.lit("unreadable"))
    for key, why in REJECT_KEYS:
        reason = reason.when(_has_key(parsed, key), F.lit(why))
    reason = reason.when(~_has_key(parsed, SERIES_KEY), F.lit("missing_series"))
    series = F.try_variant_get(parsed, f'$["{SERIES_KEY}"]', "map<string,variant>")
    return (
        responses.withColumn("symbol", symbol_from_path(F.col(path)))
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
        .withColumn(
            "bar_count", F.when(F.col("reason").isNull(), F.size(series)).cast("int")
        )
    )


def screen_payloads(responses: DataFrame) -> DataFrame:
    """One row per saved response: file_path, symbol, status, reason, bar_count."""
    return screen(responses).select(*SCREEN_COLUMNS)


def landed_rows(screened: DataFrame) -> DataFrame:
    """The raw landing rows of the accepted responses: symbol, fetch time, body."""
    return screened.where(F.col("status") == ACCEPTED).select(
        "symbol",
        F.col("fetched_at").cast("timestamp_ntz").alias("ingestion_date"),
        F.col("body").alias("api_response"),
    )


def rejected_rows(screened: DataFrame) -> DataFrame:
    """file_path, symbol, fetched_at and reason of the rejected responses."""
    return screened.where(F.col("status") == REJECTED).select(
        "file_path", "symbol", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "reason"
    )


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Per screening status: responses, distinct symbols and (accepted) bars."""
    return (
        screen(responses)
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("response_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("bar_count").cast("bigint").alias("_bars"),
        )
        .select(
            "status",
            "response_count",
            "symbol_count",
            F.when(F.col("status") == ACCEPTED, F.col("_bars")).cast("bigint").alias("bar_count"),
        )
    )


@dataclass
class LandingBatch:
    """What one landing run committed."""

    batch_id: str
    landed_path: str
    rejects_path: str
    landed: int
    rejected: int

    def raise_if_rejected(self) -> None:
        if self.rejected:
            raise LandingRejected(
                f"{self.rejected} responses of batch {self.batch_id} rejected "
                f"(see {self.rejects_path}); {self.landed} accepted rows are "
                f"committed in {self.landed_path}"
            )


def batch_folder(table_path: str, batch_id: str) -> str:
    """The folder of one landing batch inside a landing table."""
    return f"{table_path.rstrip('/')}/batch={batch_id}"


def land_payloads(
    responses: DataFrame,
    landing_table: str,
    rejects_table: str,
    batch_id: str,
    fail_on_reject: bool = True,
) -> LandingBatch:
    """Land one batch: accepted responses into the landing table, rejects aside.

    Each batch is written to its own ``batch=<id>`` folder of both tables in
    overwrite mode, so replaying a batch after a failure replaces it instead
    of landing its files twice, and other batches are never touched.
    Bodies are parsed once: the screened batch is persisted (memory, then
    disk) while both outputs are written; lost blocks are recomputed from the
    source files. Accepted rows are committed first; only then does a reject
    fail the run (``LandingRejected``).
    """
    screened = (
        screen(responses)
        .select("file_path", "symbol", "fetched_at", "body", "status", "reason")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    landed_path = batch_folder(landing_table, batch_id)
    rejects_path = batch_folder(rejects_table, batch_id)
    try:
        landed_rows(screened).write.mode("overwrite").parquet(landed_path)
        rejected_rows(screened).write.mode("overwrite").parquet(rejects_path)
        counts = {
            r["status"]: r["n"]
            for r in screened.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()
        }
    finally:
        screened.unpersist()
    batch = LandingBatch(
        batch_id, landed_path, rejects_path, counts.get(ACCEPTED, 0), counts.get(REJECTED, 0)
    )
    if fail_on_reject:
        batch.raise_if_rejected()
    return batch


def union_landing(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """The landing table and the waiting batch as one table, columns aligned by
    name, with ``source_relation`` naming the source of each row."""
    return union_relations(
        [("daily_prices_raw", raw), ("api_responses", responses)],
        source_column_name="source_relation",
    )


def landing_reconciliation(
    fetch_log: DataFrame, raw: DataFrame, responses: DataFrame, timeout_seconds: int = REQUEST_TIMEOUT_SECONDS
) -> DataFrame:
    """What became of every logged request: its response is landed, waiting or missing.

    A response answers a request for the same symbol if it came within the
    timeout. Landed responses count before waiting ones, whose bodies need not
    be acceptable. ``responded_at`` is the earliest answer where the request's
    status was found. Repeated log lines are one request.
    """
    requests = fetch_log.dropDuplicates(["request_id"]).select("request_id", "symbol", "requested_at", "outcome")
    landed = raw.select("symbol", F.col("ingestion_date").alias("landed_at"), F.lit(None).cast("timestamp_ntz").alias("waiting_since"))
    waiting = responses.select(
        symbol_from_path(F.col("file_path")).alias("symbol"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.col("fetched_at").cast("timestamp_ntz").alias("waiting_since"),
    )
    answers = landed.unionByName(waiting).withColumn("responded_at", F.coalesce("landed_at", "waiting_since"))
    first = [F.min(c).alias(c) for c in ("landed_at", "waiting_since")]
    traced = summarise_answers(requests, answers, ["symbol"], "requested_at", "responded_at", timeout_seconds, *first)
    status = F.when(F.col("landed_at").isNotNull(), "landed").when(F.col("waiting_since").isNotNull(), "waiting").otherwise("missing")
    return traced.select(*requests.columns, status.alias("status"), F.coalesce("landed_at", "waiting_since").alias("responded_at"))


# Reference SQL (DuckDB) of screening and landing.
SCREEN_PAYLOADS_SQL = """
WITH s AS (
    SELECT file_path, body, split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS symbol,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS k
    FROM api_responses
),
r AS (
    SELECT *, CASE WHEN k IS NULL THEN 'unreadable'
                   WHEN list_contains(k, 'Error Message') THEN 'error_message'
                   WHEN list_contains(k, 'Note') THEN 'note'
                   WHEN list_contains(k, 'Information') THEN 'information'
                   WHEN NOT list_contains(k, 'Time Series (Daily)') THEN 'missing_series' END AS reason
    FROM s
)
SELECT file_path, symbol, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL
            THEN CAST(len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) AS INTEGER) END AS bar_count
FROM r"""

LAND_PAYLOADS_SQL = """
SELECT symbol, fetched_at AS ingestion_date, body AS api_response
FROM (""" + SCREEN_PAYLOADS_SQL + """) s JOIN api_responses a USING (file_path)
WHERE s.status = 'accepted'"""

INGEST_SUMMARY_SQL = """
SELECT status, count(*) AS response_count, count(DISTINCT symbol) AS symbol_count,
       CASE WHEN status = 'accepted' THEN CAST(sum(bar_count) AS BIGINT) END AS bar_count
FROM (""" + SCREEN_PAYLOADS_SQL + """) GROUP BY status"""

LANDING_RECONCILIATION_SQL = f"""
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, symbol, requested_at, outcome FROM fetch_log
),
waiting AS (
    SELECT split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS symbol, fetched_at FROM api_responses
),
traced AS (
    SELECT r.*,
           (SELECT min(d.ingestion_date) FROM daily_prices_raw d WHERE d.symbol = r.symbol
            AND d.ingestion_date BETWEEN r.requested_at AND r.requested_at + INTERVAL {REQUEST_TIMEOUT_SECONDS} SECOND) AS landed_at,
           (SELECT min(w.fetched_at) FROM waiting w WHERE w.symbol = r.symbol
            AND w.fetched_at BETWEEN r.requested_at AND r.requested_at + INTERVAL {REQUEST_TIMEOUT_SECONDS} SECOND) AS waiting_since
    FROM requests r
)
SELECT request_id, symbol, requested_at, outcome,
       CASE WHEN landed_at IS NOT NULL THEN 'landed' WHEN waiting_since IS NOT NULL THEN 'waiting' ELSE 'missing' END AS status,
       coalesce(landed_at, waiting_since) AS responded_at
FROM traced"""

UNION_LANDING_SQL = """
SELECT 'daily_prices_raw' AS source_relation, symbol, ingestion_date, api_response,
       CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS TIMESTAMP) AS fetched_at, CAST(NULL AS VARCHAR) AS body
FROM daily_prices_raw
UNION ALL
SELECT 'api_responses', NULL, NULL, NULL, file_path, fetched_at, body FROM api_responses"""
