"""Monitoring of the quote poller's request log and the scheduler's task runs.

The request log ships some lines twice; copies share a ``request_id`` and are
identical, so one row per request is kept with ``dropDuplicates`` on the id,
a hash aggregate that drops most copies map-side before the shuffle. Every
per-request figure below is computed over that distinct set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.arith import haversine_distance as haversine
from quotemart.functions.urls import url_host, url_parameter, url_path
from quotemart.operators.reshape import pivot
from quotemart.operators.tables import column_values

# Request outcomes, in column order of the outcome pivot.
OUTCOMES = (
    "ok",
    "note",
    "information",
    "error_message",
    "missing_series",
    "unreadable",
    "timeout",
    "http_error",
    "cancelled",
)
# HTTP statuses that the quote API is known to answer with.
EXPECTED_STATUSES = (200, 429, 503, 504)
# Outcomes that mean the API key hit its rate limit.
RATE_LIMITED = ("note", "information")
# Task states counted per task.
TASK_STATES = {
    "successes": "success",
    "retries": "up_for_retry",
    "failures": "failed",
    "upstream_failed": "upstream_failed",
}
# Sketch size (log2 of buckets) for distinct counts: about 0.8 % standard
# error, and exact while the sketch still lists its values.
DISTINCT_SKETCH_LG_K = 14


def distinct_requests(fetch_log: DataFrame) -> DataFrame:
    """One row per request_id, all columns unchanged (copies are identical)."""
    return fetch_log.dropDuplicates(["request_id"])


def deduplicate_fetch_log(fetch_log: DataFrame) -> DataFrame:
    """The request log with repeated lines removed, columns in log order."""
    return distinct_requests(fetch_log).select(*fetch_log.columns)


def final_attempt_per_run(fetch_log: DataFrame) -> DataFrame:
    """Per (run_id, symbol) the request with the greatest attempt, then the latest
    requested_at, then the greatest request_id."""
    last = F.max(
        F.struct("attempt", "requested_at", "request_id", "http_status", "outcome", "record_count")
    ).alias("last")
    return fetch_log.groupBy("run_id", "symbol").agg(last).select(
        "run_id",
        "symbol",
        "last.request_id",
        "last.requested_at",
        "last.attempt",
        "last.http_status",
        "last.outcome",
        "last.record_count",
    )


def fetch_outcomes_pivot(fetch_log: DataFrame) -> DataFrame:
    """Per symbol: distinct requests per outcome, one column each, and the total."""
    return pivot(
        distinct_requests(fetch_log),
        "symbol",
        "outcome",
        OUTCOMES,
        agg="sum",
        extra=[F.count(F.lit(1)).alias("total")],
    )


def url_parts(fetch_log: DataFrame) -> DataFrame:
    """Host, path and the symbol, outputsize and apikey parameters of each logged URL."""
    url = F.col("request_url")
    return fetch_log.select(
        "request_id",
        url_host(url).alias("url_host"),
        url_path(url).alias("url_path"),
        url_parameter(url, "symbol").alias("symbol_param"),
        url_parameter(url, "outputsize").alias("outputsize_param"),
        url_parameter(url, "apikey").alias("apikey_param"),
    )


def requests_by_host(fetch_log: DataFrame) -> DataFrame:
    """Per API host: distinct requests, those not 'ok', and mean elapsed time."""
    return (
        distinct_requests(fetch_log)
        .groupBy(url_host(F.col("request_url")).alias("url_host"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(F.col("outcome") != "ok").alias("failed_count"),
            F.avg("elapsed_ms").cast("double").alias("avg_elapsed_ms"),
        )
    )


def unexpected_http_statuses(fetch_log: DataFrame) -> DataFrame:
    """Other statuses than the expected ones with their distinct requests, most frequent first.

    A request without any status had no answer and doesn't count. If nothing
    is unexpected, one row with status 0 and no requests says so.
    """
    other = F.col("http_status").isNotNull() & ~F.col("http_status").isin(*EXPECTED_STATUSES)
    requests = fetch_log.select("request_id", "http_status").where(other).distinct()
    return column_values(requests, "http_status", count_name="request_count", default=0)


def api_key_usage(fetch_log: DataFrame) -> DataFrame:
    """Requests per API key and day, with those that hit the rate limit."""
    return (
        distinct_requests(fetch_log)
        .groupBy(
            url_parameter(F.col("request_url"), "apikey").alias("apikey"),
            F.to_date("requested_at").alias("request_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(F.col("outcome").isin(*RATE_LIMITED)).alias("limited_count"),
        )
    )


def fetch_failure_rates(fetch_log: DataFrame) -> DataFrame:
    """Per day: distinct requests, those not 'ok', and their share."""
    daily = (
        distinct_requests(fetch_log)
        .groupBy(F.to_date("requested_at").alias("request_day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("outcome") != "ok").alias("failures"),
        )
    )
    return daily.withColumn(
        "failure_rate", F.col("failures").cast("double") / F.col("requests").cast("double")
    )


def approx_distinct_symbols_per_day(fetch_log: DataFrame) -> DataFrame:
    """Per day, the estimated number of distinct symbols requested.

    A mergeable HLL sketch per day: partial sketches are built map-side and
    merged after the shuffle, so no day's symbols are ever gathered in one
    place. Copies of a line hash to the same value and change nothing.
    """
    sketch = F.hll_sketch_agg("symbol", DISTINCT_SKETCH_LG_K)
    return (
        fetch_log.groupBy(F.to_date("requested_at").alias("request_day"))
        .agg(sketch.alias("_sketch"))
        .select("request_day", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_symbols"))
    )


def task_reliability(task_runs: DataFrame) -> DataFrame:
    """Per DAG and task: attempts, successes, retries, failures, upstream failures
    and the mean duration of successful attempts."""
    runs = task_runs.dropDuplicates(["task_run_id"])
    state = F.col("state")
    return runs.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(state == v).alias(k) for k, v in TASK_STATES.items()],
        F.avg(F.when(state == "success", F.col("duration"))).cast("double").alias("avg_success_seconds"),
    )


def run_report(task_runs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """What each scheduler run achieved, from its task attempts and its API requests.

    One row for each run_id of either table. A run has failed if one of its
    DAGs did, or if a symbol that it requested never came. Repeated log rows
    count once. Attempts are summed up per DAG and requests per symbol first,
    so that no run, however large, is gathered in one task.
    """
    state = F.col("state")
    dags = task_runs.dropDuplicates(["task_run_id"]).groupBy("run_id", "dag_id").agg(
        F.min("start_date").alias("started_at"),
        F.max("end_date").alias("ended_at"),
        F.count_if(state.isin("failed", "upstream_failed")).alias("failures"),
        F.count_if(state == "up_for_retry").alias("retries"),
        F.count_if(state == "running").alias("running"),
    )
    dags = dags.withColumns({"dags": F.col("dag_id").isNotNull().cast("long"), "failed_dags": (F.col("dag_id").isNotNull() & (F.col("failures") > 0)).cast("long")})
    symbols = distinct_requests(fetch_log).groupBy("run_id", "symbol").agg(F.count_if(F.col("outcome") == "ok").alias("answers"))
    symbols = symbols.withColumns({"symbols": F.col("symbol").isNotNull().cast("long"), "missed_symbols": (F.col("symbol").isNotNull() & (F.col("answers") == 0)).cast("long")})
    counts = ("dags", "failed_dags", "retries", "symbols", "missed_symbols")
    runs = dags.drop("dag_id", "failures").unionByName(symbols.drop("symbol", "answers"), allowMissingColumns=True)
    runs = runs.groupBy("run_id").agg(
        F.min("started_at").cast("timestamp_ntz").alias("started_at"),
        F.max("ended_at").cast("timestamp_ntz").alias("ended_at"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.sum("running").alias("running"),
    )
    failed = (F.col("failed_dags") > 0) | (F.col("missed_symbols") > 0)
    status = F.when(failed, "failed").when(F.col("running") > 0, "running").otherwise("success")
    return runs.select("run_id", "started_at", "ended_at", *counts, status.alias("status"))


def stand_in_points(fetch_log: DataFrame) -> DataFrame:
    """A pair of coordinates per distinct request id r, derived from r alone:
    lat1 = (r mod 181) - 90, lon1 = (r mod 361) - 180, and (0, 0)."""
    ids = fetch_log.select("request_id").distinct()
    r = F.col("request_id")
    return ids.select(
        "request_id",
        ((r % 181) - 90).cast("double").alias("lat1"),
        ((r % 361) - 180).cast("double").alias("lon1"),
        F.lit(0.0).alias("lat2"),
        F.lit(0.0).alias("lon2"),
    )


def haversine_distance(points: DataFrame) -> DataFrame:
    """Great-circle distance of each (lat1, lon1, lat2, lon2) row in miles and kilometres."""
    args = ("lat1", "lon1", "lat2", "lon2")
    return points.select(
        "request_id",
        haversine(*args, unit="mi").alias("distance_mi"),
        haversine(*args, unit="km").alias("distance_km"),
    )


# Reference SQL (DuckDB) of the monitoring jobs.
_REQUESTS_CTE = "WITH requests AS (SELECT DISTINCT ON (request_id) * FROM fetch_log)"
UNEXPECTED_HTTP_STATUSES_SQL = f"""
WITH found AS (
    SELECT http_status, count(DISTINCT request_id) AS request_count FROM fetch_log
    WHERE http_status NOT IN {EXPECTED_STATUSES} GROUP BY http_status
)
SELECT * FROM found UNION ALL SELECT 0, 0 WHERE NOT EXISTS (SELECT 1 FROM found)
ORDER BY request_count DESC, http_status"""

_URL_HOST_SQL = (
    "split_part(split_part(replace(replace(replace(request_url, 'android-app://', ''), "
    "'http://', ''), 'https://', ''), '/', 1), '?', 1)"
)


def _param_sql(name: str) -> str:
    return f"nullif(split_part(split_part(request_url, '{name}=', 2), '&', 1), '')"


DEDUPLICATE_FETCH_LOG_SQL = f"{_REQUESTS_CTE}\nSELECT * FROM requests"

FINAL_ATTEMPT_PER_RUN_SQL = """
SELECT run_id, symbol, request_id, requested_at, attempt, http_status, outcome, record_count
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, symbol
                                   ORDER BY attempt DESC, requested_at DESC, request_id DESC) AS rn
      FROM fetch_log)
WHERE rn = 1"""

FETCH_OUTCOMES_PIVOT_SQL = f"""{_REQUESTS_CTE}
SELECT symbol,
{chr(10).join(f"       CAST(count(*) FILTER (WHERE outcome = '{o}') AS BIGINT) AS {o}," for o in OUTCOMES)}
       count(*) AS total
FROM requests GROUP BY symbol"""

URL_PARTS_SQL = f"""
WITH s AS (SELECT request_id, request_url,
                  replace(replace(request_url, 'http://', ''), 'https://', '') AS stripped
           FROM fetch_log)
SELECT request_id, {_URL_HOST_SQL} AS url_host,
       CASE WHEN strpos(stripped, '/') > 0
                THEN split_part(substr(stripped, strpos(stripped, '/') + 1), '?', 1)
            WHEN strpos(stripped, '?') > 0 THEN ''
            ELSE stripped END AS url_path,
       {_param_sql('symbol')} AS symbol_param,
       {_param_sql('outputsize')} AS outputsize_param,
       {_param_sql('apikey')} AS apikey_param
FROM s"""

REQUESTS_BY_HOST_SQL = f"""{_REQUESTS_CTE}
SELECT {_URL_HOST_SQL} AS url_host, count(*) AS request_count,
       count(*) FILTER (WHERE outcome <> 'ok') AS failed_count,
       avg(elapsed_ms) AS avg_elapsed_ms
FROM requests GROUP BY 1"""

API_KEY_USAGE_SQL = f"""{_REQUESTS_CTE}
SELECT {_param_sql('apikey')} AS apikey, CAST(requested_at AS DATE) AS request_day,
       count(*) AS request_count,
       count(*) FILTER (WHERE outcome IN ('note', 'information')) AS limited_count
FROM requests GROUP BY 1, 2"""

FETCH_FAILURE_RATES_SQL = f"""{_REQUESTS_CTE}
SELECT CAST(requested_at AS DATE) AS request_day, count(*) AS requests,
       count(*) FILTER (WHERE outcome <> 'ok') AS failures,
       CAST(count(*) FILTER (WHERE outcome <> 'ok') AS DOUBLE) / count(*) AS failure_rate
FROM requests GROUP BY 1"""

TASK_RELIABILITY_SQL = """
WITH runs AS (SELECT DISTINCT ON (task_run_id) * FROM task_runs)
SELECT dag_id, task_id, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'success') AS successes,
       count(*) FILTER (WHERE state = 'up_for_retry') AS retries,
       count(*) FILTER (WHERE state = 'failed') AS failures,
       count(*) FILTER (WHERE state = 'upstream_failed') AS upstream_failed,
       avg(duration) FILTER (WHERE state = 'success') AS avg_success_seconds
FROM runs GROUP BY dag_id, task_id"""

HAVERSINE_DISTANCE_SQL = """
WITH p AS (SELECT DISTINCT request_id, radians((request_id % 181) - 90) AS la1,
                  radians((request_id % 361) - 180) AS lo1 FROM fetch_log)
SELECT request_id,
       2 * 3961 * asin(sqrt(pow(sin((0 - la1) / 2), 2) + cos(la1) * cos(0) * pow(sin((0 - lo1) / 2), 2)))
           AS distance_mi,
       2 * 3961 * asin(sqrt(pow(sin((0 - la1) / 2), 2) + cos(la1) * cos(0) * pow(sin((0 - lo1) / 2), 2)))
           * 1.60934 AS distance_km
FROM p"""

STREAMING_FETCH_MONITOR_SQL = f"""{_REQUESTS_CTE}
SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE outcome <> 'ok') AS failures
FROM requests GROUP BY 1, 2"""

RUN_REPORT_SQL = f"""{_REQUESTS_CTE},
attempts AS (SELECT DISTINCT ON (task_run_id) * FROM task_runs),
tasks AS (
    SELECT run_id, min(start_date) AS started_at, max(end_date) AS ended_at, count(DISTINCT dag_id) AS dags,
           count(DISTINCT dag_id) FILTER (WHERE state IN ('failed', 'upstream_failed')) AS failed_dags,
           count(*) FILTER (WHERE state = 'up_for_retry') AS retries,
           count(*) FILTER (WHERE state = 'running') AS running
    FROM attempts GROUP BY run_id
),
pulls AS (
    SELECT run_id, count(DISTINCT symbol) AS symbols,
           count(DISTINCT symbol) - count(DISTINCT symbol) FILTER (WHERE outcome = 'ok') AS missed_symbols
    FROM requests GROUP BY run_id
),
runs AS (SELECT run_id FROM tasks UNION SELECT run_id FROM pulls)
SELECT r.run_id, t.started_at, t.ended_at, coalesce(t.dags, 0) AS dags, coalesce(t.failed_dags, 0) AS failed_dags,
       coalesce(t.retries, 0) AS retries, coalesce(p.symbols, 0) AS symbols, coalesce(p.missed_symbols, 0) AS missed_symbols,
       CASE WHEN t.failed_dags > 0 OR p.missed_symbols > 0 THEN 'failed' WHEN t.running > 0 THEN 'running' ELSE 'success' END AS status
FROM runs r
LEFT JOIN tasks t ON t.run_id IS NOT DISTINCT FROM r.run_id
LEFT JOIN pulls p ON p.run_id IS NOT DISTINCT FROM r.run_id"""
