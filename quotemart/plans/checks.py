"""The project's data checks on landed, reference and built tables.

Each function applies one generic check from ``quotemart.operators.quality``
with the project's parameters and returns what fails. ``quality_report``
runs the core suite over published tables and grades each check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemart.operators import quality as q
from quotemart.plans import star

# Request outcomes the poller may log.
ACCEPTED_OUTCOMES = (
    "ok",
    "note",
    "information",
    "error_message",
    "missing_series",
    "unreadable",
    "timeout",
    "http_error",
)
# Market-cap categories that must not appear in the company list.
FORBIDDEN_CAPS = ("", "Unknown")
# Landing recency: reference time and allowed age in days.
RECENCY_AS_OF = "2027-01-08 00:00:00"
RECENCY_DAYS = 30
# Share of logged requests per symbol that must carry a record count.
RECORD_COUNT_SHARE = (0.5, 1.0)


def check_not_null_raw_symbol(raw: DataFrame) -> DataFrame:
    return q.check_not_null(raw, "symbol")


def check_unique_request_id(fetch_log: DataFrame) -> DataFrame:
    return q.check_unique(fetch_log, "request_id")


def check_relationships_symbol(fetch_log: DataFrame, seed: DataFrame) -> DataFrame:
    return q.check_relationships(fetch_log, "symbol", seed, "symbol")


def check_accepted_outcomes(fetch_log: DataFrame) -> DataFrame:
    return q.check_accepted_values(fetch_log, "outcome", ACCEPTED_OUTCOMES)


def check_relationships_where_bars(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Traded bars (volume > 0) whose symbol has no company with a known sector."""
    return q.check_relationships_where(
        stg, "symbol", seed, "symbol", from_condition="volume > 0", to_condition="sector IS NOT NULL"
    )


def check_unique_run_attempt(fetch_log: DataFrame) -> DataFrame:
    return q.check_unique_combination(fetch_log, ["run_id", "symbol", "attempt"])


def check_accepted_range_daily_range(fact: DataFrame) -> DataFrame:
    return q.check_accepted_range(fact, "daily_range", min_value=0).select(
        "price_id", "symbol", "trade_date", "high_price", "low_price", "daily_range"
    )


def check_not_accepted_cap(seed: DataFrame) -> DataFrame:
    return q.check_not_accepted_values(seed, "market_cap_category", FORBIDDEN_CAPS)


def check_expression_bar_bounds(stg: DataFrame) -> DataFrame:
    return q.check_expression(stg, "low_price <= close_price AND close_price <= high_price")


def check_at_least_one_volume(stg: DataFrame) -> DataFrame:
    return q.check_at_least_one(stg, "volume", group_by="symbol")


def check_not_constant_close(stg: DataFrame) -> DataFrame:
    return q.check_not_constant(stg, "close_price", group_by="symbol", count_name="distinct_closes")


def check_not_empty_sub_industry(seed: DataFrame) -> DataFrame:
    return q.check_not_empty_string(seed, "sub_industry")


def check_not_null_proportion_record_count(fetch_log: DataFrame) -> DataFrame:
    lo, hi = RECORD_COUNT_SHARE
    return q.check_not_null_proportion(fetch_log, "record_count", lo, hi, group_by="symbol")


def check_sequential_try_number(task_runs: DataFrame) -> DataFrame:
    return q.check_sequential_values(
        task_runs, "try_number", group_by=["dag_id", "task_id", "run_id"]
    ).select("task_run_id", "dag_id", "task_id", "run_id", "try_number", "previous_try_number")


def check_exclusive_task_runs(task_runs: DataFrame) -> DataFrame:
    return q.check_exclusive_ranges(
        task_runs, "start_date", "end_date", partition_by=["dag_id", "task_id"]
    ).select("task_run_id", "dag_id", "task_id", "start_date", "end_date", "next_start_date")


def check_equal_rowcount_bars(stg: DataFrame, fact: DataFrame) -> DataFrame:
    return q.check_equal_rowcount(stg, fact, group_by="symbol")


def check_fewer_rows_dates(dates: DataFrame, fact: DataFrame) -> DataFrame:
    return q.check_fewer_rows_than(dates, fact)


def check_cardinality_symbols(raw: DataFrame, fetch_log: DataFrame) -> DataFrame:
    return q.check_cardinality_equality(raw, "symbol", fetch_log, "symbol")


def check_equality_incremental(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """All columns are compared; those that follow from others needn't be shuffled for it."""
    differing = q.check_equality(star.pack_fact(incremental), star.pack_fact(rebuilt))
    return star.unpack_fact(differing).select("which_diff", *star.FACT_COLUMNS)


def check_recency_symbols(raw: DataFrame, as_of: str = RECENCY_AS_OF) -> DataFrame:
    return q.check_recency(raw, "ingestion_date", "day", RECENCY_DAYS, as_of=as_of, group_by="symbol")


# Checks graded 'warn' instead of 'error' in the quality report.
WARN_ONLY = ("relationships_date_key_fact_daily_prices",)


def quality_report(
    raw: DataFrame, companies: DataFrame, dates: DataFrame, fact: DataFrame
) -> DataFrame:
    """The project's twelve checks over published tables, graded.

    Names are ``<test>_<column>_<table>``; failures count NULL rows for
    not_null, repeated non-NULL values for unique and orphan child rows for
    relationships. Each table's checks are counted in one pass, so the fact is
    read once.
    """
    check = q.CountedCheck
    summaries = [
        q.count_together(raw, [check("not_null_symbol_daily_prices_raw", "not_null", "symbol")]),
        q.count_together(
            companies,
            [
                check("unique_company_key_dim_company", "unique", "company_key"),
                check("not_null_company_key_dim_company", "not_null", "company_key"),
                check("unique_symbol_dim_company", "unique", "symbol"),
                check("not_null_symbol_dim_company", "not_null", "symbol"),
            ],
        ),
        q.count_together(
            dates,
            [check("unique_date_key_dim_date", "unique", "date_key"), check("not_null_date_key_dim_date", "not_null", "date_key")],
        ),
        q.count_together(
            fact,
            [
                check("unique_price_id_fact_daily_prices", "unique", "price_id"),
                check("not_null_price_id_fact_daily_prices", "not_null", "price_id"),
                check("not_null_close_price_fact_daily_prices", "not_null", "close_price"),
                check(
                    "relationships_company_key_fact_daily_prices",
                    "relationships",
                    "company_key",
                    "company_key IS NOT NULL",
                    companies.select("company_key"),
                ),
                check("relationships_date_key_fact_daily_prices", "relationships", "date_key", "date_key IS NOT NULL", dates.select("date_key")),
            ],
        ),
    ]
    return q.grade(summaries, {name: "warn" for name in WARN_ONLY})


# Conditions on the failures of each check of the request log and the task runs: (warning, error).
LOG_THRESHOLDS = {
    "not_null_http_status_fetch_log": ("failures > 0", "failures > 100"),
    "unique_request_id_fetch_log": ("failures > 0", "failures > 1000"),
    "relationships_symbol_fetch_log": ("failures > 0", "failures > 100"),
    "not_null_duration_task_runs": ("failures > 0", "failures > 0"),
    "row_count_fetch_log": ("failures < 100", "failures < 1"),
}


def log_quality_report(fetch_log: DataFrame, task_runs: DataFrame, seed: DataFrame) -> DataFrame:
    """Five checks of the request log and the scheduler's runs: check_name, failures and status.

    Each looks at some rows only, such as the requests that were answered, and
    has its own thresholds (``LOG_THRESHOLDS``). The failures of the row count
    are the rows themselves: too few of them mean that the poller stands still.
    """
    check = q.CountedCheck
    answered = "outcome = 'ok'"
    summaries = [
        q.count_together(
            fetch_log,
            [
                check("not_null_http_status_fetch_log", "not_null", "http_status", "outcome <> 'timeout'"),
                check("unique_request_id_fetch_log", "unique", "request_id"),
                check("relationships_symbol_fetch_log", "relationships", "symbol", answered, seed.select("symbol")),
                check("row_count_fetch_log", "row_count", where=answered),
            ],
        ),
        q.count_together(task_runs, [check("not_null_duration_task_runs", "not_null", "duration", "state = 'success'")]),
    ]
    warn_if, error_if = ({name: both[i] for name, both in LOG_THRESHOLDS.items()} for i in (0, 1))
    return q.grade(summaries, warn_if=warn_if, error_if=error_if).drop("severity")


class QualityCheckFailed(RuntimeError):
    """Raised when a graded report holds an 'error' status."""


def raise_on_error(report: DataFrame) -> None:
    """Fail the job when any check of a written report has status 'error'."""
    errors = report.where("status = 'error'").select("check_name", "failures").collect()
    if errors:
        listed = ", ".join(f"{r.check_name} ({r.failures})" for r in errors)
        raise QualityCheckFailed(f"quality checks failed: {listed}")


# Reference SQL (DuckDB) of the checks.
def _star_sql(body: str) -> str:
    from quotemart.plans.star import STAR_CTES

    return f"{STAR_CTES}\n{body}"


CHECK_NOT_NULL_RAW_SYMBOL_SQL = "SELECT * FROM daily_prices_raw WHERE symbol IS NULL"
CHECK_UNIQUE_REQUEST_ID_SQL = """
SELECT request_id, count(*) AS n_records FROM fetch_log
WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1"""
CHECK_RELATIONSHIPS_SYMBOL_SQL = """
SELECT f.symbol AS from_field FROM fetch_log f
WHERE f.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seed_companies s WHERE s.symbol = f.symbol)"""
CHECK_ACCEPTED_OUTCOMES_SQL = f"""
SELECT outcome AS value_field, count(*) AS n_records FROM fetch_log
WHERE outcome IS NOT NULL AND outcome NOT IN ({", ".join(repr(v) for v in ACCEPTED_OUTCOMES)})
GROUP BY outcome"""
CHECK_RELATIONSHIPS_WHERE_BARS_SQL = _star_sql("""
SELECT s.symbol AS id, CAST(NULL AS VARCHAR) AS right_id FROM stg s
WHERE s.volume > 0 AND s.symbol IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM seed_companies c WHERE c.sector IS NOT NULL AND c.symbol = s.symbol)""")
CHECK_UNIQUE_RUN_ATTEMPT_SQL = """
SELECT run_id, symbol, attempt, count(*) AS n_records FROM fetch_log
GROUP BY run_id, symbol, attempt HAVING count(*) > 1"""
CHECK_ACCEPTED_RANGE_DAILY_RANGE_SQL = _star_sql("""
SELECT price_id, symbol, trade_date, high_price, low_price, daily_range FROM fact WHERE daily_range < 0""")
CHECK_NOT_ACCEPTED_CAP_SQL = """
SELECT DISTINCT market_cap_category AS value_field FROM seed_companies
WHERE market_cap_category IN ('', 'Unknown')"""
CHECK_EXPRESSION_BAR_BOUNDS_SQL = _star_sql("""
SELECT * FROM stg WHERE NOT (low_price <= close_price AND close_price <= high_price)""")
CHECK_AT_LEAST_ONE_VOLUME_SQL = _star_sql("""
SELECT symbol, count(volume) AS volume_count FROM stg GROUP BY symbol HAVING count(volume) = 0""")
CHECK_NOT_CONSTANT_CLOSE_SQL = _star_sql("""
SELECT symbol, count(DISTINCT close_price) AS distinct_closes FROM stg
GROUP BY symbol HAVING count(DISTINCT close_price) = 1""")
CHECK_NOT_EMPTY_SUB_INDUSTRY_SQL = """
SELECT * FROM seed_companies WHERE trim(sub_industry, ' ') = ''"""
CHECK_NOT_NULL_PROPORTION_RECORD_COUNT_SQL = """
SELECT symbol, CAST(count(record_count) AS DOUBLE) / count(*) AS not_null_proportion FROM fetch_log
GROUP BY symbol HAVING NOT (CAST(count(record_count) AS DOUBLE) / count(*) BETWEEN 0.5 AND 1)"""
CHECK_SEQUENTIAL_TRY_NUMBER_SQL = """
SELECT task_run_id, dag_id, task_id, run_id, try_number, previous_try_number FROM (
    SELECT *, lag(try_number) OVER (PARTITION BY dag_id, task_id, run_id ORDER BY try_number)
        AS previous_try_number
    FROM task_runs)
WHERE previous_try_number IS NOT NULL AND try_number <> previous_try_number + 1"""
CHECK_EXCLUSIVE_TASK_RUNS_SQL = """
WITH bounded AS (
    SELECT task_run_id, dag_id, task_id, start_date, end_date,
           lead(start_date) OVER (PARTITION BY dag_id, task_id ORDER BY start_date, end_date)
               AS next_start_date
    FROM task_runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT * FROM bounded
WHERE start_date >= end_date OR (next_start_date IS NOT NULL AND end_date > next_start_date)
UNION ALL
SELECT task_run_id, dag_id, task_id, start_date, end_date, CAST(NULL AS TIMESTAMP) FROM task_runs
WHERE start_date IS NULL OR end_date IS NULL"""
CHECK_EQUAL_ROWCOUNT_BARS_SQL = _star_sql("""
, a AS (SELECT symbol, count(*) AS count_a FROM stg GROUP BY symbol),
b AS (SELECT symbol, count(*) AS count_b FROM fact GROUP BY symbol)
SELECT coalesce(a.symbol, b.symbol) AS symbol, count_a, count_b, abs(count_a - count_b) AS diff_count
FROM a FULL OUTER JOIN b ON a.symbol = b.symbol""").replace("\n, a AS", ",\na AS")
CHECK_FEWER_ROWS_DATES_SQL = _star_sql("""
SELECT count_a, count_b,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END
           AS row_count_delta
FROM (SELECT count(*) AS count_a FROM dim_date), (SELECT count(*) AS count_b FROM fact)""")
CHECK_CARDINALITY_SYMBOLS_SQL = """
WITH a AS (SELECT symbol AS value, count(*) AS num_rows FROM daily_prices_raw GROUP BY symbol),
b AS (SELECT symbol AS value, count(*) AS num_rows FROM fetch_log GROUP BY symbol)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)"""
CHECK_RECENCY_SYMBOLS_SQL = f"""
SELECT symbol, max(ingestion_date) AS most_recent,
       TIMESTAMP '{RECENCY_AS_OF}' - INTERVAL {RECENCY_DAYS} DAY AS threshold
FROM daily_prices_raw GROUP BY symbol
HAVING max(ingestion_date) < TIMESTAMP '{RECENCY_AS_OF}' - INTERVAL {RECENCY_DAYS} DAY"""
QUALITY_REPORT_SQL = _star_sql("""
, counts AS (
    SELECT 'not_null_symbol_daily_prices_raw' AS check_name,
           (SELECT count(*) FROM daily_prices_raw WHERE symbol IS NULL) AS failures
    UNION ALL SELECT 'unique_company_key_dim_company', (SELECT count(*) FROM (
        SELECT company_key FROM dim_company WHERE company_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_company_key_dim_company', (SELECT count(*) FROM dim_company WHERE company_key IS NULL)
    UNION ALL SELECT 'unique_symbol_dim_company', (SELECT count(*) FROM (
        SELECT symbol FROM dim_company WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_symbol_dim_company', (SELECT count(*) FROM dim_company WHERE symbol IS NULL)
    UNION ALL SELECT 'unique_date_key_dim_date', (SELECT count(*) FROM (
        SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_date_key_dim_date', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
    UNION ALL SELECT 'unique_price_id_fact_daily_prices', (SELECT count(*) FROM (
        SELECT price_id FROM fact WHERE price_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_price_id_fact_daily_prices', (SELECT count(*) FROM fact WHERE price_id IS NULL)
    UNION ALL SELECT 'not_null_close_price_fact_daily_prices', (SELECT count(*) FROM fact WHERE close_price IS NULL)
    UNION ALL SELECT 'relationships_company_key_fact_daily_prices', (SELECT count(*) FROM fact f
        WHERE f.company_key IS NOT NULL AND f.company_key NOT IN (SELECT company_key FROM dim_company WHERE company_key IS NOT NULL))
    UNION ALL SELECT 'relationships_date_key_fact_daily_prices', (SELECT count(*) FROM fact f
        WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL))
)
SELECT check_name, failures,
       CASE WHEN check_name = 'relationships_date_key_fact_daily_prices' THEN 'warn' ELSE 'error' END AS severity,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN check_name = 'relationships_date_key_fact_daily_prices' THEN 'warn' ELSE 'error' END AS status
FROM counts""").replace("\n, counts AS", ",\ncounts AS")
LOG_QUALITY_REPORT_SQL = """
WITH counts AS (
    SELECT 'not_null_http_status_fetch_log' AS check_name, 0 AS warn_above, 100 AS error_above,
           (SELECT count(*) FROM fetch_log WHERE outcome <> 'timeout' AND http_status IS NULL) AS failures
    UNION ALL SELECT 'unique_request_id_fetch_log', 0, 1000, (SELECT count(*) FROM (
        SELECT request_id FROM fetch_log WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'relationships_symbol_fetch_log', 0, 100, (SELECT count(*) FROM fetch_log f
        WHERE f.outcome = 'ok' AND NOT EXISTS (SELECT 1 FROM seed_companies s WHERE s.symbol = f.symbol))
    UNION ALL SELECT 'not_null_duration_task_runs', 0, 0, (SELECT count(*) FROM task_runs WHERE state = 'success' AND duration IS NULL)
)
SELECT check_name, failures,
       CASE WHEN failures > error_above THEN 'error' WHEN failures > warn_above THEN 'warn' ELSE 'pass' END AS status
FROM counts
UNION ALL
SELECT 'row_count_fetch_log', count(*), CASE WHEN count(*) < 1 THEN 'error' WHEN count(*) < 100 THEN 'warn' ELSE 'pass' END
FROM fetch_log WHERE outcome = 'ok'"""
