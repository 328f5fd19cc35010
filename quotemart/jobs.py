"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds one parquet dataset per table (``daily_prices_raw``,
``api_responses``, ``seed_companies``, ``fetch_log``, ``task_runs``). Every
job returns a DataFrame. Jobs that publish tables write them under a fresh
run folder inside the session's ``spark.checkpoint.dir`` and return what
they wrote, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators.reshape import nullcheck_table
from quotemart.plans import analytics, archive, checks, landing, monitoring, pulls, refresh, reports, risk, staging, star
from quotemart.sources import storage
from quotemart.sources.tables import FETCH_LOG, RESPONSES, Tables, table_path
from quotemart.streaming import jobs as streams

# Upsert demonstration: raw rows landed before this time form the first run.
UPSERT_CUTOFF = "2026-07-01 00:00:00"


def _stg(t: Tables) -> DataFrame:
    return staging.stg_daily_prices(t.raw)


def _written_stg(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Staging read back from files, for jobs that use it more than once."""
    return storage.overwrite_table(_stg(Tables(spark, base_dir)), f"{storage.new_run_dir(spark, job)}/stg_daily_prices")


def _fact(t: Tables) -> DataFrame:
    return star.fact_daily_prices(_stg(t), star.dim_company(t.seed))


def _moving_averages(t: Tables) -> DataFrame:
    return analytics.analytics_moving_averages(_fact(t))


# Staging and the star schema.


def stg_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "stg_daily_prices")
    stg = storage.overwrite_table(_stg(Tables(spark, base_dir)), f"{out}/stg_daily_prices")
    stg.createOrReplaceTempView(refresh.STAGING_VIEW)
    return stg


def dim_company(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "dim_company")
    return storage.overwrite_table(star.dim_company(Tables(spark, base_dir).seed), f"{out}/dim_company")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "dim_date")
    return storage.overwrite_table(star.dim_date(_stg(Tables(spark, base_dir))), f"{out}/dim_date")


def fact_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "fact_daily_prices")
    path = f"{out}/fact_daily_prices"
    refresh.write_fact(_fact(Tables(spark, base_dir)), path)
    return storage.read_partitioned(spark, path, star.FACT_COLUMNS)


def analytics_moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "analytics_moving_averages")
    return storage.overwrite_table(_moving_averages(Tables(spark, base_dir)), f"{out}/analytics_moving_averages")


def analytics_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "analytics_volatility")
    fact = storage.overwrite_table(_fact(t), f"{out}/fact")  # read twice below
    table = analytics.analytics_volatility(fact, star.dim_company(t.seed))
    return storage.overwrite_table(table, f"{out}/analytics_volatility")


def analytics_sector_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "analytics_sector_performance")
    table = analytics.analytics_sector_performance(_fact(t), star.dim_company(t.seed))
    return storage.overwrite_table(table, f"{out}/analytics_sector_performance")


# Build and refresh jobs.


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return refresh.full_refresh(spark, t.raw, t.seed, storage.new_run_dir(spark, "full_refresh"))


def fact_incremental_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "fact_incremental_upsert")
    return refresh.fact_incremental_upsert(spark, t.raw, t.seed, UPSERT_CUTOFF, out)


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "incremental_refresh")
    return refresh.incremental_refresh(spark, t.raw, t.responses, t.seed, out, batch_id="daily", fail_on_error=False)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return refresh.quality_report_job(
        spark, t.raw, t.seed, storage.new_run_dir(spark, "quality_report"), fail_on_error=False
    )


# Landing.


def screen_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.screen_payloads(Tables(spark, base_dir).responses)


def land_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "land_payloads")
    table = f"{out}/daily_prices_raw"
    landing.land_payloads(
        Tables(spark, base_dir).responses, table, f"{out}/rejects", "batch", fail_on_reject=False
    )
    return spark.read.parquet(table).select(*landing.LANDED_COLUMNS)


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.ingest_summary(Tables(spark, base_dir).responses)


def union_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return landing.union_landing(t.raw, t.responses)


def landing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return landing.landing_reconciliation(t.fetch_log, t.raw, t.responses)


def landing_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one table per year of landing to the current database; return all of them as one table."""
    archive.write_landing_archives(spark, Tables(spark, base_dir).raw, f"{storage.new_run_dir(spark, 'landing_archive')}/tables")
    return archive.read_landing_archives(spark)


def batch_price_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the waiting responses that agree with the stored bars, write the held ones to a table, return the verdicts."""
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "batch_price_gate")
    verdicts = storage.overwrite_table(pulls.batch_price_gate(t.responses, _stg(t)), f"{out}/verdicts")
    held = verdicts.where(F.col("status") == pulls.HELD).select("file_path")
    storage.overwrite_table(t.responses.join(held, "file_path", "left_semi"), f"{out}/held")
    rest = t.responses.join(held, "file_path", "left_anti")
    landing.land_payloads(rest, f"{out}/daily_prices_raw", f"{out}/rejects", "batch", fail_on_reject=False)
    return verdicts


def landing_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one merged response per symbol to a table of its own; the landing table stays as it is."""
    out = storage.new_run_dir(spark, "landing_snapshot")
    return storage.overwrite_table(pulls.landing_snapshot(Tables(spark, base_dir).raw), f"{out}/landing_snapshot")


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    days = storage.overwrite_table(pulls.response_days(t.raw), f"{storage.new_run_dir(spark, 'backfill_plan')}/response_days")
    return pulls.backfill_plan(days, t.seed)


# Streaming.


def _stream_of(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table as a file stream, whether it is one file or a folder of files."""
    table = Tables(spark, base_dir).read(name)
    file_name = f"{name}.parquet"
    if all(path.endswith(f"/{file_name}") for path in table.inputFiles()):
        return streams.file_stream(spark, base_dir, table.schema, pattern=file_name)
    return streams.file_stream(spark, table_path(base_dir, name), table.schema)


def streaming_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "streaming_landing")
    table = f"{out}/daily_prices_raw"
    streams.streaming_landing(_stream_of(spark, base_dir, RESPONSES), table, f"{out}/rejects", f"{out}/checkpoint")
    return spark.read.parquet(table).select(*landing.LANDED_COLUMNS)


def streaming_fact_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "streaming_fact_refresh")
    store = streams.streaming_fact_refresh(
        spark, t.raw, _stream_of(spark, base_dir, RESPONSES), t.seed, out, f"{out}/checkpoint"
    )
    return store.read()


def streaming_fetch_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    out = storage.new_run_dir(spark, "streaming_fetch_monitor")
    table = f"{out}/hourly_requests"
    streams.streaming_fetch_monitor(_stream_of(spark, base_dir, FETCH_LOG), table, f"{out}/checkpoint")
    return spark.read.parquet(table)


# Audits of the landed bars.


def bar_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.bar_restatements(Tables(spark, base_dir).raw)


def bar_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.bar_versions(Tables(spark, base_dir).raw)


def landing_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.landing_lag(Tables(spark, base_dir).raw)


def payload_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.payload_coverage(Tables(spark, base_dir).raw)


def top_symbols_by_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_symbols_by_pulls(Tables(spark, base_dir).raw)


# Reports.


def volume_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.volume_spikes(_fact(Tables(spark, base_dir)))


def sma_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sma_crossovers(_moving_averages(Tables(spark, base_dir)))


def signal_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.signal_trades(reports.sma_crossovers(_moving_averages(Tables(spark, base_dir))))


def sector_weighted_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.sector_weighted_portfolio(reports.close_to_close_returns(_stg(t)), star.dim_company(t.seed))


def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.drawdown_episodes(_stg(Tables(spark, base_dir)))


def correlated_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    closes = _stg(Tables(spark, base_dir)).select("symbol", "trade_date", "close_price")
    closes = storage.overwrite_table(closes, f"{storage.new_run_dir(spark, 'correlated_peers')}/closes")  # symbols are counted first
    return risk.correlated_peers(reports.close_to_close_returns(closes))


def minimum_variance_sectors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return risk.minimum_variance_sectors(reports.close_to_close_returns(_stg(t)), star.dim_company(t.seed))


def stock_screener(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact, the analytics tables and the screener over them."""
    t = Tables(spark, base_dir)
    out, companies = storage.new_run_dir(spark, "stock_screener"), star.dim_company(t.seed)
    fact = storage.overwrite_table(_fact(t), f"{out}/fact")
    tables = refresh.build_analytics(fact, companies, out)
    table = reports.stock_screener(companies, *tables.values(), analytics.volume_spikes(fact))
    return storage.overwrite_table(table, f"{out}/stock_screener")


def sector_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.sector_breadth(_moving_averages(t), star.dim_company(t.seed))


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.latest_prices(_fact(t), star.dim_company(t.seed))


def overnight_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overnight_gaps(_fact(Tables(spark, base_dir)))


def monthly_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_ohlcv(_stg(Tables(spark, base_dir)))


def missing_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_trading_days(_written_stg(spark, base_dir, "missing_trading_days"))


def close_to_close_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.close_to_close_returns(_stg(Tables(spark, base_dir)))


def stale_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.stale_bars(_stg(t), t.raw)


def sector_rotation_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.sector_rotation_weekly(analytics.analytics_sector_performance(_fact(t), star.dim_company(t.seed)))


def top_movers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_movers_daily(_fact(Tables(spark, base_dir)))


def return_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.return_histogram(_fact(Tables(spark, base_dir)))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.approx_return_quantiles(_fact(t), star.dim_company(t.seed))


def typical_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.typical_price(_stg(Tables(spark, base_dir)))


def unpivot_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unpivot_prices(_fact(Tables(spark, base_dir)))


def star_fact_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.star_fact_columns(_fact(Tables(spark, base_dir)))


def symbols_without_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.symbols_without_company(_fact(Tables(spark, base_dir)))


def date_spine_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.date_spine_days(_stg(Tables(spark, base_dir)))


def nullcheck_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    return nullcheck_table(Tables(spark, base_dir).seed)


def bar_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantined and the clean bars; return the quarantined ones."""
    out = storage.new_run_dir(spark, "bar_validation")
    validated = reports.validate_bars(_stg(Tables(spark, base_dir)))
    checked = storage.overwrite_table(validated, f"{out}/validated_bars")
    clean = checked.where("reason IS NULL").drop("reason")
    storage.overwrite_table(clean, f"{out}/clean_bars")
    quarantined = checked.where("reason IS NOT NULL").select("price_id", "symbol", "trade_date", "reason")
    return storage.overwrite_table(quarantined, f"{out}/quarantined_bars")


# Request log and scheduler monitoring.


def deduplicate_fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.deduplicate_fetch_log(Tables(spark, base_dir).fetch_log)


def final_attempt_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.final_attempt_per_run(Tables(spark, base_dir).fetch_log)


def fetch_outcomes_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.fetch_outcomes_pivot(Tables(spark, base_dir).fetch_log)


def url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.url_parts(Tables(spark, base_dir).fetch_log)


def requests_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.requests_by_host(Tables(spark, base_dir).fetch_log)


def unexpected_http_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.unexpected_http_statuses(Tables(spark, base_dir).fetch_log)


def log_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = storage.new_run_dir(spark, "log_quality_report")
    return refresh.log_quality_job(spark, t.fetch_log, t.task_runs, t.seed, out, fail_on_error=False)


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monitoring.run_report(t.task_runs, t.fetch_log)


def api_key_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.api_key_usage(Tables(spark, base_dir).fetch_log)


def fetch_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.fetch_failure_rates(Tables(spark, base_dir).fetch_log)


def approx_distinct_symbols_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.approx_distinct_symbols_per_day(Tables(spark, base_dir).fetch_log)


def task_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.task_reliability(Tables(spark, base_dir).task_runs)


def haversine_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.haversine_distance(monitoring.stand_in_points(Tables(spark, base_dir).fetch_log))


# Data checks.


def check_not_null_raw_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_null_raw_symbol(Tables(spark, base_dir).raw)


def check_unique_request_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_unique_request_id(Tables(spark, base_dir).fetch_log)


def check_relationships_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return checks.check_relationships_symbol(t.fetch_log, t.seed)


def check_accepted_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_accepted_outcomes(Tables(spark, base_dir).fetch_log)


def check_relationships_where_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return checks.check_relationships_where_bars(_stg(t), t.seed)


def check_unique_run_attempt(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_unique_run_attempt(Tables(spark, base_dir).fetch_log)


def check_accepted_range_daily_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_accepted_range_daily_range(_fact(Tables(spark, base_dir)))


def check_not_accepted_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_accepted_cap(Tables(spark, base_dir).seed)


def check_expression_bar_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_expression_bar_bounds(_stg(Tables(spark, base_dir)))


def check_at_least_one_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_at_least_one_volume(_stg(Tables(spark, base_dir)))


def check_not_constant_close(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_constant_close(_stg(Tables(spark, base_dir)))


def check_not_empty_sub_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_empty_sub_industry(Tables(spark, base_dir).seed)


def check_not_null_proportion_record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_null_proportion_record_count(Tables(spark, base_dir).fetch_log)


def check_sequential_try_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_sequential_try_number(Tables(spark, base_dir).task_runs)


def check_exclusive_task_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_exclusive_task_runs(Tables(spark, base_dir).task_runs)


def check_equal_rowcount_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stg = _stg(t)
    return checks.check_equal_rowcount_bars(stg, star.fact_daily_prices(stg, star.dim_company(t.seed)))


def check_fewer_rows_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stg = _written_stg(spark, base_dir, "check_fewer_rows_dates")
    fact = star.fact_daily_prices(stg, star.dim_company(t.seed))
    return checks.check_fewer_rows_dates(star.dim_date(stg), fact)


def check_cardinality_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return checks.check_cardinality_symbols(t.raw, t.fetch_log)


def check_equality_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    incremental = fact_incremental_upsert(spark, base_dir)
    return checks.check_equality_incremental(incremental, _fact(t))


def check_recency_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_recency_symbols(Tables(spark, base_dir).raw)
