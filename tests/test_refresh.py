"""Incremental maintenance: upserts, landing batches and streams end equal to full builds."""

import tempfile

from pyspark.sql import functions as F

from quotemart import jobs
from quotemart.plans import landing, staging, star
from quotemart.plans.refresh import FactStore
from quotemart.sources import storage
from quotemart.sources.tables import RAW_COLUMNS, Tables
from quotemart.streaming import jobs as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_upsert_equals_full_build_and_replay_is_noop(spark, sample_dir):
    t = Tables(spark, sample_dir)
    assert jobs.check_equality_incremental(spark, sample_dir).count() == 0
    out = storage.new_run_dir(spark, "upsert-test")
    companies = star.dim_company(t.seed)
    store = FactStore(spark, f"{out}/fact")
    full = star.fact_daily_prices(staging.stg_daily_prices(t.raw), companies)
    early = t.raw.where(F.col("ingestion_date") < F.lit("2026-07-01").cast("timestamp_ntz"))
    store.upsert(star.fact_daily_prices(staging.stg_daily_prices(early), companies))
    assert store.upsert(full) > 0
    before = store.read().collect()
    assert store.upsert(full) == 0
    assert sorted(store.read().collect()) == sorted(before)
    assert _same(store.read(), full)


def test_land_payloads_replay_replaces_its_batch(spark, sample_dir):
    responses = Tables(spark, sample_dir).responses
    out = storage.new_run_dir(spark, "landing-test")
    first = landing.land_payloads(responses, f"{out}/raw", f"{out}/rejects", "b1", fail_on_reject=False)
    landing.land_payloads(responses, f"{out}/raw", f"{out}/rejects", "b1", fail_on_reject=False)
    assert spark.read.parquet(f"{out}/raw").count() == first.landed
    assert first.landed + first.rejected == responses.count()


def test_land_payloads_fails_only_after_commit(spark, sample_dir):
    responses = Tables(spark, sample_dir).responses
    out = storage.new_run_dir(spark, "landing-fail-test")
    screened = landing.screen_payloads(responses)
    rejected = screened.where("status = 'rejected'").count()
    try:
        landing.land_payloads(responses, f"{out}/raw", f"{out}/rejects", "b1")
        failed = False
    except landing.LandingRejected:
        failed = True
    assert failed == (rejected > 0)
    assert spark.read.parquet(f"{out}/raw").count() == screened.where("status = 'accepted'").count()


def _split_responses(spark, sample_dir, parts, seed):
    folder = tempfile.mkdtemp(prefix="responses-")
    responses = Tables(spark, sample_dir).responses
    responses.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(folder)
    return folder, responses.schema


def test_streaming_fact_refresh_is_order_independent(spark, sample_dir):
    t = Tables(spark, sample_dir)
    landed = jobs.land_payloads(spark, sample_dir)
    expected = star.fact_daily_prices(
        staging.stg_daily_prices(t.raw.unionByName(landed.select(*RAW_COLUMNS))), star.dim_company(t.seed)
    )
    for parts, seed in ((3, 1), (2, 7)):
        folder, schema = _split_responses(spark, sample_dir, parts, seed)
        out = storage.new_run_dir(spark, "stream-test")
        stream = streams.file_stream(spark, folder, schema, max_files_per_trigger=1)
        store = streams.streaming_fact_refresh(spark, t.raw, stream, t.seed, out, f"{out}/checkpoint")
        assert _same(store.read(), expected)


def test_streaming_landing_restart_lands_each_file_once(spark, sample_dir):
    folder, schema = _split_responses(spark, sample_dir, 3, 3)
    out = storage.new_run_dir(spark, "stream-landing-test")
    for _ in range(2):
        stream = streams.file_stream(spark, folder, schema, max_files_per_trigger=1)
        streams.streaming_landing(stream, f"{out}/raw", f"{out}/rejects", f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/raw").select(*landing.LANDED_COLUMNS)
    assert _same(got, jobs.land_payloads(spark, sample_dir))


def test_streaming_fetch_monitor_matches_batch_counts(spark, sample_dir):
    got = jobs.streaming_fetch_monitor(spark, sample_dir)
    fetch_log = Tables(spark, sample_dir).fetch_log
    assert _same(got, streams.hourly_request_counts(fetch_log))
    assert got.agg(F.sum("requests")).first()[0] == fetch_log.select("request_id").distinct().count()


def test_full_refresh_counts_match_the_jobs(spark, sample_dir):
    counts = {r.table_name: r.row_count for r in jobs.full_refresh(spark, sample_dir).collect()}
    assert counts["stg_daily_prices"] == jobs.stg_daily_prices(spark, sample_dir).count()
    assert counts["dim_date"] == jobs.dim_date(spark, sample_dir).count()
    assert counts["fact_daily_prices"] == counts["analytics_moving_averages"] == counts["analytics_volatility"]
    assert len(counts) == 7


def test_incremental_refresh_lands_batch_and_keeps_late_files_out(spark, sample_dir):
    t = Tables(spark, sample_dir)
    fact = jobs.incremental_refresh(spark, sample_dir)
    stored_max = star.fact_daily_prices(staging.stg_daily_prices(t.raw), star.dim_company(t.seed)).agg(
        F.max("loaded_at")
    ).first()[0]
    landed = jobs.land_payloads(spark, sample_dir)
    fresh = landed.where(F.col("ingestion_date") > F.lit(stored_max))
    expected = star.fact_daily_prices(
        staging.stg_daily_prices(t.raw.unionByName(fresh.select(*RAW_COLUMNS))), star.dim_company(t.seed)
    )
    assert _same(fact, expected)
