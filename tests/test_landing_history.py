"""What became of requests and responses: reconciliation, versions of bars, archives. All rows are made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quotemart import jobs
from quotemart.operators.intervals import summarise_answers
from quotemart.operators.tables import exactly, matching_tables
from quotemart.plans import archive, landing, staging, star
from quotemart.plans.refresh import FactStore
from quotemart.sources import storage
from quotemart.sources.tables import Tables
from quotemart.streaming import jobs as streams


def _at(text: str) -> datetime:
    return datetime.fromisoformat(f"2026-01-05 {text}")


def _rows_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_requests_meet_answers_at_both_ends_of_the_window(spark):
    asked = [(1, "A", "10:00:00"), (2, "A", "10:00:30"), (3, "A", "10:01:00.5"), (4, "B", "10:00:00"), (5, None, "10:00:00"), (6, "C", "10:00:00"), (7, "A", None)]
    log = spark.createDataFrame([(i, s, t and _at(t), "ok") for i, s, t in [*asked, asked[0]]], "request_id long, symbol string, requested_at timestamp_ntz, outcome string")
    landed = [("A", "10:00:30"), ("A", "10:00:30"), ("A", "10:01:30.500001"), (None, "10:00:01"), ("b", "10:00:01"), ("C", "09:59:59.999999")]
    raw = spark.createDataFrame([(s, _at(t), "{}") for s, t in landed], "symbol string, ingestion_date timestamp_ntz, api_response string")
    saved = [("A", "10:00:01"), ("A", "10:01:30.5"), ("C", "10:00:30"), ("C", "10:00:10")]
    responses = spark.createDataFrame([(f"landing/d/{s}_full_1_1.json", _at(t), "no json") for s, t in saved], "file_path string, fetched_at timestamp_ntz, body string")
    found = {r.request_id: (r.status, r.responded_at) for r in landing.landing_reconciliation(log, raw, responses).collect()}
    assert found == {
        1: ("landed", _at("10:00:30")),
        2: ("landed", _at("10:00:30")),
        3: ("waiting", _at("10:01:30.5")),
        4: ("missing", None),
        5: ("missing", None),
        6: ("waiting", _at("10:00:10")),
        7: ("missing", None),
    }


def test_answers_are_met_when_clocks_are_set_back(spark):
    at = [datetime.fromisoformat(f"2026-11-01 {t}") for t in ("01:59:50", "02:00:05")]
    asked = spark.createDataFrame([("A", at[0])], "symbol string, asked timestamp_ntz")
    given = spark.createDataFrame([("A", at[1])], "symbol string, given timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert summarise_answers(asked, given, ["symbol"], "asked", "given", 30, F.count("given").alias("n")).first().n == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_values_that_return_are_a_new_version(spark):
    pulls = [("10:00", 5), ("11:00", 5), ("12:00", 6), ("12:00", 4), ("13:00", 5), ("10:00", 5)]
    rows = [(None, _at(t), json.dumps({"Time Series (Daily)": {"2026-01-02": {"4. close": str(c)}}})) for t, c in pulls]
    raw = spark.createDataFrame(rows, "symbol string, ingestion_date timestamp_ntz, api_response string")
    found = [(r.version_no, int(r.close_price), r.valid_from, r.valid_to) for r in staging.bar_versions(raw).orderBy("version_no").collect()]
    assert found == [(1, 5, _at("10:00"), _at("12:00")), (2, 6, _at("12:00"), _at("13:00")), (3, 5, _at("13:00"), None)]


def test_versions_give_the_bars_known_at_any_time(spark, sample_dir):
    raw = Tables(spark, sample_dir).raw
    versions = staging.bar_versions(raw).cache()
    bars = ("symbol", "trade_date", *staging.BAR_VALUES)
    assert _rows_equal(versions.where("valid_to IS NULL").select(*bars), staging.stg_daily_prices(raw).select(*bars))
    for moment in ("2025-09-01 12:00:00", "2026-06-15 19:00:05"):
        known = staging.stg_daily_prices(raw.where(F.col("ingestion_date") <= F.lit(moment).cast("timestamp_ntz"))).select(*bars)
        assert known.count() > 0 and _rows_equal(staging.bars_known_at(versions, moment), known)
    versions.unpersist()


def test_archives_are_found_by_name_and_replaced(spark, sample_dir):
    raw = Tables(spark, sample_dir).raw
    spark.createDataFrame([("temporary",)], "symbol string").createOrReplaceTempView("landing_archive_view")
    folder = storage.new_run_dir(spark, "archive-test")
    before = archive.write_landing_archives(spark, raw.where("ingestion_date < DATE'2026-01-01'"), f"{folder}/1")
    assert before == ["landing_archive_2025"]
    archive.write_landing_archives(spark, raw.where("ingestion_date >= DATE'2026-01-01'"), f"{folder}/2")
    found = archive.read_landing_archives(spark)
    assert "landing_archive_2025" not in {r[0] for r in found.select("source_relation").distinct().collect()}
    whole = jobs.landing_archive(spark, sample_dir)
    assert whole.columns[0] == "source_relation" and _rows_equal(whole.drop("source_relation"), raw)
    assert whole.where(F.col("source_relation") != F.concat(F.lit("landing_archive_"), F.year("ingestion_date"))).count() == 0

    archive.write_landing_archives(spark, raw.where("false"), f"{folder}/3")
    assert archive.read_landing_archives(spark).count() == 0
    spark.catalog.dropTempView("landing_archive_view")


def test_archives_spare_tables_of_others(spark, sample_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS archive_test")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("archive_test")
    try:
        spark.range(3).write.mode("overwrite").saveAsTable("landing_archive_mine")
        spark.range(3).write.mode("overwrite").saveAsTable("landing1archive_other")
        assert [n for _, n in matching_tables(spark, exactly("archive_test"), exactly("landing_archive_") + "%")] == ["landing_archive_mine"]
        with pytest.raises(ValueError, match="landing_archive_mine"):
            archive.write_landing_archives(spark, Tables(spark, sample_dir).raw, f"{storage.new_run_dir(spark, 'archive-test')}/1")
        assert spark.table("landing_archive_mine").count() == 3
    finally:
        spark.sql("DROP TABLE IF EXISTS landing_archive_mine")
        spark.sql("DROP TABLE IF EXISTS landing1archive_other")
        spark.catalog.setCurrentDatabase(before)


def test_stopped_first_load_is_repeated(spark, sample_dir):
    t = Tables(spark, sample_dir)
    out = storage.new_run_dir(spark, "first-load-test")
    fact = star.fact_daily_prices(staging.stg_daily_prices(t.raw), star.dim_company(t.seed))
    fact = storage.overwrite_table(fact, f"{out}/expected")
    store = FactStore(spark, f"{out}/fact_daily_prices")
    month = fact.agg(F.trunc(F.min("trade_date"), "month")).first()[0]
    storage.write_partitioned_by_month(fact.where(F.trunc("trade_date", "month") == F.lit(month)), store.path, star.FACT_COLUMNS)
    assert 0 < store.read().count() < fact.count()
    none = t.responses.where("false")
    none.write.parquet(f"{out}/responses")
    for _ in range(2):
        stream = streams.file_stream(spark, f"{out}/responses", none.schema)
        streams.streaming_fact_refresh(spark, t.raw, stream, t.seed, out, f"{out}/checkpoint")
        assert _rows_equal(store.read(), fact)
