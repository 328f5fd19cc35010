"""Trades, the portfolio and checks that are counted together, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from quotemart import jobs
from quotemart.operators import quality as q
from quotemart.plans import analytics, checks, monitoring, refresh, reports
from quotemart.sources import storage
from quotemart.sources.tables import Tables, load_seed_csv


def _days(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("trade_date", F.to_date("trade_date"))


def _trades(spark, closes, symbol=None):
    rows = [(symbol, f"2026-01-0{i + 1}", c, 1) for i, c in enumerate(closes)]
    fact = _days(spark, rows, "symbol string, trade_date string, close_price int, volume long").withColumn("close_price", F.col("close_price").cast("decimal(18,4)"))
    signals = reports.sma_crossovers(analytics.analytics_moving_averages(fact))
    found = reports.signal_trades(signals).orderBy("entry_date").collect()
    return [(r.entry_date.day, r.entry_price, r.exit_date and r.exit_date.day, r.exit_price, r.return_pct and str(r.return_pct)) for r in found]


def test_trades_end_at_the_next_sell_signal(spark):
    assert _trades(spark, [10, 20, 15]) == [(2, 20, 3, 15, "-25.0000")]
    assert _trades(spark, [10, 20, 5, 4, 30], "A") == [(2, 20, 3, 5, "-75.0000"), (5, 30, None, None, None)]
    assert _trades(spark, [20, 10, 9]) == []


def test_portfolio_equals_a_plain_loop(spark):
    returns = {1: [("A", None), ("B", None), ("X", 50.0)], 2: [("A", 10.0), ("B", 20.0), ("C", 5.0)], 3: [("X", 9.0)], 4: [("A", -10.0), ("C", None)]}
    rows = [(s, f"2026-01-0{day}", r) for day, own in returns.items() for s, r in own]
    df = _days(spark, rows, "symbol string, trade_date string, return_pct double")
    companies = spark.createDataFrame([("A", "s"), ("B", "s"), ("C", "t"), ("X", None)], "symbol string, sector string")
    found = reports.sector_weighted_portfolio(df, companies).orderBy("trade_date").collect()
    assert [(r.sector_count, r.portfolio_return_pct, r.drawdown_pct) for r in found] == [(0, None, 0), (2, 10, 0), (0, None, 0), (1, -10, -10)]
    assert [r.portfolio_value for r in found] == pytest.approx([100, 110, 110, 99])


def test_checks_of_one_table_are_counted_together(spark):
    rows = [(1, "a", 1), (1, "b", None), (2, "a", 1), (None, "a", 3), (None, None, 3), (3, "z", 3)]
    df = spark.createDataFrame(rows, "id int, k string, v int")
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    listed = [
        q.CountedCheck("ids", "unique", "id"),
        q.CountedCheck("ids_of_a", "unique", "id", "k = 'a'"),
        q.CountedCheck("values", "unique", "v"),
        q.CountedCheck("missing", "not_null", "v"),
        q.CountedCheck("missing_of_a", "not_null", "v", "k = 'a'"),
        q.CountedCheck("orphans", "relationships", "k", parent=parent),
        q.CountedCheck("known_orphans", "relationships", "k", "k IS NOT NULL", parent),
        q.CountedCheck("rows", "row_count", where="v > 1"),
    ]
    expected = {"ids": 1, "ids_of_a": 0, "values": 2, "missing": 1, "missing_of_a": 0, "orphans": 2, "known_orphans": 1, "rows": 3}
    assert {r.check_name: r.failures for r in q.count_together(df, listed).collect()} == expected
    assert {r.failures for r in q.count_together(df.where("false"), listed).collect()} == {0}
    assert {r.check_name: r.failures for r in q.count_together(df, listed[3:5]).collect()} == {"missing": 1, "missing_of_a": 0}


def test_an_error_fails_a_run_after_its_report_is_written(spark, sample_dir):
    t = Tables(spark, sample_dir)
    out = storage.new_run_dir(spark, "report-test")
    with pytest.raises(checks.QualityCheckFailed, match="row_count_fetch_log"):
        refresh.log_quality_job(spark, t.fetch_log.where("false"), t.task_runs, t.seed, out)
    written = {r.check_name: (r.failures, r.status) for r in spark.read.parquet(f"{out}/log_quality_report").collect()}
    assert len(written) == 5 and written["row_count_fetch_log"] == (0, "error")
    with pytest.raises(checks.QualityCheckFailed, match="unique_symbol_dim_company"):
        refresh.quality_report_job(spark, t.raw, t.seed.unionAll(t.seed), out)
    assert spark.read.parquet(f"{out}/quality_report").count() == 12


def test_fact_is_read_once_for_its_checks(spark, sample_dir):
    fact = jobs.fact_daily_prices(spark, sample_dir)
    listed = [q.CountedCheck("a", "unique", "price_id"), q.CountedCheck("b", "not_null", "close_price"), q.CountedCheck("c", "not_null", "price_id")]
    plan = q.count_together(fact, listed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_no_unexpected_status_gives_the_default(spark):
    log = spark.createDataFrame([(1, 200), (2, None), (3, 404), (3, 404), (4, 500), (5, 404)], "request_id long, http_status int")
    assert [tuple(r) for r in monitoring.unexpected_http_statuses(log).collect()] == [(404, 2), (500, 1)]
    assert [tuple(r) for r in monitoring.unexpected_http_statuses(log.where("request_id < 3")).collect()] == [(0, 0)]


def test_company_list_from_csv(spark, tmp_path):
    file = tmp_path / "companies.csv"
    file.write_text('symbol,company_name,sector,sub_industry,market_cap_category\nAAA,"A, Inc. ",Energy,,Mega Cap\nBBB,B,,x,\n')
    rows = [tuple(r) for r in load_seed_csv(spark, str(file)).collect()]
    assert rows == [("AAA", "A, Inc. ", "Energy", None, "Mega Cap"), ("BBB", "B", None, "x", None)]
