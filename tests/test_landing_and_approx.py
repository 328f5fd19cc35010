"""Screening, staging of overlapping pulls, and the approximate reports' bounds."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quotemart import jobs
from quotemart.plans import landing, staging
from quotemart.sources.tables import Tables


def _bars(days, close):
    return {d: {"1. open": "10", "2. high": "12", "3. low": "9", "4. close": close, "5. volume": "100"} for d in days}


def test_screen_classifies_bodies(spark):
    # made-up responses: valid, rate-limited, broken and empty bodies
    series = json.dumps({"Meta Data": {}, "Time Series (Daily)": _bars(["2026-01-02", "2026-01-05"], "11")})
    bodies = [
        ("landing/2027-01-02/AB1_compact_190000_1.json", series),
        ("landing/2027-01-02/AB2_compact_190000_2.json", '{"Note": null}'),
        ("landing/2027-01-02/AB3_full_190000_3.json", '{"Information": "limit", "Time Series (Daily)": {}}'),
        ("landing/2027-01-02/AB4_compact_190000_4.json", '{"Error Message": "bad"}'),
        ("landing/2027-01-02/AB5_compact_190000_5.json", '{"Meta Data": {}}'),
        ("landing/2027-01-02/AB6_compact_190000_6.json", ""),
        ("landing/2027-01-02/AB7_compact_190000_7.json", "<html>busy</html>"),
        ("landing/2027-01-02/AB8_compact_190000_8.json", series[:40]),
        ("landing/2027-01-02/AB9_compact_190000_9.json", '{"a": 1, "a": 2}'),
        ("landing/2027-01-02/AC1_compact_190000_10.json", '{"Time Series (Daily)": {}}'),
    ]
    df = spark.createDataFrame(
        [(p, dt.datetime(2027, 1, 2, 19), b) for p, b in bodies], "file_path string, fetched_at timestamp_ntz, body string"
    )
    got = {r.symbol: (r.status, r.reason, r.bar_count) for r in landing.screen_payloads(df).collect()}
    assert got == {
        "AB1": ("accepted", None, 2),
        "AB2": ("rejected", "note", None),
        "AB3": ("rejected", "information", None),
        "AB4": ("rejected", "error_message", None),
        "AB5": ("rejected", "missing_series", None),
        "AB6": ("rejected", "unreadable", None),
        "AB7": ("rejected", "unreadable", None),
        "AB8": ("rejected", "unreadable", None),
        "AB9": ("rejected", "unreadable", None),
        "AC1": ("accepted", None, 0),
    }


def test_staging_keeps_newest_pull_and_breaks_ties_on_values(spark):
    # made-up overlapping pulls: a restated close, a same-time retry and a repeated row
    early = json.dumps({"Time Series (Daily)": _bars(["2026-01-02", "2026-01-05"], "11")})
    later = json.dumps({"Time Series (Daily)": _bars(["2026-01-05"], 11.25)})
    tie = json.dumps({"Time Series (Daily)": _bars(["2026-01-05"], "11.30")})
    t1, t2 = dt.datetime(2026, 1, 5, 19), dt.datetime(2026, 1, 6, 19)
    raw = spark.createDataFrame(
        [("AB1", t1, early), ("AB1", t1, early), ("AB1", t2, later), ("AB1", t2, tie), (None, t1, early)],
        "symbol string, ingestion_date timestamp_ntz, api_response string",
    )
    stg = {(r.symbol, r.trade_date): r for r in staging.stg_daily_prices(raw).collect()}
    assert len(stg) == 4
    assert stg[("AB1", dt.date(2026, 1, 5))].close_price == Decimal("11.3000")
    assert stg[("AB1", dt.date(2026, 1, 5))].loaded_at == t2
    assert stg[("AB1", dt.date(2026, 1, 2))].close_price == Decimal("11.0000")
    restated = staging.bar_restatements(raw).collect()
    assert [(r.pull_count, r.version_count, r.first_close, r.final_close) for r in restated] == [
        (4, 3, Decimal("11.0000"), Decimal("11.3000"))
    ]


def test_approx_distinct_symbols_within_bounds(spark, small_dir):
    log = Tables(spark, small_dir).fetch_log
    exact = {
        r.request_day: r.n
        for r in log.groupBy(F.to_date("requested_at").alias("request_day"))
        .agg(F.count_distinct("symbol").alias("n"))
        .collect()
    }
    got = {r.request_day: r.approx_symbols for r in jobs.approx_distinct_symbols_per_day(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n < 20:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_return_quantiles_rank_bound(spark, small_dir):
    from quotemart.plans import star

    t = Tables(spark, small_dir)
    fact = star.fact_daily_prices(staging.stg_daily_prices(t.raw), star.dim_company(t.seed))
    rows = star.with_sector(fact.where("daily_return_pct IS NOT NULL"), star.dim_company(t.seed))
    returns = {}
    for r in rows.select("sector", F.col("daily_return_pct").cast("double").alias("r")).collect():
        returns.setdefault(r.sector, []).append(r.r)
    for r in jobs.approx_return_quantiles(spark, small_dir).collect():
        values = returns[r.sector]
        n = len(values)
        assert r.n == n
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1
