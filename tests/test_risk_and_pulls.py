"""Price risk and the upkeep of landed responses, on small rows made up for the tests."""

import datetime
import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemart.plans import landing, monitoring, pulls, risk, staging
from quotemart.sources.tables import Tables

START = datetime.date(2026, 1, 1)


def _day(i):
    return START + datetime.timedelta(days=i)


def _response(bars, **more):
    return json.dumps({**more, "Time Series (Daily)": bars})


def _raw(spark, rows):
    made = [(s, datetime.datetime(2026, 2, day), body) for s, day, body in rows]
    return spark.createDataFrame(made, "symbol string, ingestion_date timestamp_ntz, api_response string")


def _stg(spark, closes, symbol="A"):
    rows = [(symbol, _day(i), c) for i, c in enumerate(closes, 1)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close_price int").withColumn("close_price", F.col("close_price").cast("decimal(18,4)"))


def _falls(df):
    rows = df.orderBy("peak_date").collect()
    return [((r.peak_date - START).days, (r.trough_date - START).days, r.recovery_date and (r.recovery_date - START).days, str(r.drawdown_pct)) for r in rows]


def test_falls_end_when_the_peak_is_reached_again(spark):
    assert _falls(risk.drawdown_episodes(_stg(spark, [10, 8, 9, 10, 7]))) == [(1, 2, 4, "-20.0000"), (4, 5, None, "-30.0000")]
    assert _falls(risk.drawdown_episodes(_stg(spark, [None, 10, None, 8, 8, None, 11, 12], None))) == [(2, 4, 7, "-20.0000")]
    assert _falls(risk.drawdown_episodes(_stg(spark, [1, 1, 2]))) == []
    assert [r.drawdown_pct for r in risk.drawdown_episodes(_stg(spark, [0, -1])).collect()] == [None]


def _returns(spark, table):
    rows = [(s, _day(i), float(r)) for s, own in table.items() for i, r in enumerate(own) if r is not None]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, return_pct double")
    return df.withColumn("return_pct", F.col("return_pct").cast("decimal(28,4)"))


@pytest.mark.parametrize("block_symbols", [2, 100])
def test_peers_equal_plain_correlations(spark, block_symbols):
    rng = np.random.default_rng(4)
    common = rng.normal(size=40)
    table = {f"S{i}": [None if rng.random() < 0.2 else round(x, 4) for x in common * i / 4 + rng.normal(size=40)] for i in range(9)}
    table |= {"flat": [1.5] * 40, "short": [*common[:19].round(4)], "twin": table["S3"]}
    expected = {}
    for a, b in itertools.permutations(table, 2):
        both = [(x, y) for x, y in zip(table[a], table[b], strict=False) if x is not None and y is not None]
        if len(both) >= 20 and "flat" not in (a, b):
            expected.setdefault(a, []).append((-round(np.corrcoef(np.array(both).T)[0, 1], 8), b, len(both)))
    found = risk.correlated_peers(_returns(spark, table), top=3, least_days=20, block_symbols=block_symbols)
    got = {}
    for r in found.orderBy("symbol", "peer_rank").collect():
        got.setdefault(r.symbol, []).append((-round(r.correlation, 8), r.peer_symbol, r.shared_days))
    assert got == {s: sorted(own)[:3] for s, own in expected.items()}


def test_returns_are_sent_to_few_groups(spark):
    assert [risk.n_groups(n) for n in (0, 256, 257, 1000, 10_000, 60_000)] == [1, 1, 2, 4, 8, 30]
    numbers = np.array([0, -0.5, 12345, -99999, 1e24])
    assert risk.unpack_numbers(risk.pack_numbers(numbers)).tolist() == numbers.tolist()
    assert len(risk.unpack_numbers(risk.pack_numbers(np.array([])))) == 0


def test_no_stocks_have_no_peers(spark):
    assert risk.correlated_peers(_returns(spark, {"A": [1.0]}).where("false")).count() == 0


def test_calmest_weights_equal_a_search(spark):
    rng = np.random.default_rng(8)
    grid = np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]) / 100
    for _ in range(30):
        covariance = np.cov(rng.normal(size=(3, 12)) * rng.uniform(0.1, 5, size=(3, 1)) + rng.normal(size=12))
        weights = risk.calmest_weights(covariance)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert weights @ covariance @ weights <= np.einsum("ij,jk,ik->i", grid, covariance, grid).min() * 1.0001
    assert risk.calmest_weights(np.array([[4.0]])).tolist() == [1]
    assert risk.calmest_weights(np.zeros((2, 2))).sum() == 1
    opposite = risk.calmest_weights(np.array([[1.0, -1.0], [-1.0, 1.0]]))
    assert opposite.tolist() == [0.5, 0.5]


def test_sector_weights_use_the_days_that_all_sectors_share(spark):
    returns = _returns(spark, {"A": [1, -1, 1, -1, 90], "B": [3, -3, 3, -3, None], "C": [1, -1, 1, -1, 5], "X": [9, 9, 9, 9, 9]})
    companies = spark.createDataFrame([("A", "s"), ("C", "s"), ("B", "t"), ("X", None)], "symbol string, sector string")
    rows = {r.sector: r for r in risk.minimum_variance_sectors(returns, companies).collect()}
    assert rows["s"].weight == pytest.approx(1) and rows["t"].weight == pytest.approx(0, abs=1e-6)
    assert rows["s"].portfolio_volatility_pct == pytest.approx(np.std([1, -1, 1, -1], ddof=1) * 252**0.5)
    assert risk.minimum_variance_sectors(returns.where("trade_date = '2026-01-01'"), companies).count() == 0
    assert risk.minimum_variance_sectors(returns.where("false"), companies).count() == 0


def test_plan_of_pulls(spark):
    def of(*days):
        return _response({str(_day(i)): {"4. close": "1"} for i in days})

    raw = _raw(spark, [("all", 1, of(*range(10))), ("hole", 1, of(0, 2)), ("hole", 2, of(6, 9)), ("hole", 2, of(6, 9)), ("hole", 3, of(1, 3))])
    raw = raw.unionAll(_raw(spark, [("late", 1, of(5, 7)), ("new", 1, of(9)), ("none", 1, _response({})), ("unlisted", 1, of(1)), (None, 1, of(10))]))
    companies = spark.createDataFrame([(s,) for s in ("all", "hole", "late", "new", "none", "never", None)], "symbol string")
    rows = pulls.backfill_plan(pulls.response_days(raw), companies, compact_days=3).collect()
    found = {r.symbol: (r.output_size, r.first_missing and (r.first_missing - START).days, r.missing_days) for r in rows}
    assert found == {
        "all": ("compact", 10, 1),
        "hole": ("full", 4, 3),
        "late": ("compact", 8, 3),
        "new": ("compact", 10, 1),
        "none": ("full", None, None),
        "never": ("full", None, None),
    }


def test_responses_that_contradict_the_history_are_held(spark):
    stored = _stg(spark, [10, 20, 30, None])

    def waiting(name, closes):
        return f"x/{name}_compact.json", _response({str(_day(i)): {"4. close": c} for i, c in closes.items()})

    rows = [waiting("A_half", {1: "10.0", 2: "7"}), waiting("A_more", {1: "10", 2: "7", 4: 5}), waiting("A_null", {4: None, 8: 3})]
    rows += [waiting("B", {1: "99"}), waiting("A_empty", {}), ("x/A_note.json", '{"Note": null}')]
    df = spark.createDataFrame(rows, "file_path string, body string")
    found = {r.file_path[2:8]: (r.common_bars, r.changed_bars, r.new_bars, r.status) for r in pulls.batch_price_gate(df, stored).collect()}
    assert found == {
        "A_half": (2, 1, 0, "passed"),
        "A_more": (3, 2, 0, "held"),
        "A_null": (1, 0, 1, "passed"),
        "B_comp": (0, 0, 1, "passed"),
        "A_empt": (0, 0, 0, "passed"),
    }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_staging_a_snapshot_gives_the_same_bars(spark, request, folder):
    raw = Tables(spark, request.getfixturevalue(folder)).raw
    merged = pulls.landing_snapshot(raw).persist()
    columns = [c for c in staging.STAGING_COLUMNS if c != "loaded_at"]
    bars, again = staging.stg_daily_prices(raw).persist(), staging.stg_daily_prices(merged).select(*columns)
    assert again.exceptAll(bars.select(*columns)).isEmpty() and bars.select(*columns).exceptAll(again).isEmpty()
    expected = {r.symbol: (r.n, r.at) for r in bars.groupBy("symbol").agg(F.count("*").alias("n"), F.max("loaded_at").alias("at")).collect()}
    assert {r.symbol: (r.bar_count, r.ingestion_date) for r in merged.collect()} == expected
    screened = landing.screen(merged.withColumn("path", F.lit("x")), body="api_response", path="path")
    assert {r.status for r in screened.select("status").collect()} == {"accepted"}


def test_snapshot_copies_entries_whole(spark):
    old = {"4. close": "1.50", "more": {"a": [1, None, "é\"\\"]}, "5. volume": 12345678901}
    rows = [("A", 1, _response({"2026-01-02": old, "2026-01-03": {"4. close": "9"}, "2026-01-05": 7})), ("A", 2, _response({"2026-01-03": {"4. close": 2.25}}, Meta=1))]
    (row,) = pulls.landing_snapshot(_raw(spark, rows)).collect()
    assert json.loads(row.api_response)["Time Series (Daily)"] == {"2026-01-02": old, "2026-01-03": {"4. close": 2.25}, "2026-01-05": {}}


def test_runs_fail_with_one_missed_symbol(spark):
    tasks = spark.createDataFrame(
        [(1, "d", "a", "up_for_retry"), (1, "d", "a", "up_for_retry"), (2, "d", "a", "success"), (3, "e", "b", "running"), (4, "e", "c", "upstream_failed")],
        "task_run_id long, dag_id string, run_id string, state string",
    ).withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("start_date", "end_date")})
    log = spark.createDataFrame(
        [(1, "a", "S", "note"), (2, "a", "S", "ok"), (3, "x", "S", "ok"), (4, "x", "T", "timeout")], "request_id long, run_id string, symbol string, outcome string"
    )
    rows = monitoring.run_report(tasks, log).collect()
    assert {r.run_id: (r.dags, r.failed_dags, r.retries, r.symbols, r.missed_symbols, r.status) for r in rows} == {
        "a": (1, 0, 1, 1, 0, "success"),
        "b": (1, 0, 0, 0, 0, "running"),
        "c": (1, 1, 0, 0, 0, "failed"),
        "x": (0, 0, 0, 2, 1, "failed"),
    }
