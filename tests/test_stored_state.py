"""Stored and streamed tables survive stops, empty inputs and odd rows."""

import json
import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemart import jobs
from quotemart.functions.urls import url_parameter
from quotemart.operators.tables import column_values
from quotemart.operators.windows import chunk_window, drop_copies, split_ordered_partitions
from quotemart.plans import analytics, checks, landing, reports, staging, star
from quotemart.plans.refresh import FactStore
from quotemart.sources import storage
from quotemart.sources.tables import RESPONSES, Tables, table_path
from quotemart.streaming import jobs as streams

GOOD = {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"}


def _raw(spark, days: dict, landed: str = "2026-01-10 00:00:00"):
    """Landed responses made up for the test, one for all ``days``."""
    rows = spark.createDataFrame([("AAA", landed, json.dumps({"Time Series (Daily)": days}))], "symbol string, t string, api_response string")
    return rows.select("symbol", F.col("t").cast("timestamp_ntz").alias("ingestion_date"), "api_response")


def _fact(spark, days: dict, landed: str):
    seed = spark.createDataFrame([("AAA", "A", "S", "s", "c")], "symbol string, company_name string, sector string, sub_industry string, market_cap_category string")
    return star.fact_daily_prices(staging.stg_daily_prices(_raw(spark, days, landed)), star.dim_company(seed))


def test_stop_inside_a_swap_loses_no_rows(spark, monkeypatch):
    store = FactStore(spark, f"{storage.new_run_dir(spark, 'swap-test')}/fact")
    assert store.upsert(_fact(spark, {}, "2026-01-01 00:00:00")) == 0  # an empty first load
    assert store.read().count() == 0
    store.upsert(_fact(spark, {"2026-01-05": GOOD, "2026-01-06": GOOD, "2025-12-05": GOOD}, "2026-01-10 00:00:00"))
    later = _fact(spark, {"2026-01-06": GOOD | {"4. close": "3"}, "2026-01-07": GOOD}, "2026-01-11 00:00:00")

    write = storage.write_partitioned_by_month

    def stopped(df, path, columns, dynamic=False):
        if dynamic:  # the old month is gone and the new one not there yet
            write(spark.read.parquet(store.path).where("trade_month = '2025-12-01'").cache(), path, columns)
            raise RuntimeError("stopped")
        write(df, path, columns)

    with monkeypatch.context() as m:
        m.setattr(storage, "write_partitioned_by_month", stopped)
        try:
            store.upsert(later)
        except RuntimeError:
            pass
    assert store.read().count() == 1
    store.upsert(later)
    found = {str(r.trade_date): float(r.close_price) for r in store.read().collect()}
    assert found == {"2025-12-05": 2.0, "2026-01-05": 2.0, "2026-01-06": 3.0, "2026-01-07": 2.0}


def test_merges_stage_only_what_decides_a_fact_row(spark):
    store = FactStore(spark, f"{storage.new_run_dir(spark, 'narrow-test')}/fact")
    store.upsert(_fact(spark, {"2026-01-05": GOOD, "2026-01-06": GOOD}, "2026-01-10 00:00:00"))
    later = _fact(spark, {"2026-01-06": GOOD | {"4. close": "3"}}, "2026-01-11 00:00:00")
    store.upsert(later)
    for staged in ("batch", "merged"):
        assert set(spark.read.parquet(f"{store.staging}/{staged}").columns) <= {*star.BAR_COLUMNS, storage.TRADE_MONTH}
    assert store.read().where("trade_date = '2026-01-06'").collect() == later.collect()


def test_facts_that_differ_only_in_a_worked_out_column_are_found(spark):
    fact = _fact(spark, {"2026-01-05": GOOD, "2026-01-06": GOOD}, "2026-01-10 00:00:00")
    wrong = fact.withColumn("daily_range", F.when(F.col("trade_date") != "2026-01-05", F.col("daily_range")))
    found = {(r.which_diff, str(r.trade_date), r.daily_range and int(r.daily_range)) for r in checks.check_equality_incremental(wrong, fact).collect()}
    assert found == {("a_minus_b", "2026-01-05", None), ("b_minus_a", "2026-01-05", 1)}
    plan = checks.check_equality_incremental(wrong, fact)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" not in plan  # one shuffle of each table serves both directions


def test_one_odd_bar_leaves_the_others(spark):
    bars = staging.stg_daily_prices(_raw(spark, {"2026-01-05": GOOD, "2026-01-06": "closed"})).orderBy("trade_date").collect()
    assert [b.close_price is None for b in bars] == [False, True]


def test_body_must_be_one_json_object(spark):
    series = '{"Time Series (Daily)":{"2026-01-05":{}}}'
    bodies = [series, f" {series}\n", f"{series} x", f"{series}{series}", series + "}", f"{series},\"a\":{{}}", "[1]", "", None, series[:-1], "5"]
    rows = [("landing/d/AAA_full_1_1.json", None, b, i) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "file_path string, fetched_at timestamp, body string, i int")
    found = [r.reason for r in landing.screen(df).orderBy("i").collect()]
    assert found == [None, None] + ["unreadable"] * 9


def test_streams_read_folders_and_never_share_batches(spark, sample_dir):
    base = storage.new_run_dir(spark, "folder-test").removeprefix("file:")
    responses = Tables(spark, sample_dir).responses
    responses.repartition(3).write.parquet(table_path(base, RESPONSES))
    expected = landing.screen_payloads(responses).where("status = 'accepted'").count()
    assert jobs.streaming_landing(spark, base).count() == expected
    assert jobs.streaming_landing(spark, sample_dir).count() == expected
    table = os.path.join(base, "landed")
    for name in ("one", "two", "two"):  # the second start of a stream finds nothing new
        stream = streams.file_stream(spark, table_path(base, RESPONSES), responses.schema)
        streams.streaming_landing(stream, table, f"{base}/rejects", f"{base}/{name}")
    assert spark.read.parquet(table).count() == 2 * expected


def test_small_operators(spark):
    urls = spark.createDataFrame([("h/q?symbol=Asymbol=B&x=1",), ("h/q?x=1",), ("h/q?symbol=&x",)], "u string")
    assert [r[0] for r in urls.select(url_parameter("u", "symbol")).collect()] == ["Asymbol=B", None, None]
    assert [tuple(r) for r in column_values(urls.where("false"), "u", default="none").collect()] == [("none", 0)]
    assert column_values(urls, "u", default="none").count() == 3
    closes = [8, 10, None, 9, 6]
    rows = spark.createDataFrame([("A", f"2026-01-0{i + 1}", c) for i, c in enumerate(closes)], "symbol string, d string, c int")
    rows = rows.select("symbol", F.to_date("d").alias("trade_date"), F.col("c").cast("decimal(18,4)").alias("close_price"))
    rows = rows.withColumn("open_price", F.col("close_price"))
    returns = [r.return_pct for r in reports.close_to_close_returns(rows).orderBy("trade_date").collect()]
    assert [None if r is None else float(r) for r in returns] == [None, 25.0, None, None, -33.3333]
    assert reports.overnight_gaps(rows).count() == 4


def test_moving_averages_cost_the_same_for_long_frames(spark):
    rows = [("A", i, None if i % 3 == 0 else i, None if i < 40 else i) for i in range(100)]
    fact = spark.createDataFrame(rows, "symbol string, i int, c int, volume long")
    fact = fact.select("symbol", F.date_add(F.lit("2026-01-01"), F.col("i")).alias("trade_date"), F.col("c").cast("decimal(18,4)").alias("close_price"), "volume")
    stats = analytics.moving_average_stats(fact)
    for i, r in enumerate(stats.orderBy("trade_date").collect()):
        for n, total, count in ((7, r._s7, r._n7), (30, r._s30, r._n30), (90, r._s90, r._n90)):
            known = [c for _, _, c, _ in rows[max(0, i - n + 1) : i + 1] if c is not None]
            assert (total, count) == (10_000 * sum(known) if known else None, len(known))
        volumes = [v for *_, v in rows[max(0, i - 29) : i + 1] if v is not None]
        assert (r._v30, r._m30) == (sum(volumes) if volumes else None, len(volumes))
    assert "-89" not in stats._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_looked_up_in_their_chunks_and_shuffled_once(spark):
    # Days of very different length, and rows without a day, in chunks of every size.
    sizes = [1, 0, 9, 2, 30, 1, 1, 1, 4, 0, 17, 3]
    rows = [("A", None if d == 0 else f"2026-01-{d + 1:02}", i, (d * 7 + i * 3) % 11) for d, n in enumerate(sizes) for i in range(n)]
    rows += [(None, "2026-01-01", i, i) for i in range(8)]
    df = spark.createDataFrame(rows, "p string, d string, s int, r int")
    last = Window.partitionBy("p").orderBy("d", "s").rowsBetween(-4, 0)
    expected = df.withColumn("held", F.collect_list("r").over(last)).collect()
    for chunk_rows in (5, 7, 20, 1000):
        split = split_ordered_partitions(df, "p", "d", [F.col("s")], lookback=4, chunk_rows=chunk_rows)
        held = F.collect_list("r").over(chunk_window("p").rowsBetween(-4, 0))
        assert Counter(map(str, drop_copies(split.withColumn("held", held)).collect())) == Counter(map(str, expected))
        assert "SortMergeJoin" not in split._jdf.queryExecution().sparkPlan().toString()
