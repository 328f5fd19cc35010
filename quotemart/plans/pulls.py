"""Upkeep of the landed responses: which stocks to pull again, which waiting responses to hold back, and one response for all.

Pulls overlap, fail and get mixed up. A plan of pulls finds the days that no
response covers, a gate compares waiting responses with the stored history
before they can overwrite it, and a snapshot keeps each bar once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.payload import BAR_SCHEMA, SERIES_KEY, TEXT_SERIES_SCHEMA, bar_columns, parse_series
from quotemart.plans.landing import ACCEPTED, SCREEN_PAYLOADS_SQL, screen
from quotemart.plans.staging import STG_CTE, WINNER_ORDER

# A compact pull returns the latest trading days, this many; a full one returns all.
COMPACT_DAYS = 100
HELD = "held"
PASSED = "passed"


def response_days(raw: DataFrame) -> DataFrame:
    """symbol and the dates of the bars of every landed response that has any."""
    dates = F.transform(F.map_keys(parse_series(F.col("api_response"))), lambda day: day.try_cast("date"))
    return raw.select("symbol", F.array_compact(dates).alias("days")).where(F.size("days") > 0)


def backfill_plan(responses: DataFrame, companies: DataFrame, compact_days: int = COMPACT_DAYS) -> DataFrame:
    """Listed stocks that need a pull: one row for each with a trading day that no response covers, or without any bar.

    ``responses`` is response_days, read twice. Trading days are the days on
    which any stock has a bar. A response covers all days from its first to its
    last bar, so a day without a bar between them was not traded and is not
    missing; nor is a day before the stock's first bar. ``output_size`` is
    'compact' if the latest ``compact_days`` trading days hold all that is
    missing, else 'full'.
    """
    every = Window.orderBy("day")  # one row for each trading day
    calendar = responses.select(F.explode("days").alias("day")).distinct().withColumn("nth", F.row_number().over(every))
    # Spans that begin on the same day are merged first, so a stock pulled very often has no more rows than days.
    spans = responses.groupBy("symbol", F.array_min("days").alias("start")).agg(F.max(F.array_max("days")).alias("end"))
    spans = spans.where(F.col("symbol").isNotNull())
    spans = spans.join(calendar.select(F.col("day").alias("start"), F.col("nth").alias("first")), "start")
    spans = spans.join(calendar.select(F.col("day").alias("end"), F.col("nth").alias("last")), "end")
    spans = spans.join(calendar.agg(F.max("nth").alias("today")))

    in_order = Window.partitionBy("symbol").orderBy("first")
    covered = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.coalesce(F.lead("first").over(in_order), F.col("today") + 1)
    gaps = spans.withColumns({"covered": covered, "following": following})
    gap = F.greatest(F.col("following") - F.col("covered") - 1, F.lit(0))
    holes = gaps.groupBy("symbol").agg(
        F.sum(gap).alias("missing_days"),
        F.min(F.when(gap > 0, F.col("covered") + 1)).alias("nth"),
        (F.max("today") - compact_days).alias("before_compact"),
    )
    planned = companies.select("symbol").where(F.col("symbol").isNotNull()).distinct().join(holes, "symbol", "left")
    planned = planned.where(F.col("missing_days").isNull() | (F.col("missing_days") > 0))
    compact = F.col("nth") > F.col("before_compact")
    return planned.join(calendar, "nth", "left").select(
        "symbol",
        F.when(compact, "compact").otherwise("full").alias("output_size"),
        F.col("day").alias("first_missing"),
        F.col("missing_days").cast("bigint").alias("missing_days"),
    )


def batch_price_gate(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Whether each acceptable waiting response agrees with the ``stored`` bars, one row for each.

    ``stored`` has symbol, trade_date and close_price. A response is 'held' if
    more than half of the bars that it shares with the history have another
    close there, as when it is another company's; else it is 'passed'. Waiting
    responses are not compared with each other. ``file_path`` names a response.
    """
    accepted = screen(responses).where(F.col("status") == ACCEPTED)
    bars = accepted.select("file_path", "symbol", F.explode_outer(parse_series(F.col("body"))).alias("date", "bar"))
    bars = bars.select("file_path", "symbol", F.col("date").try_cast("date").alias("trade_date"), *bar_columns(F.col("bar")))
    bars = bars.select("file_path", "symbol", "trade_date", "close_price")
    known = stored.select("symbol", "trade_date", F.col("close_price").alias("known_price"), F.lit(True).alias("known"))
    compared = bars.join(known, ["symbol", "trade_date"], "left").groupBy("file_path", "symbol").agg(
        F.count("known").alias("common_bars"),
        F.count_if(F.col("known") & ~F.col("close_price").eqNullSafe(F.col("known_price"))).alias("changed_bars"),
        F.count_if(F.col("known").isNull() & F.col("trade_date").isNotNull()).alias("new_bars"),
    )
    held = 2 * F.col("changed_bars") > F.col("common_bars")
    return compared.withColumn("status", F.when(held, HELD).otherwise(PASSED))


def landing_snapshot(raw: DataFrame) -> DataFrame:
    """One response per symbol that holds each bar once, as the newest pull gave it.

    Staging the snapshot gives the same bars as staging ``raw``. The entries
    are copied, unknown fields included; one that is no JSON object has no
    fields and becomes an empty object. A response is as long as the symbol's
    history, however often it was pulled. ``ingestion_date`` is the latest
    landing that a bar was taken from.
    """
    texts = F.from_json("api_response", TEXT_SERIES_SCHEMA, {"mode": "PERMISSIVE"}).getField(SERIES_KEY)
    entries = raw.select("symbol", "ingestion_date", F.explode(texts).alias("day", "text"))
    entries = entries.withColumn("entry", F.when(F.col("text").startswith("{"), F.col("text")).otherwise("{}"))
    bars = entries.select(
        "symbol",
        "ingestion_date",
        F.col("day").try_cast("date").alias("trade_date"),
        "entry",
        F.from_json("entry", BAR_SCHEMA).alias("bar"),
    )
    bars = bars.select("symbol", "ingestion_date", "trade_date", "entry", *bar_columns(F.col("bar")))
    newest = F.max(F.struct(*WINNER_ORDER, "entry")).alias("bar")
    kept = bars.where(F.col("trade_date").isNotNull()).groupBy("symbol", "trade_date").agg(newest)
    merged = kept.groupBy("symbol").agg(
        F.max("bar.ingestion_date").alias("ingestion_date"),
        F.sort_array(F.collect_list(F.struct("trade_date", "bar.entry")), asc=False).alias("bars"),
    )
    fields = F.transform("bars", lambda b: F.concat(F.lit('"'), b["trade_date"].cast("string"), F.lit('":'), b["entry"]))
    series = F.concat(F.lit(f'{{"{SERIES_KEY}":{{'), F.array_join(fields, ","), F.lit("}}"))
    return merged.select("symbol", "ingestion_date", series.alias("api_response"), F.size("bars").cast("bigint").alias("bar_count"))


# Reference SQL (DuckDB).
BACKFILL_PLAN_SQL = f"""WITH {STG_CTE},
responses AS (
    SELECT symbol, ingestion_date, api_response, min(trade_date) AS first, max(trade_date) AS last
    FROM (SELECT r.symbol, r.ingestion_date, r.api_response, CAST(unnest(json_keys(r.api_response, '$."Time Series (Daily)"')) AS DATE) AS trade_date
          FROM daily_prices_raw r)
    GROUP BY ALL
),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC) AS age FROM (SELECT DISTINCT trade_date FROM stg)),
firsts AS (SELECT symbol, min(trade_date) AS first FROM stg GROUP BY symbol),
missing AS (
    SELECT f.symbol, count(*) AS missing_days, min(d.trade_date) AS first_missing, max(d.age) AS age
    FROM firsts f JOIN days d ON d.trade_date > f.first
    WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.symbol = f.symbol AND d.trade_date BETWEEN r.first AND r.last)
    GROUP BY f.symbol
)
SELECT c.symbol, CASE WHEN m.age <= {COMPACT_DAYS} THEN 'compact' ELSE 'full' END AS output_size, m.first_missing, m.missing_days
FROM (SELECT DISTINCT symbol FROM seed_companies WHERE symbol IS NOT NULL) c
LEFT JOIN missing m ON m.symbol = c.symbol
WHERE m.symbol IS NOT NULL OR c.symbol NOT IN (SELECT symbol FROM stg WHERE symbol IS NOT NULL)"""

BATCH_PRICE_GATE_SQL = f"""WITH {STG_CTE},
screened AS ({SCREEN_PAYLOADS_SQL}),
accepted AS (SELECT s.file_path, s.symbol, a.body FROM screened s JOIN api_responses a USING (file_path) WHERE s.status = 'accepted'),
waiting AS (
    SELECT a.file_path, a.symbol, CAST(e.key AS DATE) AS trade_date,
           CAST(trim(json_extract_string(e.value, '$."4. close"')) AS DECIMAL(18,4)) AS close_price
    FROM accepted a, json_each(json_extract(a.body, '$."Time Series (Daily)"')) e
),
counts AS (
    SELECT w.file_path, count(s.price_id) AS common_bars, count(*) - count(s.price_id) AS new_bars,
           count(*) FILTER (WHERE s.price_id IS NOT NULL AND w.close_price IS DISTINCT FROM s.close_price) AS changed_bars
    FROM waiting w LEFT JOIN stg s ON s.symbol = w.symbol AND s.trade_date = w.trade_date
    GROUP BY w.file_path
)
SELECT a.file_path, a.symbol, coalesce(common_bars, 0) AS common_bars, coalesce(changed_bars, 0) AS changed_bars,
       coalesce(new_bars, 0) AS new_bars, CASE WHEN 2 * changed_bars > common_bars THEN 'held' ELSE 'passed' END AS status
FROM accepted a LEFT JOIN counts c USING (file_path)"""
