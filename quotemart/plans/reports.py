"""Reports over the staged bars, the fact and the analytics tables.

Rankings per group use ``rank``/``row_number`` filters, which Spark plans
with a per-group limit before the shuffle, so a day with many symbols sends
only its leading rows across the network. Resampling, coverage and summary
reports are hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.arith import percent_half_up, safe_add, safe_divide, safe_subtract, width_bucket
from quotemart.operators.reshape import star, unpivot
from quotemart.operators.tables import column_values, date_spine
from quotemart.plans.star import with_sector

OHLCV = ("open_price", "high_price", "low_price", "close_price", "volume")
# Daily return histogram: lower edge, upper edge and number of buckets.
RETURN_BUCKETS = (-10, 10, 20)
# Quantiles of the daily return reported per sector.
RETURN_QUANTILES = (0.01, 0.5, 0.99)
# Relative error 1 / accuracy of the quantile sketch.
QUANTILE_ACCURACY = 10_000


def sma_crossovers(moving_averages: DataFrame) -> DataFrame:
    """Days whose 30-row signal differs from the symbol's previous day:
    'BUY' for BELOW to ABOVE, 'SELL' for ABOVE to BELOW."""
    prev = F.lag("signal_30d").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return (
        moving_averages.withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("signal_30d")))
        .select(
            "symbol",
            "trade_date",
            "close_price",
            "moving_30d_avg",
            F.when(F.col("signal_30d") == "ABOVE", F.lit("BUY")).otherwise(F.lit("SELL")).alias("crossover"),
        )
    )


def signal_trades(crossovers: DataFrame) -> DataFrame:
    """One trade for each 'BUY': bought at that day's close, sold at that of the symbol's next 'SELL'.

    The exit is NULL while no 'SELL' has followed. Days are gone through
    backwards, so that the next exit is carried along instead of being searched
    for from every entry.
    """
    backwards = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    sold = F.when(F.col("crossover") == "SELL", F.struct("trade_date", "close_price"))
    trades = crossovers.withColumn("exit", F.last(sold, ignorenulls=True).over(backwards)).where("crossover = 'BUY'")
    gain = F.col("exit.close_price") - F.col("close_price")
    return trades.select(
        "symbol",
        F.col("trade_date").alias("entry_date"),
        F.col("close_price").alias("entry_price"),
        F.col("exit.trade_date").alias("exit_date"),
        F.col("exit.close_price").alias("exit_price"),
        percent_half_up(gain, F.col("close_price"), 4).alias("return_pct"),
    )


def sector_weighted_portfolio(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Value, return and drawdown per day of a portfolio that is spread equally over the sectors each day.

    ``returns`` has one return in percent per symbol and day. A sector's return
    is the mean over its stocks, the portfolio's that over the sectors; stocks
    without a sector are not held. The value starts at 100 and compounds; a day
    without returns leaves it as it is. Only the last step looks at all days
    in one window, which holds a single row for each.
    """
    held = sector_of_symbol(returns, companies)
    sectors = held.groupBy("trade_date", "sector").agg(F.avg(F.col("return_pct").cast("double")).alias("r"))
    own = F.when(F.col("sector").isNotNull(), F.col("r"))
    days = sectors.groupBy("trade_date").agg(F.count(own).alias("sector_count"), F.avg(own).alias("r"))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(1 + F.coalesce("r", F.lit(0.0)) / 100).over(so_far)
    valued = days.withColumn("portfolio_value", 100 * growth)
    peak = F.greatest(F.max("portfolio_value").over(so_far), F.lit(100.0))
    return valued.select(
        "trade_date",
        "sector_count",
        F.round("r", 10).alias("portfolio_return_pct"),
        "portfolio_value",
        F.round(100 * (F.col("portfolio_value") / peak - 1), 10).alias("drawdown_pct"),
    )


def sector_of_symbol(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector`` from the company dimension by symbol (NULL when not listed)."""
    sectors = companies.select("symbol", "sector").where(F.col("symbol").isNotNull())
    return rows.join(sectors, on="symbol", how="left")


def sector_breadth(moving_averages: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and day: stocks, those closing above their 30-row mean, and the share."""
    rows = sector_of_symbol(moving_averages, companies)
    counts = rows.groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("stock_count"),
        F.count_if(F.col("signal_30d") == "ABOVE").alias("above_count"),
    )
    return counts.withColumn(
        "breadth_pct", F.lit(100.0) * F.col("above_count").cast("double") / F.col("stock_count").cast("double")
    )


def return_histogram(fact: DataFrame, buckets=RETURN_BUCKETS) -> DataFrame:
    """Fact rows per equal-width bucket of daily return; 0 below and n + 1 above the range."""
    lo, hi, n = buckets
    r = F.col("daily_return_pct")
    return (
        fact.where(r.isNotNull())
        .groupBy(width_bucket(r.cast("double"), lo, hi, n).cast("bigint").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("bar_count"))
    )


def top_movers_daily(fact: DataFrame, top: int = 5) -> DataFrame:
    """Per trading day the best daily returns, ranked with gaps; ties at the cut stay."""
    r = F.col("daily_return_pct")
    rank = F.rank().over(Window.partitionBy("trade_date").orderBy(r.desc()))
    return (
        fact.where(r.isNotNull())
        .select("trade_date", "symbol", "daily_return_pct", rank.cast("int").alias("mover_rank"))
        .where(F.col("mover_rank") <= top)
    )


def latest_prices(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Per symbol the latest bar, the previous close and the change between them,
    with company name and sector."""
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc()))
    last_two = fact.select("symbol", "trade_date", "close_price", newest.alias("_rn")).where(
        F.col("_rn") <= 2
    )
    first, second = F.col("_rn") == 1, F.col("_rn") == 2
    latest = last_two.groupBy("symbol").agg(
        F.max(F.when(first, F.col("trade_date"))).alias("trade_date"),
        F.max(F.when(first, F.col("close_price"))).alias("close_price"),
        F.max(F.when(second, F.col("close_price"))).alias("prev_close"),
    )
    change = safe_divide(
        (F.col("close_price") - F.col("prev_close")).cast("double") * F.lit(100.0),
        F.col("prev_close").cast("double"),
    )
    names = companies.select("symbol", "company_name", "sector").where(F.col("symbol").isNotNull())
    return latest.join(names, on="symbol", how="left").select(
        "symbol",
        "company_name",
        "sector",
        "trade_date",
        "close_price",
        "prev_close",
        change.alias("change_pct"),
    )


def overnight_gaps(fact: DataFrame) -> DataFrame:
    """Per symbol and day after the first: the previous close and the gap from it
    to the day's open, in price and in percent (NULL when the previous close is
    0 or NULL). The fact's return runs open to close, so gaps are what it misses."""
    days = Window.partitionBy("symbol").orderBy("trade_date")
    prev, nth = F.lag("close_price").over(days), F.row_number().over(days)
    rows = fact.select("symbol", "trade_date", "open_price", prev.alias("prev_close"), nth.alias("nth"))
    gap = F.col("open_price") - F.col("prev_close")
    return rows.where(F.col("nth") > 1).select(
        "symbol",
        "trade_date",
        "prev_close",
        "open_price",
        gap.alias("gap"),
        percent_half_up(gap, F.col("prev_close"), 4).alias("gap_pct"),
    )


def close_to_close_returns(stg: DataFrame) -> DataFrame:
    """Per symbol and day the return in percent from the previous trading day's close.

    NULL on the first day, and when either close is NULL or the previous one is 0.
    """
    prev = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    change = F.col("close_price") - F.col("prev_close")
    return stg.select("symbol", "trade_date", "close_price", prev.alias("prev_close")).withColumn(
        "return_pct", percent_half_up(change, F.col("prev_close"), 4).cast("decimal(28,4)")
    )


def stale_bars(stg: DataFrame, raw: DataFrame) -> DataFrame:
    """Bars last pulled more than a week before the newest pull of their symbol."""
    newest = raw.groupBy(F.col("symbol").alias("pulled")).agg(F.max("ingestion_date").cast("timestamp_ntz").alias("newest_pull"))
    joined = stg.join(newest, F.col("symbol").eqNullSafe(F.col("pulled")))
    late = F.col("newest_pull") > F.col("loaded_at") + F.expr("INTERVAL 7 DAYS")
    return joined.where(late).select("symbol", "trade_date", "loaded_at", "newest_pull")


def sector_rotation_weekly(sector_days: DataFrame) -> DataFrame:
    """Sectors ranked by their summed daily return in each week (from Monday), and the places gained since the week before."""
    week = F.trunc("trade_date", "week").alias("week_start")
    weeks = sector_days.groupBy("sector", week).agg(F.round(F.sum("avg_sector_return"), 10).alias("weekly_return"))
    best = Window.partitionBy("week_start").orderBy(F.col("weekly_return").desc_nulls_first())
    weeks = weeks.withColumn("weekly_rank", F.rank().over(best))
    own = Window.partitionBy("sector").orderBy("week_start")
    follows = F.lag("week_start").over(own) == F.date_sub("week_start", 7)
    change = F.when(follows, F.lag("weekly_rank").over(own) - F.col("weekly_rank"))
    return weeks.withColumn("rank_change", change)


def stock_screener(
    companies: DataFrame, moving_averages: DataFrame, volatility: DataFrame, sector_days: DataFrame, spikes: DataFrame
) -> DataFrame:
    """Every stock as of its own latest day: price, signal, volatility, volume spike, last crossover and its sector's standing.

    Takes the company dimension, the three analytics tables and the volume
    spikes. Each is cut down to one row per symbol by an aggregate before the
    joins; a NULL symbol is a stock of its own and a NULL sector matches the
    NULL sector.
    """

    def latest(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.groupBy(F.col("symbol").alias(f"{name}_symbol")).agg(F.max(F.struct("trade_date", *columns)).alias(name))

    stocks = latest(moving_averages, "now", "close_price", "signal_30d", "volume_ratio").withColumnRenamed("now_symbol", "symbol")
    others = {
        "risk": latest(volatility, "risk", "volatility_30d_annualized", "is_high_volatility"),
        "spike": latest(spikes, "spike"),
        "cross": latest(sma_crossovers(moving_averages), "cross", "crossover"),
    }
    for name, table in others.items():
        stocks = stocks.join(table, F.col("symbol").eqNullSafe(F.col(f"{name}_symbol")), "left")
    names = companies.select("symbol", "company_name", "sector").where(F.col("symbol").isNotNull())
    standing = sector_days.select(
        F.col("sector").alias("of_sector"), F.col("trade_date").alias("on_date"), "ytd_cumulative_return", "daily_sector_rank"
    )
    same_day = F.col("sector").eqNullSafe(F.col("of_sector")) & (F.col("now.trade_date") == F.col("on_date"))
    return stocks.join(names, "symbol", "left").join(standing, same_day, "left").select(
        "symbol",
        "company_name",
        "sector",
        "now.trade_date",
        "now.close_price",
        "now.signal_30d",
        F.col("cross.crossover").alias("last_crossover"),
        F.col("cross.trade_date").alias("last_crossover_date"),
        "risk.volatility_30d_annualized",
        "risk.is_high_volatility",
        "now.volume_ratio",
        F.coalesce(F.col("spike.trade_date") == F.col("now.trade_date"), F.lit(False)).alias("is_volume_spike"),
        F.col("ytd_cumulative_return").alias("sector_ytd_return"),
        F.col("daily_sector_rank").alias("sector_rank"),
    )


def monthly_ohlcv(stg: DataFrame) -> DataFrame:
    """Daily bars resampled to calendar months per symbol."""
    month = F.trunc("trade_date", "month").alias("month_start")
    return stg.groupBy("symbol", month).agg(
        F.min(F.struct("trade_date", "open_price")).getField("open_price").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(F.struct("trade_date", "close_price")).getField("close_price").alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def missing_trading_days(stg: DataFrame) -> DataFrame:
    """Weekdays strictly inside each symbol's history that have no bar.

    Each symbol's calendar is generated on the executors from its first and
    last date, then bars are removed with a null-safe anti join.
    """
    bounds = stg.groupBy("symbol").agg(
        F.date_add(F.min("trade_date"), 1).alias("start"), F.max("trade_date").alias("end")
    )
    days = bounds.where(F.col("start") < F.col("end")).select(
        "symbol",
        F.explode(F.sequence("start", F.date_sub("end", 1))).alias("missing_date"),
    )
    weekdays = days.where(~F.dayofweek("missing_date").isin(1, 7))
    have = stg.select(F.col("symbol").alias("_s"), F.col("trade_date").alias("_d"))
    cond = [weekdays["symbol"].eqNullSafe(have["_s"]), weekdays["missing_date"] == have["_d"]]
    return weekdays.join(have, cond, "left_anti")


def date_spine_days(stg: DataFrame) -> DataFrame:
    """Every calendar day from the first staged trade date up to, not including, the last."""
    bounds = stg.agg(F.min("trade_date").alias("start"), F.max("trade_date").alias("end"))
    return date_spine(bounds, "day")


def typical_price(stg: DataFrame) -> DataFrame:
    """Per bar: (high + low + close) / 3 and 100 * (high - low) / close, NULL-safe."""
    total = safe_add("high_price", "low_price", "close_price")
    spread = safe_subtract("high_price", "low_price")
    return stg.select(
        "price_id",
        (total.cast("double") / F.lit(3.0)).alias("typical_price"),
        safe_divide(spread.cast("double") * F.lit(100.0), F.col("close_price").cast("double")).alias(
            "range_pct"
        ),
    )


def unpivot_prices(fact: DataFrame) -> DataFrame:
    """The fact's OHLCV columns as rows of (field_name, text value) per symbol and day."""
    return unpivot(fact.select("symbol", "trade_date", *OHLCV), exclude=("symbol", "trade_date"))


def star_fact_columns(fact: DataFrame) -> DataFrame:
    """Every fact column except the keys and load time, prefixed with ``f_``."""
    return star(fact, except_=("price_id", "company_key", "date_key", "loaded_at"), prefix="f_")


def symbols_without_company(fact: DataFrame) -> DataFrame:
    """Priced symbols with no company row: bars and date range per symbol."""
    return (
        fact.where(F.col("company_key").isNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("bar_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def top_symbols_by_pulls(raw: DataFrame, top: int = 10) -> DataFrame:
    """The symbols landed most often, most first, then by symbol with NULL last."""
    return column_values(raw, "symbol", max_records=top, count_name="pull_count")


# Bar validation rules in the order they are tested; the first broken one is the reason.
VALIDATION_RULES = (
    ("missing_value", "any of open, high, low, close, volume is NULL"),
    ("zero_open", "open is 0"),
    ("high_below_low", "high < low"),
    ("close_out_of_range", "close < low or close > high"),
)


def validation_reason(bars: DataFrame) -> F.Column:
    """The first broken rule of a bar, NULL for a valid bar."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    missing = F.lit(False)
    for name in OHLCV:
        missing = missing | F.col(name).isNull()
    return (
        F.when(missing, F.lit("missing_value"))
        .when(o == 0, F.lit("zero_open"))
        .when(h < lo, F.lit("high_below_low"))
        .when((c < lo) | (c > h), F.lit("close_out_of_range"))
    )


def validate_bars(stg: DataFrame) -> DataFrame:
    """Staged bars with ``reason`` = the first rule they break, NULL when clean."""
    return stg.withColumn("reason", validation_reason(stg))


def bar_validation_quarantine(stg: DataFrame) -> DataFrame:
    """Bars breaking a price rule: price_id, symbol, trade_date, reason."""
    return (
        validate_bars(stg)
        .where(F.col("reason").isNotNull())
        .select("price_id", "symbol", "trade_date", "reason")
    )


def approx_return_quantiles(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector: number of returns and approximate 1st, 50th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so no sector's returns are collected in one place; its rank error is at
    most n / QUANTILE_ACCURACY.
    """
    r = F.col("daily_return_pct")
    rows = with_sector(fact.where(r.isNotNull()), companies)
    q = F.percentile_approx(r.cast("double"), list(RETURN_QUANTILES), QUANTILE_ACCURACY)
    return rows.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sector",
        "n",
        F.col("_q")[0].alias("p01"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p99"),
    )


# Reference SQL (DuckDB) of the reports, built on the star and analytics CTEs.
def _star_sql(body: str) -> str:
    from quotemart.plans.star import STAR_CTES

    return f"{STAR_CTES}\n{body}"


def _ma_sql(body: str) -> str:
    from quotemart.plans.analytics import MA_CTE

    return _star_sql(f"{MA_CTE}\n{body}").replace("\n,\nma_stats", ",\nma_stats")


SMA_CROSSOVERS_SQL = _ma_sql("""
SELECT symbol, trade_date, close_price, moving_30d_avg,
       CASE WHEN signal_30d = 'ABOVE' THEN 'BUY' ELSE 'SELL' END AS crossover
FROM (SELECT *, lag(signal_30d) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM ma)
WHERE prev IS NOT NULL AND prev <> signal_30d""")

_HALF_UP_RETURN = """CAST(CAST(sign(exit_price - entry_price) * sign(entry_price)
            * ((abs(CAST((exit_price - entry_price) * 10000 AS HUGEINT)) * 2000000
                + abs(CAST(nullif(entry_price, 0) * 10000 AS HUGEINT)))
               // (2 * abs(CAST(nullif(entry_price, 0) * 10000 AS HUGEINT))))
            AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4))"""

SIGNAL_TRADES_SQL = _ma_sql(f"""
, signals AS (
    SELECT symbol, trade_date, close_price, signal_30d
    FROM (SELECT *, lag(signal_30d) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM ma)
    WHERE prev IS NOT NULL AND prev <> signal_30d
),
trades AS (
    SELECT b.symbol, b.trade_date AS entry_date, b.close_price AS entry_price,
           min(s.trade_date) AS exit_date, arg_min(s.close_price, s.trade_date) AS exit_price
    FROM signals b LEFT JOIN signals s
      ON s.symbol IS NOT DISTINCT FROM b.symbol AND s.trade_date > b.trade_date AND s.signal_30d <> 'ABOVE'
    WHERE b.signal_30d = 'ABOVE' GROUP BY ALL
)
SELECT *, {_HALF_UP_RETURN} AS return_pct FROM trades""").replace("\n\n, signals", ",\nsignals")

SECTOR_WEIGHTED_PORTFOLIO_SQL = _star_sql("""
, returns AS (
    SELECT symbol, trade_date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM stg
),
rounded AS (
    SELECT symbol, trade_date, CAST(sign(close_price - prev) * sign(prev)
           * ((abs(CAST((close_price - prev) * 10000 AS HUGEINT)) * 2000000 + abs(CAST(nullif(prev, 0) * 10000 AS HUGEINT)))
              // (2 * abs(CAST(nullif(prev, 0) * 10000 AS HUGEINT)))) AS DOUBLE) / 10000 AS r
    FROM returns
),
sectors AS (
    SELECT r.trade_date, c.sector, avg(r.r) AS r FROM rounded r LEFT JOIN dim_company c ON c.symbol = r.symbol GROUP BY ALL
),
days AS (
    SELECT trade_date, count(r) FILTER (WHERE sector IS NOT NULL) AS sector_count, avg(r) FILTER (WHERE sector IS NOT NULL) AS r
    FROM sectors GROUP BY trade_date
),
valued AS (
    SELECT *, 100 * product(1 + coalesce(r, 0) / 100) OVER (ORDER BY trade_date) AS portfolio_value FROM days
)
SELECT trade_date, sector_count, round(r, 10) AS portfolio_return_pct, portfolio_value,
       round(100 * (portfolio_value / greatest(100, max(portfolio_value) OVER (ORDER BY trade_date)) - 1), 10) AS drawdown_pct
FROM valued""").replace("\n, returns AS", ",\nreturns AS")

SECTOR_BREADTH_SQL = _ma_sql("""
SELECT c.sector, m.trade_date, count(*) AS stock_count,
       count(*) FILTER (WHERE m.signal_30d = 'ABOVE') AS above_count,
       100.0 * count(*) FILTER (WHERE m.signal_30d = 'ABOVE') / count(*) AS breadth_pct
FROM ma m LEFT JOIN dim_company c ON c.symbol = m.symbol
GROUP BY c.sector, m.trade_date""")

RETURN_HISTOGRAM_SQL = _star_sql("""
SELECT CAST(CASE WHEN r < -10 THEN 0 WHEN r >= 10 THEN 21 ELSE floor((r + 10) * 20 / 20) + 1 END AS BIGINT)
           AS bucket, count(*) AS bar_count
FROM (SELECT CAST(daily_return_pct AS DOUBLE) AS r FROM fact WHERE daily_return_pct IS NOT NULL)
GROUP BY 1""")

TOP_MOVERS_DAILY_SQL = _star_sql("""
SELECT * FROM (
    SELECT trade_date, symbol, daily_return_pct,
           CAST(rank() OVER (PARTITION BY trade_date ORDER BY daily_return_pct DESC) AS INTEGER) AS mover_rank
    FROM fact WHERE daily_return_pct IS NOT NULL)
WHERE mover_rank <= 5""")

LATEST_PRICES_SQL = _star_sql("""
SELECT l.symbol, c.company_name, c.sector, l.trade_date, l.close_price, l.prev_close,
       CASE WHEN l.prev_close <> 0
            THEN CAST(l.close_price - l.prev_close AS DOUBLE) * 100.0 / CAST(l.prev_close AS DOUBLE) END
           AS change_pct
FROM (SELECT symbol, trade_date, close_price,
             lead(close_price) OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS prev_close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn
      FROM fact) l
LEFT JOIN dim_company c ON c.symbol = l.symbol
WHERE l.rn = 1""")

MONTHLY_OHLCV_SQL = _star_sql("""
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
FROM stg GROUP BY 1, 2""")

MISSING_TRADING_DAYS_SQL = _star_sql("""
, bounds AS (SELECT symbol, min(trade_date) AS first, max(trade_date) AS last FROM stg GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(first + 1, last - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
         FROM bounds WHERE last - first > 1)
SELECT d.symbol, d.missing_date FROM days d
WHERE dayofweek(d.missing_date) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM stg s WHERE s.symbol IS NOT DISTINCT FROM d.symbol AND s.trade_date = d.missing_date)"""
).replace("\n, bounds AS", ",\nbounds AS")

DATE_SPINE_DAYS_SQL = _star_sql("""
SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date) - 1, INTERVAL 1 DAY)) AS DATE) AS date_day
FROM stg HAVING max(trade_date) > min(trade_date)""")

TYPICAL_PRICE_SQL = _star_sql("""
SELECT price_id,
       CAST(coalesce(high_price, 0) + coalesce(low_price, 0) + coalesce(close_price, 0) AS DOUBLE) / 3.0
           AS typical_price,
       CASE WHEN close_price <> 0
            THEN CAST(coalesce(high_price, 0) - coalesce(low_price, 0) AS DOUBLE) * 100.0 / CAST(close_price AS DOUBLE)
       END AS range_pct
FROM stg""")

UNPIVOT_PRICES_SQL = _star_sql("""
SELECT symbol, trade_date, 'open_price' AS field_name, CAST(open_price AS VARCHAR) AS value FROM fact
UNION ALL SELECT symbol, trade_date, 'high_price', CAST(high_price AS VARCHAR) FROM fact
UNION ALL SELECT symbol, trade_date, 'low_price', CAST(low_price AS VARCHAR) FROM fact
UNION ALL SELECT symbol, trade_date, 'close_price', CAST(close_price AS VARCHAR) FROM fact
UNION ALL SELECT symbol, trade_date, 'volume', CAST(volume AS VARCHAR) FROM fact""")

STAR_FACT_COLUMNS_SQL = _star_sql("""
SELECT symbol AS f_symbol, trade_date AS f_trade_date, open_price AS f_open_price,
       high_price AS f_high_price, low_price AS f_low_price, close_price AS f_close_price,
       volume AS f_volume, daily_price_change AS f_daily_price_change,
       daily_return_pct AS f_daily_return_pct, daily_range AS f_daily_range
FROM fact""")

SYMBOLS_WITHOUT_COMPANY_SQL = _star_sql("""
SELECT symbol, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM fact WHERE company_key IS NULL GROUP BY symbol""")

TOP_SYMBOLS_BY_PULLS_SQL = """
SELECT symbol, count(*) AS pull_count FROM daily_prices_raw
GROUP BY symbol ORDER BY pull_count DESC, symbol ASC NULLS LAST LIMIT 10"""

BAR_VALIDATION_QUARANTINE_SQL = _star_sql("""
SELECT * FROM (
    SELECT price_id, symbol, trade_date,
           CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL
                     OR close_price IS NULL OR volume IS NULL THEN 'missing_value'
                WHEN open_price = 0 THEN 'zero_open'
                WHEN high_price < low_price THEN 'high_below_low'
                WHEN close_price < low_price OR close_price > high_price THEN 'close_out_of_range'
           END AS reason
    FROM stg)
WHERE reason IS NOT NULL""")

NULLCHECK_SEED_SQL = """
SELECT nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name, nullif(sector, '') AS sector,
       nullif(sub_industry, '') AS sub_industry, nullif(market_cap_category, '') AS market_cap_category
FROM seed_companies"""

OVERNIGHT_GAPS_SQL = _star_sql("""
SELECT symbol, trade_date, prev_close, open_price, open_price - prev_close AS gap,
       CAST(CAST(sign(open_price - prev_close) * sign(prev_close)
            * ((abs(CAST((open_price - prev_close) * 10000 AS HUGEINT)) * 2000000
                + abs(CAST(nullif(prev_close, 0) * 10000 AS HUGEINT)))
               // (2 * abs(CAST(nullif(prev_close, 0) * 10000 AS HUGEINT))))
            AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS gap_pct
FROM (SELECT symbol, trade_date, open_price,
             lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
      FROM fact)
WHERE prev_close IS NOT NULL""")


def _screener_sql() -> str:
    from quotemart.plans import analytics, star

    tables = {
        "ma": analytics.ANALYTICS_MOVING_AVERAGES_SQL,
        "vol": analytics.ANALYTICS_VOLATILITY_SQL,
        "sectors": analytics.ANALYTICS_SECTOR_PERFORMANCE_SQL,
        "spikes": analytics.VOLUME_SPIKES_SQL,
        "crossings": SMA_CROSSOVERS_SQL,
        "companies": star.DIM_COMPANY_SQL,
    }
    ctes = ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items())
    return f"""WITH {ctes},
latest AS (SELECT symbol, max(trade_date) AS trade_date FROM ma GROUP BY symbol),
crossed AS (SELECT symbol, max(trade_date) AS day, arg_max(crossover, trade_date) AS crossover FROM crossings GROUP BY symbol)
SELECT m.symbol, c.company_name, c.sector, m.trade_date, m.close_price, m.signal_30d,
       x.crossover AS last_crossover, x.day AS last_crossover_date, v.volatility_30d_annualized, v.is_high_volatility,
       m.volume_ratio, p.trade_date IS NOT NULL AS is_volume_spike,
       s.ytd_cumulative_return AS sector_ytd_return, s.daily_sector_rank AS sector_rank
FROM latest l
JOIN ma m ON m.symbol IS NOT DISTINCT FROM l.symbol AND m.trade_date = l.trade_date
JOIN vol v ON v.symbol IS NOT DISTINCT FROM l.symbol AND v.trade_date = l.trade_date
LEFT JOIN spikes p ON p.symbol IS NOT DISTINCT FROM l.symbol AND p.trade_date = l.trade_date
LEFT JOIN crossed x ON x.symbol IS NOT DISTINCT FROM l.symbol
LEFT JOIN companies c ON c.symbol = l.symbol
LEFT JOIN sectors s ON s.sector IS NOT DISTINCT FROM c.sector AND s.trade_date = l.trade_date"""


STOCK_SCREENER_SQL = _screener_sql()
