"""Analytics tables over the daily price fact.

Moving averages, signals and volume ratios are row-frame windows per symbol.
A symbol holds one row per trading day, so a symbol partition is bounded by
the length of its history however much raw data is landed. Pooled sector
windows are not bounded that way and run over split partitions (see
``quotemart.operators.windows``).

Means are computed from exact sums and one division: prices are summed as
integer ten-thousandths and volumes as integers, then divided once as
doubles. Comparisons and rounding of ratios use the exact integers.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.arith import ratio_half_up
from quotemart.functions.calendar import calendar_parts
from quotemart.operators.windows import (
    DEFAULT_CHUNK_ROWS,
    chunk_window,
    drop_copies,
    split_ordered_partitions,
)
from quotemart.plans.star import with_sector

PRICE_UNITS = 10_000  # a decimal(18,4) price in integer ten-thousandths
TRADING_DAYS_PER_YEAR = 252
_HALF = 2**32  # what the upper half of a long counts in


def _rows(partition, order, n: int) -> Window:
    return Window.partitionBy(partition).orderBy(order).rowsBetween(-(n - 1), 0)


def _price_units(col: str):
    return (F.col(col) * F.lit(PRICE_UNITS)).cast("long")


def _mean(sum_col, count_col, scale: float = 1.0):
    return F.when(count_col > 0, sum_col.cast("double") / (count_col * F.lit(scale)))


def moving_average_stats(fact: DataFrame) -> DataFrame:
    """Exact window sums and counts behind the moving averages, per fact row.

    ``_s7``, ``_s30``, ``_s90`` sum the close in ten-thousandths over 7, 30 and
    90 rows with counts ``_n7``, ``_n30``, ``_n90``; ``_v30`` and ``_m30`` sum
    and count the volume over 30 rows. All frames are the current row and up
    to n-1 earlier rows of the symbol by trade date.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)

    # A frame's sum is the difference of two running totals, which costs the same for a frame of any length.
    # The upper and lower half of each number have totals of their own, so that none outgrows a long.
    def totals(name: str, value) -> dict:
        halves = {"high": F.shiftright(value, 32), "low": value.bitwiseAND(F.lit(_HALF - 1))}
        return {f"{name}_{half}": F.coalesce(F.sum(part).over(so_far), F.lit(0)) for half, part in halves.items()}

    rows = fact.select("symbol", "trade_date", "close_price", "volume", _price_units("close_price").alias("_units"))
    counts = {"_n": F.count("close_price").over(so_far), "_m": F.count("volume").over(so_far)}
    rows = rows.withColumns(totals("_s", F.col("_units")) | totals("_v", F.col("volume")) | counts)

    def last(running: str, n: int):
        return F.col(running) - F.coalesce(F.lag(running, n).over(days), F.lit(0))

    columns = []
    for n, sums in ((7, [("_s", "_n")]), (30, [("_s", "_n"), ("_v", "_m")]), (90, [("_s", "_n")])):
        for value, count in sums:
            known = last(count, n)
            total = last(f"{value}_high", n) * F.lit(_HALF) + last(f"{value}_low", n)
            columns += [F.when(known > 0, total).alias(f"{value}{n}"), known.alias(f"{count}{n}")]
    return rows.select("symbol", "trade_date", "close_price", "volume", *columns)


MOVING_AVERAGE_COLUMNS = (
    "symbol",
    "trade_date",
    "close_price",
    "volume",
    "moving_7d_avg",
    "moving_30d_avg",
    "moving_90d_avg",
    "signal_30d",
    "volume_30d_avg",
    "volume_ratio",
)


def with_moving_averages(stats: DataFrame) -> DataFrame:
    """The averages, signal and volume ratio from ``moving_average_stats``,
    keeping the exact helper columns."""
    above = _price_units("close_price") * F.col("_n30") > F.col("_s30")
    return stats.select(
        "*",
        _mean(F.col("_s7"), F.col("_n7"), PRICE_UNITS).alias("moving_7d_avg"),
        _mean(F.col("_s30"), F.col("_n30"), PRICE_UNITS).alias("moving_30d_avg"),
        _mean(F.col("_s90"), F.col("_n90"), PRICE_UNITS).alias("moving_90d_avg"),
        F.when(above, F.lit("ABOVE")).otherwise(F.lit("BELOW")).alias("signal_30d"),
        _mean(F.col("_v30"), F.col("_m30")).alias("volume_30d_avg"),
        # volume / (sum / n) = volume * n / sum, rounded exactly.
        ratio_half_up("(volume * _m30)", "_v30", 2).alias("volume_ratio"),
    )


def analytics_moving_averages(fact: DataFrame) -> DataFrame:
    """7, 30 and 90-row moving averages of close, the 30-row signal and volume ratio.

    Frames hold the current row and up to n-1 earlier rows of the symbol by
    trade date. ``signal_30d`` is ABOVE when close is strictly above its
    30-row mean (ties and NULLs are BELOW); ``volume_ratio`` is volume over
    its 30-row mean rounded half up to 2 places, NULL for a zero mean.
    """
    return with_moving_averages(moving_average_stats(fact)).select(*MOVING_AVERAGE_COLUMNS)


def volume_spikes(fact: DataFrame, threshold=1) -> DataFrame:
    """Days whose volume is above ``threshold`` times the 30-row mean volume.

    Compared exactly on the integer sums (volume * n > threshold * sum), not
    on the rounded ratio. NULL volume or mean is excluded.
    """
    factor = F.lit(Decimal(str(threshold)))
    rows = with_moving_averages(moving_average_stats(fact))
    spike = (F.col("volume") * F.col("_m30")).cast("decimal(38,0)") > factor * F.col("_v30")
    return rows.where(F.col("_m30") > 0).where(spike).select(
        "symbol", "trade_date", "volume", "volume_30d_avg", "volume_ratio"
    )


def annualised(stddev_col):
    return F.round(stddev_col * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)), 4)


def analytics_volatility(
    fact: DataFrame, companies: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Annualised 30-row volatility of daily returns per symbol and pooled per sector.

    The sector frame is the current and 29 previous stock-day rows of the
    sector ordered by (trade_date, symbol), a NULL symbol first; it is a row
    count, not 30 days. ``is_high_volatility`` is true when the rounded stock
    value is above 1.5 times the rounded sector value, false on NULL.
    """
    rows = with_sector(fact, companies).select(
        "symbol", "sector", "trade_date", "close_price", "daily_return_pct"
    )
    by_symbol = rows.withColumn(
        "volatility_30d_annualized",
        annualised(F.stddev_samp("daily_return_pct").over(_rows("symbol", "trade_date", 30))),
    )
    split = split_ordered_partitions(
        by_symbol,
        partition_by=["sector"],
        split_by="trade_date",
        order_within=[F.col("symbol").asc_nulls_first()],
        lookback=29,
        chunk_rows=chunk_rows,
    )
    sector_frame = chunk_window(["sector"]).rowsBetween(-29, 0)
    pooled = drop_copies(
        split.withColumn(
            "sector_volatility_30d_annualized",
            annualised(F.stddev_samp("daily_return_pct").over(sector_frame)),
        )
    )
    flag = F.coalesce(
        F.col("volatility_30d_annualized") > F.col("sector_volatility_30d_annualized") * F.lit(1.5),
        F.lit(False),
    )
    return pooled.select(
        "symbol",
        "sector",
        "trade_date",
        "close_price",
        "daily_return_pct",
        "volatility_30d_annualized",
        "sector_volatility_30d_annualized",
        flag.alias("is_high_volatility"),
    )


def analytics_sector_performance(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and trading day: mean return, volume, stock count, year-to-date
    running sum of the mean return and the day's rank of sectors (best first,
    a NULL mean first, ties sharing a rank)."""
    rows = with_sector(fact, companies)
    daily = rows.groupBy("sector", "trade_date").agg(
        F.sum("daily_return_pct").alias("_ret_sum"),
        F.count("daily_return_pct").alias("_ret_n"),
        F.sum("volume").alias("total_sector_volume"),
        F.count(F.lit(1)).alias("stock_count"),
    )
    parts = calendar_parts("trade_date")
    daily = daily.select(
        "sector",
        "trade_date",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["week_of_year"].alias("week_of_year"),
        _mean(F.col("_ret_sum"), F.col("_ret_n")).alias("avg_sector_return"),
        "total_sector_volume",
        "stock_count",
    )
    ytd = Window.partitionBy("sector", "year").orderBy("trade_date")
    by_day = Window.partitionBy("trade_date").orderBy(F.col("avg_sector_return").desc_nulls_first())
    return daily.select(
        "sector",
        "trade_date",
        "year",
        "month",
        "week_of_year",
        "avg_sector_return",
        F.col("total_sector_volume").cast("bigint").alias("total_sector_volume"),
        F.col("stock_count").cast("bigint").alias("stock_count"),
        F.sum("avg_sector_return").over(ytd).alias("ytd_cumulative_return"),
        F.rank().over(by_day).cast("int").alias("daily_sector_rank"),
    )


# Reference SQL (DuckDB) of the analytics tables, built on the star CTEs.
def _analytics_sql(body: str) -> str:
    from quotemart.plans.star import STAR_CTES

    return f"{STAR_CTES}{body}"


MA_CTE = """,
ma_stats AS (
    SELECT symbol, trade_date, close_price, volume,
        sum(CAST(close_price * 10000 AS BIGINT)) OVER w7 AS s7, count(close_price) OVER w7 AS n7,
        sum(CAST(close_price * 10000 AS BIGINT)) OVER w30 AS s30, count(close_price) OVER w30 AS n30,
        sum(CAST(close_price * 10000 AS BIGINT)) OVER w90 AS s90, count(close_price) OVER w90 AS n90,
        sum(volume) OVER w30 AS v30, count(volume) OVER w30 AS m30
    FROM fact
    WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w90 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
),
ma AS (
    SELECT symbol, trade_date, close_price, volume,
        CASE WHEN n7 > 0 THEN CAST(s7 AS DOUBLE) / (n7 * 10000.0) END AS moving_7d_avg,
        CASE WHEN n30 > 0 THEN CAST(s30 AS DOUBLE) / (n30 * 10000.0) END AS moving_30d_avg,
        CASE WHEN n90 > 0 THEN CAST(s90 AS DOUBLE) / (n90 * 10000.0) END AS moving_90d_avg,
        CASE WHEN CAST(close_price * 10000 AS BIGINT) * n30 > s30 THEN 'ABOVE' ELSE 'BELOW' END AS signal_30d,
        CASE WHEN m30 > 0 THEN CAST(v30 AS DOUBLE) / m30 END AS volume_30d_avg,
        CAST((CAST(volume AS HUGEINT) * m30 * 200 + v30) // (2 * nullif(v30, 0)) AS DOUBLE) / 100.0
            AS volume_ratio,
        v30, m30
    FROM ma_stats
)"""

ANALYTICS_MOVING_AVERAGES_SQL = _analytics_sql(
    MA_CTE
    + """
SELECT symbol, trade_date, close_price, volume, moving_7d_avg, moving_30d_avg, moving_90d_avg,
       signal_30d, volume_30d_avg, volume_ratio
FROM ma"""
)

VOLUME_SPIKES_SQL = _analytics_sql(
    MA_CTE
    + """
SELECT symbol, trade_date, volume, volume_30d_avg, volume_ratio
FROM ma WHERE m30 > 0 AND CAST(volume AS HUGEINT) * m30 > v30"""
)

ANALYTICS_VOLATILITY_SQL = _analytics_sql(
    """,
vol AS (
    SELECT f.symbol, c.sector, f.trade_date, f.close_price, f.daily_return_pct,
        round(stddev_samp(f.daily_return_pct) OVER (
            PARTITION BY f.symbol ORDER BY f.trade_date
            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252), 4) AS volatility_30d_annualized,
        round(stddev_samp(f.daily_return_pct) OVER (
            PARTITION BY c.sector ORDER BY f.trade_date, f.symbol NULLS FIRST
            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252), 4) AS sector_volatility_30d_annualized
    FROM fact f LEFT JOIN dim_company c ON c.company_key = f.company_key
)
SELECT *, coalesce(volatility_30d_annualized > 1.5 * sector_volatility_30d_annualized, false)
    AS is_high_volatility
FROM vol"""
)

ANALYTICS_SECTOR_PERFORMANCE_SQL = _analytics_sql(
    """,
daily AS (
    SELECT c.sector, f.trade_date, CAST(year(f.trade_date) AS INTEGER) AS year,
           CAST(month(f.trade_date) AS INTEGER) AS month, CAST(weekofyear(f.trade_date) AS INTEGER) AS week_of_year,
           CASE WHEN count(f.daily_return_pct) > 0
                THEN CAST(sum(f.daily_return_pct) AS DOUBLE) / count(f.daily_return_pct) END AS avg_sector_return,
           CAST(sum(f.volume) AS BIGINT) AS total_sector_volume, count(*) AS stock_count
    FROM fact f LEFT JOIN dim_company c ON c.company_key = f.company_key
    GROUP BY ALL
)
SELECT *, sum(avg_sector_return) OVER (PARTITION BY sector, year ORDER BY trade_date) AS ytd_cumulative_return,
       CAST(rank() OVER (PARTITION BY trade_date ORDER BY avg_sector_return DESC NULLS FIRST) AS INTEGER)
           AS daily_sector_rank
FROM daily"""
)
