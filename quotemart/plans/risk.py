"""How risky it is to hold stocks: falls below a peak, stocks that move together, and the calmest mix of sectors.

Correlations compare every pair of stocks. Their returns are laid out as
blocks of days by stocks, and blocks are multiplied with each other, so no row
is made for a pair of stocks and a day. Each task takes two groups of blocks:
a stock's returns, packed to a few bytes a day, are sent once for every group,
not for every block.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.arith import percent_half_up
from quotemart.plans.analytics import TRADING_DAYS_PER_YEAR
from quotemart.plans.reports import sector_of_symbol
from quotemart.plans.star import STAR_CTES

PEERS = 5
# Stocks in a block; two blocks of ten years of returns take about 20 MB.
BLOCK_SYMBOLS = 256
# Blocks that are sent to a task together, and groups of blocks that keep small tables spread over tasks.
_GROUP_BLOCKS = 8
_LEAST_GROUPS = 8
_RETURN_UNITS = 10_000  # a return in percent has four places
_PEER_SCHEMA = "symbol string, peer_symbol string, correlation double, shared_days bigint"
_WEIGHT_SCHEMA = "sector string, weight double, portfolio_volatility_pct double"
# The variance of the weights found exceeds the least possible by this share at most.
_VARIANCE_GAP = 1e-8


def drawdown_episodes(stg: DataFrame) -> DataFrame:
    """One row for each time that a stock's close stayed below its highest close so far.

    ``peak_date`` is the day before the fall, ``recovery_date`` the first day
    that reached the highest close again, NULL while none has. Days without a
    close are skipped. Prices are not adjusted for splits.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    peak_before = F.max("close_price").over(days.rowsBetween(Window.unboundedPreceding, -1))
    closes = stg.where(F.col("close_price").isNotNull()).select("symbol", "trade_date", "close_price")
    closes = closes.withColumn("below", F.coalesce(F.col("close_price") < peak_before, F.lit(False)))
    # Each day at or above the peak begins an episode; most have no day below it.
    episodes = closes.withColumn("episode", F.count_if(~F.col("below")).over(days)).groupBy("symbol", "episode").agg(
        F.min(F.struct("trade_date", "close_price")).alias("peak"),
        F.min(F.when(F.col("below"), F.struct("close_price", "trade_date"))).alias("trough"),
    )
    recovered = F.lead("peak.trade_date").over(Window.partitionBy("symbol").orderBy("episode"))
    fall = F.col("trough.close_price") - F.col("peak.close_price")
    return episodes.withColumn("recovery_date", recovered).where(F.col("trough").isNotNull()).select(
        "symbol",
        F.col("peak.trade_date").alias("peak_date"),
        F.col("peak.close_price").alias("peak_price"),
        F.col("trough.trade_date").alias("trough_date"),
        F.col("trough.close_price").alias("trough_price"),
        "recovery_date",
        percent_half_up(fall, F.col("peak.close_price"), 4).alias("drawdown_pct"),
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Doubles as compressed bytes; those of the same place stand together, as they are alike for whole numbers."""
    return zlib.compress(np.asarray(numbers, dtype="<f8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<f8").ravel()


def _pack_stocks(batches):
    """Stocks with their days, as steps from one to the next, and returns packed."""
    for stocks in batches:
        days, returns = [], []
        for own_days, own_returns in zip(stocks["days"], stocks["returns"], strict=True):
            order = np.argsort(own_days)
            days.append(pack_numbers(np.diff(own_days[order], prepend=0)))
            returns.append(pack_numbers(own_returns[order]))
        yield pd.DataFrame({"symbol": stocks["symbol"], "days": days, "returns": returns})


def _blocks(packed: pd.DataFrame, block_symbols: int) -> list[pd.DataFrame]:
    """Packed stocks in blocks, unpacked; both are in order of the symbol."""
    stocks = packed.sort_values("symbol")[["symbol", "days", "returns"]]
    stocks["days"] = [np.cumsum(unpack_numbers(own)) for own in stocks["days"]]
    stocks["returns"] = [unpack_numbers(own) for own in stocks["returns"]]
    return [stocks.iloc[i : i + block_symbols] for i in range(0, len(stocks), block_symbols)]


def n_groups(n_symbols: int, block_symbols: int = BLOCK_SYMBOLS) -> int:
    """Groups of blocks that so many stocks are dealt into."""
    blocks = max(1, -(-n_symbols // block_symbols))
    return max(min(blocks, _LEAST_GROUPS), -(-blocks // _GROUP_BLOCKS))


def _by_day(stocks: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns of the stocks as days by stocks, 0 where there is none, and where there is one."""
    values, known = np.zeros((len(days), len(stocks))), np.zeros((len(days), len(stocks)))
    for i, (own, returns) in enumerate(zip(stocks["days"], stocks["returns"], strict=True)):
        at = np.searchsorted(days, own)
        values[at, i], known[at, i] = returns, 1
    return values, known


def correlations(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared days of each stock of ``a`` with each of ``b``; nan where a return never varies.

    Returns are whole numbers, so that their sums are exact.
    """
    days = np.unique(np.concatenate([*a["days"], *b["days"]]))
    (x, in_x), (y, in_y) = _by_day(a, days), _by_day(b, days)
    n = in_x.T @ in_y
    sum_x, sum_y = x.T @ in_y, in_x.T @ y
    spread_x = n * ((x * x).T @ in_y) - sum_x * sum_x
    spread_y = n * (in_x.T @ (y * y)) - sum_y * sum_y
    varies = (spread_x > 0) & (spread_y > 0)
    spread = np.sqrt(np.where(varies, spread_x, np.nan)) * np.sqrt(np.where(varies, spread_y, np.nan))
    return np.clip((n * (x.T @ y) - sum_x * sum_y) / spread, -1, 1), n


def _best_peers(symbols: np.ndarray, peers: np.ndarray, r: np.ndarray, n: np.ndarray, top: int) -> pd.DataFrame:
    """The ``top`` defined correlations of each row, ties to the lesser symbol; ``peers`` are in order."""
    best = np.argsort(np.where(np.isnan(r), np.inf, -r), axis=1, kind="stable")[:, :top]
    row = np.repeat(np.arange(len(symbols)), best.shape[1])
    found = pd.DataFrame({"symbol": symbols[row], "peer_symbol": peers[best.ravel()], "correlation": r[row, best.ravel()]})
    found["shared_days"] = n[row, best.ravel()].astype(np.int64)
    return found[found["correlation"].notna()]


def correlated_peers(
    returns: DataFrame, top: int = PEERS, least_days: int = TRADING_DAYS_PER_YEAR, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """For each stock the ``top`` others whose daily returns correlate most with its own.

    ``returns`` has one ``return_pct`` with four places per symbol and day. A
    pair counts if both have a return on ``least_days`` days or more and
    neither is the same on all of these. Correlations are rounded to ten
    places; ties go to the lesser symbol.
    """
    known = returns.where(F.col("symbol").isNotNull() & F.col("return_pct").isNotNull())
    units = (F.col("return_pct") * _RETURN_UNITS).cast("double")
    stocks = known.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), units.alias("r"))).alias("own"))
    stocks = stocks.select("symbol", F.col("own.day").alias("days"), F.col("own.r").alias("returns"))
    stocks = stocks.mapInPandas(_pack_stocks, "symbol string, days binary, returns binary")
    groups = n_groups(returns.select("symbol").distinct().count(), block_symbols)
    others = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    dealt = stocks.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(groups)).cast("int")).withColumn("other", others)
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def best_of(a: pd.DataFrame, b: pd.DataFrame) -> list[pd.DataFrame]:
        """The best peers that the stocks of two blocks find in each other."""
        r, n = correlations(a, b)
        r = np.where(n >= least_days, np.round(r, 10), np.nan)
        left, right = a["symbol"].to_numpy(), b["symbol"].to_numpy()
        if a is b:
            np.fill_diagonal(r, np.nan)
            return [_best_peers(left, right, r, n, top)]
        return [_best_peers(left, right, r, n, top), _best_peers(right, left, r.T, n.T, top)]

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = _blocks(rows[rows["own"] == key[0]], block_symbols)
        if key[0] == key[1]:
            pairs = itertools.combinations_with_replacement(first, 2)
        else:
            pairs = itertools.product(first, _blocks(rows[rows["own"] == key[1]], block_symbols))
        best = [found for a, b in pairs for found in best_of(a, b)]
        return pd.concat(best) if best else pd.DataFrame()

    found = dealt.drop("other").groupBy("low", "high").applyInPandas(compare, _PEER_SCHEMA)
    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer_symbol")
    ranked = found.withColumn("peer_rank", F.row_number().over(best)).where(F.col("peer_rank") <= top)
    return ranked.select("symbol", "peer_rank", "peer_symbol", "correlation", "shared_days")


def calmest_weights(covariance: np.ndarray) -> np.ndarray:
    """Weights of at least 0 with sum 1 whose portfolio varies least.

    Weight moves from the holding that adds most to the variance to the one
    that adds least, each time by the best amount, until no mix can be calmer
    by more than a tiny share.
    """
    weights = np.full(len(covariance), 1 / len(covariance))
    while True:
        slope = covariance @ weights
        variance = weights @ slope
        up, down = int(np.argmin(slope)), int(np.argmax(np.where(weights > 0, slope, -np.inf)))
        # The variance is convex, so no mix lies lower than its slope promises.
        if 2 * (variance - slope[up]) <= _VARIANCE_GAP * variance or slope[down] <= slope[up]:
            return weights / weights.sum()
        bend = covariance[up, up] + covariance[down, down] - 2 * covariance[up, down]
        gain = slope[down] - slope[up]
        step = weights[down] if bend * weights[down] <= gain else gain / bend
        moved = weights.copy()
        moved[up] += step
        moved[down] = weights[down] - step
        if moved @ covariance @ moved >= variance:  # rounding leaves nothing to gain
            return weights / weights.sum()
        weights = moved


def minimum_variance_sectors(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Weights of the sectors, none negative, that make the calmest portfolio, and its yearly volatility in percent.

    A sector's return is the mean over its stocks that day. Only days on which
    every sector has one count; with fewer than two of them there are no rows.
    The last step takes one row per sector and day, whatever the number of stocks.
    """
    held = sector_of_symbol(returns, companies).where(F.col("sector").isNotNull() & F.col("return_pct").isNotNull())
    sectors = held.groupBy("trade_date", "sector").agg(F.avg(F.col("return_pct").cast("double")).alias("r"))

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        days = rows.pivot(index="trade_date", columns="sector", values="r").dropna()
        if len(days) < 2:
            return pd.DataFrame()
        covariance = np.atleast_2d(np.cov(days.to_numpy(), rowvar=False))
        weights = calmest_weights(covariance)
        volatility = np.sqrt(weights @ covariance @ weights * TRADING_DAYS_PER_YEAR)
        return pd.DataFrame({"sector": days.columns, "weight": weights, "portfolio_volatility_pct": volatility})

    return sectors.groupBy().applyInPandas(weigh, _WEIGHT_SCHEMA)


# Reference SQL (DuckDB).
DRAWDOWN_EPISODES_SQL = f"""{STAR_CTES},
closes AS (
    SELECT symbol, trade_date, close_price,
           coalesce(close_price < max(close_price) OVER (
               PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS below
    FROM stg WHERE close_price IS NOT NULL
),
falls AS (
    SELECT b.symbol, b.close_price, b.trade_date,
           (SELECT max(p.trade_date) FROM closes p
            WHERE p.symbol IS NOT DISTINCT FROM b.symbol AND NOT p.below AND p.trade_date < b.trade_date) AS peak_date,
           (SELECT min(p.trade_date) FROM closes p
            WHERE p.symbol IS NOT DISTINCT FROM b.symbol AND NOT p.below AND p.trade_date > b.trade_date) AS recovery_date
    FROM closes b WHERE b.below
),
episodes AS (
    SELECT symbol, peak_date, recovery_date, min(close_price) AS trough_price,
           arg_min(trade_date, (close_price, trade_date)) AS trough_date
    FROM falls GROUP BY ALL
)
SELECT e.symbol, e.peak_date, p.close_price AS peak_price, e.trough_date, e.trough_price, e.recovery_date,
       CAST(CAST(sign(e.trough_price - p.close_price) * sign(p.close_price)
            * ((abs(CAST((e.trough_price - p.close_price) * 10000 AS HUGEINT)) * 2000000
                + abs(CAST(nullif(p.close_price, 0) * 10000 AS HUGEINT)))
               // (2 * abs(CAST(nullif(p.close_price, 0) * 10000 AS HUGEINT))))
            AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS drawdown_pct
FROM episodes e JOIN closes p ON p.symbol IS NOT DISTINCT FROM e.symbol AND p.trade_date = e.peak_date"""

CORRELATED_PEERS_SQL = f"""{STAR_CTES},
closes AS (
    SELECT symbol, trade_date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
    FROM stg WHERE symbol IS NOT NULL
),
returns AS (
    SELECT symbol, trade_date,
           CAST(sign(close_price - prev) * sign(prev)
                * ((abs(CAST((close_price - prev) * 10000 AS HUGEINT)) * 2000000 + abs(CAST(nullif(prev, 0) * 10000 AS HUGEINT)))
                   // (2 * abs(CAST(nullif(prev, 0) * 10000 AS HUGEINT)))) AS HUGEINT) AS r
    FROM closes WHERE close_price IS NOT NULL AND prev <> 0
),
sums AS (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS n, sum(a.r * b.r) AS ab,
           sum(a.r) AS a, sum(b.r) AS b, sum(a.r * a.r) AS aa, sum(b.r * b.r) AS bb
    FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= {TRADING_DAYS_PER_YEAR}
),
pairs AS (
    SELECT symbol, peer_symbol, n AS shared_days,
           round(CAST(n * ab - a * b AS DOUBLE)
                 / (sqrt(CAST(n * aa - a * a AS DOUBLE)) * sqrt(CAST(n * bb - b * b AS DOUBLE))), 10) AS correlation
    FROM sums WHERE n * aa > a * a AND n * bb > b * b
)
SELECT symbol, CAST(row_number() OVER best AS INTEGER) AS peer_rank, peer_symbol, correlation, shared_days
FROM pairs
WINDOW best AS (PARTITION BY symbol ORDER BY correlation DESC, peer_symbol)
QUALIFY row_number() OVER best <= {PEERS}"""
