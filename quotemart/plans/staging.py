"""From raw responses to typed daily bars.

Each landed response carries many days of bars, and consecutive pulls
overlap: a daily compact pull repeats the last hundred days, and a later pull
may restate a bar. Staging keeps, per symbol and trade date, the bar of the
newest pull.

The newest bar is chosen with a grouped ``max`` over a struct instead of a
ranking window. The aggregate runs partially on the map side, so the many
copies of a bar that arrive in one task are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.keys import surrogate_key
from quotemart.functions.payload import bar_columns, parse_series

BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
# The order that decides between two bars of one day: the newest pull, then
# the greatest close, open, high, low and volume, a NULL value losing.
WINNER_ORDER = ("ingestion_date", "close_price", "open_price", "high_price", "low_price", "volume")

STAGING_COLUMNS = (
    "price_id",
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "loaded_at",
)


def flatten_bars(raw: DataFrame) -> DataFrame:
    """One row per bar in every raw response, without deduplication.

    Columns: symbol, ingestion_date, trade_date, open_price, high_price,
    low_price, close_price, volume. A response without a readable series gives
    no rows; a date key that is not a date is skipped.
    """
    exploded = raw.select(
        "symbol",
        "ingestion_date",
        F.explode(parse_series(F.col("api_response"))).alias("day", "bar"),
    )
    return exploded.select(
        "symbol",
        "ingestion_date",
        F.col("day").try_cast("date").alias("trade_date"),
        *bar_columns(F.col("bar")),
    ).where(F.col("trade_date").isNotNull())


def latest_bars(bars: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) the bar of the latest ingestion, ties to the greatest values."""
    winner = F.max(F.struct(*WINNER_ORDER)).alias("w")
    picked = bars.groupBy("symbol", "trade_date").agg(winner)
    return picked.select(
        "symbol",
        "trade_date",
        *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
        F.col("w.ingestion_date").alias("loaded_at"),
    )


def with_price_id(bars: DataFrame) -> DataFrame:
    return bars.withColumn("price_id", surrogate_key("symbol", "trade_date"))


def stg_daily_prices(raw: DataFrame) -> DataFrame:
    """Typed daily bars, newest pull wins per symbol and day.

    Columns: price_id, symbol, trade_date, open_price, high_price, low_price,
    close_price, volume, loaded_at. ``price_id`` hashes symbol and trade date.
    """
    return with_price_id(latest_bars(flatten_bars(raw))).select(*STAGING_COLUMNS)


def bar_restatements(raw: DataFrame) -> DataFrame:
    """Bars whose values changed between pulls.

    One row per (symbol, trade_date) seen with more than one distinct
    (open, high, low, close, volume): pull_count counts the raw rows giving the
    bar, version_count the distinct versions, first_close is the close of the
    earliest pull (ties to the smallest values, NULLs last) and final_close the
    close staging keeps.
    """
    bars = flatten_bars(raw)
    key = ["symbol", "trade_date", *BAR_VALUES]
    # First level: collapse identical versions (most copies go away map-side).
    versions = bars.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
    )
    earliest_order = [F.col("first_seen")]
    for c in ("close_price", "open_price", "high_price", "low_price", "volume"):
        earliest_order += [F.col(c).isNull(), F.col(c)]
    latest_order = [F.col("last_seen").alias("ingestion_date")] + [
        F.col(c) for c in WINNER_ORDER[1:]
    ]
    per_bar = versions.groupBy("symbol", "trade_date").agg(
        F.sum("copies").alias("pull_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min(F.struct(*earliest_order)).alias("first"),
        F.max(F.struct(*latest_order)).alias("final"),
    )
    return per_bar.where(F.col("version_count") > 1).select(
        "symbol",
        "trade_date",
        "pull_count",
        "version_count",
        F.col("first.close_price").alias("first_close"),
        F.col("final.close_price").alias("final_close"),
    )


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every bar's history: one row for each stretch of pulls that gave the same values.

    ``valid_from`` is the stretch's first pull, ``valid_to`` that of the next
    stretch, NULL for the values that staging keeps. Values that return after
    a change are a version of their own. Of bars landed at the same time
    staging's order picks one. A window holds only the pulls of one symbol and
    day, so a symbol polled far more often than others is no burden.
    """
    greatest = F.max(F.struct(*WINNER_ORDER[1:])).alias("bar")
    pulls = flatten_bars(raw).groupBy("symbol", "trade_date", "ingestion_date").agg(greatest)
    history = Window.partitionBy("symbol", "trade_date").orderBy("ingestion_date")
    before = F.lag("bar").over(history)
    starts = pulls.withColumn("before", before).where(~F.col("bar").eqNullSafe(F.col("before")))
    return starts.select(
        "symbol",
        "trade_date",
        F.row_number().over(history).alias("version_no"),
        *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES],
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(history).alias("valid_to"),
    )


def bars_known_at(versions: DataFrame, moment) -> DataFrame:
    """The bars of a version history as they were known at ``moment``, a text, a datetime or a Column."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).select("symbol", "trade_date", *BAR_VALUES)


def landing_lag(raw: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) the first landing of the bar and its delay in hours
    after midnight of the trade date."""
    first = flatten_bars(raw).groupBy("symbol", "trade_date").agg(
        F.min("ingestion_date").alias("first_loaded_at")
    )
    micros = F.timestamp_diff(
        "MICROSECOND", F.col("trade_date").cast("timestamp_ntz"), F.col("first_loaded_at")
    )
    return first.select(
        "symbol",
        "trade_date",
        "first_loaded_at",
        (micros.cast("double") / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )


def payload_coverage(raw: DataFrame) -> DataFrame:
    """Per landed response: number of bars and the trade-date range it covers.

    bar_count is 0 for an empty series and NULL when there is no series.
    """
    series = parse_series(F.col("api_response"))
    dates = F.transform(F.map_keys(series), lambda k: k.try_cast("date"))
    return raw.select(
        "symbol",
        "ingestion_date",
        F.when(series.isNotNull(), F.size(series)).cast("int").alias("bar_count"),
        F.array_min(dates).alias("first_trade_date"),
        F.array_max(dates).alias("last_trade_date"),
    )


# Reference SQL (DuckDB) of the staged bars, shared by the jobs built on them.
BARS_CTE = """
bars AS (
    SELECT r.symbol, r.ingestion_date, CAST(e.key AS DATE) AS trade_date,
           CAST(trim(json_extract_string(e.value, '$."1. open"')) AS DECIMAL(18,4)) AS open_price,
           CAST(trim(json_extract_string(e.value, '$."2. high"')) AS DECIMAL(18,4)) AS high_price,
           CAST(trim(json_extract_string(e.value, '$."3. low"')) AS DECIMAL(18,4)) AS low_price,
           CAST(trim(json_extract_string(e.value, '$."4. close"')) AS DECIMAL(18,4)) AS close_price,
           CAST(trim(json_extract_string(e.value, '$."5. volume"')) AS BIGINT) AS volume
    FROM daily_prices_raw r,
         json_each(json_extract(r.api_response, '$."Time Series (Daily)"')) e
    WHERE json_type(json_extract(r.api_response, '$."Time Series (Daily)"')) = 'OBJECT'
)"""
STG_CTE = BARS_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY ingestion_date DESC, close_price DESC NULLS LAST, open_price DESC NULLS LAST,
                 high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM bars
),
stg AS (
    SELECT md5(coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
               || CAST(trade_date AS VARCHAR)) AS price_id,
           symbol, trade_date, open_price, high_price, low_price, close_price, volume,
           ingestion_date AS loaded_at
    FROM ranked WHERE rn = 1
)"""

STG_DAILY_PRICES_SQL = f"WITH {STG_CTE}\nSELECT * FROM stg"

BAR_RESTATEMENTS_SQL = f"""WITH {STG_CTE},
versions AS (
    SELECT symbol, trade_date, count(*) AS pull_count,
           count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS version_count
    FROM bars GROUP BY symbol, trade_date
),
firsts AS (
    SELECT symbol, trade_date, close_price AS first_close FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, trade_date
            ORDER BY ingestion_date, close_price NULLS LAST, open_price NULLS LAST,
                     high_price NULLS LAST, low_price NULLS LAST, volume NULLS LAST) AS rn
        FROM bars) WHERE rn = 1
)
SELECT v.symbol, v.trade_date, v.pull_count, v.version_count, f.first_close, s.close_price AS final_close
FROM versions v
JOIN firsts f ON f.symbol IS NOT DISTINCT FROM v.symbol AND f.trade_date = v.trade_date
JOIN stg s ON s.symbol IS NOT DISTINCT FROM v.symbol AND s.trade_date = v.trade_date
WHERE v.version_count > 1"""

BAR_VERSIONS_SQL = f"""WITH {BARS_CTE},
pulls AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date, ingestion_date
        ORDER BY close_price DESC NULLS LAST, open_price DESC NULLS LAST,
                 high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST) AS nth
    FROM bars
),
compared AS (
    SELECT *, lag((open_price, high_price, low_price, close_price, volume)) OVER history AS before
    FROM pulls WHERE nth = 1
    WINDOW history AS (PARTITION BY symbol, trade_date ORDER BY ingestion_date)
),
starts AS (
    SELECT * FROM compared WHERE (open_price, high_price, low_price, close_price, volume) IS DISTINCT FROM before
)
SELECT symbol, trade_date, CAST(row_number() OVER history AS INTEGER) AS version_no,
       open_price, high_price, low_price, close_price, volume,
       ingestion_date AS valid_from, lead(ingestion_date) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY symbol, trade_date ORDER BY ingestion_date)"""

LANDING_LAG_SQL = f"""WITH {BARS_CTE}
SELECT symbol, trade_date, min(ingestion_date) AS first_loaded_at,
       epoch_us(min(ingestion_date) - CAST(trade_date AS TIMESTAMP)) / 3600000000.0 AS lag_hours
FROM bars GROUP BY symbol, trade_date"""

PAYLOAD_COVERAGE_SQL = """
WITH s AS (
    SELECT symbol, ingestion_date,
           CASE WHEN json_type(json_extract(api_response, '$."Time Series (Daily)"')) = 'OBJECT'
                THEN json_keys(json_extract(api_response, '$."Time Series (Daily)"')) END AS k
    FROM daily_prices_raw
)
SELECT symbol, ingestion_date, CAST(len(k) AS INTEGER) AS bar_count,
       list_min(list_transform(k, lambda x: TRY_CAST(x AS DATE))) AS first_trade_date,
       list_max(list_transform(k, lambda x: TRY_CAST(x AS DATE))) AS last_trade_date
FROM s"""
