"""The star schema: company and date dimensions and the daily price fact.

The date key is a hash of the date itself and the date dimension holds every
staged trade date, so the fact computes ``date_key`` directly instead of
joining the date dimension. Calendar parts needed downstream are computed
from ``trade_date`` the same way, which keeps those plans free of joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.arith import percent_half_up
from quotemart.functions.calendar import calendar_attributes, period_end_flags
from quotemart.functions.keys import date_key, surrogate_key
from quotemart.operators.reshape import nullcheck

SEED_COLUMNS = ("symbol", "company_name", "sector", "sub_industry", "market_cap_category")

FACT_COLUMNS = (
    "price_id",
    "company_key",
    "date_key",
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "daily_price_change",
    "daily_return_pct",
    "daily_range",
    "loaded_at",
)

# What decides a fact row; its other columns follow from these.
BAR_COLUMNS = (
    "company_key",
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "loaded_at",
)

FACT_SCHEMA = (
    "price_id string, company_key string, date_key string, symbol string, trade_date date,"
    " open_price decimal(18,4), high_price decimal(18,4), low_price decimal(18,4), close_price decimal(18,4),"
    " volume bigint, daily_price_change decimal(19,4), daily_return_pct decimal(28,4), daily_range decimal(19,4),"
    " loaded_at timestamp_ntz"
)


def dim_company(seed: DataFrame) -> DataFrame:
    """One row per company-list row with ``company_key`` = hash of the symbol.

    Empty strings become NULL; nothing is trimmed or deduplicated.
    """
    return seed.select(
        surrogate_key("symbol").alias("company_key"),
        *[nullcheck(F.col(c)).alias(c) for c in SEED_COLUMNS],
    )


def dim_date_from_dates(dates: DataFrame) -> DataFrame:
    """Date dimension rows for a one-column DataFrame of ``date_day`` values."""
    day = F.col("date_day")
    return dates.select(
        date_key(day).alias("date_key"),
        day,
        *calendar_attributes(day),
        *period_end_flags(day),
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per distinct staged trade date, with calendar parts and period-end flags."""
    return dim_date_from_dates(stg.select(F.col("trade_date").alias("date_day")).distinct())


def daily_metrics(bars: DataFrame) -> list:
    """daily_price_change, daily_return_pct (open to close, in percent) and daily_range.

    The return is rounded half up to 4 places on the exact quotient.
    """
    change = F.col("close_price") - F.col("open_price")
    return [
        change.alias("daily_price_change"),
        percent_half_up(change, F.col("open_price"), 4).alias("daily_return_pct"),
        (F.col("high_price") - F.col("low_price")).alias("daily_range"),
    ]


def _following_columns(bars: DataFrame) -> dict[str, Column]:
    """The fact columns that follow from BAR_COLUMNS."""
    keys = {"price_id": surrogate_key("symbol", "trade_date"), "date_key": date_key("trade_date")}
    names = ("daily_price_change", "daily_return_pct", "daily_range")
    return keys | dict(zip(names, daily_metrics(bars), strict=True))


def complete_fact(bars: DataFrame) -> DataFrame:
    """Add the fact columns that follow from BAR_COLUMNS.

    Ids and metrics take most of a fact row's room, so rows are best shuffled
    and staged without them.
    """
    return bars.withColumns(_following_columns(bars))


def pack_fact(fact: DataFrame) -> DataFrame:
    """Fact rows as BAR_COLUMNS and ``other``: the remaining columns where they don't follow from these, else NULL."""
    following = _following_columns(fact)
    own = F.struct(*following)
    expected = F.struct(*[column.alias(name) for name, column in following.items()])
    return fact.select(*BAR_COLUMNS, F.when(~own.eqNullSafe(expected), own).alias("other"))


def unpack_fact(packed: DataFrame) -> DataFrame:
    """The fact columns of packed rows, beside any further ones."""
    other = F.col("other")
    following = _following_columns(packed).items()
    return packed.withColumns({c: F.when(other.isNotNull(), other[c]).otherwise(column) for c, column in following}).drop("other")


def fact_daily_prices(stg: DataFrame, companies: DataFrame) -> DataFrame:
    """Fact rows: staged bars with company and date keys and daily metrics.

    ``companies`` is ``dim_company``. A symbol that is not listed keeps its
    rows with a NULL ``company_key``.
    """
    keys = companies.select("symbol", "company_key").where(F.col("symbol").isNotNull())
    bars = stg.select(*[c for c in BAR_COLUMNS if c != "company_key"])
    return complete_fact(bars.join(keys, on="symbol", how="left")).select(*FACT_COLUMNS)


def with_sector(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector`` from the company dimension by ``company_key`` (NULL if unknown)."""
    sectors = companies.select("company_key", "sector").where(F.col("company_key").isNotNull())
    return facts.join(sectors, on="company_key", how="left")


# Reference SQL (DuckDB) of the star schema, built on the staging CTE.
DIM_COMPANY_CTE = """
dim_company AS (
    SELECT md5(coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS company_key,
           nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name,
           nullif(sector, '') AS sector, nullif(sub_industry, '') AS sub_industry,
           nullif(market_cap_category, '') AS market_cap_category
    FROM seed_companies
)"""
DIM_DATE_CTE = """
dim_date AS (
    SELECT md5(CAST(date_day AS VARCHAR)) AS date_key, date_day,
           CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
           CAST(month(date_day) AS INTEGER) AS month, strftime(date_day, '%b') AS month_name,
           CAST(weekofyear(date_day) AS INTEGER) AS week_of_year,
           CAST(dayofweek(date_day) AS INTEGER) AS day_of_week, strftime(date_day, '%a') AS day_name,
           dayofweek(date_day) NOT IN (0, 6) AS is_weekday,
           date_day = last_day(date_day) AS is_month_end,
           date_day = last_day(date_trunc('quarter', date_day) + INTERVAL 2 MONTH) AS is_quarter_end,
           month(date_day) = 12 AND day(date_day) = 31 AS is_year_end
    FROM (SELECT DISTINCT trade_date AS date_day FROM stg)
)"""
FACT_CTE = """
fact AS (
    SELECT s.price_id, c.company_key,
           md5(CAST(s.trade_date AS VARCHAR)) AS date_key,
           s.symbol, s.trade_date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
           s.close_price - s.open_price AS daily_price_change,
           CAST(CAST(sign(s.close_price - s.open_price) * sign(s.open_price)
                * ((abs(CAST((s.close_price - s.open_price) * 10000 AS HUGEINT)) * 2000000
                    + abs(CAST(nullif(s.open_price, 0) * 10000 AS HUGEINT)))
                   // (2 * abs(CAST(nullif(s.open_price, 0) * 10000 AS HUGEINT))))
                AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS daily_return_pct,
           s.high_price - s.low_price AS daily_range,
           s.loaded_at
    FROM stg s LEFT JOIN dim_company c ON c.symbol = s.symbol
)"""


def _with_star(*ctes: str) -> str:
    from quotemart.plans.staging import STG_CTE

    return "WITH " + ",".join((STG_CTE, *ctes))


STAR_CTES = _with_star(DIM_COMPANY_CTE, DIM_DATE_CTE, FACT_CTE)
DIM_COMPANY_SQL = f"WITH {DIM_COMPANY_CTE}\nSELECT * FROM dim_company"
DIM_DATE_SQL = f"{_with_star(DIM_DATE_CTE)}\nSELECT * FROM dim_date"
FACT_DAILY_PRICES_SQL = f"{STAR_CTES}\nSELECT * FROM fact"
