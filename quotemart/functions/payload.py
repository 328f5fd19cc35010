"""Reading quote API responses.

A response is a JSON object. An accepted one holds a ``"Time Series (Daily)"``
object keyed by ``yyyy-MM-dd``; each value is a bar with the fields below.
Values come as JSON strings or numbers, fields may be missing, and unknown
fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

# Top-level key of the daily series in a response.
SERIES_KEY = "Time Series (Daily)"
# Bar fields of the daily series: open, high, low, close, volume.
OPEN_FIELD = "1. open"
HIGH_FIELD = "2. high"
LOW_FIELD = "3. low"
CLOSE_FIELD = "4. close"
VOLUME_FIELD = "5. volume"
# Top-level keys that mark a rejected response, in the order they are tested,
# with the reason each one gives.
REJECT_KEYS = (
    ("Error Message", "error_message"),
    ("Note", "note"),
    ("Information", "information"),
)

PRICE_TYPE = "decimal(18,4)"

# Only the series is parsed; everything else in the response is skipped.
# String fields take JSON numbers as their literal text, so numbers and
# strings are cast the same way afterwards.
BAR_SCHEMA = StructType(
    [
        StructField(OPEN_FIELD, StringType()),
        StructField(HIGH_FIELD, StringType()),
        StructField(LOW_FIELD, StringType()),
        StructField(CLOSE_FIELD, StringType()),
        StructField(VOLUME_FIELD, StringType()),
    ]
)
SERIES_SCHEMA = StructType([StructField(SERIES_KEY, MapType(StringType(), BAR_SCHEMA))])
TEXT_SERIES_SCHEMA = StructType([StructField(SERIES_KEY, MapType(StringType(), StringType()))])


def _bar_by_fields(text: Column) -> Column:
    """A bar read field by field, which costs far less inside a lambda than a parser of its own for each bar."""
    return F.struct(*[F.get_json_object(text, f"$['{f.name}']").alias(f.name) for f in BAR_SCHEMA])


def parse_series(response: Column) -> Column:
    """The daily series of a response as ``map<date text, bar struct>``.

    NULL when the response cannot be read or has no series object. One bar
    that is no object makes the whole map unreadable; only then is each bar
    read by itself, and the odd one has NULL fields.
    """
    parsed = F.from_json(response, SERIES_SCHEMA, {"mode": "PERMISSIVE"})
    texts = F.from_json(response, TEXT_SERIES_SCHEMA, {"mode": "PERMISSIVE"}).getField(SERIES_KEY)
    one_by_one = F.transform_values(texts, lambda _, bar: _bar_by_fields(bar))
    return F.coalesce(parsed.getField(SERIES_KEY), one_by_one)


def price(text: Column) -> Column:
    """A price field as ``decimal(18,4)``, rounded half up; NULL when absent or malformed."""
    return F.trim(text).try_cast(PRICE_TYPE)


def volume(text: Column) -> Column:
    """A volume field as ``bigint``; NULL when absent or malformed.

    Integral text casts directly; a number written with a fraction or exponent
    goes through a decimal first.
    """
    t = F.trim(text)
    return F.coalesce(t.try_cast("bigint"), t.try_cast("decimal(38,6)").try_cast("bigint"))


def bar_columns(bar: Column) -> list[Column]:
    """open_price, high_price, low_price, close_price, volume from a bar struct."""
    return [
        price(bar.getField(OPEN_FIELD)).alias("open_price"),
        price(bar.getField(HIGH_FIELD)).alias("high_price"),
        price(bar.getField(LOW_FIELD)).alias("low_price"),
        price(bar.getField(CLOSE_FIELD)).alias("close_price"),
        volume(bar.getField(VOLUME_FIELD)).alias("volume"),
    ]
