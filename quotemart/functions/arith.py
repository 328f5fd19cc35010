"""NULL-safe arithmetic, bucketing and distance as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(*fields: Column | str) -> Column:
    """Row-wise sum where NULL counts as 0; all NULL gives 0."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    return reduce(lambda a, b: a + b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def safe_subtract(*fields: Column | str) -> Column:
    """First field minus the others, NULL counting as 0."""
    if not fields:
        raise ValueError("safe_subtract needs at least one field")
    return reduce(lambda a, b: a - b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_c(numerator), F.nullif(_c(denominator), F.lit(0)))


def width_bucket(value: Column | str, min_value, max_value, num_buckets: int) -> Column:
    """Equal-width bucket 1..n with the lower edge included; 0 below, n + 1 from max up."""
    lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
    hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
    n = num_buckets if isinstance(num_buckets, Column) else F.lit(num_buckets)
    return F.width_bucket(_c(value), lo, hi, n)


# Earth radius in miles and the miles-to-kilometres factor of the distance formula.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(
        F.sin((lo2 - lo1) / 2), 2
    )
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def ratio_half_up(numer: str, denom: str, places: int) -> Column:
    """``numer / denom`` rounded half up to ``places``, as a double.

    Both arguments name integral, non-negative columns. The rounding is done
    exactly with integer division, so 1.005 becomes 1.01. NULL when ``denom``
    is 0 or NULL.
    """
    scale = 10**places
    return F.expr(
        f"CAST((CAST({numer} AS DECIMAL(38,0)) * {2 * scale} + {denom}) "
        f"DIV (2 * NULLIF({denom}, 0)) AS DOUBLE) / {float(scale)}"
    )


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative integral decimals: the remainder is
    taken off first, so the division leaves nothing to round."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def percent_half_up(numer: Column, denom: Column, places: int = 4) -> Column:
    """``100 * numer / denom`` rounded half up (away from zero) to ``places``.

    Both inputs are decimals with at most four places. The quotient is taken
    on their exact integer ten-thousandths, so the rounding sees the exact
    value rather than a quotient already rounded to the decimal type's scale.
    Returns ``decimal(28, places)``; NULL when ``denom`` is 0 or either side is
    NULL.
    """
    n = (numer * F.lit(10_000)).cast("decimal(38,0)")
    d = F.nullif((denom * F.lit(10_000)).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    scaled = (F.abs(n) * F.lit(100 * 10**places)).cast("decimal(38,0)")
    two_d = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    whole = _floor_div((scaled * F.lit(2) + F.abs(d)).cast("decimal(38,0)"), two_d)
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    unit = F.lit(f"{10**-places:.{places}f}").cast(f"decimal({places + 1},{places})")
    return (signed * unit).cast(f"decimal(28,{places})")
