"""Hashed surrogate keys.

A surrogate key is the lower-case MD5 hex digest of the key fields cast to
text and joined with ``-``. A NULL field is written as a fixed marker so that
``(NULL, 'a')`` and ``('', 'a')`` get different keys, and keys stay stable
across rebuilds and engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Text that stands in for a NULL key field before hashing.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def _as_key_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def surrogate_key(*fields: Column | str, nulls_as_empty: bool = False) -> Column:
    """MD5 hex of the fields cast to strings and joined by ``-``.

    ``nulls_as_empty`` writes a NULL field as ``''`` instead of the marker.
    Dates are written as ``yyyy-MM-dd`` (the string cast of a date).
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    filler = F.lit("" if nulls_as_empty else NULL_KEY_MARKER)
    parts = [F.coalesce(_as_key_text(f), filler) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def date_key(date_col: Column | str) -> Column:
    """Surrogate key of a single date, as the date dimension computes it."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return surrogate_key(col.cast(DateType()))
