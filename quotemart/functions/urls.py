"""URL parts by plain string slicing.

These follow simple, predictable text rules rather than a URL parser: a host
keeps its port and case and is found even without a scheme, a path has no
leading slash, and a query parameter is a substring match that is not
decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before the host is taken.
HOST_PREFIXES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before the path is taken.
PATH_PREFIXES = ("http://", "https://")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(col: Column, prefixes) -> Column:
    for p in prefixes:
        col = F.replace(col, F.lit(p), F.lit(""))
    return col


def url_host(url: Column | str) -> Column:
    """Text before the first ``/`` and ``?`` once the scheme prefixes are removed."""
    s = _strip(_c(url), HOST_PREFIXES)
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    """Text after the first ``/`` up to the first ``?``, without a leading slash.

    With no ``/`` at all the path is ``''`` when there is a ``?`` and otherwise
    the whole remaining text.
    """
    s = _strip(_c(url), PATH_PREFIXES)
    slash = F.instr(s, "/")
    rest = s.substr(slash + 1, F.length(s))
    return (
        F.when(slash > 0, F.split_part(rest, F.lit("?"), F.lit(1)))
        .when(F.instr(s, "?") > 0, F.lit(""))
        .otherwise(s)
    )


def url_parameter(url: Column | str, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL when absent or empty."""
    text, key = _c(url), f"{name}="
    at = F.instr(text, key)
    rest = text.substr(at + len(key), F.length(text))
    return F.when(at > 0, F.nullif(F.split_part(rest, F.lit("&"), F.lit(1)), F.lit("")))
