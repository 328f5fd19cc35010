"""Column selection and reshaping of whole tables.

``star`` selects all columns but some, ``nullcheck_table`` turns empty
strings into NULL, ``unpivot`` turns columns into rows and ``pivot`` turns
values into columns with one conditional aggregate each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def nullcheck(col: Column) -> Column:
    """``''`` becomes NULL; no trimming."""
    return F.nullif(col, F.lit(""))


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Every string column with ``''`` turned into NULL; other columns unchanged."""
    return df.select(
        *[
            nullcheck(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def filtered_columns(df: DataFrame, except_=()) -> list[str]:
    """The columns of ``df`` in order, less those named in ``except_`` (any case)."""
    drop = {c.lower() for c in except_}
    return [c for c in df.columns if c.lower() not in drop]


def star(df: DataFrame, except_=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excluded ones, in order, renamed with a prefix and suffix."""
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in filtered_columns(df, except_)])


def unpivot(
    df: DataFrame,
    exclude=(),
    remove=(),
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Wide to long. ``exclude`` columns stay as identifiers, ``remove`` columns
    are dropped and every other column becomes a row of (field name, value cast
    to ``cast_to``). NULL values are kept; booleans become ``true``/``false``."""
    keep = [c for c in df.columns if c in set(exclude)]
    gone = set(exclude) | set(remove)
    values = [c for c in df.columns if c not in gone]
    if not values:
        raise ValueError("unpivot needs at least one value column")
    types = dict(df.dtypes)
    casted = df.select(
        *keep,
        *[
            (F.lower(F.col(c).cast("string")) if types[c] == "boolean" else F.col(c)).cast(cast_to).alias(c)
            for c in values
        ],
    )
    return casted.unpivot(keep, values, field_name, value_name)


def slugify(text: str) -> str:
    """Column-name form of a value: lower case, spaces and dashes to ``_``,
    other symbols dropped, ``_`` before a leading digit."""
    s = re.sub(r"[ -]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return f"_{s}" if s[:1].isdigit() else s


_COMPARISONS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "like": lambda c, v: c.like(v),
    "ilike": lambda c, v: c.ilike(v),
}

_DISTINCT_AGGS = {"sum": F.sum_distinct, "count": F.count_distinct}


def pivot(
    df: DataFrame,
    group_by,
    column: str,
    values,
    alias: bool = True,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    distinct: bool = False,
    extra=(),
) -> DataFrame:
    """One aggregate column per listed value: ``agg(case when column <cmp> value
    then then_value else else_value end)``, grouped by ``group_by``.

    Cells with no matching row aggregate ``else_value``; values outside the
    list are counted nowhere. Unlike ``GroupedData.pivot`` this works with any
    comparison and never yields NULL for an absent value. Output names are
    ``prefix + value + suffix``, slugified when ``alias`` is true. ``extra``
    aggregates are computed in the same pass and follow the pivoted columns.
    """
    if cmp not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {cmp!r}")
    if distinct and agg not in _DISTINCT_AGGS:
        raise ValueError(f"distinct is supported for {sorted(_DISTINCT_AGGS)}, not {agg!r}")
    fn = _DISTINCT_AGGS[agg] if distinct else getattr(F, agg)
    target = F.col(column)
    aggs = []
    for v in values:
        cond = _COMPARISONS[cmp](target, F.lit(v))
        cell = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}"
        aggs.append(fn(cell).alias(slugify(name) if alias else name))
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    return df.groupBy(*keys).agg(*aggs, *extra)
