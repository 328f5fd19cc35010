"""Whole-table operators: number series, date spines, deduplication, distinct
values and schema-aligning unions."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

_SPINE_UNITS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")
_SPINE_RUN = 1 << 16
_DATE_UNITS = ("day", "week", "month", "quarter", "year")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` = 1..upper_bound, spread over the cluster by ``range``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(bounds: DataFrame, datepart: str, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """``date_<datepart>`` = start + i units for 0 <= i < n; the end is excluded.

    ``n`` counts the unit boundaries between the bounds, both truncated to
    the unit, and values are always added to the original start. ``bounds``
    is a one-row DataFrame (usually an aggregate such as the least and
    greatest trade date) holding ``start_col`` and ``end_col``, so the bounds
    stay on the executors. A long spine is first cut into runs of steps, so
    that no array holds all of it. A date start gives
    dates for units of a day or more. An empty range gives no rows.
    """
    if datepart not in _SPINE_UNITS:
        raise ValueError(f"datepart must be one of {_SPINE_UNITS}")
    unit = datepart.upper()
    start = F.col(start_col).cast("timestamp_ntz")
    end = F.col(end_col).cast("timestamp_ntz")
    n = F.timestamp_diff(unit, F.date_trunc(datepart, start), F.date_trunc(datepart, end))
    runs = F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(_SPINE_RUN).cast("long"))).alias("_run")
    runs = bounds.where(n > 0).select(start.alias("_start"), n.alias("_n"), runs)
    steps = F.explode(F.sequence("_run", F.least(F.col("_run") + _SPINE_RUN, "_n") - 1)).alias("_i")
    spine = runs.select("_start", steps)
    value = F.timestamp_add(unit, F.col("_i"), F.col("_start"))
    keep_date = isinstance(bounds.schema[start_col].dataType, DateType) and datepart in _DATE_UNITS
    return spine.select((value.cast("date") if keep_date else value).alias(f"date_{datepart}"))


def deduplicate(df: DataFrame, partition_by, order_by) -> DataFrame:
    """The first whole row per key in ``order_by`` order; NULL keys and values kept.

    ``order_by`` is a list of Columns (with their direction) or names.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    order = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def column_values(
    df: DataFrame,
    column: str,
    order_by: Column | None = None,
    max_records: int | None = None,
    where=None,
    count_name: str = "n_records",
    default=None,
) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row counts.

    Ordered by ``order_by`` (default: the count descending), ties broken by
    the value ascending with NULL last, and limited to ``max_records``. The
    limit is a top-k over the grouped values, planned as
    ``TakeOrderedAndProject``. Without any row the result is ``default`` with
    a count of 0, if one is given.
    """
    src = df.where(F.expr(where) if isinstance(where, str) else where) if where is not None else df
    counted = src.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = order_by if order_by is not None else F.col(count_name).desc()
    if default is not None:
        kind = df.schema[column].dataType
        instead = df.sparkSession.range(1).select(F.lit(default).cast(kind).alias(column), F.lit(0).cast("long").alias(count_name))
        any_row = counted.limit(1).select(F.lit(True).alias("_any"))
        counted = counted.unionByName(instead.join(any_row, F.col("_any"), "left_anti"))
    ranked = counted.orderBy(order, F.col(column).asc_nulls_last())
    return ranked.limit(max_records) if max_records is not None else ranked


def union_relations(
    relations: dict[str, DataFrame] | list[tuple[str, DataFrame]],
    column_override: dict[str, str] | None = None,
    include=(),
    exclude=(),
    source_column_name: str | None = "_source_relation",
    where=None,
) -> DataFrame:
    """``UNION ALL`` by column name, columns in first-seen order.

    A column missing from an input is NULL there; the first-seen type wins
    unless ``column_override`` names one. An optional lineage column comes
    first with the relation's name. ``where`` filters each input first.
    """
    items = list(relations.items()) if isinstance(relations, dict) else list(relations)
    if not items:
        raise ValueError("no relations to union")
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, str] = {}
    for _, df in items:
        for name, dtype in df.dtypes:
            low = name.lower()
            if low not in types:
                order.append(name)
                types[low] = override.get(low, dtype)
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    cols = [c for c in order if (not inc or c.lower() in inc) and c.lower() not in exc]
    if not cols:
        raise ValueError("every column was filtered out")
    parts = []
    for name, df in items:
        src = df.where(F.expr(where)) if where else df
        have = {c.lower(): c for c in src.columns}
        select = [
            (F.col(have[c.lower()]) if c.lower() in have else F.lit(None)).cast(types[c.lower()]).alias(c)
            for c in cols
        ]
        if source_column_name:
            select = [F.lit(name).alias(source_column_name), *select]
        parts.append(src.select(*select))
    return reduce(DataFrame.unionByName, parts)


def _like(pattern: str) -> re.Pattern:
    """A case-insensitive SQL LIKE pattern (``%`` and ``_``, or ``\\_`` for the character itself) as a regex."""
    parts = (".*" if ch == "%" else "." if ch == "_" else re.escape(ch[-1]) for ch in re.findall(r"\\.|.", pattern, re.DOTALL))
    return re.compile("".join(parts), re.IGNORECASE | re.DOTALL)


def exactly(text: str) -> str:
    """The LIKE pattern that only ``text`` matches."""
    return re.sub(r"([%_\\])", r"\\\1", text)


def matching_tables(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "") -> list[tuple[str, str]]:
    """Database and name of the catalog tables that match case-insensitive LIKE patterns; temporary views never do."""
    schema_re, table_re = _like(schema_pattern), _like(table_pattern)
    exclude_re = _like(exclude) if exclude else None
    return sorted(
        (db.name, t.name)
        for db in spark.catalog.listDatabases()
        if schema_re.fullmatch(db.name)
        for t in spark.catalog.listTables(db.name)
        if not t.isTemporary and table_re.fullmatch(t.name) and not (exclude_re and exclude_re.fullmatch(t.name))
    )


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    with_schema: bool = True,
    **union_options,
) -> DataFrame:
    """Union every catalog table whose database and name match case-insensitive
    LIKE patterns, less names matching ``exclude``; a prefix is ``'prefix%'``.

    The lineage column names a table as ``database.table``, or without its
    database unless ``with_schema``.

    Only catalog names pass through the driver; the tables stay distributed.
    """
    picked = matching_tables(spark, schema_pattern, table_pattern, exclude)
    if not picked:
        raise ValueError("no table matches the patterns")
    named = [(f"{db}.{n}" if with_schema else n, spark.table(f"`{db}`.`{n}`")) for db, n in picked]
    return union_relations(named, **union_options)
