"""Data-quality checks over any DataFrame.

Each check takes the table first and returns a DataFrame of what fails: whole
rows, offending values or offending groups. Its failure number is the row
count of that DataFrame unless the check says otherwise (``failure_number``
gives the exact formula). Checks are lazy plans, so several of them over one
table can be unioned into a single report and run in one job.

Grouped checks aggregate with partial (map-side) aggregation, so a group
holding a large share of the rows does not gather its rows in one task.
Ordered checks (sequential values, exclusive ranges) cut the order into ranges
and look across each cut, so they need no groups and no group is too large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.operators.windows import with_neighbour


def _cols(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _expr(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.expr(c) if isinstance(c, str) else F.lit(c)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, as (column, n_records)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Key tuples seen more than once, NULLs grouping together, with n_records."""
    cols = _cols(columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """One row per child row whose non-NULL key equals no parent key, as ``from_field``.

    Keys compare exactly. The parent side is reduced to its distinct keys
    before the anti join, so a large parent shuffles one row per key.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_parent_key")).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return orphans.select(F.col(column).alias("from_field"))


def check_relationships_where(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition="1 = 1",
    to_condition="1 = 1",
) -> DataFrame:
    """``check_relationships`` after filtering each side; rows are (id, right_id NULL)."""
    kids = child.where(_expr(from_condition))
    parents = parent.where(_expr(to_condition))
    return check_relationships(kids, column, parents, field).select(
        F.col("from_field").alias("id"), F.lit(None).cast("string").alias("right_id")
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside the list, compared exactly, as (value_field, n_records)."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct forbidden values present, as ``value_field``."""
    c = F.col(column)
    return df.where(c.isin(list(values))).select(c.alias("value_field")).distinct()


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Whole rows outside [min, max] (open bounds when not inclusive). NULL passes.

    A bound may be a number, a Column or a SQL expression string.
    """
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        lo = _expr(min_value)
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if max_value is not None:
        hi = _expr(max_value)
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return df.where(~ok)


def check_expression(df: DataFrame, expression, column_name: str | None = None) -> DataFrame:
    """Whole rows where the predicate is false; NULL passes.

    With ``column_name`` the expression is a suffix such as ``'>= 0'``.
    """
    pred = F.expr(f"{column_name} {expression}") if column_name else _expr(expression)
    return df.where(~pred)


def check_at_least_one(df: DataFrame, column: str, group_by=None) -> DataFrame:
    """Groups with no non-NULL ``column``, as group columns and ``<column>_count``.

    Ungrouped, the table fails (one row) when it has no non-NULL value at all.
    """
    keys = _cols(group_by)
    name = f"{column}_count"
    if keys:
        counted = df.groupBy(*keys).agg(F.count(column).alias(name))
    else:
        counted = df.agg(F.count(column).alias(name))
    return counted.where(F.col(name) == 0)


def check_not_constant(
    df: DataFrame, column: str, group_by=None, count_name: str = "distinct_values"
) -> DataFrame:
    """Groups with exactly one distinct non-NULL value; all-NULL groups pass."""
    keys = _cols(group_by)
    # Distinct values per group are collapsed in a first aggregate, which runs
    # partially map-side, before they are counted.
    values = df.where(F.col(column).isNotNull()).select(*keys, column).distinct()
    counted = (
        values.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
        if keys
        else values.agg(F.count(F.lit(1)).alias(count_name))
    )
    return counted.where(F.col(count_name) == 1)


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Whole rows whose value is ``''``, after removing leading and trailing spaces
    (not tabs) when ``trim_whitespace``. NULL passes."""
    c = F.col(column)
    value = F.btrim(c, F.lit(" ")) if trim_whitespace else c
    return df.where(value == F.lit(""))


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by=None
) -> DataFrame:
    """Groups whose share of non-NULL ``column`` is outside [at_least, at_most]."""
    keys = _cols(group_by)
    share = (F.count(column).cast("double") / F.count(F.lit(1)).cast("double")).alias(
        "not_null_proportion"
    )
    agg = df.groupBy(*keys).agg(share) if keys else df.agg(share)
    p = F.col("not_null_proportion")
    return agg.where((p < F.lit(at_least)) | (p > F.lit(at_most)))


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval=1,
    datepart: str | None = None,
    group_by=None,
) -> DataFrame:
    """Rows whose ``column`` is not the previous row's value plus ``interval``.

    Rows are ordered by ``column`` within each group. The first row passes and
    a repeated value fails. With ``datepart`` the step is a time interval
    (``timestamp_add``). Adds ``previous_<column>``.
    """
    prev_name = f"previous_{column}"
    stepped = (
        F.timestamp_add(datepart, F.lit(interval), F.col(prev_name))
        if datepart
        else F.col(prev_name) + F.lit(interval)
    )
    return with_neighbour(df, prev_name, [column], group_by).where(
        F.col(prev_name).isNotNull() & (F.col(column) != stepped)
    )


def check_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by=None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Rows whose range is empty or reversed, or overlaps the next range.

    Ranges are ordered by (lower, upper) within each partition. A row fails
    when lower >= upper (lower > upper if zero length is allowed), or when a
    next row exists and upper breaks the gap rule against its lower bound:
    ``allowed`` needs upper <= next lower, ``not_allowed`` upper = next lower
    and ``required`` upper < next lower. A row with a NULL bound fails and
    takes no part in the ordering. Adds ``next_<lower>`` (NULL for the last
    row and for a NULL bound).
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    next_name = f"next_{lower_bound_column}"
    bounded = df.where(lo.isNotNull() & hi.isNotNull())
    with_next = with_neighbour(bounded, next_name, [lower_bound_column, upper_bound_column], partition_by, ahead=True)
    nxt = F.col(next_name)
    bad_range = (lo > hi) if zero_length_range_allowed else (lo >= hi)
    gap_ok = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    failing = with_next.where(bad_range | (nxt.isNotNull() & ~gap_ok))
    unbounded = df.where(lo.isNull() | hi.isNull()).withColumn(
        next_name, F.lit(None).cast(df.schema[lower_bound_column].dataType)
    )
    return failing.unionByName(unbounded)


def _group_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    if keys:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _compare_counts(a: DataFrame, b: DataFrame, group_by, strict: bool = False) -> DataFrame:
    keys = _cols(group_by)
    ca = _group_counts(a, keys, "count_a")
    cb = _group_counts(b, keys, "count_b")
    if not keys:
        # Two one-row aggregates side by side.
        return ca.crossJoin(cb)
    # By default plain equality: a NULL group key matches nothing on the other
    # side. ``strict`` matches NULL keys too and counts a missing side as 0.
    cb = cb.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "count_b")
    if strict:
        cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    else:
        cond = [F.col(k) == F.col(f"_b_{k}") for k in keys]
    joined = ca.join(cb, cond, "full")
    counts = ["count_a", "count_b"]
    if strict:
        counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts]
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys], *counts)


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by=None, strict: bool = False) -> DataFrame:
    """Every group with count_a, count_b and diff_count = |count_a - count_b|.

    A group present on one side only has the other count and diff_count NULL,
    so it passes; with ``strict`` the missing count is 0 and NULL keys match.
    Failure number: the sum of diff_count, NULL as 0.
    """
    counts = _compare_counts(a, b, group_by, strict)
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by=None, strict: bool = False) -> DataFrame:
    """Every group with row_count_delta = a - b when a > b, 1 when equal, else 0.

    ``strict`` matches NULL group keys and counts a missing side as 0.
    Failure number: the sum of row_count_delta.
    """
    counts = _compare_counts(a, b, group_by, strict)
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
    return counts.withColumn("row_count_delta", delta.cast("bigint"))


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """Distinct (value, num_rows) pairs found on one side only: a's, then b's.

    NULL is a value. Set difference is the distinct kind.
    """
    sa = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    sb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return sa.subtract(sb).unionByName(sb.subtract(sa))


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns=None,
    exclude_columns=None,
    precision: int | None = None,
) -> DataFrame:
    """Symmetric set difference tagged ``which_diff`` ('a_minus_b', 'b_minus_a').

    Duplicates are ignored and NULLs compare equal. ``precision`` rounds
    floating and decimal columns first. The column sets must match unless
    ``compare_columns`` names the ones to compare.
    Failure number: rows + |a-only - b-only|.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        drop = {c.lower() for c in _cols(exclude_columns)}
        cols = [c for c in a.columns if c.lower() not in drop]
        other = [c for c in b.columns if c.lower() not in drop]
        if sorted(c.lower() for c in cols) != sorted(c.lower() for c in other):
            raise ValueError("the two tables have different columns")

    def project(df: DataFrame) -> DataFrame:
        types = dict(df.dtypes)
        out = []
        for c in cols:
            col = F.col(c)
            if precision is not None and (
                types[c] in ("double", "float") or types[c].startswith("decimal")
            ):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out)

    # Each table is shuffled once, whatever the direction of the difference.
    sides = project(a).withColumn("_in_a", F.lit(True)).unionByName(project(b).withColumn("_in_a", F.lit(False)))
    found = sides.groupBy(*cols).agg(F.bool_or("_in_a").alias("_a"), F.bool_and("_in_a").alias("_only_a"))
    which = F.when(F.col("_a"), F.lit("a_minus_b")).otherwise(F.lit("b_minus_a"))
    return found.where(F.col("_a") == F.col("_only_a")).select(which.alias("which_diff"), *cols)


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of=None,
    group_by=None,
    ignore_time_component: bool = False,
) -> DataFrame:
    """Groups whose greatest ``field`` is before ``as_of`` minus ``interval`` units.

    Returns group columns, most_recent and threshold. ``as_of`` defaults to now
    and may be a ``datetime``, a string or a Column. With
    ``ignore_time_component`` both sides compare as dates.
    """
    keys = _cols(group_by)
    now = (
        F.localtimestamp()
        if as_of is None
        else (as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz"))
    )
    threshold = F.timestamp_add(datepart, F.lit(-interval), now)
    most_recent = F.max(field).alias("most_recent")
    agg = df.groupBy(*keys).agg(most_recent) if keys else df.agg(most_recent)
    agg = agg.withColumn("threshold", threshold)
    if ignore_time_component:
        stale = F.to_date("most_recent") < F.to_date("threshold")
    else:
        stale = F.col("most_recent") < F.col("threshold")
    # An empty or all-NULL input has a NULL maximum and passes.
    return agg.where(stale)


def failure_number(kind: str, failures: DataFrame) -> Column:
    """The aggregate that turns a check's output into its failure number.

    ``kind`` is 'rows' (row count), 'sum:<column>' (sum, NULL as 0) or
    'equality' (rows + |a-only - b-only|).
    """
    if kind == "rows":
        return F.count(F.lit(1))
    if kind.startswith("sum:"):
        return F.coalesce(F.sum(kind[4:]), F.lit(0)).cast("bigint")
    if kind == "equality":
        a_only = F.count_if(F.col("which_diff") == "a_minus_b")
        b_only = F.count_if(F.col("which_diff") == "b_minus_a")
        return F.count(F.lit(1)) + F.abs(a_only - b_only)
    raise ValueError(f"unknown failure kind {kind!r}")


def check_summary(name: str, failures: DataFrame, kind: str = "rows") -> DataFrame:
    """One row (check_name, failures) for a check's output."""
    return failures.agg(failure_number(kind, failures).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


@dataclass(frozen=True)
class CountedCheck:
    """A check whose failures ``count_together`` counts, over the rows for which ``where`` is true.

    ``kind`` says what fails: 'not_null' a NULL in ``column``; 'unique' a value
    held by more than one row; 'relationships' a row whose value equals none in
    ``parent``, a one-column table (so does NULL; leave it out with ``where``);
    'row_count' counts the rows themselves.
    """

    name: str
    kind: str
    column: str | None = None
    where: str = "true"
    parent: DataFrame | None = None


def count_together(df: DataFrame, checks: list[CountedCheck]) -> DataFrame:
    """Failures of several checks on one table as (check_name, failures), in one pass over it.

    Rows become one flag for each check. If values have to be unique, flags
    are summed by value first, and only those sums are shuffled. Each further
    column with unique values takes a pass of its own.
    """
    rows, flags = df, []
    for i, check in enumerate(checks):
        if check.kind == "relationships":
            rows = rows.join(check.parent.toDF(f"_parent_{i}").distinct(), F.col(check.column) == F.col(f"_parent_{i}"), "left")
        failing = {
            "not_null": lambda c=check: F.col(c.column).isNull(),
            "unique": lambda c=check: F.col(c.column).isNotNull(),
            "relationships": lambda i=i: F.col(f"_parent_{i}").isNull(),
            "row_count": lambda: F.lit(True),
        }[check.kind]()
        flags.append(F.when(F.expr(check.where) & failing, 1).otherwise(0).cast("long").alias(f"_flag_{i}"))

    unique = {c.column: [] for c in checks if c.kind == "unique"}
    others = []
    for i, check in enumerate(checks):
        (unique[check.column] if check.kind == "unique" else others).append(i)
    passes = [[column, own, []] for column, own in unique.items()] or [[None, [], []]]
    passes[0][2] = others
    found = []
    for column, held, summed in passes:
        counted = rows.select(*([F.col(column).alias("_value")] if column else []), *(flags[i] for i in (*held, *summed)))
        if column:
            counted = counted.groupBy("_value").agg(*(F.sum(f"_flag_{i}").alias(f"_flag_{i}") for i in (*held, *summed)))
        totals = [(i, F.count_if(F.col(f"_flag_{i}") > 1)) for i in held]
        totals += [(i, F.coalesce(F.sum(f"_flag_{i}"), F.lit(0).cast("long"))) for i in summed]
        named = F.array(*(F.struct(F.lit(checks[i].name).alias("check_name"), n.alias("failures")) for i, n in totals))
        found.append(counted.agg(named.alias("_found")).select(F.explode("_found").alias("_one")).select("_one.*"))
    return reduce(DataFrame.unionByName, found)


def _by_name(values: dict[str, str] | None, otherwise: Column, as_column=F.expr) -> Column:
    """``values`` of the row's check_name, or ``otherwise``."""
    out = otherwise
    for name, value in (values or {}).items():
        out = F.when(F.col("check_name") == name, as_column(value)).otherwise(out)
    return out


def grade(
    summaries: list[DataFrame],
    severities: dict[str, str] | None = None,
    warn_if: dict[str, str] | None = None,
    error_if: dict[str, str] | None = None,
) -> DataFrame:
    """Union of check summaries with a status of 'pass', 'warn' or 'error'.

    ``warn_if`` and ``error_if`` give conditions on ``failures`` by check
    name, such as ``"failures > 10"``; without one any failure counts. A
    check of severity 'warn' never gets the status 'error'. To check some
    rows only, filter the table before it is checked.
    """
    if not summaries:
        raise ValueError("no checks to grade")
    severity = _by_name(severities, F.lit("error"), F.lit)
    failed = F.col("failures") != 0
    is_error = (F.col("severity") == "error") & _by_name(error_if, failed)
    status = F.when(is_error, F.lit("error")).when(_by_name(warn_if, failed), F.lit("warn")).otherwise(F.lit("pass"))
    graded = reduce(DataFrame.unionByName, summaries).select("check_name", "failures", severity.alias("severity"))
    return graded.withColumn("status", status)
