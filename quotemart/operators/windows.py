"""Row-frame windows over partitions too large for one task.

A window such as "the current and 29 previous rows of the sector" puts a
whole sector into one task, and one sector may hold a third of all rows. This
module cuts each partition, in order, into chunks of bounded size and copies
the few rows a frame needs across each chunk edge (at least the last
``lookback`` rows before it). A window over ``(partition, chunk)`` then gives
the same values as the window over the whole partition.

Chunks begin where a coarse, monotone part of the order changes
(``split_by``, for example the trade date): rows are counted per (partition,
split value) in a small aggregate, and a running sum over it says where the
chunks begin. There are so few of them that every task can look up its rows'
chunks by itself, so rows are shuffled only once, to their chunk. A task holds
at most ``chunk_rows + lookback`` rows and those of two split values.

``with_neighbour`` only needs the next or previous row, so it does without
numbers: rows are dealt into ranges of their order, and one row of each range
is copied to the range beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.sources.storage import new_run_dir, overwrite_table

SEQ = "_seq"
CHUNK = "_chunk"
IS_COPY = "_is_copy"
DEFAULT_CHUNK_ROWS = 500_000


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def split_ordered_partitions(
    df: DataFrame,
    partition_by,
    split_by: str,
    order_within: list[Column],
    lookback: int = 0,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``_chunk``, ``_is_copy`` and ``_seq`` (1-based position in the chunk, copies included).

    Rows are ordered by ``split_by``, NULL first, and then ``order_within``.
    Copies of edge rows carry ``_is_copy`` = true and must be dropped after the
    window. NULL partition keys form their own partition.
    """
    if chunk_rows <= lookback:
        raise ValueError("chunk_rows must exceed lookback")
    parts = _names(partition_by)
    keys = [f"_o_{c}" for c in parts]
    counts = df.groupBy(*[F.col(c).alias(k) for c, k in zip(parts, keys, strict=True)], F.col(split_by).alias("_start")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    ordered = Window.partitionBy(*keys).orderBy("_start")
    before = F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The last split value with at least ``lookback`` rows between its first row and the chunk's; NULL for the very first rows.
    reach = Window.partitionBy(*keys).orderBy("_before").rangeBetween(Window.unboundedPreceding, -lookback)
    number = F.floor(F.col("_before") / F.lit(chunk_rows)).cast("long")
    starts = (
        counts.withColumn("_before", before)
        .withColumns({"_from": F.max("_start").over(reach), "_number": number})
        .withColumn("_previous", F.lag("_number").over(ordered))
        .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("_number")))
        .select(*keys, "_number", "_from", "_start", F.lead("_start").over(ordered).alias("_end"))
    )
    # A partition that is one chunk needs no entry, which leaves at most two for every ``chunk_rows`` rows.
    starts = starts.where((F.col("_number") > 0) | F.col("_end").isNotNull())

    def is_before(edge: str) -> Column:
        return F.col(edge).isNotNull() & F.coalesce(F.col(split_by) < F.col(edge), F.lit(True))

    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(parts, keys, strict=True)]
    chunks = df.join(F.broadcast(starts), [*same, ~is_before("_from"), F.col("_end").isNull() | is_before("_end")], "left")
    chunks = chunks.withColumns({CHUNK: F.coalesce("_number", F.lit(0)), IS_COPY: is_before("_start")})
    position = F.row_number().over(Window.partitionBy(*parts, CHUNK).orderBy(split_by, *order_within))
    return chunks.select(*df.columns, position.alias(SEQ), CHUNK, IS_COPY)


def chunk_window(partition_by) -> Window:
    """The window over one chunk of a split partition, ordered by position."""
    return Window.partitionBy(*_names(partition_by), CHUNK).orderBy(SEQ)


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep each row once and remove the helper columns."""
    return df.where(~F.col(IS_COPY)).drop(SEQ, CHUNK, IS_COPY)


def with_neighbour(df: DataFrame, name: str, order_by: list[str], keys=None, ahead: bool = False) -> DataFrame:
    """Add ``name``: what the previous row, or the next if ``ahead``, holds in the first column of ``order_by``.

    Equal to ``lag`` or ``lead`` over the rows with equal ``keys`` (all rows
    without them), ordered by ``order_by``, but no task holds a whole group:
    even rows that are equal in every column can fall into different ranges.
    The ranges are written to the run folder, since another run could cut them
    elsewhere. Of rows with equal order any may come first.
    """
    keys, part, tie, copied = _names(keys or []), "_range", "_tie", "_copied"
    order = [*keys, *order_by, tie]
    ranges = df.withColumn(tie, F.rand(1)).repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    ranges = overwrite_table(ranges, new_run_dir(df.sparkSession, "ranges")).withColumn(copied, F.lit(False))

    # Only the rows at both sides of a cut can be neighbours across it: one row per range.
    edge, beside = (F.min, F.lag) if ahead else (F.max, F.lead)
    edges = ranges.groupBy(part).agg(edge(F.struct(*order)).alias("_edge"))
    edges = edges.select(beside(part).over(Window.orderBy(part)).alias(part), "_edge.*").where(F.col(part).isNotNull())
    rows = ranges.unionByName(edges.withColumn(copied, F.lit(True)), allowMissingColumns=True)
    within = Window.partitionBy(part, *keys).orderBy(*order_by, tie)
    value = (F.lead if ahead else F.lag)(order_by[0]).over(within)
    return rows.withColumn(name, value).where(~F.col(copied)).select(*df.columns, name)
