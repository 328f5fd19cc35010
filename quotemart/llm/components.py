"""Connected components of links between ids, as a loop of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.sources.storage import overwrite_table


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """For each id of ``links`` (a, b) above its component's smallest: id and component.

    Every round first ties an id's larger neighbours to its smallest one, then
    does the same for its smaller neighbours, until each id is tied to the
    smallest of its component alone. A group of any size needs few rounds, and
    none is gathered in one place: only minima meet. Each round is written
    under ``folder``.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = overwrite_table(links, f"{folder}/links-0")
    before, step = None, 0
    while (now := _digest(links)) != before:
        before, step = now, step + 1
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
        tied = larger.select(F.col("other").alias("a"), F.col("least").alias("b"))
        tied = tied.distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        smaller = tied.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        links = overwrite_table(smaller.select("link.*").where("a > b").distinct(), f"{folder}/links-{step}")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
