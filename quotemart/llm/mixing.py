"""Mixing sources to target weights, with SQL functions alone.

Large sources would drown small ones. Each source's share of all tokens is
raised to an exponent below 1 and normalised, which lifts small sources; the
exponent is found by bisection, as the one nearest to 1 that gives the mix the
wanted entropy without repeating any source too often.

The weights are realised in blocks. A source's documents fall into blocks by a
hash, each pass over the source reads its blocks in another order, and the last
pass ends with the block that uses up the source's token budget.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.sources.storage import new_run_dir, overwrite_table

BLOCKS = 128  # of each source; a power of two
_STEPS = 40


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes begun, as not every script puts blanks between words; 0 for a null text."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def _sum(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def entropy(shares: Column, exponent: Column) -> Column:
    """Entropy of the normalised weights ``share ** exponent``, as a part of the highest possible one."""
    weight = _sum(shares, lambda p: F.pow(p, exponent))
    inner = _sum(shares, lambda p: F.pow(p, exponent) * exponent * F.log(p))
    return F.when(F.size(shares) > 1, (F.log(weight) - inner / weight) / F.log(F.size(shares))).otherwise(1.0)


def repeats(shares: Column, exponent: Column) -> Column:
    """How often the smallest source is read while the largest is read once."""
    return F.pow(F.array_max(shares) / F.array_min(shares), 1 - exponent)


def bisect(low: Column, high: Column, too_low: Callable[[Column], Column]) -> Column:
    """The place between ``low`` and ``high`` where ``too_low`` ends to be true."""

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        left, right = F.when(too_low(middle), middle).otherwise(span["low"]), F.when(too_low(middle), span["high"]).otherwise(middle)
        return F.struct(left.alias("low"), right.alias("high"))

    start = F.struct(low.alias("low"), high.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, halve, lambda span: span["high"])


def mixing_exponent(shares: Column, target_entropy: float, most_repeats: float) -> Column:
    """The largest exponent up to 1 that reaches the entropy, or more if a source would repeat too often."""
    zero, one = F.lit(0.0), F.lit(1.0)
    by_entropy = 1 - bisect(zero, one, lambda x: entropy(shares, 1 - x) < target_entropy)
    by_repeats = bisect(zero, one, lambda x: repeats(shares, x) > most_repeats)
    return F.greatest(by_entropy, by_repeats)


def _place(source: Column, block: Column, copy: Column, seed: int) -> Column:
    """A block's place in the order of a pass: another permutation of all blocks for each source's pass."""
    factor = F.pmod(F.xxhash64(F.lit(seed), copy, source), F.lit(BLOCKS // 2)) * 2 + 1
    shift = F.pmod(F.xxhash64(copy, F.lit(seed), source), F.lit(BLOCKS))
    return F.pmod(block * factor + shift, F.lit(BLOCKS))


def mix_sources(docs: DataFrame, target_entropy: float = 0.97, most_repeats: float = 4.0, seed: int = 1) -> DataFrame:
    """All rows and columns of ``docs``, with how often and when each document is to be read.

    Adds ``mix_copies`` (at least 1: no document is left out), ``mix_slots``
    (for each copy its place in the run, from 0 to 1; sorting by it gives the
    order) and ``mix_weight`` (the source's share of the mix). Rows without a
    source form a source of their own. Sources without tokens are read once.
    Columns of these three names are replaced.
    """
    added = ["mix_copies", "mix_slots", "mix_weight"]
    docs = docs.drop(*added)
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BLOCKS))
    source = F.col("source").cast("string")
    slim = docs.select(source.alias("mix_source"), block.alias("mix_block"), estimated_tokens(F.col("text")).alias("n"))
    run = new_run_dir(docs.sparkSession, "mixing")
    blocks = overwrite_table(slim.groupBy("mix_source", "mix_block").agg(F.sum("n").alias("n")), f"{run}/blocks")

    sources = blocks.groupBy("mix_source").agg(F.sum("n").alias("source_n"))
    total = sources.where("source_n > 0").agg(F.collect_list(F.col("source_n").cast("double")).alias("all_n"))
    shares = F.transform("all_n", lambda n: n / _sum(F.col("all_n"), lambda x: x))
    found = total.select("all_n", shares.alias("shares")).select(
        F.array_max("all_n").alias("largest"),
        F.when(F.size("shares") > 0, mixing_exponent(F.col("shares"), target_entropy, most_repeats)).otherwise(1.0).alias("exponent"),
        "all_n",
    )
    exponent = overwrite_table(
        found.select("largest", "exponent", _sum(F.col("all_n"), lambda n: F.pow(n, F.col("exponent"))).alias("weights")),
        f"{run}/exponent",
    ).first()

    power = F.pow(F.col("source_n").cast("double"), F.lit(exponent.exponent))
    times = F.pow(F.lit(exponent.largest) / F.col("source_n"), F.lit(1 - exponent.exponent))
    sources = sources.withColumn("times", F.when(F.col("source_n") > 0, F.greatest(times, F.lit(1.0))).otherwise(1.0))
    sources = sources.withColumn("mix_weight", F.when(F.col("source_n") > 0, power / exponent.weights).otherwise(0.0))
    whole = F.floor("times")
    own = blocks.alias("b").join(sources.alias("s"), F.col("b.mix_source").eqNullSafe(F.col("s.mix_source")))
    own = own.select("b.*", "source_n", "times", "mix_weight", _place(F.col("b.mix_source"), F.col("mix_block"), whole, seed).alias("place"))
    read = Window.partitionBy("mix_source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    budget = (F.col("times") - whole) * F.col("source_n")
    more = F.coalesce(F.sum("n").over(read), F.lit(0)) < budget
    own = own.withColumn("mix_copies", (whole + more.cast("int")).cast("int"))
    step = 1 / F.greatest("times", "mix_copies")
    slots = F.transform(
        F.sequence(F.lit(0), F.col("mix_copies") - 1),
        lambda copy: (copy + _place(F.col("mix_source"), F.col("mix_block"), copy.cast("long"), seed) / BLOCKS) * step,
    )
    plan = own.select("mix_source", "mix_block", "mix_copies", slots.alias("mix_slots"), (step / BLOCKS).alias("width"), "mix_weight")
    plan = overwrite_table(plan, f"{run}/plan").alias("plan")

    # A block's documents are spread over the block's own stretch of the run.
    within = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20) * F.col("plan.width")
    spread = F.transform("plan.mix_slots", lambda slot: slot + within).alias("mix_slots")
    match = source.eqNullSafe(F.col("plan.mix_source")) & (block == F.col("plan.mix_block"))
    return docs.join(plan, match).select(*(docs[c] for c in docs.columns), "plan.mix_copies", spread, "plan.mix_weight")
