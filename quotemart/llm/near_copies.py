"""Documents that share most of their word n-grams, found without comparing all pairs.

The join works with signatures of sets (PartEnum). Sets of similar size fall
into one band. Within a band two similar sets differ in a limited number of
shingles. If the shingles are dealt into more than half as many groups, some
group holds at most one difference; and if each group has three parts, two of
them are then the same in both sets. Each set therefore names its first groups,
once for every two of their parts, by a hash of what these hold, and similar
sets share a name. A set whose groups are mostly empty also names its
rarest-hash shingles, of which similar sets share one. Sets that have no more
in common than a passage rarely share a name, as nearly all names hold a
shingle from elsewhere.

Sharing a name only makes a candidate; the sets themselves decide. Groups that
share a name are not paired up: all members meet the group's first one, and
only those that are still apart then meet others with the same first one. As
two texts share many names but few first ones, they meet a few times at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.components import connected_components
from quotemart.llm.documents import id_and_text, slices
from quotemart.llm.text import ShingleHasher, mix64, utf8
from quotemart.sources.storage import new_run_dir, overwrite_table

# Sets are similar if 100 * common shingles >= 75 * all shingles.
PERCENT = 75
WORDS = 5
_GROUPS = 0.16  # groups of a band for each shingle of its largest sets
_PARTS = 3
_SHORT = 512


def band_starts(most: int = 1 << 40) -> np.ndarray:
    """The smallest size of each band; similar sets are in one band or in neighbouring ones."""
    starts = [1, 2]
    while starts[-1] < most:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // PERCENT + 1))
    return np.array(starts, dtype=np.int64)


_STARTS = band_starts()


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Names of a set (sorted distinct hashes); any two similar sets have one in common."""
    n = len(shingles)
    if not n:
        return np.empty(0, dtype=np.uint64)
    band = int(np.searchsorted(_STARTS, n, side="right")) - 1
    names, poor = [], False
    spread = mix64(shingles)
    for b in (band, band + 1):  # pairs within a band, and pairs with the band below, carry the upper band's names
        largest = int(_STARTS[b + 1]) - 1
        partner = min(100 * n // PERCENT, largest)
        differences = (100 - PERCENT) * (n + partner) // (100 + PERCENT)
        parts = np.uint64(_PARTS * (int(largest * _GROUPS) + 2))
        part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        held, group = np.add.reduceat(spread, first), part[first] // np.uint64(_PARTS)

        start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        filled = np.diff(np.append(start, len(group)))
        whole = np.add.reduceat(held, start)
        # One difference can spoil a group with a single filled part; others take two.
        spoilt = np.minimum(filled, 2)
        before = np.cumsum(spoilt) - spoilt
        named = before <= differences
        poor |= int(before[-1] + spoilt[-1]) <= differences

        without = np.repeat(whole, filled) - held  # what the group holds beside each of its parts
        without, its_group = (x[np.repeat(named & (filled > 1), filled)] for x in (without, group))
        unfilled = named & (filled < _PARTS)
        content = np.concatenate([without, whole[unfilled]])
        its_group = np.concatenate([its_group, group[start][unfilled]])
        names.append(mix64(content + its_group * np.uint64(2 * b + 1) + np.uint64(b)))
    if poor:
        names.append(mix64(shingles[: n - -(-n * PERCENT // 100) + 1] + np.uint64(99)))
    return np.concatenate(names)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two non-empty sets are similar."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= PERCENT * (len(a) + len(b) - common)


def parity_sketch(shingles: np.ndarray, groups: int | None = None) -> np.ndarray:
    """For groups of shingles whether their number is odd. Two sketches differ in no more places than the sets do.

    By default there are four to eight groups for each shingle, in a power of
    two, so that few differences fall together; the sketch for half as many
    groups is the exclusive or of both halves.
    """
    groups = groups or 1 << max(6, (4 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _summaries(docs: DataFrame) -> DataFrame:
    """Size, key (equal for equal sets), sketch and short sketch of each document's set."""

    def summarise(batches):
        hasher = ShingleHasher(WORDS)
        for batch in slices(batches):
            sizes, keys, sketches, shorts = [], [], [], []
            for own in hasher(utf8(batch.column(1))):
                sizes.append(len(own))
                halves = mix64(own).sum(dtype=np.uint64), mix64(own + np.uint64(1)).sum(dtype=np.uint64)
                keys.append(f"{halves[0]:x}-{halves[1]:x}" if len(own) else None)
                sketches.append(parity_sketch(own))
                shorts.append(parity_sketch(own, _SHORT))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.string()),
                    *(pa.array(own, pa.list_(pa.int64())) for own in (sketches, shorts)),
                ],
                names=["doc_id", "n_shingles", "key", "sketch", "short"],
            )

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, key string, sketch array<long>, short array<long>")


def _named(docs: DataFrame) -> DataFrame:
    """One row for each document and name of its set."""

    def name(batches):
        hasher = ShingleHasher(WORDS)
        for batch in slices(batches, 1 << 20):
            found = [signatures(own) for own in hasher(utf8(batch.column(1)))]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
            names = np.concatenate(found) >> np.uint64(12)  # 52 bits tell names apart and take less room
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(ids, pa.int64())], names=["name", "doc_id"])

    return docs.mapInArrow(name, "name long, doc_id long")


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (id), and a few others.

    A bitmap of hashed ids goes to the tasks that read the texts, so that most
    others needn't be shuffled. It has some 16 bits for each id and 64
    megabytes at most; with more ids than fill it, more texts pass.
    """
    n_bits = 1 << min(29, max(18, (16 * ids.count()).bit_length()))

    def place(column: str):
        return F.pmod(F.xxhash64(column), F.lit(n_bits)) + 1

    parts = ids.select(place("id").alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part"))
    bits = np.zeros(n_bits // 8, dtype=np.uint8)
    for part, own in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p"))).collect():
        bits[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def keep(batches):
        for batch in batches:
            at = batch.column(2).to_numpy() - 1
            found = shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(found.astype(bool)))

    return docs.select("doc_id", "text", place("doc_id").alias("place")).mapInArrow(keep, "doc_id long, text string")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents' sets are similar."""

    def compare(batches):
        hasher = ShingleHasher(WORDS)
        for batch in slices(batches):
            sets = list(hasher(utf8(batch.column(2)) + utf8(batch.column(3))))
            n = batch.num_rows
            yield batch.select(["a", "b"]).filter(pa.array([similar(sets[i], sets[n + i]) for i in range(n)], pa.bool_()))

    texts = _texts_of(pairs.select(F.col("a").alias("id")), docs).toDF("a", "text_a")
    others = _texts_of(pairs.select(F.col("b").alias("id")), docs).toDF("b", "text_b")
    both = pairs.join(texts, "a").join(others, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def _few_apart(n_a: Column, n_b: Column, apart: Column) -> Column:
    """Whether similar sets of these sizes can have so many differences."""
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (n_a + n_b)


def _short_may_be_similar(n_a: Column, n_b: Column, short_a: Column, short_b: Column) -> Column:
    """A quick test by size and short sketch, which most unlike texts fail unless they are long."""
    sizes = (100 * n_a >= PERCENT * n_b) & (100 * n_b >= PERCENT * n_a)
    words = (F.bit_count(F.get(short_a, F.lit(i)).bitwiseXOR(F.get(short_b, F.lit(i)))) for i in range(_SHORT // 64))
    return sizes & _few_apart(n_a, n_b, reduce(Column.__add__, words))


def _may_be_similar(n_a: Column, n_b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Sizes and sketches that similar sets can have."""
    sizes = (100 * n_a >= PERCENT * n_b) & (100 * n_b >= PERCENT * n_a)

    def folded(sketch: Column, other: Column) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        halves = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), halves).otherwise(sketch)

    differing = F.zip_with(folded(sketch_a, sketch_b), folded(sketch_b, sketch_a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.when(sizes, _few_apart(n_a, n_b, F.aggregate(differing, F.lit(0), lambda total, x: total + x))).otherwise(False)


def link_near_copies(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link if their sets of distinct five-word shingles are
    similar; a shorter text is one shingle, and a text without words links
    with nothing. Rows with the same doc_id are one node of the links. A row
    without a doc_id has no component.
    """
    docs = id_and_text(docs)
    run = new_run_dir(docs.sparkSession, "near-copies")
    sets = overwrite_table(_summaries(docs), f"{run}/sets")
    known = sets.where("doc_id IS NOT NULL AND key IS NOT NULL")

    # Equal sets are linked to their first document, which then stands for all.
    first = known.groupBy("key").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("short").alias("short"))
    first = overwrite_table(first, f"{run}/first")
    copies = known.select("key", "doc_id").join(first.select("key", "first"), "key").where("doc_id > first")
    copies = overwrite_table(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")), f"{run}/copies")

    texts = docs.where("doc_id IS NOT NULL")
    named = _named(_texts_of(first.select(F.col("first").alias("id")), texts))
    met = named.withColumn("leader", F.min("doc_id").over(Window.partitionBy("name"))).where("doc_id > leader")
    met = overwrite_table(met.select("doc_id", "leader").distinct(), f"{run}/met")

    stands = first.select(F.col("first").alias("id"), "n", "sketch", "short")
    represented = copies.select(F.col("a").alias("doc_id"), F.col("b").alias("id"))

    def candidates(pairs: DataFrame) -> DataFrame:
        """Distinct pairs of representatives that may be similar."""
        for side in ("a", "b"):
            own = represented.select(F.col("doc_id").alias(side), F.col("id").alias(f"{side}_first"))
            pairs = pairs.join(own, side, "left").withColumn(side, F.coalesce(f"{side}_first", side)).drop(f"{side}_first")
        pairs = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        a = stands.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
        b = stands.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
        pairs = pairs.join(a, "a").join(b, "b")
        return pairs.where(_may_be_similar(*(F.col(c) for c in ("n_a", "n_b", "sketch_a", "sketch_b")))).select("a", "b")

    led = candidates(met.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    links = overwrite_table(_verified(overwrite_table(led, f"{run}/led"), texts), f"{run}/links")
    links = links.unionAll(copies)
    grouped = connected_components(links, f"{run}/first-round")

    # Members that are still apart from their first one are held against all others. Only
    # groups with such members get their sketches, which take far more room than the ids.
    placed = grouped.withColumnRenamed("id", "doc_id")
    placed_met = met.join(placed, "doc_id", "left").join(placed.toDF("leader", "home"), "leader", "left")
    placed_met = placed_met.withColumn("component", F.coalesce("component", "doc_id")).withColumn("home", F.coalesce("home", "leader"))
    placed_met = overwrite_table(placed_met, f"{run}/placed")
    split = placed_met.where("component <> home").select("leader").distinct()
    members = placed_met.join(split, "leader", "left_semi").join(stands.withColumnRenamed("id", "doc_id"), "doc_id")
    members = overwrite_table(members, f"{run}/members")
    a, b = members.where("component <> home").alias("a"), members.alias("b")
    pairs = (F.col("a.leader") == F.col("b.leader")) & (F.col("a.component") != F.col("b.component"))
    pairs &= (F.col("b.component") == F.col("b.home")) | (F.col("a.doc_id") > F.col("b.doc_id"))
    pairs &= _short_may_be_similar(*(F.col(c) for c in ("a.n", "b.n", "a.short", "b.short")))
    pairs &= _may_be_similar(*(F.col(c) for c in ("a.n", "b.n", "a.sketch", "b.sketch")))
    rest = candidates(a.join(b, pairs).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    more = overwrite_table(_verified(overwrite_table(rest, f"{run}/rest"), texts), f"{run}/more-links")
    if not more.isEmpty():
        grouped = connected_components(links.unionAll(more), f"{run}/second-round")
    found = sets.select("doc_id", "n_shingles").join(grouped.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of linked ones: that with the smallest doc_id.

    Of rows that share a doc_id one stays. Texts without words, and rows
    without a doc_id, all stay.
    """
    run = new_run_dir(docs.sparkSession, "distinct")
    found = link_near_copies(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component"))
    found = overwrite_table(found.where("n > 1 OR doc_id <> component"), f"{run}/touched")
    others = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("doc_id = component").select("doc_id")
    return others.unionAll(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
