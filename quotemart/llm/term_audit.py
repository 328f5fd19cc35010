"""How the vocabularies of a language's sources diverge.

Texts are cut into terms as bytes, with numpy. Counting strings one by one
would take most of the time, so terms are packed by length: up to 8 bytes fill
one 64-bit word, up to 16 bytes two, and words are radix-sorted so that equal
terms form runs. Longer terms are sorted as bytes, in buckets of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.documents import slices
from quotemart.llm.text import utf8
from quotemart.sources.storage import new_run_dir, overwrite_table

SCALE = 1_000_000_000
SMOOTHING = 5
_BATCH = 4 << 20
_CELLS = 1 << 20

_IS_TERM = np.ones(256, dtype=bool)
_IS_TERM[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by their 64-bit words, the most significant word first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.min() < digit.max():
                order = order[np.argsort(digit[order], kind="stable")]  # numpy sorts 16-bit keys by radix
    return order


def _runs(keys: list[np.ndarray], owner: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of equal keys and owner start in sorted rows, their lengths, and the number of texts in each."""
    new = np.concatenate([[True], owner[1:] != owner[:-1]])
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    start = np.flatnonzero(new)
    new[1:] |= text[1:] != text[:-1]
    return start, np.diff(np.append(start, len(new))), np.add.reduceat(new.astype(np.int64), start)


def _buckets(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> Iterator[tuple]:
    """Rows of terms of similar length, their stable order, their keys, and a function that gives the keys as bytes."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))

    def packed(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Up to 8 bytes of each term as one word; shorter ones end in zeros, which no term holds."""
        spare = (8 * np.clip(8 - length, 0, 7)).astype(np.uint64)
        return eight[at].astype(np.uint64) >> spare << spare

    for low, high in ((0, 8), (8, 16)):
        rows = np.flatnonzero((size > low) & (size <= high))
        if len(rows):
            keys = [packed(start[rows] + at, size[rows] - at) for at in range(0, high, 8)]
            order = radix_order(keys)
            yield rows[order], [k[order] for k in keys], lambda k: np.stack(k, axis=1).astype(">u8").view(f"S{8 * len(k)}").ravel()
    longest = int(size.max(initial=0))
    width = 32
    while width < 2 * longest:
        rows = np.flatnonzero((size > max(16, width // 2)) & (size <= width))
        if len(rows):
            letters = np.zeros((len(rows), width), np.uint8)
            for i, row in enumerate(rows):
                letters[i, : size[row]] = data[start[row] : start[row] + size[row]]
            key = letters.view(f"S{width}").ravel()
            order = np.argsort(key, kind="stable")
            yield rows[order], [key[order]], lambda k: k[0]
        width *= 2


def count_terms(texts: list[bytes], owners: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Terms with the owner that holds them, how often, and in how many of the owner's texts.

    ``owners`` names the owner of each text by a number; texts of one owner
    stand together.
    """
    data = _LOWER[np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)]
    term = np.zeros(len(data) + 2, dtype=np.int8)
    term[1:-1] = _IS_TERM[data]
    edges = np.diff(term)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    for rows, keys, as_bytes in _buckets(data, start, end - start):
        first, times, in_texts = _runs(keys, owners[text[rows]], text[rows])
        yield as_bytes([k[first] for k in keys]).tolist(), owners[text[rows[first]]], times, in_texts


def _counted(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each source of a language, and the number of its texts that hold it.

    Each source also has a row with an empty term, so that none is lost.
    """

    def count(batches):
        for batch in slices(batches, _BATCH):
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            known = {name: i for i, name in enumerate(sorted(set(names)))}
            owners = np.array([known[name] for name in names], dtype=np.int64)
            order, texts = np.argsort(owners, kind="stable"), utf8(batch.column(2))
            none = np.zeros(len(known), np.int64)
            groups = [([b""] * len(known), np.arange(len(known)), none, none)]
            groups.extend(count_terms([texts[i] for i in order], owners[order]))
            langs, sources = (pa.array([name[i] for name in known], pa.string()) for i in (0, 1))
            for terms, owner, times, in_texts in groups:
                own = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(own), sources.take(own), pa.array(terms, pa.binary()), pa.array(times), pa.array(in_texts)],
                    names=["lang", "source", "term", "n", "texts"],
                )

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.mapInArrow(count, "lang string, source string, term binary, n long, texts long")
    found = found.withColumn("term", F.col("term").cast("string"))
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one; whole numbers throughout."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _source_distances(cells: DataFrame, langs: DataFrame) -> DataFrame:
    """Sums of the differences between shares, over all kept terms, for each two sources of a language.

    ``cells`` holds the shares of terms that occur (lang, term, place of the
    source, share), ``langs`` each language's sources and their share of a term
    that doesn't. Terms are dealt into blocks of about a million shares.
    """

    def compare(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                lang, sources, absent = (batch.column(i)[at].as_py() for i in range(3))
                terms = batch.column(3)[at].values
                place, share = (x.to_numpy(zero_copy_only=False) for x in terms.flatten().flatten())
                shares = np.tile(np.array(absent, np.int64), (len(terms), 1))
                shares[np.repeat(np.arange(len(terms)), terms.value_lengths()), place] = share
                for i, source in enumerate(sources):
                    apart = np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * len(sources), "source": [source] * len(sources), "item": sources, "value": apart}
                    )

    dealt = cells.join(langs.select("lang", "blocks"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    terms = dealt.groupBy("lang", "block", "term").agg(F.collect_list(F.struct("place", "share")).alias("shares"))
    blocks = terms.groupBy("lang", "block").agg(F.collect_list("shares").alias("terms"))
    rows = blocks.join(langs, "lang").select("lang", "sources", "absent", "terms")
    return rows.mapInArrow(compare, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, least_texts: int = 30, most_terms: int = 50) -> DataFrame:
    """How far each source's use of terms is from that of its language's other sources, and its typical terms.

    ``docs`` has text, lang and source, null meaning empty. A language keeps
    the terms that occur in at least ``least_texts`` of its rows, so repeated
    rows count each. The result has lang, source, part, item, value and rank:

    - part ``pair``: every other source of the language, and the summed
      difference of both sources' shares of all kept terms, in billionths;
    - part ``term``: the ``most_terms`` kept terms that the source uses most
      above its language's share, and by how much.

    Ties go to the item that comes first as UTF-8. A source without terms has
    its pairs too; the only source of a language has none. An empty table
    gives an empty result.
    """
    run = new_run_dir(docs.sparkSession, "term-audit")
    counted = overwrite_table(_counted(docs), f"{run}/counted")
    kept = counted.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts"))
    kept = overwrite_table(kept.where(F.col("texts") >= least_texts).drop("texts"), f"{run}/kept")
    cells = overwrite_table(counted.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), f"{run}/cells")

    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    lang_totals = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    sources = counted.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(lang_totals, "lang", "left")
    sources = sources.fillna(0, ["total", "lang_total", "terms"])
    sources = sources.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = overwrite_table(sources, f"{run}/sources")

    shares = cells.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    above = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")

    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    listed = F.array_sort(F.collect_list(F.struct("place", "source", absent.alias("absent"))))
    langs = sources.groupBy("lang").agg(listed.alias("listed"), (1 + F.floor(F.max("terms") * F.count("*") / _CELLS)).alias("blocks"))
    langs = langs.select("lang", "blocks", F.col("listed.source").alias("sources"), F.col("listed.absent").alias("absent"))
    none = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("long"))
    pairs = _source_distances(shares.select("lang", "term", "place", "share"), langs).unionByName(none).where("source <> item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    first = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return first.unionByName(pairs.withColumn("rank", F.row_number().over(order)))
