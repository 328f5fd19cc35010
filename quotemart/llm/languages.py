"""The language of whole texts, by rank-order profiles.

Each language is known by its most frequent character n-grams, in order. A
text takes the language whose order differs least from its own: the distance
sums how far each of the text's n-grams is out of place in the profile.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.documents import id_and_text, is_held_out, slices

UNDETERMINED = "und"
PROFILE = 400
_PIECE = 1 << 20


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint64)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


class NgramCounter:
    """Counts the n-grams of one to three letters in a text; any run of other characters counts as one blank."""

    def __init__(self):
        self._letters = _letter_table()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams, each packed into 63 bits, and their counts."""
        parts = []
        for at in range(0, len(text), _PIECE):  # a very long text is counted piece by piece
            codes = np.frombuffer(text[at : at + _PIECE].encode("utf-32-le", "replace"), dtype=np.uint32)
            parts.append(self._count(self._letters[codes]))
        if len(parts) < 2:
            return parts[0] if parts else (np.empty(0, np.uint64), np.empty(0, np.int64))
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    def _count(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.concatenate([[0], letters, [0]]).astype(np.uint64)
        x = x[(x != 0) | np.concatenate([[True], x[:-1] != 0])]
        pairs = (x[:-1] << np.uint64(21)) | x[1:]
        triples = ((pairs[:-1] << np.uint64(21)) | x[2:])[x[1:-1] != 0]  # a blank only at an end
        grams = [x[x != 0], pairs, triples]
        return np.unique(np.concatenate(grams), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` most frequent n-grams in order; ties go to the smaller code."""
    return grams[np.argsort(-counts, kind="stable")[:most]]


@dataclass
class Profiles:
    """The languages' profiles as one table: the place of each known n-gram in each language."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, orders: dict[str, np.ndarray], most: int) -> Profiles:
        languages = sorted(orders)
        grams = np.unique(np.concatenate([np.empty(0, np.uint64), *orders.values()]))
        places = np.full((len(grams) + 1, len(languages)), most, dtype=np.int32)
        for j, name in enumerate(languages):
            places[np.searchsorted(grams, orders[name]), j] = np.arange(len(orders[name]))
        return cls(languages, grams, places)

    def nearest(self, order: np.ndarray) -> tuple[str, float]:
        """The language least out of place, and a score from 0 (as far as the next one) to 1."""
        if not len(order) or not self.languages:
            return UNDETERMINED, 0.0
        most = len(self.grams)
        at = np.minimum(np.searchsorted(self.grams, order), max(0, most - 1))
        at = np.where(self.grams[at] == order, at, most)
        places = self.places[at]
        missing = self.places[most]
        away = np.abs(places - np.arange(len(order), dtype=np.int32)[:, None])
        away = np.where(places == missing, missing, away).sum(axis=0)
        best = int(np.argmin(away))
        if len(away) == 1:
            return self.languages[0], float(1 - away[0] / (missing[0] * len(order)))
        second = np.partition(away, 1)[1]
        return self.languages[best], float((second - away[best]) / max(1, second))


def learn_profiles(docs: DataFrame, texts_per_language: int = 1000, profile: int = PROFILE) -> Profiles:
    """Profiles of the values of ``lang``, from documents outside the held-out fold.

    Each language is learned from at most ``texts_per_language`` texts, those
    with the smallest hash of their id. Tasks count n-grams by language;
    only the counts meet. Rows without a language or text teach nothing.
    """
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= texts_per_language)
    chosen = F.broadcast(chosen.select("doc_id", "lang").distinct())  # a thousand ids for each language
    texts = id_and_text(docs).join(chosen, "doc_id").select("lang", "text")

    def count(batches):
        counter = NgramCounter()
        for batch in slices(batches):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_lang.setdefault(lang, []).append(text or "")
            for lang, own in by_lang.items():
                grams, counts = counter("\n".join(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    counted = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= profile).collect()
    orders: dict[str, np.ndarray] = {}
    for lang in {r.lang for r in rows}:
        own = sorted((r.place, r.gram) for r in rows if r.lang == lang)
        orders[lang] = np.array([g for _, g in own], dtype=np.uint64)
    return Profiles.of(orders, profile)


def identify_languages(docs: DataFrame, profiles: Profiles | None = None) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score (0 to 1).

    ``profiles`` default to those learned from ``docs`` itself, which then
    needs a ``lang`` column. A text that is null, empty or without a letter
    gets ``und`` and 0; so does every text if no language was learned.
    """
    profiles = profiles or learn_profiles(docs)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(batches):
        counter, known = NgramCounter(), shared.value
        for batch in slices(batches):
            found = [known.nearest(ranked(*counter(t or ""), PROFILE)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = id_and_text(docs).withColumn("held_out", is_held_out(F.col("doc_id")))
    return rows.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")
