"""Benchmark items that occur in documents, word for word or nearly so.

An item may be changed in a few places, its error budget. Cut it into one
piece more than that, and at least one piece is still whole: one Aho-Corasick
automaton finds the pieces of all items in a text, and Myers' bit-parallel
distance tells whether the item around a piece is within its budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.documents import id_and_text, slices
from quotemart.llm.text import utf8

ERROR_RATE = 0.05
ITEMS_A_PASS = 20_000
# A-Z to a-z; ASCII marks and controls to a blank.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def fold(text: bytes) -> str:
    """The words of a text in lower case with one blank around each; one character for each byte."""
    return f" {b' '.join(text.translate(_FOLD).split()).decode('latin-1')} "


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends."""
    m = len(pattern)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text):
        equal = places.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            if distance < best:
                best, end = distance, j + 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best, end


class ItemFinder:
    """Finds all of ``items`` (item id and text) in a text."""

    def __init__(self, items: list[tuple[int, bytes]], error_rate: float):
        import ahocorasick

        self._items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = fold(text)
            if not words.strip():
                continue
            budget = int(len(words) * error_rate)
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(words[a:b], []).append((len(self._items), a))
            self._items.append((item_id, words, budget))
        self._automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._automaton.add_word(piece, (len(piece), uses))
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Item id, distance, first word and number of words of the best place of each item that occurs."""
        if not self._items:
            return []
        words = fold(text)
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()  # items, and the group of neighbouring starts that a window covered
        for end, (length, uses) in self._automaton.iter(words):
            for i, offset in uses:
                _, item, budget = self._items[i]
                group = max(0, end + 1 - length - offset - budget) // (budget + 1)
                if (i, group) in tried or best.get(i, (1,))[0] == 0:
                    continue
                tried.add((i, group))
                start = group * (budget + 1)
                window = words[start : start + len(item) + 4 * budget]
                distance, stop = closest_end(item, window)
                if distance <= budget and distance < best.get(i, (budget + 1,))[0]:
                    best[i] = distance, start + stop
        found = []
        for i, (distance, stop) in best.items():
            item_id, item, _ = self._items[i]
            n = item.count(" ") - 1
            found.append((item_id, distance, max(0, words.count(" ", 0, stop - 1) - n), n))
        return found


def _item_parts(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items with a text, in parts of about ITEMS_A_PASS, of which the driver holds one at a time."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where(F.length("text") > 0)
    n = max(1, -(-items.count() // ITEMS_A_PASS))
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)
        yield [(r.item_id, r.text.encode()) for r in part.toLocalIterator()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row for each document and benchmark item that occurs in it: its best place.

    Columns: doc_id, item_id, distance (edits between the item and the place,
    both in lower case without marks), first_word and n_words of the place.
    The items go to every task, ITEMS_A_PASS in each pass over the documents.
    Null or empty items and texts match nothing; repeated items and documents
    give repeated rows.
    """
    return reduce(DataFrame.unionAll, (_find(docs, part, error_rate) for part in _item_parts(benchmark)))


def is_contaminated(text: Column, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> Column:
    """Whether any benchmark item occurs in each row's text; false for null.

    Each text is gone through once for every ITEMS_A_PASS items.
    """
    return reduce(Column.__or__, (_holds_any(text, benchmark, part, error_rate) for part in _item_parts(benchmark)))


def _holds_any(text: Column, benchmark: DataFrame, items: list[tuple[int, bytes]], error_rate: float) -> Column:
    shared = benchmark.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf("boolean")
    def holds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ItemFinder(shared.value, error_rate)
        for texts in batches:
            yield pa.array([bool(finder(t)) for t in utf8(texts)], pa.bool_())

    return holds(text)


def _find(docs: DataFrame, items: list[tuple[int, bytes]], error_rate: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = ["doc_id", "item_id", "distance", "first_word", "n_words"]

    def find(batches):
        finder = ItemFinder(shared.value, error_rate)
        for batch in slices(batches):
            ids = batch.column(0).to_pylist()
            rows = [(i, *hit) for i, t in zip(ids, utf8(batch.column(1)), strict=True) for hit in finder(t)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return id_and_text(docs).mapInArrow(find, ", ".join(f"{n} long" for n in names))
