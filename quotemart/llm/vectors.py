"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors are stored in blocks, each with a small copy of its vectors in which a
byte names the cell of every component. For a query, a scan of the cells gives
each vector's highest possible score. Exact vectors are then read in that
order until no other can reach the best ones found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
# Blocks are dealt to lanes, each with a copy of the queries: this many at least, and more for more blocks than that fill.
LEAST_LANES = 64
BLOCKS_A_LANE = 16
CELLS = 32
_LOWEST = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is null, empty or not all finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(values) > 0), F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _blocks(vectors: DataFrame) -> DataFrame:
    """vec_id and numbers packed into blocks of vectors of one length."""

    def pack(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                own = lists.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                waiting.setdefault(int(size), []).append((ids[chosen], own))
                if sum(len(i) for i, _ in waiting[int(size)]) >= BLOCK:
                    yield from rows(int(size), waiting.pop(int(size)))
        for size, parts in waiting.items():
            yield from rows(size, parts)

    def rows(size: int, parts: list) -> Iterator[pa.RecordBatch]:
        ids, own = (np.concatenate(x) for x in zip(*parts, strict=True))
        for at in range(0, len(ids), BLOCK):
            packed = ids[at : at + BLOCK].astype(np.int64).tobytes(), own[at : at + BLOCK].astype(np.int64).tobytes()
            yield pa.RecordBatch.from_pydict({"size": [size], "ids": [packed[0]], "numbers": [packed[1]]})

    return vectors.mapInArrow(pack, "size long, ids binary, numbers binary")


class CellFile:
    """A block's vectors and their cells. Rows may share an id."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray):
        self.numbers = numbers
        self._ids = ids
        self._repeats = len(np.unique(ids)) < len(ids)
        self._low = numbers.min(axis=0).astype(np.float64)
        self._width = np.maximum(1.0, (numbers.max(axis=0) - self._low + 1) / CELLS)
        self.cells = ((numbers - self._low) / self._width).astype(np.uint8)

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector a bound that the inner product doesn't exceed."""
        q = queries.astype(np.float64)
        middle = q @ (self._low + self._width / 2)
        bound = (q * self._width) @ self.cells.T.astype(np.float64)
        bound += (middle + np.abs(q) @ (self._width / 2))[:, None]
        return bound + 1 + 1e-9 * np.abs(bound)  # for rounding

    def _least_of_best(self, places: np.ndarray, scores: np.ndarray, k: int) -> int | None:
        """The ``k``-th best score if each id counts once, with its best row; None if there are fewer ids."""
        if self._repeats:
            order = np.argsort(-scores, kind="stable")
            scores = scores[order[np.unique(self._ids[places[order]], return_index=True)[1]]]
        return np.partition(scores, -k)[-k] if len(scores) >= k else None

    def best(self, query: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, k: int, least: int = _LOWEST) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all rows that may be among those of the ``k`` best ids allowed and reach ``least``."""
        hopeful = np.flatnonzero(allowed & (bounds >= least))
        order = hopeful[np.argsort(-bounds[hopeful], kind="stable")]
        places, scores, at, step = order[:0], np.empty(0, np.int64), 0, 8 * k
        while at < len(order) and bounds[order[at]] >= least:
            part = order[at : at + step]
            places, scores = np.append(places, part), np.append(scores, self.numbers[part] @ query)
            at, step, own = at + step, 2 * step, self._least_of_best(places, scores, k)
            least = least if own is None else max(least, own)
        near = scores >= least
        return places[near], scores[near]


class BestSoFar:
    """The ``k`` best ids of each query of a block, over all blocks of vectors seen."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids, self._queries, self._k = query_ids, queries, k
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)

    def see(self, file: CellFile, ids: np.ndarray) -> None:
        for at in range(0, len(self._queries), 256):
            for i, bounds in enumerate(file.highest_scores(self._queries[at : at + 256]), at):
                known, scores = self._found[i]
                least = scores[-1] if len(scores) == self._k else _LOWEST
                places, more = file.best(self._queries[i], bounds, ids != self._query_ids[i], self._k, least)
                if len(places):
                    self._found[i] = self._merged(np.append(known, ids[places]), np.append(scores, more))

    def _merged(self, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
        return ids[order[first]], scores[order[first]]

    def rows(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate(x) for x in zip(*self._found, strict=True))
        query_ids = np.repeat(self._query_ids, [len(f[0]) for f in self._found])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query_ids, ids, scores)], names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Per query its ``k`` best vectors: query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    them. The score is the inner product of the vectors as whole_numbers has
    them. Null vectors, and those with a null or non-finite component, take no
    part; vectors of different length are never compared. Rows that share a
    vec_id count as one vector, which is never its own neighbour.
    """
    numbers = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("numbers"), is_query.alias("asks")
    ).where(F.col("numbers").isNotNull() & F.col("vec_id").isNotNull())
    lanes = max(LEAST_LANES, vectors.count() // (BLOCK * BLOCKS_A_LANE))
    stored = _blocks(numbers.select("vec_id", "numbers")).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    asked = _blocks(numbers.where("asks").select("vec_id", "numbers")).select(
        "size",
        F.col("ids").alias("query_ids"),
        F.col("numbers").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"),
    )

    def search(batches):
        asked_now, best = None, None
        for batch in batches:
            for size, ids, own, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != asked_now:  # the join goes through a lane's vectors for one block of queries after another
                    if best:
                        yield best.rows()
                    query_ids, queries = (np.frombuffer(b, np.int64) for b in block)
                    asked_now, best = block, BestSoFar(query_ids, queries.reshape(-1, size), k)
                ids = np.frombuffer(ids, np.int64)
                best.see(CellFile(ids, np.frombuffer(own, np.int64).reshape(-1, size)), ids)
        if best:
            yield best.rows()

    pairs = asked.join(stored, ["size", "lane"]).select("size", "ids", "numbers", "query_ids", "queries")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
