"""Hard negatives: vectors of another label that score almost as high as a true match.

Scoring every vector against every anchor would compute much that can't
matter. Anchors that lie close together have similar scores, so they are tied
into a spanning tree: a vector's score for an anchor differs from that for its
parent by at most the length of the edge times the vector's norm. Only vectors
whose bounds reach into the wanted range are scored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.vectors import whole_numbers
from quotemart.sources.storage import new_run_dir, overwrite_table

BLOCK = 2048
TREE = 512
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_EXACT = float(1 << 53)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: places in an order that puts parents first, each one's parent, and the edge's length."""
    n, points = len(points), points.astype(np.float64)
    squares = np.einsum("ij,ij->i", points, points)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    order, length, left, at = [0], np.zeros(n), np.ones(n, dtype=bool), 0
    for _ in range(n - 1):
        left[at] = False
        away = squares + squares[at] - 2 * points @ points[at]
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(left, near, np.inf)))
        order.append(at)
        length[at] = np.linalg.norm(points[at] - points[parent[at]])
    return np.array(order), parent, length


def _in_blocks(rows: DataFrame, most: int, columns: list[str]) -> DataFrame:
    """``rows`` packed into blocks of at most ``most`` vectors of one length, as (size, block)."""

    def pack(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = waiting.setdefault(len(row[-1]), [])
                own.append(row)
                if len(own) == most:
                    yield packed(len(row[-1]), waiting.pop(len(row[-1])))
        for size, own in waiting.items():
            yield packed(size, own)

    def packed(size: int, own: list) -> pa.RecordBatch:
        *others, numbers = zip(*own, strict=True)
        return pa.RecordBatch.from_pydict({"size": [size], "block": [pickle.dumps((*map(list, others), np.array(numbers, np.int64)))]})

    return rows.select(*columns, "numbers").mapInArrow(pack, "size long, block binary")


class Anchors:
    """A block of anchors in their tree, each with the ranges of scores that it wants and the best found in them."""

    def __init__(self, block: bytes, k: int, percent: tuple[int, int] | None):
        self.ids, self.labels, ranges, self.numbers = pickle.loads(block)
        self.k, self.percent = k, percent
        self.order, self.parent, self.length = spanning_tree(self.numbers)
        # Each range has a name, a lower and an upper end, and its best (score, id) so far.
        self.ranges = [[self._range(*r.values()) for r in own] if percent else [(0, _LOWEST, _HIGHEST)] for own in ranges]
        self.best = [[[] for _ in own] for own in self.ranges]

    def _range(self, name: int, score: int) -> tuple[int, int, int]:
        least, most = self.percent
        return name, -(-least * score // 100), most * score // 100

    def _wanted(self, at: int) -> tuple[int, int]:
        """The scores that could still be among an anchor's best."""
        low, high = _HIGHEST, _LOWEST
        for (_, least, most), best in zip(self.ranges[at], self.best[at], strict=True):
            if least <= most:
                low, high = min(low, max(least, best[-1][0]) if len(best) == self.k else least), max(high, most)
        return low, high

    def meet(self, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> None:
        """Holds a block of vectors against all anchors."""
        norms = np.linalg.norm(numbers.astype(np.float64), axis=1) * (1 + 1e-9)
        exact = norms.max() * np.linalg.norm(self.numbers.astype(np.float64), axis=1).max() < _EXACT
        kind = np.float64 if exact else np.int64  # products of floats are faster, and exact while they are small
        numbers, anchors = numbers.astype(kind), self.numbers.astype(kind)
        lowest, highest = np.empty((2, len(self.ids), len(ids)))
        for at in self.order:
            low, high = self._wanted(at)
            parent, reach = self.parent[at], self.length[at] * norms + 1
            if parent < 0:
                lowest[at], highest[at] = -np.inf, np.inf
            else:
                lowest[at], highest[at] = lowest[parent] - reach, highest[parent] + reach
            fits = (labels == self.labels[at]) != bool(self.percent)
            chosen = np.flatnonzero(fits & (ids != self.ids[at]) & (lowest[at] <= high) & (highest[at] >= low))
            if parent < 0:
                scores = numbers @ anchors[at]  # the root's scores bound all others
                lowest[at] = highest[at] = scores
                scores = scores[chosen]
            else:
                scores = numbers[chosen] @ anchors[at]
                lowest[at, chosen] = highest[at, chosen] = scores
            near = (scores >= low) & (scores <= high)
            if near.any():
                self._keep(at, scores[near].astype(np.int64), ids[chosen[near]])

    def _keep(self, at: int, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        for i, (_, least, most) in enumerate(self.ranges[at]):
            first = np.searchsorted(-scores, -most)
            last = min(first + self.k, np.searchsorted(-scores, -least, side="right"))
            if first < last:
                new = zip(scores[first:last].tolist(), ids[first:last].tolist(), strict=True)
                self.best[at][i] = sorted([*self.best[at][i], *new], key=lambda x: (-x[0], x[1]))[: self.k]

    def found(self) -> pa.RecordBatch:
        rows = [
            (anchor, name, vec_id, score)
            for anchor, ranges, best in zip(self.ids, self.ranges, self.best, strict=True)
            for (name, _, _), own in zip(ranges, best, strict=True)
            for score, vec_id in own
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=["anchor_id", "name", "vec_id", "score"]
        )


def _best_scores(anchors: DataFrame, stored: DataFrame, lanes: int, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """The ``k`` best vectors of each anchor, or of each of its ranges: anchor_id, name, rank, vec_id and score.

    ``stored`` deals the blocks of vectors into lanes. Every anchor visits all
    lanes; in a lane it meets one block after the other and keeps its best.
    """

    def search(batches) -> Iterator[pa.RecordBatch]:
        current, own = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                asked = batch.column(0)[at].as_py()
                if asked != current:
                    if own:
                        yield own.found()
                    current, own = asked, Anchors(asked, k, percent)
                ids, labels, numbers = pickle.loads(batch.column(1)[at].as_py())
                own.meet(np.array(ids), np.array(labels), numbers)
        if own:
            yield own.found()

    asked = _in_blocks(anchors.orderBy("label", "facing", "vec_id"), TREE, ["vec_id", "label", "ranges"])
    asked = asked.select("size", F.col("block").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    pairs = asked.hint("merge").join(stored, ["size", "lane"]).select("asked", "block")
    found = pairs.mapInArrow(search, "anchor_id long, name long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)
) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of another label.

    ``vectors`` has vec_id, embedding and a whole number as label;
    ``is_anchor`` picks the anchors. Scores are inner products of the vectors
    as whole_numbers has them, ties go to the smaller vec_id. An anchor's
    positives are the ``positives`` best other vectors of its label. A
    negative's score lies within ``percent`` of the positive's, both ends
    included, so a positive below 0 has none. The result has anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part; vectors of different length are never compared.
    Of rows that share a vec_id the one with the smallest label, then the
    smallest vector, counts. An empty table gives an empty result.
    """
    run = new_run_dir(vectors.sparkSession, "hard-negatives")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        whole_numbers(F.col("embedding")).alias("numbers"),
        is_anchor.alias("asks"),
    ).dropna(subset=["vec_id", "label", "numbers"])
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "numbers", "asks")).alias("row")).select("vec_id", "row.*")
    rows = overwrite_table(rows, f"{run}/rows")

    stored = overwrite_table(_in_blocks(rows, BLOCK, ["vec_id", "label"]), f"{run}/blocks")
    lanes = max(1, ceil(2 * sqrt(stored.count())))  # more vectors make both more lanes and longer ones
    stored = stored.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int"))

    # Anchors with the same label and largest component lie closer together, which makes short edges.
    facing = F.array_position("numbers", F.array_max("numbers"))
    anchors = rows.where("asks").select("vec_id", "label", "numbers", facing.alias("facing"))
    no_ranges = F.lit(None).cast("array<struct<name:long,score:long>>")
    matches = _best_scores(anchors.withColumn("ranges", no_ranges), stored, lanes, positives)
    matches = overwrite_table(matches.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), f"{run}/positives")

    ranges = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("name"), F.col("positive_score").alias("score"))).alias("ranges"))
    found = _best_scores(anchors.join(ranges, "vec_id"), stored, lanes, negatives, percent)
    found = found.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(matches, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
