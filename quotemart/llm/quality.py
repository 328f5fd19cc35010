"""A quality classifier for whole texts: naive Bayes features in a linear support vector machine.

A text is the set of its byte n-grams. Each n-gram is scaled by how much more
often it occurs in good than in bad texts (the log-count ratio), and a linear
model with hinge loss is fitted to the scaled sets by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm.documents import id_and_text, is_held_out, slices
from quotemart.llm.text import utf8

BITS = 18
LONGEST = 3
THRESHOLD = 0.3
_PIECE = 1 << 20


def ngram_set(text: bytes, seen: np.ndarray) -> np.ndarray:
    """The buckets of a text's byte n-grams of up to LONGEST bytes. ``seen``: 2**BITS False values, left so."""
    for at in range(0, len(text), _PIECE):
        x = np.frombuffer(text[at : at + _PIECE + LONGEST - 1], dtype=np.uint8).astype(np.uint32)
        code = np.zeros(len(x), dtype=np.uint32)
        for n in range(1, min(LONGEST, len(x)) + 1):
            code = (code[: len(x) - n + 1] << np.uint32(8)) | x[n - 1 :]
            seen[((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


@dataclass
class QualityModel:
    """Weights for each n-gram bucket, and the line from margins to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, grams: np.ndarray) -> float:
        """How likely the label is 1, from 0 to 1."""
        margin = self.bias + (self.weights[grams].sum() / np.sqrt(len(grams)) if len(grams) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50))))


def _coordinate_descent(rows: list[np.ndarray], scales: list[np.ndarray], y: np.ndarray, cost: np.ndarray, passes: int):
    """Minimises |w|^2/2 + sum(cost * hinge loss) over one dual variable at a time; the last weight is the bias."""
    w, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    squares = np.array([s @ s + 1 for s in scales])
    random = np.random.default_rng(7)
    for _ in range(passes):
        largest = 0.0
        for i in random.permutation(len(rows)):
            slope = y[i] * (w[rows[i]] @ scales[i] + bias) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost[i])
            if step := (new - dual[i]) * y[i]:
                w[rows[i]] += step * scales[i]
                bias += step
                dual[i] = new
                largest = max(largest, abs(step) / cost[i])
        if largest < 1e-3:
            break
    return w, bias


def _odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds of label 1, by Newton steps with smoothed labels."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x @ (target - p) - 1e-6 * line)
        line = line + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(line[0], 0.0)), float(line[1])


def fit(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0, cost: float = 1.0, passes: int = 20) -> QualityModel:
    """A model of n-gram sets and labels. Every fifth row only serves to turn margins into probabilities.

    With labels of one kind only, or none, every text scores their smoothed share.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    kept = np.arange(len(rows)) % 5 != 0
    if min(good[kept].sum(), (~good[kept]).sum(), good[~kept].sum(), (~good[~kept]).sum()) == 0:
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.full((2, 1 << BITS), smoothing)
    for i in np.flatnonzero(kept):
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
    own = [rows[i] for i in np.flatnonzero(kept)]
    y = np.where(good[kept], 1.0, -1.0)
    costs = np.where(good[kept], cost, cost * good[kept].sum() / (~good[kept]).sum())
    w, bias = _coordinate_descent(own, [ratio[r] / np.sqrt(max(1, len(r))) for r in own], y, costs, passes)
    model = QualityModel((w * ratio).astype(np.float32), float(bias), 1.0, 0.0)
    tested = np.flatnonzero(~kept)
    margins = np.array([model.bias + model.weights[rows[i]].sum() / np.sqrt(max(1, len(rows[i]))) for i in tested])
    model.slope, model.shift = _odds_line(margins, good[tested])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> QualityModel:
    """A model of ``labels.quality`` from at most ``most_rows`` labelled texts outside the held-out fold.

    These are the labelled documents with the smallest hash of their id. Their
    n-gram sets are made where the texts are; one task then fits the model. A
    document labelled both ways counts as its larger label.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    labelled = labelled.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    labelled = labelled.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id")

    def featurise(batches):
        seen = np.zeros(1 << BITS, dtype=bool)
        for batch in slices(batches):
            sets = [ngram_set(t, seen).tobytes() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sets, pa.binary())], names=["doc_id", "quality", "grams"])

    def train(batches):
        found = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        found.sort()
        model = fit([np.frombuffer(r[2], dtype=np.int32) for r in found], np.array([r[1] == 1 for r in found], dtype=bool))
        yield pa.RecordBatch.from_pydict(
            {
                "weights": pa.array([model.weights.astype(np.float32).tobytes()], pa.binary()),
                "line": pa.array([[model.bias, model.slope, model.shift]], pa.list_(pa.float64())),
            }
        )

    sets = texts.mapInArrow(featurise, "doc_id long, quality int, grams binary")
    fitted = sets.repartition(1).mapInArrow(train, "weights binary, line array<double>").first()
    if fitted is None:
        return fit([], np.empty(0, dtype=bool))
    return QualityModel(np.frombuffer(fitted.weights, dtype=np.float32), *fitted.line)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    A null text counts as empty, and an empty text is scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        seen = np.zeros(1 << BITS, dtype=bool)
        for batch in slices(batches):
            scores = [shared.value.score(ngram_set(t, seen)) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(scores, pa.float64()),
                    pa.array([int(s >= threshold) for s in scores], pa.int32()),
                ],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    rows = id_and_text(docs).withColumn("held_out", is_held_out(F.col("doc_id")))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The score of each row's text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        seen = np.zeros(1 << BITS, dtype=bool)
        return pa.array([shared.value.score(ngram_set(t, seen)) for t in utf8(texts)], pa.float64())

    return score(text)
