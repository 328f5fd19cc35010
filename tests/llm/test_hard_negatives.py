"""Hard negatives against scoring all pairs."""

import numpy as np
from pyspark.sql import functions as F

from quotemart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score long"


def all_pairs(rows, every, positives=5, negatives=5, least=80, most=100):
    own = {i: (np.floor(np.array(v) * 256).astype(np.int64), label) for i, v, label in rows}
    found = []
    for anchor in own:
        if anchor % every:
            continue
        vector, label = own[anchor]
        scored = sorted((-int(v @ vector), i, la == label) for i, (v, la) in own.items() if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            fitting = [(i, -s) for s, i, same in scored if not same and least * -minus <= 100 * -s <= most * -minus]
            found += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, every, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % every == 0, **options).collect())


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "TREE", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 5))
    near = [(i, (centres[i % 12] + rng.normal(size=5) * 0.1).round(2).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    far = [(i, rng.normal(size=5).round(1).tolist(), i % 4) for i in range(400, 600)]
    copies = [(i, near[0][1], i % 2) for i in range(600, 640)]
    other_size = [(i, [1.0, i / 700], i % 2) for i in range(700, 720)]
    rows = [*near, *far, *copies, *other_size]
    useless = [(5000, None, 1), (5010, [], 1), (5020, [1.0, None], 1), (5030, [float("nan")] * 5, 1), (5040, near[0][1], None), (None, near[0][1], 1)]
    assert mined(spark, [*rows, *useless, *rows[:7]], 10) == all_pairs(rows, 10)
    assert mined(spark, rows, 30, positives=2, negatives=3, percent=(50, 110)) == all_pairs(rows, 30, 2, 3, 50, 110)


def test_rows_that_share_an_id_count_once(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.95, 0.0], 2), (2, [0.99, 0.0], 3)]
    assert mined(spark, rows, 10) == [(0, 1, 1, 2, 65536, 230 * 256)]


def test_no_vectors(spark):
    assert mined(spark, [], 10) == []
    assert mined(spark, [(0, [1.0], 1)], 10) == []


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2.0**20 + i, 1.0 + i / 256], i % 2) for i in range(12)]
    assert mined(spark, rows, 5) == all_pairs(rows, 5)


def test_tree_is_spanning_and_parents_come_first():
    points = np.random.default_rng(1).integers(-9, 9, (60, 3))
    order, parent, length = hard_negatives.spanning_tree(points)
    seen = {order[0]}
    for at in order[1:]:
        assert parent[at] in seen and at not in seen
        assert length[at] == np.linalg.norm(points[at] - points[parent[at]]) == min(np.linalg.norm(points[at] - points[i]) for i in seen)
        seen.add(at)
    assert len(seen) == 60
