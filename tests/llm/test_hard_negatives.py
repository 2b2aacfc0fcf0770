"""Hard negatives against a comparison of every anchor with every row."""

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from logrewind.llm import hard_negatives, jobs


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape, largest in (((70, 65, 130), 100), ((33, 90, 41), 2**40), ((1, 64, 500), 9), ((129, 257, 67), 2**62)):
        a, b = (rng.integers(-largest, largest, s) for s in (shape[:2], shape[1:]))
        assert (hard_negatives.multiply(a, b) == a @ b).all()
    assert hard_negatives.multiply(np.zeros((0, 64), np.int64), np.zeros((64, 5), np.int64)).shape == (0, 5)


def brute_force(rows, every):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and isfinite(x) for x in vector):
            one = (label, [floor(256 * x) for x in vector])
            usable[i] = min(one, usable.get(i, one))
    found = []
    for a in (i for i in usable if i % every == 0):
        label, vector = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != a)
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 50 * -top <= 100 * -s[0] <= 95 * -top]
            found += [(a, positive, k, i, -top, -score) for k, (score, i, _) in enumerate(inside[:3], 1)]
    return sorted(found)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 90)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.2, (6, 40))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.15, 40)).tolist(), (i + i // 50) % 4) for i in range(600)]
    rows += [(700 + i, rows[60][1], i % 4) for i in range(30)]  # equal vectors
    rows += rows[:20] + [(5, rows[9][1], 0)]  # repeated rows, and an id with two vectors
    rows += [(800, None, 1), (801, [None] * 40, 1), (805, [float("nan")] * 40, 2), (810, [float("inf")] * 40, 2), (815, rows[1][1], None), (820, [], 1), (825, [0.9] * 3, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"row": F.lit(1), "column": F.lit(2), "vector": F.lit(3)})
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_without_vectors_or_anchors(spark):
    vectors = spark.createDataFrame([(1, [0.5], 1), (2, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_negatives(vectors, F.col("vec_id") > 5).count() == 0
    assert hard_negatives.mine_negatives(vectors.limit(0), F.col("vec_id") > 0).count() == 0
    assert hard_negatives.mine_negatives(vectors, F.col("vec_id") > 0).count() == 0


def test_job_changes_the_label_of_every_seventh_vector(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    rows = [(i, v, (label + 1) % 10 if label is not None and i % 7 == 0 else label) for i, v, label in rows]
    found = jobs.mine_negatives(spark, f"{data_root}/odd").collect()
    assert found and sorted(map(tuple, found)) == brute_force([(i, v or [None], label) for i, v, label in rows], 50)
