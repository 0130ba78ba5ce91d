"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import negatives
from gridlens.llm.negatives import bit_planes, mine_hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, anchor int, score double"


def brute_force(rows, every, positives=5, negatives=3):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v, label in rows:
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows)
        for s, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:positives]:
            near = [(t, k) for t, k, other in ranked if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            yield from ((i, j, n + 1, k, -s, -t) for n, (t, k) in enumerate(near[:negatives]))


def made_up_vectors(dimensions, scale=1.0, n=600):
    rng = np.random.default_rng(dimensions)
    centre = rng.normal(size=(6, dimensions))
    labels = np.where(rng.random(n) < 0.4, 0, rng.integers(0, 5, n))
    vectors = (centre[labels] * 0.4 + rng.normal(size=(n, dimensions))) * scale / math.sqrt(dimensions)
    vectors[100:160] = vectors[100]  # equal vectors, some with other labels
    rows = [(i, v.tolist(), int(k), 7, 0.5) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [None] * dimensions, [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1), [], [1.0], [0.0] * dimensions]
    return rows + [(n + 5 * i, v, 1, 7, 0.5) for i, v in enumerate(odd)] + [(n + 50, [1.0] * dimensions, None, 7, 0.5), (n + 55, [0.1] * dimensions, 99, 7, 0.5)]


@pytest.mark.parametrize("dimensions, scale", [(64, 1.0), (10, 30.0), (3, 20_000.0)])
@pytest.mark.parametrize("block", [negatives._BLOCK, 25])
def test_hard_negatives(spark, monkeypatch, dimensions, scale, block):
    monkeypatch.setattr(negatives, "_BLOCK", block)
    rows = made_up_vectors(dimensions, scale)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    want = sorted(brute_force(rows, 5))
    assert sorted(tuple(r) for r in got) == want and len(want) > 500


def test_repeated_anchors_and_null_ids(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (6, [0.9, 0.1], 1), (None, [0.8, 0.0], 2), (None, [2.0, 0.0], 1)]
    got = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"), F.col("vec_id") == 5)
    # The best positive has the null id; half its score is more than any negative has.
    assert [tuple(r) for r in got.collect()] == [(5, 6, 1, None, 256 * 230, 256 * 204)]


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).count() == 0


def test_table_scores_equal_inner_products():
    rng = np.random.default_rng(2)
    for size, most in [(64, 150), (9, 2**24), (1, 1), (8, 0)]:
        a, b = rng.integers(-most, most + 1, (5, size)), rng.integers(-most, most + 1, (1500, size))
        assert (scores(subset_sums(a), bit_planes(b)) == a @ b.T).all()
