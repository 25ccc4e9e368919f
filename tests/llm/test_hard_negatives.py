"""Mined negatives against all scores worked out one by one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import vectors
from tidewater.llm import hard_negatives as hn


def by_hand(rows, every):
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, own in (r for r in known if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(own, v)), j, other) for j, other, v in known if j != i)
        for p, pid, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, pid, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("n, width", [(400, 33), (7, 3), (1, 4)])
def test_negatives_equal_those_worked_out_one_by_one(spark, n, width):
    rows = [*vectors.rows(n, width, seed=n), *vectors.unusable(width), (8000, [0.25] * width, None, "x")]
    got = hn.hard_negatives(spark.createDataFrame(rows, vectors.SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 20)


def test_no_usable_vector(spark):
    none = hn.hard_negatives(spark.createDataFrame(vectors.unusable(4), vectors.SCHEMA), F.lit(True))
    assert none.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"] and none.count() == 0


def test_scores_beyond_64_bits_are_an_error(spark):
    with pytest.raises(OverflowError):
        hn.hard_negatives(spark.createDataFrame([(0, [1e30, 0.0], 1, "x")], vectors.SCHEMA), F.lit(True))


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 35), (65, 129, 67), (256, 64, 300)])
@pytest.mark.parametrize("largest", [100, 1 << 27])
def test_products_are_exact(shape, largest):
    draw = np.random.default_rng(1)
    n, k, m = shape
    a, b = draw.integers(-largest, largest, (n, k)), draw.integers(-largest, largest, (k, m))
    assert (hn.product(a, b) == a @ b).all()
