"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from tidewater.llm import neighbours


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")


def plain(rows, queries, k=5):
    out = {}
    for i, q in queries:
        scores = [(-float(np.dot(q, v) / np.linalg.norm(q) / np.linalg.norm(v)), j) for j, v in rows if j != i]
        out[i] = [j for _, j in sorted((round(s, 12), j) for s, j in scores)[:k]]
    return out


@pytest.mark.parametrize("spread", [0.1, 10.0])
def test_recall_and_scores(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    rows = [(i, (centres[i % 30] + spread * rng.normal(size=24)).astype(np.float32).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[0][1]) for i in range(40)]  # copies: ties by id
    frame = table(spark, rows)
    got = neighbours.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    vectors = {i: np.array(v, float) for i, v in rows}
    want = plain(list(vectors.items()), [(i, v) for i, v in vectors.items() if i % 50 == 0])
    found = {i: [r.vec_id for r in got if r.query_id == i] for i in want}
    assert all(len(v) == 5 for v in found.values())
    assert found[0] == [3000, 3001, 3002, 3003, 3004] and found[3000] == [0, 3001, 3002, 3003, 3004]
    assert np.mean([len({*want[i]} & {*found[i]}) / 5 for i in want]) >= 0.9
    for r in got:
        a, b = vectors[r.query_id], vectors[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 256, (500, 8), np.uint8)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 5, 20, 29, 64):
        for code in codes[:20] ^ rng.integers(0, 4, (20, 8), np.uint8):
            assert index.within(code, radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius).tolist()


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [1.0]), (None, [1.0, 0.0]), (8, []), (50, [0.0, 2.0]), (100, None)]
    frame = table(spark, rows)
    got = neighbours.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 50), (50, 1, 1), (50, 2, 0)]
    assert neighbours.nearest_vectors(frame.limit(0), frame).collect() == []
    assert neighbours.nearest_vectors(frame, frame.limit(0)).collect() == []
