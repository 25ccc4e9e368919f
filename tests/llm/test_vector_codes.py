"""Codes and codebooks against Lloyd's rounds over all pairs."""

import hashlib
import math
from collections import Counter

import pytest

from tests.llm import vectors
from tidewater.llm import vector_codes as vc


def by_hand(rows, width, entries, rounds=4, parts=4):
    known = sorted((i, label, [math.floor(1024 * x) for x in v] + [0] * (-width % parts)) for i, v, label, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v))
    side = -(-width // parts)
    cut = [[v[p * side : (p + 1) * side] for _, _, v in known] for p in range(parts)]
    books = [part[:entries] for part in cut]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [[min(range(len(b)), key=lambda e: (apart(x, b[e]), e)) for x in part] for part, b in zip(cut, books)]
    for _ in range(rounds):
        for p, codes in enumerate(nearest()):
            groups = {e: [x for x, c in zip(cut[p], codes) if c == e] for e in set(codes)}
            books[p] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else b for e, b in enumerate(books[p])]
    codes = list(zip(*nearest()))
    errors = [sum(apart(cut[p][n], books[p][c]) for p, c in enumerate(own)) for n, own in enumerate(codes)]
    by_label = Counter()
    for (_, label, _), e in zip(known, errors):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, bytes(c).hex(), e, by_label[label], digest) for (i, label, _), c, e in zip(known, codes, errors)]


@pytest.mark.parametrize("n, width, entries", [(500, 16, 32), (300, 6, 256), (5, 4, 256), (1, 1, 2)])
def test_codes_equal_those_of_all_pairs(spark, n, width, entries):
    rows = [*vectors.rows(n, width, seed=n), *vectors.unusable(width)]
    rows = [(i, v, None if i and i % 7 == 0 else label, x) for i, v, label, x in rows]
    got = vc.compressed(spark.createDataFrame(rows, vectors.SCHEMA), entries=entries)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, width, entries)


def test_no_usable_vector(spark):
    assert vc.compressed(spark.createDataFrame(vectors.unusable(4), vectors.SCHEMA)).count() == 0


def test_repeated_rows_have_equal_codes(spark):
    rows = vectors.rows(40, 8, seed=2)
    got = vc.compressed(spark.createDataFrame(rows + rows, vectors.SCHEMA), entries=16).collect()
    assert len(got) == 80 and len({(r["vec_id"], r["code"]) for r in got}) == 40
