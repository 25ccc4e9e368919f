"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from tidewater.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, distance=4):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(docs):
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "a b c", "x y z"]
    for _ in range(40):
        text = rng.choices(words, k=rng.choice([3, 60, 400]))
        for _ in range(rng.choice([1, 1, 6])):
            texts.append("\t".join(text))
            text = [*text]
            text[rng.randrange(len(text))] = rng.choice(words)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs(rows)).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, plain_groups(codes)))}


def test_links_connect_dense_groups_over_many_batches(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, np.int64)
    codes = {int(c) ^ int(np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 62, rng.integers(1, 6)))) for c in centres for _ in range(25)}
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        links = simhash.code_links(spark.createDataFrame([(c,) for c in codes], "code long").repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    codes = sorted(codes)
    group = plain_groups([c & (1 << 64) - 1 for c in codes])
    place = {c: i for i, c in enumerate(codes)}
    linked = np.arange(len(codes))
    linked = simhash.merged(linked, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert linked.tolist() == group


def test_empty_table_and_repeated_rows(docs):
    assert simhash.near_duplicates(docs([])).collect() == []
    got = simhash.near_duplicates(docs([(7, "a b c d e"), (7, "a b c d e"), (None, "q r s t u v")])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (7, 7), (7, 7)]


def test_one_of_each_tells_rows_apart(docs):
    rng = random.Random(5)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (None, c), (None, c), (None, a), (None, d), (3, d)]
    got = simhash.one_of_each(docs(rows))
    assert got.columns == docs(rows).columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, [(1, a), (1, b), (None, c), (3, d)]))
