"""Language-model scores: exact counts, probabilities that add up to one, and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_model


def corpus(n):
    rng = random.Random(9)
    languages = [[f"{a}{b}{end}" for a in "bcdfgh" for b in "aeiou"] for end in ("n", "ß", "é")]
    for i in range(n):
        own = languages[i % 3]
        yield i, " ".join(rng.choice(own) if rng.random() < 0.95 else f"new{rng.randrange(10**6)}" for _ in range(rng.choice([1, 30, 200])))


@pytest.mark.parametrize("frequent", [100_000, 7])
def test_counts_are_exact_and_context_helps(docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = [*corpus(300), (300, None), (301, ""), (301, ""), (None, "Ban BAN")]
    got = language_model.score(docs(rows), F.col("doc_id") % 5 != 0).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in rows if i is not None and i % 5 for w in [*(t or "").lower().split(), None])
    total, types = counts.total(), len(counts)
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own))
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_probabilities_add_up_to_one(docs):
    rng = random.Random(2)
    known = [f"{a}{b}n" for a in "bcdfgh" for b in "aei"]
    rows = [(i, " ".join(rng.choices(known, range(1, 19), k=rng.choice([1, 5, 40])))) for i in range(60)]
    words = [*known, "unheardn"]
    probes = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    got = language_model.score(docs(rows + [(1000 + i, p) for i, p in enumerate(probes)]), F.col("doc_id") < 1000).where("doc_id >= 1000").orderBy("doc_id").collect()
    empty, *chances = (10**r.score for r in got)
    one, two = np.array(chances[: len(words)]), np.array(chances[len(words) :]).reshape(len(words), -1)
    # two / one holds each word's chance after each other, so this sums up the texts of every length.
    assert empty + np.linalg.solve(np.eye(len(words)) - two / one, one).sum() == pytest.approx(1, rel=1e-4)


def test_every_word_is_a_context_of_its_own(docs, spark):
    rng = random.Random(4)
    after = {"ban": "due", "can": "foe", "din": "gue"}  # one last letter, so only whole words tell what follows
    rows = [(i, " ".join(f"{w} {after[w]}" for w in rng.choices([*after], k=30))) for i in range(40)]
    rows += [(1000, "ban due"), (1001, "ban foe"), (1002, "can foe"), (1003, "can due")]
    before, runs = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in (2, 7):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        runs.append({r.doc_id: r.score for r in language_model.score(docs(rows), F.col("doc_id") < 1000).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0][1000] > runs[0][1001] + 1 and runs[0][1002] > runs[0][1003] + 1
    assert runs[0] == pytest.approx(runs[1])


def test_seating_bounds():
    rng = np.random.default_rng(0)
    customers = np.array([100_000, 500, 40, 2, 1, 1])
    tables = language_model.seated(customers, np.full(6, 5.0), 0.5, rng)
    assert (tables >= 1).all() and (tables <= customers).all() and tables[0] > tables[1] > 1
    assert language_model.seated(customers, np.zeros(6), 0.5, rng).tolist() == [1.0] * 6


def test_without_training_texts(docs):
    got = language_model.score(docs([(1, "a b"), (2, None)]), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score, round(r.score, 6)) for r in got] == [(0, 0, 0, 0), (0, 0, 0, 0)]
    assert language_model.score(docs([]), F.lit(True)).collect() == []
