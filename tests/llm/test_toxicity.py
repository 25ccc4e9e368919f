"""The toxicity classifier on held-out made-up texts, and its label model on made-up votes."""

import random

import numpy as np

from tidewater.llm import toxicity


def test_held_out_texts(spark, docs):
    rng = random.Random(3)
    # Made-up prose; texts are toxic if they hold forms of two made-up stems or a common insult.
    clean = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("ra", "len", "ti")]
    bad = [f"{stem}{end}" for stem in ("zorkel", "quibba") for end in ("", "s", "ish", "ing", "é")] + ["idiot"]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 9 == 0
        text = rng.choices(clean, k=rng.choice([8, 40, 200]))
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(bad))
        rows.append((i, " ".join(text) + "."))
        if i % 5:
            labels.append((i, int(toxic) if rng.random() > 0.03 else 1 - toxic, "x"))
    labels += [(None, 1, "x"), (5000, 1, "x"), (7, None, "x")]
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    rows += [(1500, None), (1501, ""), (1501, ""), (None, "You idiot, zorkel quibbas idiot!")]
    frame = docs(rows)
    got = toxicity.scored(frame, toxicity.train(frame, labelled)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    right = [r.predicted == (r.doc_id % 9 == 0) for r in got if r.doc_id is not None and r.doc_id < 1500 and r.doc_id % 5 == 0]
    assert np.mean(right) > 0.98
    assert [r.predicted for r in got if r.doc_id in (1500, 1501)] == [0, 0, 0]
    assert [r.predicted for r in got if r.doc_id is None] == [1]


def test_label_model_weighs_repeated_voters_once():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    vote = lambda right, wrong: np.where(truth, rng.random(4000) < right, rng.random(4000) < wrong)
    good, noisy = [vote(0.9, 0.05) for _ in range(3)], vote(0.5, 0.4)
    votes = np.stack([*good, *[noisy] * 12], axis=1).astype(float)  # one poor voter, repeated twelve times
    posterior = toxicity.label_posterior(votes, votes[:, :3].mean(axis=1))
    assert np.mean((posterior > 0.5) == truth) > 0.96


def test_votes_put_wrong_labels_right():
    rng = np.random.default_rng(1)
    truth = rng.random(6000) < 0.15
    votes = np.stack([np.where(truth, rng.random(6000) < 0.3, rng.random(6000) < 0.004) for _ in range(20)], axis=1).astype(np.float32)
    flipped = rng.random(6000) < 0.1
    posterior = toxicity.label_posterior(votes, truth ^ flipped)
    assert np.mean((posterior > 0.5)[flipped] == truth[flipped]) > 0.95


def test_without_labels_the_lexicon_speaks(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    frame = docs([(1, "You idiot!"), (2, "a good day")])
    assert [r.predicted for r in toxicity.scored(frame, toxicity.train(frame, none)).orderBy("doc_id").collect()] == [1, 0]
    assert toxicity.scored(docs([]), toxicity.train(docs([]), none)).collect() == []


def test_only_near_copies_merge_and_keep_the_labelled_text(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    halves = [(label, f"{shared} {text(50)}") for shared in (text(50) for _ in range(60)) for label in (0, 1)]
    copies = [(0, "a b c " * 5), (1, "a b c " * 6)]
    got = toxicity.without_copies(spark.createDataFrame(halves + copies, "_label int, _value string")).collect()
    assert len(got) > 115
    assert {(r._label, r._value) for r in got} <= {*halves, copies[1]}
