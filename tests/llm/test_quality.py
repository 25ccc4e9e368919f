"""Quality rules against plain Python, and on made-up junk."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(text):
    own = WORD.findall(text or "")
    windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
    covered = {j for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), sum(x in lines[:i] for i, x in enumerate(lines)),
            len(covered), len(own) < 20 or 100 * len(covered) > 30 * len(own))


@pytest.fixture
def prose():
    rng = random.Random(8)
    vocabulary = ["the", "of", "and", "to", "in"] + [f"{a}{b}é" for a in "bcdfgh" for b in "aeiou"]
    weights = [20, 14, 12, 11, 9] + [1] * 30
    return lambda n: "".join(w + rng.choice([" ", " ", ", ", ".\n"]) for w in rng.choices(vocabulary, weights, k=n))


def test_counts_equal_plain_python(docs, prose):
    repeated = prose(30)
    texts = [None, "", " \n\t", "one", "a\xa0b \x85 c\x1cd", repeated * 3, prose(40) + repeated + prose(60) + repeated, "x | y\nx | y\n\n \nz\nx | y", prose(900), "é " * 30]
    rows = [*enumerate(texts), (8, texts[8]), (None, "q")]
    frame = docs(rows)
    got = quality.judge(frame, quality.language_references(frame)).collect()
    assert sorted(map(str, (tuple(r)[:7] for r in got))) == sorted(str((i, *plain(t))) for i, t in rows)
    assert all(not r.kept for r in got if r.base_failed)


def test_junk_goes_and_prose_stays(docs, prose):
    good = [(i, prose(60 + 20 * i)) for i in range(60)]
    junk = [(100, " | ".join(f"w{i}" for i in range(300))), (101, " ".join(f"{w}%%%" for w in prose(200).split())), (102, prose(200).upper())]
    frame = docs(good + junk)
    kept = {r.doc_id for r in quality.judge(frame, quality.language_references(frame)).collect() if r.kept}
    assert kept == {i for i, _ in good}


def test_references_count_every_word(docs, prose, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_WORDS", 5)
    rows = [(i, prose(200)) for i in range(30)]
    reference = quality.language_references(docs(rows), share=0.01)["en"]
    counts = Counter(w for _, t in rows for w in re.split(r"[\s.,]+", t) if w)
    common = {w: n / counts.total() for w, n in counts.items() if n >= 0.01 * counts.total()}
    assert {w.decode(): p for w, p in zip(reference.common, reference.words)} == pytest.approx(common)
    assert quality.language_references(docs([])) == {}
    assert quality.judge(docs([]), {}).collect() == []


def test_every_language_has_its_own_measure(spark):
    rng = random.Random(3)
    languages = {k: [f"{k}{a}{b}" for a in "bcdfgh" for b in "aeiou"] for k in ("en", "fr", "rare")}
    text = lambda k, n=200: " ".join(rng.choices(languages[k], range(1, 31), k=n))
    rows = [(i, text("en"), "en") for i in range(400)] + [(1000 + i, text("fr"), "fr") for i in range(30)] + [(2000 + i, text("rare"), "rare") for i in range(5)]
    rows += [(3000, text("fr"), None), (3001, text("fr"), " "), (3002, text("en"), None), (3003, " ".join(f"w{i}" for i in range(300)), None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality.language_references(frame)
    got = {r.doc_id: r for r in quality.judge(frame, references).collect()}
    assert references.keys() == {"en", "fr"}
    assert {i for i, r in got.items() if not r.kept} == {3003}
    assert {i for i, r in got.items() if r.word_distance is None} == {2000 + i for i in range(5)}


def test_distance_bounds():
    one, other = np.array([1.0, 0.0]), np.array([0.0, 1.0])
    assert quality.distance(one, one) == 0 and quality.distance(one, other) == pytest.approx(1)
