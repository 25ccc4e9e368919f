"""Removal of repeated passages against brute force."""

import random
from collections import Counter

import pytest

from tidewater.llm import passages


def plain(texts, window):
    texts = [(t or "").split() for t in texts]
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        gone = {j for i in range(len(t) - window + 1) if seen[tuple(t[i : i + window])] > 1 for j in range(i, i + window)}
        yield len(t), len(gone), " ".join(w for j, w in enumerate(t) if j not in gone)


def corpus(seed):
    rng = random.Random(seed)
    fresh = lambda n: [f"é{rng.randrange(10**6)}" for _ in range(n)]
    common = [fresh(n) for n in (30, 34, 35, 36, 50, 90, 200)]
    texts = [None, "", "a b", "x " * 80, "x y " * 60, "x " * 34]
    for _ in range(80):
        text = fresh(rng.choice([0, 3, 40]))
        for _ in range(rng.randrange(4)):
            part = rng.choice(common)
            cut = rng.randrange(len(part))
            text += rng.choice([part, part[cut:], part[:cut]]) + fresh(rng.choice([0, 1, 30]))
        texts.append(rng.choice([" ", "\n", "\t"]).join(text))
    return [*texts, texts[-1], texts[20]]


@pytest.mark.parametrize("many", [1000, 2])
def test_equals_brute_force(docs, monkeypatch, many):
    monkeypatch.setattr(passages, "GROUP_PASSAGES", many)
    monkeypatch.setattr(passages, "SHARD_WORDS", 300)
    texts = corpus(many)
    got = passages.without_repeats(docs([*enumerate(texts)])).collect()
    want = {i: w for i, w in enumerate(plain(texts, 35))}
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(texts)


def test_automaton_counts_every_run():
    rng = random.Random(0)
    for _ in range(100):
        own = [rng.choices([b"a", b"b", b"c"], k=rng.randrange(1, 12)) for _ in range(rng.randrange(1, 6))]
        seen = Counter(tuple(p[i:j]) for p in own for i in range(len(p)) for j in range(i + 1, len(p) + 1))
        automaton = passages.SuffixAutomaton(own)
        for p in own:
            want = [max((n for n in range(1, i + 2) if seen[tuple(p[i + 1 - n : i + 1])] > 1), default=0) for i in range(len(p))]
            assert list(automaton.matches(p)) == want


def test_repeated_and_null_keys(docs):
    text = " ".join(map(str, range(40)))
    got = passages.without_repeats(docs([(1, text), (1, text), (None, "a b"), (1, "c d")])).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 40, 40, ""), (1, 40, 40, ""), (None, 2, 0, "a b"), (1, 2, 0, "c d")]))
    assert passages.without_repeats(docs([])).collect() == []
