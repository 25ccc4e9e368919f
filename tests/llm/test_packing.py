"""Packing against best-fit decreasing row by row, and tokens against the tokenizers library."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

from tokenizers import Tokenizer

from tidewater.llm import packing


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def rooms_of(placed, capacity):
    """The free room of every sequence; pieces must follow each other without gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in placed:
        sequences[sequence].append((offset, length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return sorted(capacity - sum(n for _, n in own) for own in sequences.values())


def test_plan_equals_best_fit_row_by_row():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([1, 7, 16, 50])
        lengths = [rng.randint(1, rng.choice([2, capacity]) if capacity > 1 else 1) for _ in range(rng.randrange(60))]
        counts, seen = Counter(lengths), Counter()
        plan = packing.best_fit_decreasing(counts, capacity)
        placed = []
        for n in lengths:
            _, first, start, each, offset = max(s for s in plan if s[0] == n and s[1] <= seen[n])
            place = seen[n] - first
            placed.append((start + place // each, offset + place % each * n, n))
            seen[n] += 1
        assert rooms_of(placed, capacity) == plain_best_fit(lengths, capacity)


def test_documents(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    rng = random.Random(4)
    words = ["The", "end.", "I'll", "ÉTÉ", "ı́", "\x85x", "a\xa0b", "漢字", "12,5", "ΟΔΟΣ", "<|endoftext|>", "😀👍", "é", "pneumonia"]
    texts = [None, "", " \n", "one"] + [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.choice([3, 30, 900]))) for _ in range(60)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "x y")]
    got = packing.packed(docs(rows), path).collect()
    want = []
    for i, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            want.append((i, start // 2048, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    assert rooms_of([(r.sequence_id, r.offset, r.length) for r in got], 2048) == plain_best_fit([r.length for r in got], 2048)
    assert packing.packed(docs([]), path).collect() == []


def test_a_full_memory_changes_nothing(docs, monkeypatch):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    rows = [(i, f"alpha beta gamma {i} alpha") for i in range(20)]
    whole = packing.token_pieces(docs(rows), tokenizer, 4).collect()
    monkeypatch.setattr(packing, "REMEMBERED", 2)
    assert packing.token_pieces(docs(rows), tokenizer, 4).collect() == whole
