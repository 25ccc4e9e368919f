"""Token ids of single words under a BPE vocabulary with word ends."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Characters that normalisation leaves alone but for their case: printable ASCII and Latin letters with marks.
PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")

WORD_END = "</w>"


def _bytes_of_symbols() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable bytes stand for themselves, the others follow from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> Callable[[Iterable[bytes]], dict[bytes, bytes]]:
    """A function from words to {word: ids}, ids as little-endian unsigned 32-bit integers.

    tokenizer: the JSON text of a byte-level BPE tokenizer that lower-cases, drops
    white space, splits words by a pattern and marks the end of each part.
    Plain words are encoded many at a time: a line end stands for the mark and
    joins the last byte of a part first, so its tokens rank before all merges.
    Other words go through the tokenizer one by one.  One encoder stays in
    memory for the later tasks of a process.
    """
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their strings are ordinary text
    given = json.loads(tokenizer)
    part = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    byte, special = _bytes_of_symbols(), {t["content"] for t in given["added_tokens"]}
    ids: dict[bytes, int] = {}
    for token, number in given["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix(WORD_END)
            ids[bytes(map(byte.__getitem__, body)) + (b"\n" if body != token else b"")] = number
    ranked = sorted(ids, key=lambda t: (not (len(t) == 2 and t.endswith(b"\n")), len(t) > 1, ids[t]))
    number_of = np.array([ids[t] for t in ranked], "<u4")
    between = ranked.index(b"\r")
    merges = tiktoken.Encoding("words", pat_str=r"[^\n\r]+\n|\r", mergeable_ranks={t: i for i, t in enumerate(ranked)}, special_tokens={})

    def encode(words: Iterable[bytes]) -> dict[bytes, bytes]:
        plain, other = [], []
        for word in words:
            text = word.decode()
            (plain if PLAIN.fullmatch(text) else other).append((word, text))
        made = {}
        if plain:
            ranks = np.array(merges.encode_ordinary(part.sub("\\g<0>\n", "\r".join(t for _, t in plain).lower() + "\r")), np.int64)
            ends, packed = np.flatnonzero(ranks == between).tolist(), number_of[ranks].tobytes()
            start = 0
            for (word, _), end in zip(plain, ends, strict=True):
                made[word] = packed[4 * start : 4 * end]
                start = end + 1
        for (word, _), found in zip(other, model.encode_batch([t for _, t in other], add_special_tokens=False), strict=True):
            made[word] = np.array(found.ids, "<u4").tobytes()
        return made

    return encode
