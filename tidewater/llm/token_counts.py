"""Token counts of texts: most words are known to be one token, and only the rest is merged."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tidewater.llm.common import per_text, words
from tidewater.llm.word_bpe import PLAIN, WORD_END, word_encoder

#: Bytes of words whose counts a task remembers before it starts afresh.
REMEMBERED_BYTES = 16 << 20


def whole_tokens(tokenizer: str) -> frozenset[str]:
    """The strings of the vocabulary that the tokenizer encodes, alone, as the one token of that string.

    Being in the vocabulary is not enough: merges of higher rank can split a
    string so that its own token is never reached.  Each string is therefore
    encoded once, before any text is counted.
    """
    model = Tokenizer.from_str(tokenizer)
    plain = ByteLevel()
    ends = [(plain.decode([token.removesuffix(WORD_END)]), number) for token, number in model.get_vocab(with_added_tokens=False).items() if token.endswith(WORD_END)]
    found = model.encode_batch([text for text, _ in ends], add_special_tokens=False)
    return frozenset(text for (text, number), made in zip(ends, found, strict=True) if made.ids == [number])


def token_counter(tokenizer: str, whole: frozenset[str]) -> Callable[[bytes | None], int]:
    """A function from a text to its number of tokens.

    Strings of special tokens count as that one token, as the tokenizer takes
    them by default.  Other text is split at white space into words and those,
    by the tokenizer's pattern, into parts: parts that are whole tokens count
    one, and only the other parts are merged.
    """
    given = json.loads(tokenizer)
    special = re.compile("|".join(re.escape(t["content"]) for t in given["added_tokens"]).encode() or rb"(?!)")
    part = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    merge = word_encoder(tokenizer)
    whole_words = {text.encode(): 1 for text in whole}
    known, held = dict(whole_words), 0

    def learn(new: set[bytes]) -> None:
        parts = {}
        for word in new:
            text = word.decode()
            parts[word] = part.findall(text.lower()) if PLAIN.fullmatch(text) else [text]
        rest = {p.encode() for own in parts.values() for p in own if p not in whole}
        merged = {word.decode(): len(ids) // 4 for word, ids in merge(rest).items()}
        for word, own in parts.items():
            known[word] = sum(1 if p in whole else merged[p] for p in own)

    def count(value: bytes | None) -> int:
        nonlocal known, held
        text, specials = special.subn(b" ", value or b"")
        own = words(text)
        if new := set(own).difference(known):
            if held > REMEMBERED_BYTES:
                known, held = dict(whole_words), 0
                new = set(own).difference(known)
            learn(new)
            held += sum(map(len, new))
        return specials + sum(map(known.__getitem__, own))

    return count


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for every row of docs, its whole text counted.

    tokenizer: the JSON text of a tokenizer as word_encoder takes it.  Null texts
    are like empty ones: no bytes, no tokens.  Repeated rows stay, and other
    columns, whatever their names, take no part.
    """
    whole = whole_tokens(tokenizer)

    def make() -> Callable:
        count = token_counter(tokenizer, whole)
        return lambda value: (len(value or b""), count(value))

    return per_text(docs, text, [key], "n_bytes long, n_tokens long", make).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every row of the table documents, by the word-level vocabulary in the folder TOKENIZER_DIR or the file given."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), Path(path).read_text())
