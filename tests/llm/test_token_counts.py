"""Counts against the tokenizer itself."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tidewater.llm import token_counts as tc

# Made up for the test: special strings, letters that change length in lower case, odd white space and long words.
TEXTS = [
    None, "", " \n\t ", "the cat sat", "It's the World's END, isn't it?", "<|endoftext|>", "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "<|ENDOFTEXT|> <|endoftext", "café ́x", "a b c\x1cd \x85e", "ΣΑΣ Σ'S", "İstanbul ǅ ﬁ ½ x²", "!!'s 'S 12345", "a" * 30_000, "naïve über 😀😀 日本語 " * 50,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_counts_equal_those_of_the_tokenizer(spark, tokenizer, sf0001):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(3, "the cat sat", "extra")], "doc_id long, text string, n_tokens string")
    model = Tokenizer.from_str(tokenizer)
    expected = [(i, len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    got = tc.token_counts(docs, tokenizer, limit=100)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(tuple(r) for r in got.collect()) == sorted((*row, row[2] > 100) for row in [*expected, expected[3]])


def test_whole_tokens_are_one_token_alone(tokenizer):
    whole, model = tc.whole_tokens(tokenizer), Tokenizer.from_str(tokenizer)
    assert len(whole) > 30_000 and {"the", "'s", "!"} <= whole
    assert all(len(model.encode(w, add_special_tokens=False).ids) == 1 for w in sorted(whole)[::100])


def test_no_documents(spark, tokenizer):
    assert tc.token_counts(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_words_are_forgotten_in_time(tokenizer, monkeypatch):
    monkeypatch.setattr(tc, "REMEMBERED_BYTES", 10)
    count = tc.token_counter(tokenizer, tc.whole_tokens(tokenizer))
    first = count(b"unheardofword other")
    assert count(b"yetanotherone the") > 1 and count(b"unheardofword other") == first
