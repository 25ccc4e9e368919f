"""Ids of single words against the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.word_bpe import word_encoder


def test_ids_equal_the_tokenizers_library():
    source = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    model = Tokenizer.from_str(source)
    model.encode_special_tokens = True
    rng = random.Random(4)
    letters = "aabcdeeefghiiklmnoopqrstuvwxyzABCXYZéüßñÀØİıǰẞΣσςжЖ中文́̌ ­ \x00\x1f'’.,!?-_0123½²ª"
    made_up = {"".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(30_000)}
    words = sorted(made_up | {"<|endoftext|>", "it's", "we'LL", "'", "x" * 5000, "the", "The,", "😀"})
    found = word_encoder(source)([w.encode() for w in words])
    for word, expected in zip(words, model.encode_batch(words, add_special_tokens=False), strict=True):
        assert np.frombuffer(found[word.encode()], "<u4").tolist() == expected.ids, word


def test_no_words():
    source = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    assert word_encoder(source)([]) == {}
