"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from tidewater.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return tokens, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def texts():
    rng = random.Random(1)
    alphabet = "abcdefgh the of ing THE  \n\t\r\x1c\x85\xa0 'sé́ñßçœ123½²漢字かな한글😀👩‍👩‍👧🇩🇪<|endoftext|>\x00​İſ-_.,!?"
    yield from ["", " ", "   a", "a   ", "I'll don't WE'RE", "<|endoftext|>", "a" * 3000, "  x", "x\x1c y"]
    for _ in range(600):
        yield "".join(rng.choices(alphabet, k=rng.randrange(80)))
    for _ in range(300):
        yield "".join(chr(rng.choice([rng.randrange(0x250), rng.randrange(0xD800), rng.randrange(0xE000, 0x30000)])) for _ in range(30))


def test_ids_equal_tiktoken_and_decode_to_the_text(vocabulary):
    tokens, library = vocabulary
    encode = byte_bpe.encoder(tokens)
    for text in texts():
        ids = encode(text.encode())
        assert list(memoryview(ids).cast("I")) == library.encode_ordinary(text), repr(text)
        assert b"".join(tokens[i] for i in memoryview(ids).cast("I")) == text.encode()


def test_a_full_memory_changes_nothing(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    encode = byte_bpe.encoder(vocabulary[0])
    for text in ("one two three four five six", "six five one", "one two seven"):
        assert list(memoryview(encode(text.encode())).cast("I")) == vocabulary[1].encode_ordinary(text)


def test_tables(docs, vocabulary):
    tokens, library = vocabulary
    rows = [(1, "The end."), (1, "The end."), (None, "x"), (2, None), (3, ""), (4, "né " * 20000)]
    got = byte_bpe.decode(byte_bpe.encode(docs(rows), tokens), tokens).collect()
    want = [(i, struct.pack(f"<{len(x)}I", *x), (t or "").encode()) for i, t in rows for x in [library.encode_ordinary(t or "")]]
    assert sorted(map(str, ((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got))) == sorted(map(str, want))
    assert byte_bpe.encode(docs([]), tokens).collect() == []


def test_digests_of_documents(spark, sf0001):
    rows = {r.doc_id: r for r in byte_bpe.document_tokens(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        assert rows[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
