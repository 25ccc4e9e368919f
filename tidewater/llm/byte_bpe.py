"""Byte-level BPE encoding and decoding through a sentencepiece model made from the ranks."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from pathlib import Path

import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import per_text

#: The split pattern published with the byte-level vocabularies; \s means Unicode's White_Space there.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: Pre-tokens whose ids a task remembers at most before it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a file with one base64 token and its rank a line, by rank from 0."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def _as_characters(token: bytes) -> str:
    """One character for each byte, none of which is white space or has another form."""
    return "".join(chr(0x4E00 + b) for b in token)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3]) + _varint(value)
    return bytes([number << 3 | 2]) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model with the ids and merge order of the ranks.

    Pieces are the tokens with a character for each byte, scored by negative
    rank, so the best-scored merge is the one of lowest rank.  The normaliser
    leaves texts as they are.  An unknown piece, which the format asks for,
    comes after the last rank and is never needed, as every byte has a token.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, _as_characters(t).encode()) + _field(2, -float(i)) + _field(3, normal)) for i, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


def encoder(tokens: list[bytes]) -> Callable[[bytes | None], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers."""
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    split = regex.compile(SPLIT).findall
    whole = {token: struct.pack("<I", i) for i, token in enumerate(tokens)}
    known: dict[str, bytes] = {}

    def encode(text: bytes | None) -> bytes:
        parts = split(text.decode()) if text else []
        if new := [p for p in set(parts) if p not in known]:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(parts))
            raw = [p.encode() for p in new]
            merged = model.encode([_as_characters(p) for p in raw], num_threads=1)
            for part, own, ids in zip(new, raw, merged, strict=True):
                known[part] = whole.get(own) or struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(known.__getitem__, parts))

    return encode


def encode(docs: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the token ids of every text, as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded by itself, as a token if it is
    one, else by merges of lowest rank.  Null and empty texts have no ids;
    strings of special tokens are ordinary text; rows are neither joined nor dropped.
    """

    def make() -> Callable:
        one = encoder(tokens)
        return lambda value: (one(value),)

    return per_text(docs, text, [key], "ids binary", make)


def decode(encoded: DataFrame, tokens: list[bytes], key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, decoded): the bytes that the ids of every row stand for; no ids, or null, give no bytes."""

    def make() -> Callable:
        def one(value: bytes | None) -> tuple[bytes, bytes]:
            value = value or b""
            return value, b"".join(map(tokens.__getitem__, memoryview(value).cast("I")))

        return one

    return per_text(encoded, ids, [key], "ids binary, decoded binary", make)


def document_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Ids of every row of the table documents and the text they decode to, as digests: a check that the round trip is exact.

    ranks: a rank file; without it, the many-language vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokens = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(spark.read.parquet(f"{root}/documents.parquet"), tokens)
    return decode(encoded, tokens).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
