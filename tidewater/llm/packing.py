"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.common import per_text, saved, words
from tidewater.llm.word_bpe import word_encoder

#: Words whose ids a task remembers at most before it starts afresh.
REMEMBERED = 400_000

#: Shares into which rows of one length are dealt to be numbered, so that a length of very many rows takes many tasks.
SHARES = 256


def token_pieces(docs: DataFrame, tokenizer: str, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids): each document's tokens and a closing id 0, cut into pieces of at most `size`.

    tokenizer: the JSON text of a tokenizer as word_encoder takes it, so that a
    text's ids are those of its words.  Null and blank texts are just the
    closing token.  ids are little-endian unsigned 32-bit integers.
    """

    def make() -> Callable:
        encode = word_encoder(tokenizer)
        known: dict[bytes, bytes] = {}

        def one(value: bytes | None) -> tuple[list[bytes]]:
            own = words(value)
            if new := set(own).difference(known):
                if len(known) > REMEMBERED:
                    known.clear()
                    new = set(own)
                known.update(encode(new))
            ids = b"".join(map(known.__getitem__, own)) + bytes(4)
            return ([ids[at : at + 4 * size] for at in range(0, len(ids), 4 * size)],)

        return one

    return per_text(docs, text, [key], "_pieces array<binary>", make).select(key, F.posexplode("_pieces").alias("piece", "ids")).select(
        key, "piece", (F.col("piece").cast("long") * size).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"
    )


class OpenBins:
    """Open bins by free room, in a segment tree that finds the least sufficient room in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.bins: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.any[node] = bool(self.bins.get(room))
        while node := node >> 1:
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Opens bins first ... first + count - 1 with this room each."""
        self.bins.setdefault(room, []).append((first, count))
        self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """(room, first, count) of bins with the least room that holds the length, which are removed; None without any."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: nothing to the right of it below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        first, count = self.bins[node - self.leaves].pop()
        self._mark(node - self.leaves)
        return node - self.leaves, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best-fit decreasing puts rows, given how many there are of each length.

    Rows are taken by falling length, each into the open bin with the least
    sufficient room.  Rows of one length follow the same rule one after another,
    so they are placed together: (length, first, bin, each, offset) says that
    the rows of this length from number `first` on fill bins from `bin` on, `each`
    to a bin, from `offset` on.  The plan depends on the lengths that occur, not
    on the number of rows.
    """
    opened, plan, bins = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done = 0
        while left := counts[length] - done:
            found = opened.take(length)
            if found is None:
                fresh = -(-left // (capacity // length))
                found, bins = (capacity, bins, fresh), bins + fresh
            room, first, count = found
            each = room // length
            used = min(count, -(-left // each))
            taken = min(left, used * each)
            plan.append((length, done, first, each, capacity - room))
            full, rest = divmod(taken, each)
            for free, start, n in ((room - each * length, first, full), (room - rest * length, first + full, int(rest > 0)), (room, first + used, count - used)):
                if n and free:
                    opened.add(free, start, n)
            done += taken
    return plan


def pack(rows: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """The rows with sequence_id and offset: best-fit decreasing over all of them.

    rows must be a stored table.  Every length is from 1 to `capacity`.  The
    driver gets one count per length and share; each row then finds its place
    from its number among the rows of its length.  Equal rows are
    interchangeable and get places of their own.
    """
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int")
    dealt = rows.withColumn("_share", share)
    counts: dict[int, int] = {}
    before: dict[int, int] = {}
    for r in dealt.groupBy(F.col(length).alias("size"), "_share").count().orderBy("size", "_share").collect():
        before[r["size"] * SHARES + r["_share"]] = counts.get(r["size"], 0)
        counts[r["size"]] = counts.get(r["size"], 0) + r["count"]
    plan = np.array(sorted(best_fit_decreasing(counts, capacity)), np.int64).reshape(-1, 5)
    shares = np.array(sorted(before.items()), np.int64).reshape(-1, 2)
    numbered = dealt.withColumn("_number", F.row_number().over(Window.partitionBy(length, "_share").orderBy(*rows.columns)))
    steps = [tuple(np.searchsorted(plan[:, 0], [n, n + 1])) for n in range(capacity + 1)]
    out = StructType([*rows.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, sizes, share, number = batch.columns
            sizes = sizes.to_numpy().astype(np.int64)
            number = number.to_numpy() - 1 + shares[np.searchsorted(shares[:, 0], sizes * SHARES + share.to_numpy()), 1]
            step = np.empty(len(sizes), np.int64)
            for n in np.unique(sizes):
                a, b = steps[n]
                step[sizes == n] = a + np.searchsorted(plan[a:b, 1], number[sizes == n], "right") - 1
            _, first, start, each, offset = plan[step].T
            place = number - first
            yield pa.RecordBatch.from_arrays([*kept, pa.array(start + place // each), pa.array(offset + place % each * sizes)], names=out.names)

    return numbered.select(*rows.columns, F.col(length).alias("_size"), "_share", "_number").mapInArrow(place, out)


def packed(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Documents cut into pieces and packed, with a checksum in place of the ids.

    tokenizer: a tokenizer file; without it, the word-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, Path(path).read_text(), size)
    return pack(saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), size)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every row of the table documents in sequences of 2048 tokens, as (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    return packed(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
