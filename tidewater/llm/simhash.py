"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-order index."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import per_text, saved, words
from tidewater.llm.components import components


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z taken as a-z.

    A bit is set if it is set in over half of the shingles' XXH64 values;
    repeated shingles count each time.  A text with fewer words is one shingle,
    a text without words has fingerprint 0.
    """
    own = words(text.lower() if text else None)
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = min(shingle_words, len(own))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts[: len(own) - length + 1].tolist(), ends[length - 1 :].tolist(), strict=True)),
        np.uint64, len(own) - length + 1,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class GrayIndex:
    """A search tree over 64-bit codes in Gray order.

    Codes that follow each other in Gray order share most bits.  Every node
    holds the bits that all codes below it share; a search adds up a query's
    differences from those bits on the way down, counting each bit at the
    highest node that has it, and leaves a node with all codes below it as soon
    as the sum exceeds the distance.  `runs` are ids of stretches of codes; each
    run gets a tree of its own.
    """

    FANOUT = 8

    def __init__(self, codes: np.ndarray, runs: np.ndarray):
        every, some = codes, codes
        self.levels = [(np.full(len(codes), ~np.uint64(0)), codes, None, None)]
        while True:
            first = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
            place = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
            starts = np.flatnonzero(place % self.FANOUT == 0)
            every, some, n = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), len(runs)
            self.levels.append((~(every ^ some), every, starts, np.diff(np.append(starts, n))))
            runs = runs[starts]
            if len(np.unique(runs)) == len(runs):
                return

    def search(self, queries: np.ndarray, roots: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) positions that differ in at most `distance` bits, below each query's root."""
        asked, node = np.arange(len(queries)), roots
        mask, bits, starts, sizes = self.levels[-1]
        apart = np.bitwise_count((queries ^ bits[node]) & mask[node])
        for below in reversed(self.levels[:-1]):
            near = apart <= distance
            asked, node, apart = asked[near], node[near], apart[near]
            shared, n = mask[node], sizes[node]
            child = np.repeat(starts[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
            asked, apart, shared = np.repeat(asked, n), np.repeat(apart, n), np.repeat(shared, n)
            node = child
            mask, bits, starts, sizes = below
            apart = apart + np.bitwise_count((queries[asked] ^ bits[node]) & mask[node] & ~shared)
        near = apart <= distance
        return asked[near], node[near]


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a group's label is its smallest position."""
    while True:
        x, y = label[a], label[b]
        if not (apart := x != y).any():
            return label
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        new = np.arange(len(label))
        np.minimum.at(new, np.maximum(x, y), np.minimum(x, y))
        while (new[new] != new).any():
            new = new[new]
        label = new[label]


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _linked(left: np.ndarray, runs: np.ndarray, right: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect all codes within `distance`: of left among each other by run, or of left with right."""
    index = GrayIndex(left, runs)
    queries = left if right is None else right
    every = np.concatenate((left, queries)) if right is not None else left
    label, shift = np.arange(len(every)), len(left) if right is not None else 0
    roots = np.cumsum(np.concatenate(([0], runs[1:] != runs[:-1]))) if right is None else np.zeros(len(right), np.int64)
    for at in range(0, len(queries), 512):
        asked, found = index.search(queries[at : at + 512], roots[at : at + 512], distance)
        label = merged(label, asked + at + shift, found)
    moved = np.flatnonzero(label != np.arange(len(every)))
    return every[moved], every[label[moved]]


#: A row is a link between two codes, or a stretch of codes that may go on in another batch.
_FOUND = "a long, b long, part int, lead long, first long, shared long, bits long, codes binary"


def _dealt(codes: DataFrame, distance: int) -> DataFrame:
    """Each code once for each of distance + 1 parts of its bits, turned so that the part leads, as (part, rank).

    Codes that differ in at most `distance` bits agree in one part at least, so
    they stand in one stretch of Gray order with equal leading bits.
    """

    def turned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column(0).to_numpy().view(np.uint64)
            for part, (start, _) in enumerate(_parts(distance)):
                rank = _gray_rank(_rotated(code, start)) ^ np.uint64(1 << 63)  # signed order is then Gray order
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), part, np.int32)), pa.array(rank.view(np.int64))], names=["part", "rank"])

    return codes.mapInArrow(turned, "part int, rank long")


def _parts(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of distance + 1 parts of 64 bits."""
    cuts = [round(i * 64 / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _rotated(codes: np.ndarray, left: int) -> np.ndarray:
    return codes if left % 64 == 0 else (codes << np.uint64(left)) | (codes >> np.uint64(64 - left))


def _found(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside each batch of sorted (part, rank), and its first and last stretches for a comparison with others."""
    parts = _parts(distance)
    for batch in batches:
        part, rank = (c.to_numpy() for c in batch.columns)
        rank = rank.view(np.uint64) ^ np.uint64(1 << 63)
        code = rank ^ (rank >> np.uint64(1))
        for p in np.unique(part):
            own, (start, width) = code[part == p], parts[p]
            lead = own >> np.uint64(64 - width)
            runs = np.cumsum(np.concatenate(([0], lead[1:] != lead[:-1])))
            a, b = _linked(own, runs, None, distance)
            rows = [{"a": x, "b": y} for x, y in zip(_signed(_rotated(a, 64 - start)), _signed(_rotated(b, 64 - start)))]
            for run in {0, int(runs[-1])}:
                block = own[runs == run]
                every, some = np.bitwise_and.reduce(block), np.bitwise_or.reduce(block)
                rows.append(dict(zip(("first", "shared", "bits"), _signed(np.array([block[0], ~(every ^ some), every]))))
                            | {"part": int(p), "lead": int(lead[runs == run][0]), "codes": _rotated(block, 64 - start).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND_ARROW)


_FOUND_ARROW = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in _FOUND.split(", "))])


def _signed(codes: np.ndarray) -> list[int]:
    return codes.view(np.int64).tolist()


def code_links(codes: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all codes which differ in at most `distance` bits, directly or through others.

    codes: one column of distinct 64-bit codes.  A dense group gives fewer links
    than it has codes, not one for each pair.  Stretches of Gray order that
    fall into several batches are compared batch by batch, and only where the
    bits that each batch shares leave a chance.
    """
    dealt = _dealt(codes, distance).repartitionByRange("part", "rank").sortWithinPartitions("part", "rank")
    found = saved(dealt.mapInArrow(lambda batches: _found(batches, distance), _FOUND), "gray_index")
    open_ = found.where("codes is not null").drop("a", "b")
    left, right = (open_.select("part", "lead", *[F.col(c).alias(f"{c}_{side}") for c in ("first", "shared", "bits", "codes")]) for side in "lr")
    pairs = left.join(right, ["part", "lead"]).where("first_l < first_r").where(
        F.expr("bit_count((bits_l ^ bits_r) & shared_l & shared_r)") <= distance
    ).select("codes_l", "codes_r")

    def across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*(c.to_pylist() for c in batch.columns)):
                one, other = (np.frombuffer(x, np.uint64) for x in pair)
                a, b = _linked(one, np.zeros(len(one), np.int64), other, distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return found.where("a is not null").select("a", "b").unionByName(pairs.mapInArrow(across, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document: (key, fingerprint, component_id), one row per row of docs.

    Documents are linked if their fingerprints differ in at most `distance`
    bits; a group holds all that are linked directly or through others and is
    named by its smallest key.  Null, empty and blank texts have fingerprint 0
    and are linked like any other.  Repeated rows give repeated rows; a null key
    stays null and names a group only if no other key is in it.  Exact copies
    share a fingerprint, and only distinct fingerprints are compared.
    """

    def make() -> Callable:
        def one(value: bytes | None) -> tuple[int]:
            code = fingerprint(value, shingle_words)
            return (code - (1 << 64) if code >> 63 else code,)

        return one

    prints = saved(per_text(docs, text, [key], "_code long", make), "fingerprints")
    codes = prints.groupBy("_code").agg(F.min(key).alias("_first"))
    groups = components(code_links(codes.select("_code"), distance)).withColumnRenamed("node", "_code")
    grouped = codes.join(groups, "_code", "left").withColumn("component", F.coalesce("component", "_code"))
    smallest = grouped.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = grouped.join(smallest, "component").select("_code", "component_id")
    return prints.join(named, "_code").select(key, F.lpad(F.lower(F.hex("_code")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of each near-duplicate group, with all its columns.

    Rows are told apart by a number of their own, which is stored with them, so
    different texts under one key, or without a key, are documents like any other.
    A row without a key stays only if no row of its group has one.
    """
    number = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    rows = saved(docs.select(F.struct("*").alias("doc"), number.alias("row")), "numbered")
    groups = near_duplicates(rows.select("row", F.col("doc")[text].alias("text")), "row", "text")
    first = groups.where(F.col("row").eqNullSafe(F.col("component_id"))).select(F.col("row.number").alias("_number"))
    return rows.join(first, F.col("row.number") == F.col("_number"), "left_semi").select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every row of the table documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
