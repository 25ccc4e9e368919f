"""Compression of vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds in exact integers.  Both the parts and
the entries stand in trees.  Pairs of nodes are compared by the distances that
their boxes allow: entries that are too far from all parts of a node are
dropped, nodes with one entry left are assigned whole with their stored sums,
and only the rest is compared part by part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import integer_product, integer_vectors, saved

#: Rows that share their trees, and the most rows of a last node.
BLOCK_ROWS, LEAF_ROWS = 4096, 32


def _edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of one level of a balanced tree over n rows begin, and n."""
    return np.arange((1 << level) + 1) * n >> level


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order in which every node of a balanced tree is one stretch: each is halved along its widest side."""
    order = np.arange(len(points))
    for level in range(depth):
        edges = _edges(len(points), level)
        for start, end in zip(edges[:-1], edges[1:]):
            own = points[order[start:end]]
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            order[start:end] = order[start:end][np.argsort(own[:, widest], kind="stable")]
    return order


@dataclass
class Level:
    """The nodes of one level: where they begin, their sizes, sums and boxes, the latter by place."""

    starts: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray


def tree_levels(points: np.ndarray, depth: int) -> list[Level]:
    """The levels of a tree over points that stand in its order, from the root on."""
    made = []
    for level in range(depth + 1):
        edges = _edges(len(points), level)
        starts = edges[:-1]
        low, high, sums = (f.reduceat(points, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        made.append(Level(starts, np.diff(edges), sums, np.ascontiguousarray(low.T), np.ascontiguousarray(high.T)))
    return made


class Codebook:
    """Entries of one part in a tree.  Equal entries count as the first of them, which wins their ties."""

    def __init__(self, entries: np.ndarray):
        distinct, number = np.unique(entries, axis=0, return_index=True)
        depth = len(distinct).bit_length() - 1
        order = tree_order(distinct, depth)
        self.entries, self.numbers = distinct[order], number[order]
        self.levels = tree_levels(self.entries, depth)


def assign(points: np.ndarray, book: Codebook, levels: list[Level], sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The number of the nearest entry for each point, ties to the smaller number; adds the points to the entries' sums and counts.

    points stand in the order of their tree, whose levels are given.
    """
    codes = np.empty(len(points), np.int64)
    nodes, groups = np.zeros(1, np.int64), np.zeros(1, np.int64)
    last, last_groups = len(levels) - 1, len(book.levels) - 1
    both = np.arange(2)
    for level in range(max(last, last_groups) + 1):
        own, other = levels[min(level, last)], book.levels[min(level, last_groups)]
        if level:  # every pair of nodes becomes the pairs of their halves
            halves = 2 * nodes[:, None] + both if level <= last else nodes[:, None]
            group_halves = 2 * groups[:, None] + both if level <= last_groups else groups[:, None]
            nodes, groups = (np.broadcast_to(x, (len(nodes), halves.shape[1], group_halves.shape[1])).ravel() for x in (halves[:, :, None], group_halves[:, None, :]))
        nearest, farthest = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        for low, high, group_low, group_high in zip(own.low, own.high, other.low, other.high):
            above, below = group_high[groups] - low[nodes], high[nodes] - group_low[groups]
            nearest += np.maximum(0, np.maximum(-above, -below)) ** 2
            farthest += np.maximum(above, below) ** 2
        reach = np.full(len(own.sizes), np.iinfo(np.int64).max)
        np.minimum.at(reach, nodes, farthest)
        kept = nearest <= reach[nodes]
        nodes, groups = nodes[kept], groups[kept]
        sure = (np.bincount(nodes, minlength=len(own.sizes))[nodes] == 1) & (other.sizes[groups] == 1)
        for node, group in zip(nodes[sure], groups[sure]):
            number = book.numbers[other.starts[group]]
            codes[own.starts[node] : own.starts[node] + own.sizes[node]] = number
            sums[number] += own.sums[node]
            counts[number] += own.sizes[node]
        nodes, groups = nodes[~sure], groups[~sure]

    order = np.argsort(nodes, kind="stable")
    nodes, groups = nodes[order], groups[order]
    lengths = (book.entries**2).sum(axis=1)
    for node, start, end in zip(*_runs(nodes)):
        own = slice(levels[-1].starts[node], levels[-1].starts[node] + levels[-1].sizes[node])
        near = np.concatenate([np.arange(s, s + n) for s, n in zip(book.levels[-1].starts[groups[start:end]], book.levels[-1].sizes[groups[start:end]])])
        near = near[np.argsort(book.numbers[near])]
        apart = lengths[near] - 2 * integer_product(points[own], book.entries[near].T)
        codes[own] = found = book.numbers[near[apart.argmin(axis=1)]]
        np.add.at(sums, found, points[own])
        np.add.at(counts, found, 1)
    return codes


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value of a sorted array with its first place and the place after its last."""
    found, starts = np.unique(values, return_index=True)
    return found, starts, np.append(starts[1:], len(values))


def _blocks(rows: DataFrame, width: int, parts: int, largest: int) -> DataFrame:
    """Rows in blocks: ids and labels as lists, and for each part its numbers in the order of its tree, and that order."""
    side = -(-width // parts)
    number = np.min_scalar_type(-largest - 1)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, labels, vectors = batch.slice(start, BLOCK_ROWS).columns
                flat = vectors.flatten().to_numpy().reshape(len(ids), width)
                flat = np.pad(flat, ((0, 0), (0, side * parts - width)))
                points = [flat[:, p * side : (p + 1) * side] for p in range(parts)]
                orders = [tree_order(x, _depth(len(x))) for x in points]
                values = [x[o].astype(number).tobytes() for x, o in zip(points, orders)], [o.astype(np.int16).tobytes() for o in orders]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), c) for c in (ids, labels)]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([v], pa.list_(pa.binary())) for v in values)], names=["ids", "labels", "points", "orders"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(gather, f"ids array<long>, labels array<{label}>, points array<binary>, orders array<binary>")


def _depth(n: int) -> int:
    return max(0, (n // LEAF_ROWS).bit_length() - 1)


def _points(values: list[bytes], n: int, largest: int) -> list[np.ndarray]:
    return [np.frombuffer(v, np.min_scalar_type(-largest - 1)).astype(np.int64).reshape(n, -1) for v in values]


def _next_entries(blocks: DataFrame, books: list[np.ndarray], largest: int) -> list[np.ndarray]:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; the others stay."""
    side = books[0].shape[1]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(b) for b in books]
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for ids, values in zip(batch.column(0), batch.column(1).to_pylist()):
                for own, *rest in zip(_points(values, len(ids), largest), trees, sums, counts):
                    assign(own, rest[0], tree_levels(own, _depth(len(own))), rest[1], rest[2])
        used = [(p, e) for p, c in enumerate(counts) for e in np.flatnonzero(c).tolist()]
        columns = [p for p, _ in used], [e for _, e in used], [int(counts[p][e]) for p, e in used], [sums[p][e].tolist() for p, e in used]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))], names=["part", "entry", "n", "sums"])

    added = blocks.select("ids", "points").mapInArrow(add, "part int, entry int, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(side)]).alias("sums"))
    new = [b.copy() for b in books]
    for row in totals.collect():  # one row for each entry in use
        new[row["part"]][row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
    return new


def _coded(blocks: DataFrame, books: list[np.ndarray], largest: int, label: str) -> DataFrame:
    """(id, label, code, error) of every row."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(b) for b in books]
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
                numbers, error = np.empty((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
                orders = [np.frombuffer(o, np.int16) for o in batch.column(3)[i].as_py()]
                for p, (own, order) in enumerate(zip(_points(batch.column(2)[i].as_py(), len(ids), largest), orders)):
                    found = assign(own, trees[p], tree_levels(own, _depth(len(own))), np.zeros_like(books[p]), np.zeros(len(books[p]), np.int64))
                    numbers[order, p] = found
                    error[order] += ((own - books[p][found]) ** 2).sum(axis=1)
                text = numbers.tobytes().hex()
                size = 2 * len(books)
                codes = [text[at : at + size] for at in range(0, len(text), size)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(codes, pa.string()), pa.array(error)], names=["id", "label", "code", "error"])

    return blocks.mapInArrow(code, f"id long, label {label}, code string, error long")


def compressed(vectors: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4,
               key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) of every row with a usable vector (see integer_vectors).

    Components x become floor(scale * x), and vectors are cut into equal
    parts, the last filled up with zeros.  The codebooks, of at most 256 entries
    each, start as the parts of the rows with the smallest keys.  error is the
    squared distance between the vector and its entries, label_error its sum
    over the rows of the label, null being one too.  Rows that repeat a key are
    rows of their own; equal keys start by their vectors.
    """
    kept = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("_vector"))
    rows, width, largest = integer_vectors(kept, "_vector", scale, ["id", "label"], exact=4)
    if not width:
        return rows.sparkSession.createDataFrame([], f"{key} long, code string, error long, label_error long, codebooks_sha256 string")
    first = np.array([r["vector"] for r in rows.orderBy("id", "vector").limit(entries).collect()], np.int64)
    first = np.pad(first, ((0, 0), (0, -width % parts)))
    books = np.split(first, parts, axis=1)
    blocks = saved(_blocks(rows, width, parts, largest), "blocks")
    for _ in range(rounds):
        books = _next_entries(blocks, books, largest)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    coded = saved(_coded(blocks, books, largest, rows.schema["label"].dataType.simpleString()), "codes")
    totals = coded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_of"))).select(F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector of the table embeddings as four bytes."""
    return compressed(spark.read.parquet(f"{root}/embeddings.parquet"))
