"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import saved

BITS = 64
PARTS = BITS // 8  # codes are indexed by each of their bytes
_APART = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.uint8)


@dataclass(frozen=True)
class Coder:
    """Turns vectors into binary codes; `radius` holds nearly all true neighbours of the rows it was fitted on."""

    mean: np.ndarray
    turn: np.ndarray
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """The code of each unit vector, as eight bytes."""
        return np.packbits((unit - self.mean) @ self.turn > 0, axis=1)


def fit(vectors: np.ndarray, k: int, share: float = 0.98, rounds: int = 40) -> Coder:
    """Main axes of the unit vectors, turned so that signs lose least, and the radius that holds a share of true neighbours."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    _, axes = np.linalg.eigh((unit - mean).T @ (unit - mean))
    axes = axes[:, ::-1][:, :BITS]
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    flat = (unit - mean) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, BITS)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    coder = Coder(mean, axes @ turn, BITS)
    codes, apart = coder.codes(unit), []
    for i in range(0, len(unit), max(1, len(unit) // 500)):
        near = unit @ unit[i]
        near[i] = -np.inf
        best = np.argsort(-near)[: min(k, len(unit) - 1)]
        apart.extend(np.bitwise_count(codes[best] ^ codes[i]).sum(axis=1))
    return Coder(mean, coder.turn, int(np.quantile(apart, share)) if apart else BITS)


class MultiIndex:
    """Codes of one block of vectors, listed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[self.order[:, p], p], np.arange(257)) for p in range(PARTS)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most `radius` bits.

        Such a code differs in at most radius // 8 bits in one byte at least, so the
        lists of all bytes that near hold every one of them.
        """
        seen = np.zeros(len(self.codes), bool)
        for p in range(PARTS):
            near = _APART[code[p]] <= radius // PARTS
            edges = np.flatnonzero(np.diff(np.concatenate(([0], near.astype(np.int8), [0]))))
            for a, b in zip(edges[::2], edges[1::2]):  # neighbouring values stand together
                seen[self.order[self.starts[p, a] : self.starts[p, b], p]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]

    def nearest(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """The rows within the radius, widened until there are as many as asked for, or all."""
        while len(found := self.within(code, radius)) < min(least, len(self.codes)):
            radius += PARTS
        return found


_BLOCK = "ids binary, vectors binary"


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of (id, vector) gathered into one row for each Arrow batch, with ids and vectors as plain numbers."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, vectors = batch.columns
                block = [ids.to_numpy().tobytes()], [vectors.flatten().to_numpy().astype(np.float32).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in block], names=["ids", "vectors"])

    return rows.mapInArrow(gather, _BLOCK)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", sample: int = 10_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of largest cosine found for each query, itself excepted.

    queries: rows like those of vectors, which they may be among.  Vectors that
    are null, zero, hold null or non-finite numbers or are not as long as most take
    no part.  Equal scores rank by smaller key; rows that repeat a key are repeated
    candidates.  The codes are fitted on at most `sample` rows, drawn by a hash of
    the key; every row is indexed.  Queries meet the index block by block: each
    block gives its own k best, so no query's candidates gather anywhere.
    """
    usable = F.expr(f"forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(`{vector}`, x -> x <> 0)")
    rows = saved(vectors.where(usable & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vectors")
    longest = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if longest is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = longest["n"]
    rows = rows.where(F.size("vector") == width)
    asked = queries.where(usable & F.col(key).isNotNull() & (F.size(vector) == width)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    coder = fit(np.stack(drawn.to_numpy()), k)

    shards = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    index = _blocks(rows).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    dealt = _blocks(asked).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_vectors, ids, block in zip(*(c.to_pylist() for c in batch.columns)):
                yield _searched(coder, k, *_numbers(query_ids, query_vectors, width), *_numbers(ids, block, width))

    pairs = dealt.join(index, "shard").select("query_ids", "query_vectors", "ids", "vectors")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _numbers(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float32).reshape(-1, width).astype(np.float64)


def _searched(coder: Coder, k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """The k best rows of one block for each query of another."""
    lengths, query_lengths = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    index = MultiIndex(coder.codes(vectors / lengths[:, None]))
    out = [[], [], []]
    for own, query, length, code in zip(query_ids, queries, query_lengths, coder.codes(queries / query_lengths[:, None])):
        found = index.nearest(code, coder.radius, k + 1)
        found = found[ids[found] != own]
        score = (vectors[found] * query).sum(axis=1) / (lengths[found] * length)  # equal vectors get equal scores
        best = np.lexsort((ids[found], -score))[:k]
        for column, values in zip(out, (np.full(len(best), own), ids[found][best], score[best])):
            column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])


def neighbours_of_every_fiftieth(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of the table embeddings for each of its rows whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
