"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products.  Anchors meet all rows tile by tile:
each tile is one matrix product by Strassen's recursion, and heaps of the best
rows so far are merged over the tiles, first for the positives and then for
the window of scores below each positive.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import integer_product, integer_vectors, saved

#: Rows of a tile: anchors on one side, candidates on the other.
ANCHOR_ROWS, CANDIDATE_ROWS = 256, 4096

#: Matrices with a side of at most this many numbers are multiplied directly.
DIRECT = 32

LEAST, GREATEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 matrices, by seven products of half the size in place of eight.

    Odd sides get a row or column of zeros.  The result is exact if it fits in
    64 bits: sums on the way may wrap around and back.
    """
    if min(*a.shape, b.shape[1]) <= DIRECT:
        return integer_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class BestRows:
    """For each of several searches, a heap of its best rows so far: high scores first, then small ids."""

    def __init__(self, searches: int, size: int):
        self.size = size
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(searches)]
        self.least = np.full(searches, LEAST)  # lower scores cannot enter any more

    def merge(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Lets rows enter the heap of a search."""
        heap = self.heaps[search]
        for i in np.lexsort((ids, -scores))[: self.size]:
            row = int(scores[i]), -int(ids[i])
            if len(heap) < self.size:
                heapq.heappush(heap, row)
            elif row > heap[0]:
                heapq.heapreplace(heap, row)
        if len(heap) == self.size:
            self.least[search] = heap[0][0]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows, at most `size` at a time, as one row with the numbers of each column as bytes."""
    names = rows.columns

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                columns = [c.flatten() if pa.types.is_list(c.type) else c for c in batch.slice(start, size).columns]
                yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in columns], names=names)

    return rows.mapInArrow(gather, ", ".join(f"{c} binary" for c in names))


def _numbers(columns: list[str], values: list[bytes]) -> dict[str, np.ndarray]:
    """The columns of a block, arrays with one row for each id."""
    flat = {c: np.frombuffer(v, np.int64) for c, v in zip(columns, values, strict=True)}
    return {c: v.reshape(len(flat["id"]), -1) if c in ("vector", "low", "high") else v for c, v in flat.items()}


def best_in_windows(anchors: DataFrame, rows: DataFrame, size: int, same_label: bool) -> DataFrame:
    """(number, search, found_id, score, rank): the `size` best rows of every search of every anchor.

    anchors: number, id, label, vector, and for each search the `low` and `high` of the
    scores it takes.  Searches look at rows of the anchor's label, or only at
    others, and never at rows with the anchor's id.  All arrays of a column are of one length.

    Blocks of rows are dealt to shards, and every block of anchors visits every
    shard.  Its heaps live while its tiles follow each other; then the best rows
    of each shard are ranked together, a few for each search.
    """
    shards = 4 * rows.sparkSession.sparkContext.defaultParallelism
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    dealt = _blocks(rows, CANDIDATE_ROWS).select(shard, *[F.col(c).alias(f"row_{c}") for c in rows.columns])
    asked = _blocks(anchors, ANCHOR_ROWS).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    tiles = asked.repartition(shards, "shard").join(dealt.repartition(shards, "shard"), "shard").drop("shard")
    own_columns, row_columns = anchors.columns, rows.columns

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, own, current = None, {}, None
        for batch in batches:
            for i in range(batch.num_rows):
                values = [c[i].as_py() for c in batch.columns]
                if values[0] != current:
                    if heaps:
                        yield _found(heaps, own)
                    current, own = values[0], _numbers(own_columns, values[: len(own_columns)])
                    heaps = BestRows(own["low"].size, size)
                _search_tile(heaps, own, _numbers(row_columns, values[len(own_columns) :]), same_label)
        if heaps:
            yield _found(heaps, own)

    found = tiles.mapInArrow(search, "number long, search int, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("number", "search").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def _search_tile(heaps: BestRows, own: dict[str, np.ndarray], others: dict[str, np.ndarray], same_label: bool) -> None:
    scores = product(own["vector"], others["vector"].T)
    allowed = (own["label"][:, None] == others["label"]) == same_label
    allowed &= own["id"][:, None] != others["id"]
    least = heaps.least.reshape(own["low"].shape)
    for search in range(least.shape[1]):
        inside = allowed & (scores >= np.maximum(own["low"], least)[:, search, None]) & (scores <= own["high"][:, search, None])
        for anchor in np.flatnonzero(inside.any(axis=1)):
            at = np.flatnonzero(inside[anchor])
            heaps.merge(anchor * least.shape[1] + search, scores[anchor, at], others["id"][at])


def _found(heaps: BestRows, own: dict[str, np.ndarray]) -> pa.RecordBatch:
    searches = own["low"].shape[1]
    out = [(int(own["number"][i // searches]), i % searches, -row, score) for i, heap in enumerate(heaps.heaps) for score, row in heap]
    types = {"number": pa.int64(), "search": pa.int32(), "found_id": pa.int64(), "score": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate(types.values())], names=list(types))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where is_anchor holds.

    Components x become floor(scale * x), and a row's score is its inner product
    with the anchor.  An anchor's positives are its best other rows of the same
    label; the negatives of a positive are the best rows of other labels that
    score at most as much as it and at least `percent` of that.  Equal scores go by
    smaller key.  Labels are whole numbers.  Rows without a key, label or usable
    vector (see integer_vectors) take no part.  Rows that repeat a key are rows
    of their own, but never partners of each other.
    """
    known = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    named = known.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("_vector"), is_anchor.alias("_asks"))
    rows, width, _ = integer_vectors(named, "_vector", scale, ["id", "label", "_asks"], exact=100)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        return rows.sparkSession.createDataFrame([], result)
    candidates = rows.drop("_asks")
    whole = {"low": F.array(F.lit(int(LEAST))), "high": F.array(F.lit(int(GREATEST)))}
    anchors = saved(rows.where("_asks").select(F.monotonically_increasing_id().alias("number"), "id", "label", "vector"), "anchors")

    best = best_in_windows(anchors.withColumns(whole), candidates, positives, same_label=True)
    mine = best.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("best"))  # at most `positives` rows each
    served = saved(anchors.join(mine, "number"), "positives")
    # The least whole score that is at least the given share, and for missing positives a window that holds nothing.
    low = F.transform("best", lambda p: F.ceil(p["score"].cast("decimal(38,0)") * percent / 100).cast("long"))
    high = F.transform("best", lambda p: p["score"])

    def filled(scores: Column, value: int) -> Column:
        return F.slice(F.concat(scores, F.array_repeat(F.lit(value).cast("long"), positives)), 1, positives)

    windows = served.select("number", "id", "label", "vector", filled(low, 1).alias("low"), filled(high, 0).alias("high"))
    found = best_in_windows(windows, candidates, negatives, same_label=False)
    pairs = served.select("number", F.col("id").alias("anchor_id"), F.posexplode("best").alias("search", "positive"))
    return found.join(pairs, ["number", "search"]).select(
        "anchor_id", F.col("positive.found_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def negatives_of_every_hundredth(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for the rows of the table embeddings whose id is divisible by 100; every seventh row carries the next label."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
