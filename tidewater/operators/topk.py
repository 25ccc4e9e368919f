"""Top-k with shared ranks, without a global window over the whole input.

``rank() OVER (ORDER BY v DESC)`` with no partition moves every row into one
task.  Instead the k-th largest value is found with a distributed top-k
(``orderBy().limit()`` plans as a per-partition take-ordered), rows at or
above it are kept, and ranks are computed over their distinct values, of
which there are at most k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rnk") -> DataFrame:
    """Rows whose rank (1 + rows with a greater ``value``) is at most ``k``.

    NULL values never rank.  Ties share a rank, so more than k rows may come back.
    """
    ranked = df.where(F.col(value).isNotNull())
    kth = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("v")).first()
    if kth is None or kth["v"] is None:
        return ranked.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    candidates = ranked.where(F.col(value) >= F.lit(kth["v"]))
    # At most k distinct values reach the threshold, so this window is bounded.
    counts = candidates.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        value, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return candidates.join(F.broadcast(ranks), value).where(F.col(rank_col) <= k)
