"""Global ranking without a single-partition window, and the splits built on it.

``orderBy`` range-partitions the rows on the sort key (sampled bounds, so a
skewed time column still spreads), and each partition is sorted.  The sorted rows are
stored once with their partition and position, so that offsets and rows come
from the same sort; the rank is then the partition's offset plus the position.
Offsets come from a per-partition count, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``row_number()`` over a total ``order``, computed partition-parallel.

    ``order`` must be a total order (end it with a key), so the sort and the
    positions are deterministic when a task is recomputed.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), POSITION_BITS))
    )
    path = f"{new_work_dir(df.sparkSession, 'global_rank')}/sorted"
    ranked.write.parquet(path)
    ranked = df.sparkSession.read.schema(ranked.schema).parquet(path)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast are bounded.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_off") + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_off")
    )


def with_previous(df: DataFrame, order: list[Column], columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Each row with ``columns`` of the row just before it in a total ``order``.

    A window per group would put a hot group in one task.  Here every row gets
    its global position and is joined to position - 1; positions are unique,
    so the equi-join spreads evenly whatever the skew.
    """
    ranked = global_rank(df, order, "_g")
    prev = ranked.select((F.col("_g") + 1).alias("_g"), *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return ranked.join(prev, "_g", "left").drop("_g")


def purchase_order() -> list[Column]:
    """Purchase time ascending, NULLs last, ties by order id."""
    return [F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc()]


def initial_count(n: int, pct: int = 70) -> int:
    return n * pct // 100


def chronological_split(orders: DataFrame, pct: int = 70) -> tuple[DataFrame, int]:
    """Orders with ``purchase_rank`` and ``is_initial`` (the first pct percent)."""
    n = orders.count()
    cut = initial_count(n, pct)
    ranked = global_rank(orders, purchase_order(), "purchase_rank")
    return ranked.withColumn("is_initial", F.col("purchase_rank") <= F.lit(cut)), cut


def assign_batches(ranked: DataFrame, cut: int, size: int = 100) -> DataFrame:
    """Replayed orders (rank above ``cut``) numbered in consecutive batches from 1."""
    return ranked.where(F.col("purchase_rank") > F.lit(cut)).withColumn(
        "batch_id", (F.floor((F.col("purchase_rank") - F.lit(cut) - 1) / F.lit(size)) + 1).cast("int")
    )


def initial_state(orders: DataFrame) -> DataFrame:
    """Rewind orders to just placed: status 'processing', no carrier or delivery date."""
    return orders.withColumns(
        {
            "order_status": F.lit("processing"),
            "order_delivered_carrier_date": F.lit(None).cast("timestamp_ntz"),
            "order_delivered_customer_date": F.lit(None).cast("timestamp_ntz"),
        }
    )


def sample_exact(df: DataFrame, n: int, key: list[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, repeatable for a seed.

    Rows are ordered by a hash of the seed and key, and the top n are taken
    with a distributed take-ordered, so any row can be drawn.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")
