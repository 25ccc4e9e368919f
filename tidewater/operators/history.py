"""Per-key history of the merge: which batch winners applied and what they did.

The state of a key before a batch follows from its earlier winners alone:
the row exists if the snapshot had it or an earlier winner was not ``D``,
and it is a tombstone if the previous winner was ``D``.  So one window per
key over its per-batch winners (at most one row per batch, even for a hot
key) replays the merge without looping over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_per_key


def key_batch_winners(changes: DataFrame) -> DataFrame:
    """One winner per (src_table, row_key, batch_time); NULL keys form one group."""
    return latest_per_key(changes, ["src_table", "row_key"], batch_col="batch_time")


def applied_history(winners: DataFrame, snapshot_keys: DataFrame) -> DataFrame:
    """Winners annotated with ``present`` (row existed before), ``deleted_before``
    and ``applied`` (the winner changed the mirror)."""
    snap = snapshot_keys.where(F.col("row_key").isNotNull()).distinct().withColumn("_snap", F.lit(True))
    w = winners.join(snap, ["src_table", "row_key"], "left")
    seq = Window.partitionBy("src_table", "row_key").orderBy("batch_time")
    earlier = seq.rowsBetween(Window.unboundedPreceding, -1)
    upsert = (F.col("op") != F.lit("D")).cast("int")
    keyed = F.col("row_key").isNotNull()
    present = keyed & (F.col("_snap").isNotNull() | (F.coalesce(F.max(upsert).over(earlier), F.lit(0)) == 1))
    return (
        w.withColumn("present", present)
        .withColumn("deleted_before", F.col("present") & (F.coalesce(F.lag("op").over(seq), F.lit("")) == F.lit("D")))
        .withColumn("applied", F.col("present") | (F.col("op") != F.lit("D")))
        .withColumn("in_snapshot", F.col("_snap").isNotNull())
        .drop("_snap")
    )
