"""Latest event per key and load batch.

``row_number() == 1`` over ``(key, batch)`` lets Spark insert a partial
window-group limit before the shuffle, so a very hot key is reduced to one
row per map task and batch before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def winner_order(null_commit_newest: bool = True) -> list[Column]:
    """Newest commit time first (NULL counting as newest by default), then the
    greatest file and row, which makes the choice deterministic."""
    ts = F.col("commit_ts").desc_nulls_first() if null_commit_newest else F.col("commit_ts").desc_nulls_last()
    return [ts, F.col("src_file").desc(), F.col("src_row").desc()]


def latest_per_key(
    events: DataFrame,
    key: list[str] | tuple[str, ...],
    batch_col: str = "loaded_at",
    order: list[Column] | None = None,
) -> DataFrame:
    """One winning event per key and batch."""
    w = Window.partitionBy(*key, batch_col).orderBy(*(order or winner_order()))
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
