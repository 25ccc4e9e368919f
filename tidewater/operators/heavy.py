"""Heavy hitters: keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, keys: list[str], share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Spark adds up the counts of each partition before the shuffle, so neither a
    hot key nor a large partition is ever gathered.
    """
    floor = share * df.count()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("est_events")).where(F.col("est_events") >= F.lit(floor))
