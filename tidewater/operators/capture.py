"""Change events from snapshots: a full load, and a diff of two snapshots."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.specs import TableSpec


def commit_text(ts: dt.datetime) -> str:
    """A commit time as the capture writes it: microseconds, space separator."""
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def full_load_events(snapshot: DataFrame, spec: TableSpec, load_time: dt.datetime) -> DataFrame:
    """Every snapshot row as an insert event stamped with one load time."""
    return snapshot.select(
        F.lit("I").alias("Op"), F.lit(commit_text(load_time)).alias("dms_commit_ts"), *spec.column_names
    )


def capture_changes(old: DataFrame, new: DataFrame, spec: TableSpec, commit_ts: dt.datetime) -> DataFrame:
    """Net full-image events turning ``old`` into ``new``: I for new keys, U for
    changed rows (NULLs compare equal), D with the old image for removed keys."""
    key = list(spec.key)
    vals = spec.value_columns
    o = old.select(*key, *[F.col(c).alias(f"_o_{c}") for c in vals], F.lit(True).alias("_in_old"))
    n = new.select(*key, *[F.col(c).alias(f"_n_{c}") for c in vals], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full_outer")
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in vals], F.lit(True))
    op = F.when(in_old & in_new, F.when(~same, "U")).when(in_new, "I").otherwise("D")
    cols = [F.when(F.col("Op") == "D", F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}")).alias(c) for c in vals]
    return (
        j.withColumn("Op", op)
        .where(F.col("Op").isNotNull())
        .select("Op", F.lit(commit_text(commit_ts)).alias("dms_commit_ts"), *key, *cols)
        .select("Op", "dms_commit_ts", *spec.column_names)
    )
