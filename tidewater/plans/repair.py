"""Repair of mirrors from a fresh full load, after change files were lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import all_not_null, ntz_lit, row_key
from tidewater.operators.buckets import bucket_of, key_text
from tidewater.plans.sync import MirrorStore
from tidewater.specs import TableSpec


def differences(mirror: DataFrame, full: DataFrame, spec: TableSpec) -> DataFrame:
    """The full load's rows that the mirror lacks or holds differently, and the mirror's live rows that it lacks.

    ``action`` says what a repair does: inserted, revived, overwritten or, for rows
    deleted at the source meanwhile, tombstoned.  Rows with a NULL key part are
    left alone.
    """
    key = list(spec.key)
    values = F.struct(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
    ours = mirror.where(all_not_null(key)).select(*key, values.alias("_ours"), "_deleted")
    theirs = full.where(all_not_null(key)).select(*key, values.alias("_theirs"))
    gone, missing = F.col("_theirs").isNull(), F.col("_ours").isNull()
    action = (
        F.when(missing, "inserted")
        .when(gone, F.when(~F.col("_deleted"), "tombstoned"))
        .when(F.col("_deleted"), "revived")
        .when(~F.col("_ours").eqNullSafe(F.col("_theirs")), "overwritten")
    )
    both = ours.join(theirs, key, "full_outer").withColumn("action", action).where(F.col("action").isNotNull())
    return both.select(F.coalesce("_theirs", "_ours").alias("_row"), "action").select("_row.*", "action")


def resync(store: MirrorStore, full: dict[str, DataFrame], at: dt.datetime) -> DataFrame:
    """Bring the live rows of all mirrors to those of a full load taken at ``at``; returns (src_table, row_key, action).

    Differences are written first and then merged like changes of one batch, so
    only their buckets are rewritten and all mirrors are published together.  A
    full load shows no deletes: live rows that it lacks become tombstones with their values.
    """
    stage = store.stage()
    for table, spec in store.specs.items():
        found = differences(store.mirror(table), full[table], spec)
        bucket = bucket_of(key_text([F.col(c) for c in spec.key]), store.bucket_count(table))
        found.withColumns({"bucket": bucket, "loaded_at": ntz_lit(at)}).write.parquet(f"{stage}/{table}")
    winners, places, repairs = {}, None, None
    for table, spec in store.specs.items():
        found = store.spark.read.parquet(f"{stage}/{table}")
        named = found.withColumn("src_table", F.lit(table))
        place, repair = named.select("src_table", "bucket", "loaded_at"), named.select("src_table", row_key(list(spec.key)).alias("row_key"), "action")
        places, repairs = (place, repair) if places is None else (places.unionByName(place), repairs.unionByName(repair))
        winners[table] = found.withColumn("op", F.when(F.col("action") == "tombstoned", "D").otherwise("I"))
    touched = store.touched_buckets(places)
    if touched:
        store.merge({t: winners[t] for t in touched}, touched, None, at)
    return repairs
