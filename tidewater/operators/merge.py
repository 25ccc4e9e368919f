"""Soft-deleting merge of per-batch winners into a mirror.

Rules for one batch, per key:

* key in the mirror, winner ``D``: keep the mirror's values, ``_deleted``
  true, ``_synced_at`` the batch time;
* key in the mirror, any other winner: overwrite every column (NULLs too),
  ``_deleted`` false, ``_synced_at`` the batch time — this also revives a
  tombstone;
* key absent, winner not ``D``: insert; key absent, winner ``D``: no row;
* a NULL key part never matches, so a non-``D`` winner with a NULL key
  inserts one more row.

Many pending batches are merged in one pass.  Once a key has a row it keeps
one, so after batches ``b1 < ... < bn`` the row exists if the mirror had it
or any winner was not ``D``; its values are those of the last non-``D``
winner (else the mirror's), ``_deleted`` is whether the last winner was
``D`` and ``_synced_at`` is the last batch.  That is exactly what applying
the batches one at a time gives, without a loop over batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import all_not_null, ntz_lit
from tidewater.operators.latest import latest_per_key, winner_order
from tidewater.specs import TableSpec

MIRROR_META = ["_synced_at", "_deleted"]


def mirror_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(
        list(spec.schema.fields)
        + [T.StructField("_synced_at", T.TimestampNTZType(), True), T.StructField("_deleted", T.BooleanType(), True)]
    )


def create_mirror(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty mirror: the source columns plus ``_synced_at`` and ``_deleted``."""
    return spark.createDataFrame([], mirror_schema(spec))


def mirror_from_snapshot(snapshot: DataFrame, spec: TableSpec, synced_at: dt.datetime) -> DataFrame:
    """A mirror holding a source snapshot, every row live."""
    return snapshot.select(
        *[F.col(c).cast(t).alias(c) for c, t in spec.columns],
        ntz_lit(synced_at).alias("_synced_at"),
        F.lit(False).alias("_deleted"),
    )


def fold_winners(winners: DataFrame, spec: TableSpec, batch_col: str = "loaded_at") -> DataFrame:
    """Per key, the effect of all its batch winners.

    ``_first_upsert`` is the first batch whose winner is not ``D``; ``_last``
    holds the last batch and its op; ``_upsert`` holds the last non-``D``
    batch and its values.  A key with a NULL part never matches, so such
    winners are not folded across batches: ``_nb`` keeps their batch in the
    grouping key and each becomes its own row.

    Winners are hash-partitioned by the key once; the fold and the join with
    the mirror both reuse that partitioning.  Winners are already one per key
    and batch, so even a very hot key brings at most one row per batch.
    """
    upsert = F.col("op") != F.lit("D")
    values = F.struct(*[F.col(c) for c in spec.value_columns])
    batch = F.col(batch_col)
    null_key_batch = F.when(~all_not_null(list(spec.key)), batch).alias("_nb")
    return (
        winners.repartition(*spec.key)
        .groupBy(*spec.key, null_key_batch)
        .agg(
            F.min(F.when(upsert, batch)).alias("_first_upsert"),
            F.max(F.struct(batch.alias("b"), F.col("op").alias("op"))).alias("_last"),
            F.max(F.when(upsert, F.struct(batch.alias("b"), values.alias("v")))).alias("_upsert"),
        )
        .drop("_nb")
        .withColumn("_s", F.lit(True))
    )


def fold_events(events: DataFrame, spec: TableSpec, deletes: int | None, null_keys: bool = True) -> DataFrame:
    """``fold_winners`` of all events of a key at once, as ``decode_payload`` gives them.

    The newest event of the newest batch decides for a key, unless it is a
    ``D``: then the values come from the last batch won by another event.  So
    only keys with a ``D`` are gone through batch by batch, and all others are
    reduced to one event before they are shuffled.  ``deletes`` is how many ``D``
    events there are, if their keys are few enough to broadcast, else None.
    ``null_keys`` says whether a key may have a NULL part; without any, the
    join with the mirror needs no further shuffle.
    """
    key = list(spec.key)
    if deletes is None:
        return fold_winners(latest_per_key(events, key), spec)
    batch = F.col("loaded_at")
    own_batch = [F.when(~all_not_null(key), batch)] if null_keys else []  # NULL keys match nothing, so every batch counts
    newest = Window.partitionBy(*key, *own_batch).orderBy(batch.desc(), *winner_order())
    last = events.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
    upsert = F.col("op") != F.lit("D")
    values = F.struct(*[F.col(c) for c in spec.value_columns])
    folded = last.select(
        *key,
        F.when(upsert, batch).alias("_first_upsert"),
        F.struct(batch.alias("b"), F.col("op").alias("op")).alias("_last"),
        F.when(upsert, F.struct(batch.alias("b"), values.alias("v"))).alias("_upsert"),
        F.lit(True).alias("_s"),
    )
    if not deletes:
        return folded
    deleted = events.where(~upsert & all_not_null(key)).select(*key).distinct()
    of_deleted = fold_winners(latest_per_key(events.join(F.broadcast(deleted), key, "left_semi"), key), spec)
    before = of_deleted.select(*key, F.col("_first_upsert").alias("_first_before"), F.col("_upsert").alias("_before"))
    return folded.join(before, key, "left").select(
        *key, F.coalesce("_first_upsert", "_first_before").alias("_first_upsert"), "_last", F.coalesce("_upsert", "_before").alias("_upsert"), "_s"
    )


def _resolve(joined: DataFrame, spec: TableSpec) -> DataFrame:
    """Turn (mirror row or NULLs) x (folded winners or NULLs) into the new row."""
    touched = F.col("_s").isNotNull()
    has_values = F.col("_upsert").isNotNull()
    cols: list[Column] = [F.col(c) for c in spec.key]
    cols += [F.when(has_values, F.col("_upsert.v").getField(c)).otherwise(F.col(c)).alias(c) for c in spec.value_columns]
    cols += [
        F.when(touched, F.col("_last.b")).otherwise(F.col("_synced_at")).alias("_synced_at"),
        F.when(touched, F.col("_last.op") == F.lit("D")).otherwise(F.col("_deleted")).alias("_deleted"),
    ]
    exists = F.col("_m").isNotNull() | F.col("_first_upsert").isNotNull()
    return joined.where(exists).select(*cols).select(*spec.column_names, *MIRROR_META)


def merge_winners(
    mirror: DataFrame,
    winners: DataFrame,
    spec: TableSpec,
    batch_col: str = "loaded_at",
    broadcast_pending: bool = False,
) -> DataFrame:
    """The mirror after applying every batch present in ``winners``.

    ``winners`` holds one row per key and batch (see ``latest_per_key``),
    with the spec's columns, ``op`` and ``batch_col``.  All its batches must
    be newer than anything already merged into ``mirror``.

    With ``broadcast_pending`` the folded winners are broadcast: the mirror
    streams through a broadcast left join and a broadcast semi join and is
    never shuffled.  Only set it when the number of touched keys has been
    checked to be small; otherwise a full outer join shuffles both sides.
    """
    return merge_folded(mirror, fold_winners(winners, spec, batch_col), spec, broadcast_pending)


def merge_folded(mirror: DataFrame, summary: DataFrame, spec: TableSpec, broadcast_pending: bool = False) -> DataFrame:
    """``merge_winners`` for winners that are folded already."""
    key = list(spec.key)
    m = mirror.withColumn("_m", F.lit(True))
    if broadcast_pending:
        matched = m.join(F.broadcast(summary), key, "left")
        present = m.select(*key).join(F.broadcast(summary.select(*key)), key, "left_semi")
        new_keys = summary.join(present, key, "left_anti")
        joined = matched.unionByName(new_keys, allowMissingColumns=True)
    else:
        joined = m.join(summary, key, "full_outer")
    return _resolve(joined, spec)


def live_rows(mirror: DataFrame) -> DataFrame:
    """Hide tombstones."""
    return mirror.where(~F.col("_deleted"))
