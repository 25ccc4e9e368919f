"""Columns that the source began to send, added to mirrors that lack them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import all_not_null, ntz_lit, row_key
from tidewater.operators.buckets import key_text
from tidewater.operators.decode import decode_payload, route_by_table
from tidewater.operators.latest import latest_per_key
from tidewater.plans.sync import MirrorStore, open_store
from tidewater.sources.shop import read_landed
from tidewater.specs import TableSpec, with_columns

# What the raw log itself adds to the keys of a row image.
LOG_KEYS = ("Op", "dms_commit_ts")


def unknown_keys(store: MirrorStore) -> dict[str, list[str]]:
    """Per mirror, the keys of logged row images that are none of its columns."""
    log = store.read_log().where(F.col("src_table").isin(list(store.specs)))
    keys = log.select("src_table", F.explode(F.json_object_keys("payload")).alias("key")).distinct()
    found: dict[str, list[str]] = {}
    for r in keys.orderBy("src_table", "key").collect():  # one row for each key name
        if r["key"] not in (*store.specs[r["src_table"]].column_names, *LOG_KEYS):
            found.setdefault(r["src_table"], []).append(r["key"])
    return found


def _row_id(spec: TableSpec, batch: str) -> Column:
    """What a mirror row and the winner that set it share: the key or, as NULL keys match nothing, also the batch."""
    return F.struct(key_text([F.col(c) for c in spec.key]), F.when(~all_not_null(list(spec.key)), F.col(batch)))


def last_images(store: MirrorStore, table: str, columns: list[str]) -> DataFrame:
    """(_id, columns): what the image that last set each row of a mirror holds for the columns, as text."""
    spec, merged = store.specs[table], store.manifest()["last_batch"]
    wanted = TableSpec(table, tuple((c, spec.type_of(c)) for c in spec.key) + tuple((c, "string") for c in columns), spec.key)
    log = route_by_table(store.read_log(), table)
    log = log.where(F.col("loaded_at") <= ntz_lit(dt.datetime.fromisoformat(merged))) if merged else log.limit(0)
    log = log.join(store.undecodable().select("src_file", "src_row"), ["src_file", "src_row"], "left_anti")
    winners = latest_per_key(decode_payload(log, wanted), spec.key).where(F.col("op") != "D")
    last = winners.groupBy(_row_id(spec, "loaded_at").alias("_id")).agg(F.max_by(F.struct(*columns), "loaded_at").alias("_last"))
    return last.select("_id", "_last.*")


def add_columns(store: MirrorStore, columns: dict[str, list[str]], at: dt.datetime | None = None) -> None:
    """Publish mirrors with added columns, filled from the log, all together.

    A value is that of the image which last set the row's other columns: NULL if
    the row was never changed or the image lacks the key.  Text is kept as it
    is, other values become JSON text.  Later merges set the columns like all others.
    """
    wide = {}
    for table, names in columns.items():
        mirror = store.mirror(table)
        filled = mirror.withColumn("_id", _row_id(store.specs[table], "_synced_at")).join(last_images(store, table, names), "_id", "left")
        wide[table] = filled.select(*store.specs[table].column_names, *names, "_synced_at", "_deleted")
    if wide:
        before = store.manifest().get("added", {})
        store.specs = with_columns(store.specs, columns)
        store.replace(wide, at, sizes={t: store.rows(t) for t in wide}, notes={"added": {**before, **{t: before.get(t, []) + names for t, names in columns.items()}}})


def mirror_column_backfill(spark: SparkSession, root: str) -> DataFrame:
    """All landed changes merged, then every unknown image key added to its mirror; one row per mirror row and added column."""
    store = open_store(spark, root, "mirror_column_backfill")
    store.sync(read_landed(spark, root))
    added = unknown_keys(store)
    add_columns(store, added)
    out = spark.createDataFrame([], "src_table string, row_key string, column_name string, value string")
    for table, names in added.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names]))
        rows = store.mirror(table).select(F.lit(table).alias("src_table"), row_key(list(store.specs[table].key)).alias("row_key"), pairs.alias("_pair"))
        out = out.unionByName(rows.select("src_table", "row_key", "_pair.*"))
    return out
