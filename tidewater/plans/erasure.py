"""Erasure of people who asked to be forgotten, with their orders.

Rows are removed outright from the raw log and from every version of the
mirrors that can still be read.  The erased ids stay on a list, as digests,
that every later load is held against, so neither a reload nor late changes
bring a row back.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.sync import ERASED_BY, MAIN_LOG, MirrorStore, erased_digest, held_against, open_store
from tidewater.sources import fs
from tidewater.sources.shop import read_landed, read_snapshots
from tidewater.specs import SHOP_SPECS


def persons_ids(store: MirrorStore, snapshots: dict[str, DataFrame], asked: Column) -> DataFrame:
    """(src_table, id): all ids of the people for whose ``customer_unique_id`` the condition holds.

    A person's customers are those ever seen with it, in the snapshots or the
    log, and their orders all that were ever seen with one of these customers.
    """
    log = store.read_log()

    def seen(table: str, *columns: str) -> DataFrame:
        logged = log.where(F.col("src_table") == table).select(*[F.get_json_object("payload", f"$.{c}").alias(c) for c in columns])
        return snapshots[table].select(*columns).unionByName(logged)

    customers = seen("customers", "customer_id", "customer_unique_id").where(asked & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    orders = seen("orders", "order_id", "customer_id").where("order_id is not null").join(customers, "customer_id", "left_semi").select("order_id").distinct()
    of_orders = F.explode(F.array(*[F.lit(t) for t, c in ERASED_BY.items() if c == "order_id"]))
    return customers.select(F.lit("customers").alias("src_table"), F.col("customer_id").alias("id")).unionByName(
        orders.select(of_orders.alias("src_table"), F.col("order_id").alias("id"))
    )


def erase(store: MirrorStore, ids: DataFrame) -> DataFrame:
    """Remove all rows of the ids, (src_table, id), for good; returns (store, src_table, rows_removed).

    The cleaned log and mirrors are written beside the old ones and published
    together with the list of erased ids.  Then the old files are deleted, or
    listed for the clean-up of the storage if an earlier run wrote them.  The
    cleaned log is a single load; streams that read the log start anew on it.
    """
    spark, manifest = store.spark, store.manifest()
    seq, name = manifest["seq"] + 1, uuid.uuid4().hex
    ids.select("src_table", F.sha2("id", 256).alias("digest")).write.parquet(f"{store.base}/erased/{name}")
    blocked = spark.read.parquet(f"{store.base}/erased/{name}")
    removed, unused = [], {}

    log = store.read_log().withColumn("digest", erased_digest())
    gone = held_against(log, blocked, keep=False).groupBy("src_table").count().collect()
    removed += [("raw_log", r["src_table"], r["count"]) for r in gone]
    cleaned = MirrorStore(spark, store.base, SHOP_SPECS, store.schema, store.batch_minutes, f"{MAIN_LOG}_{name[:12]}", store.rows_per_bucket)
    if gone:
        loads = store.load_ids()
        cleaned.add_load(held_against(log, blocked), loads[-1])
        unused |= {f"{store.log_path}/load_id={i}": f"{store.log_path}/load_id={i}" in store._made for i in loads}

    versions = dict(manifest["versions"])
    for table in [t for t in store.specs if t in ERASED_BY]:
        docs = [store.version(table, v["version"]) for v in versions[table]]
        known = blocked.where(F.col("src_table") == table)
        new, rows = {}, {}
        for folder, buckets in {f: d["buckets"] for d in docs for f in d["files"]}.items():
            used = sorted({b for d in docs for b in d["files"].get(folder, ())})
            whole = store.read(table, {"files": {folder: used}})
            kept = held_against(whole.withColumns({"src_table": F.lit(table), "digest": F.sha2(ERASED_BY[table], 256)}), known).drop("src_table", "digest")
            new[folder], written = store.write_version(table, kept, buckets, seq)
            rows[folder] = {b: n for b, (n, _) in written.items()}
            unused |= {f"{store.base}/mirrors/{table}/{folder}/bucket={b}": folder in store._made for b in used}
        renamed = []
        for doc, version in zip(docs, versions[table]):
            left = {f: [b for b in own if b in rows[f]] for f, own in doc["files"].items()}
            clean = {
                "version": f"{doc['version']}-{name[:8]}",
                "buckets": doc["buckets"],
                "files": {new[f]: own for f, own in left.items() if own},
                "rows": {str(b): rows[f][b] for f, own in left.items() for b in own},
            }
            fs.write_text(spark, f"{store.base}/mirrors/{table}/{clean['version']}.json", json.dumps(clean))
            renamed.append({**version, "version": clean["version"]})
        lost = sum(docs[-1]["rows"].values()) - sum(clean["rows"].values())
        removed += [("mirror", table, lost)] if lost else []
        versions[table] = renamed

    current = cleaned.log_name if gone else store.log_name
    store.commit({**manifest, "seq": seq, "versions": versions, "erased": [*manifest.get("erased", []), name], "log": current})
    store.log_name = current
    store.discard(unused, seq)
    return spark.createDataFrame(removed, "store string, src_table string, rows_removed long")


def erase_persons(spark: SparkSession, root: str) -> DataFrame:
    """Erase everyone whose person id ends in 0 after all landed changes were merged; rows removed per store and table."""
    store = open_store(spark, root, "erase_persons")
    store.sync(read_landed(spark, root))
    return erase(store, persons_ids(store, read_snapshots(spark, root), F.col("customer_unique_id").endswith("0")))
