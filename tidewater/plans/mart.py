"""A wide table of live order lines, kept up to date after every merge."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import ntz_lit
from tidewater.operators.buckets import bucket_of, key_text
from tidewater.operators.merge import live_rows
from tidewater.plans.sync import MirrorStore, open_store
from tidewater.plans.versions import VersionedTables
from tidewater.sources.shop import read_landed
from tidewater.specs import TableSpec

ORDER_LINES = TableSpec(
    "order_line_mart",
    (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("price", "decimal(10,2)"),
        ("freight_value", "decimal(10,2)"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("customer_unique_id", "string"),
        ("customer_state", "string"),
        ("seller_state", "string"),
        ("product_category_name", "string"),
        ("category_english", "string"),
    ),
    key=("order_id", "order_item_id"),
)
CATEGORIES = "product_category_name_translation"


def order_lines(items: DataFrame, mirrors: dict[str, DataFrame]) -> DataFrame:
    """Live items of live orders with what they refer to; references that lead nowhere give NULLs."""
    live = {name: live_rows(m) for name, m in mirrors.items()}
    english = live[CATEGORIES].select("product_category_name", F.col("product_category_name_english").alias("category_english"))
    # Customers join the orders, of which there are fewer than items.
    orders = live["orders"].select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(
        live["customers"].select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left"
    )
    return (
        live_rows(items)
        .join(orders, "order_id")
        .join(live["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
        .join(live["products"].select("product_id", "product_category_name"), "product_id", "left")
        .join(english, "product_category_name", "left")
        .select(*ORDER_LINES.column_names)
    )


def affected_items(mirrors: dict[str, DataFrame], since: dt.datetime) -> DataFrame:
    """The items, tombstones included, whose line may differ after the merges since a time.

    A row that now refers to another one was changed itself, so following today's
    references from the changed rows down to the items finds every line.
    """
    changed = {name: m.where(F.col("_synced_at") > ntz_lit(since)) for name, m in mirrors.items()}
    items, orders, products = (mirrors[t] for t in ("order_items", "orders", "products"))
    order_ids = changed["orders"].select("order_id").unionByName(orders.join(changed["customers"], "customer_id", "left_semi").select("order_id"))
    product_ids = changed["products"].select("product_id").unionByName(products.join(changed[CATEGORIES], "product_category_name", "left_semi").select("product_id"))
    found = [
        changed["order_items"],
        items.join(order_ids, "order_id", "left_semi"),
        items.join(changed["sellers"], "seller_id", "left_semi"),
        items.join(product_ids, "product_id", "left_semi"),
    ]
    return reduce(DataFrame.unionByName, found).distinct()


# Changed rows, as a share of all items, above which a refresh works out every line.
REBUILD_SHARE = 0.05


def changed_rows(mirrors: dict[str, DataFrame], since: dt.datetime) -> int:
    """Rows of the mirrors that lines are made of which merges changed since a time."""
    used = [m.where(F.col("_synced_at") > ntz_lit(since)).select("_synced_at") for t, m in mirrors.items() if t != "order_payments"]
    return reduce(DataFrame.unionByName, used).count()


class OrderLineMart(VersionedTables):
    """The published versions of the wide table, in buckets by line."""

    def __init__(self, spark: SparkSession, base: str, **options):
        super().__init__(spark, base, {ORDER_LINES.name: ORDER_LINES}, **options)

    def schema_of(self, table: str) -> T.StructType:
        return ORDER_LINES.schema

    def lines(self) -> DataFrame:
        return self.mirror(ORDER_LINES.name)

    def refresh(self, store: MirrorStore) -> int:
        """Take up what was merged since the last refresh; returns the number of lines worked out anew.

        Only the buckets of affected lines are rewritten.  After changes to so many rows
        that they reach most buckets anyway, the whole table is worked out anew.
        """
        name, mirrors = ORDER_LINES.name, store.mirrors()
        source, state = store.manifest(), self.manifest()
        merged = dt.datetime.fromisoformat(source["last_batch"] or source["started_at"])
        notes = {"source_seq": source["seq"]}
        if state["versions"] and source["seq"] == state["source_seq"]:
            return 0
        since = dt.datetime.fromisoformat(state["last_batch"]) if state["versions"] else None
        if since is None or changed_rows(mirrors, since) > REBUILD_SHARE * store.rows("order_items"):
            self.replace({name: order_lines(mirrors["order_items"], mirrors)}, last_batch=merged, notes=notes, sizes={name: store.rows("order_items")})
            return self.rows(name)
        old = self.version(name)
        bucket = bucket_of(key_text([F.col(c) for c in ORDER_LINES.key]), old["buckets"])
        stage = self.stage()
        affected_items(mirrors, since).withColumn("bucket", bucket).write.parquet(stage)
        affected = self.spark.read.parquet(stage)
        touched = {r["bucket"] for r in affected.select("bucket").distinct().collect()}
        others = self.read(name, old, touched).join(affected, list(ORDER_LINES.key), "left_anti")
        version, written = self.write_version(name, others.unionByName(order_lines(affected, mirrors)), old["buckets"], state["seq"] + 1)
        rows = {b: n for b, (n, _) in written.items()}
        self.publish({name: self.changed_version(name, old, version, rows, touched, old["buckets"])}, merged, notes=notes)
        return affected.count()


# Where the job below refreshes its table: after a month, after six weeks and at the end.
REFRESHES = (dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 16), None)


def order_line_mart(spark: SparkSession, root: str) -> DataFrame:
    """All landed changes merged in several runs, the wide table refreshed after each."""
    store = open_store(spark, root, "order_line_mart")
    mart = OrderLineMart(spark, f"{store.base}/marts")
    mart.refresh(store)
    store.ingest(read_landed(spark, root))
    for upto in REFRESHES:
        store.merge_pending(upto)
        mart.refresh(store)
    return mart.lines()
