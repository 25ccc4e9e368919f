"""Initial load and chronological replay of the source tables.

Orders are ranked by purchase time; the first 70 percent are loaded at once,
the rest are replayed in numbered batches of 100.  A replay step inserts
batch N in its just-placed state (with its lines and payments) and finalises
batch N-1 with its real values; the cursor records the last applied batch.

Bundles hold one batch each as a JSON object with the arrays ``orders``,
``order_items`` and ``order_payments``, every value as text.  A new export
is written as a new run folder and becomes current when complete, so bundles
of earlier runs are replaced without deleting anything.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import mutate, relations, split
from tidewater.sources import fs
from tidewater.sources.shop import read_snapshot, read_snapshots
from tidewater.specs import SHOP_SPECS

ORDERS = SHOP_SPECS["orders"]
ITEMS = SHOP_SPECS["order_items"]
PAYMENTS = SHOP_SPECS["order_payments"]
BUNDLE_TABLES = {"orders": ORDERS, "order_items": ITEMS, "order_payments": PAYMENTS}
FINAL_COLUMNS = ["order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
BATCH_SIZE = 100
INITIAL_PCT = 70


def _as_text(spec) -> list:
    out = []
    for c, t in spec.columns:
        if t == "timestamp_ntz":
            out.append(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return out


def bundle_schema() -> T.StructType:
    def arr(spec):
        return T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names]))

    return T.StructType([T.StructField(n, arr(s)) for n, s in BUNDLE_TABLES.items()])


def plan_replay(orders: DataFrame, pct: int = INITIAL_PCT, size: int = BATCH_SIZE) -> tuple[DataFrame, DataFrame, int]:
    """(ranked orders with is_initial, replayed orders with batch_id, initial count)."""
    ranked, cut = split.chronological_split(orders, pct)
    return ranked, split.assign_batches(ranked, cut, size), cut


# -- bundles ---------------------------------------------------------------------


def current_run(spark: SparkSession, path: str) -> str | None:
    runs = [n for n in fs.list_names(spark, path) if n.startswith("run=") and fs.exists(spark, f"{path}/{n}/_SUCCESS")]
    return f"{path}/{runs[-1]}" if runs else None


def export_bundles(spark: SparkSession, batched: DataFrame, lines: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Write one JSON bundle per batch; returns one summary row per bundle.

    Each batch holds at most ``BATCH_SIZE`` orders, so collecting a batch's
    rows into arrays is bounded.
    """
    ids = batched.select("order_id", "batch_id", "purchase_rank")
    o = batched.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("purchase_rank").alias("_r"), *_as_text(ORDERS)))).alias("_o")
    )
    orders_arr = o.select("batch_id", F.transform("_o", lambda s: s.dropFields("_r")).alias("orders"))
    items = lines.join(ids, "order_id").groupBy("batch_id").agg(F.collect_list(F.struct(*_as_text(ITEMS))).alias("order_items"))
    pays = payments.join(ids, "order_id").groupBy("batch_id").agg(F.collect_list(F.struct(*_as_text(PAYMENTS))).alias("order_payments"))
    empty_items = F.array().cast(bundle_schema()["order_items"].dataType)
    empty_pays = F.array().cast(bundle_schema()["order_payments"].dataType)
    bundles = (
        orders_arr.join(items, "batch_id", "left")
        .join(pays, "batch_id", "left")
        .select(
            "batch_id",
            "orders",
            F.coalesce("order_items", empty_items).alias("order_items"),
            F.coalesce("order_payments", empty_pays).alias("order_payments"),
        )
    )
    run = f"{path.rstrip('/')}/run={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    bundles.write.partitionBy("batch_id").json(run)
    written = spark.read.schema(bundle_schema()).json(run)
    return written.select(
        F.col("batch_id").cast("int").alias("batch_id"),
        F.size("orders").cast("bigint").alias("n_orders"),
        F.size("order_items").cast("bigint").alias("n_items"),
        F.size("order_payments").cast("bigint").alias("n_payments"),
        F.col("orders")[0]["order_id"].alias("first_order_id"),
        F.element_at("orders", -1)["order_id"].alias("last_order_id"),
    )


def _typed(rows: DataFrame, spec) -> DataFrame:
    cols = []
    for c, t in spec.columns:
        v = F.col(c)
        cols.append((v.try_cast(t) if t == "timestamp_ntz" else v.cast(t)).alias(c))
    return rows.select(*cols)


def bundle_scan(spark: SparkSession, path: str, batch: int) -> tuple[dict[str, DataFrame], bool]:
    """Bundle ``batch`` as typed tables, and whether it exists.

    A missing bundle is not an error: it means there is no more work.
    """
    run = current_run(spark, path)
    if run is None or not fs.exists(spark, f"{run}/batch_id={batch}"):
        return {n: spark.createDataFrame([], s.schema) for n, s in BUNDLE_TABLES.items()}, False
    b = spark.read.schema(bundle_schema()).json(f"{run}/batch_id={batch}")
    out = {n: _typed(b.select(F.inline(n)), s) for n, s in BUNDLE_TABLES.items()}
    return out, True


def bundle_batches(spark: SparkSession, path: str) -> list[int]:
    run = current_run(spark, path)
    if run is None:
        return []
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, run) if n.startswith("batch_id="))


def scan_bundles(spark: SparkSession, path: str, first: int, last: int) -> dict[str, DataFrame]:
    """Bundles ``first..last`` as typed tables with a ``batch_id`` column."""
    run = current_run(spark, path)
    b = spark.read.schema(bundle_schema()).json(run).where(F.col("batch_id").between(first, last))
    return {
        n: b.select("batch_id", F.inline(n)).select(F.col("batch_id").cast("int").alias("batch_id"), *_typed_cols(s))
        for n, s in BUNDLE_TABLES.items()
    }


def _typed_cols(spec) -> list:
    return [(F.col(c).try_cast(t) if t == "timestamp_ntz" else F.col(c).cast(t)).alias(c) for c, t in spec.columns]


# -- replay state: tables plus cursor, published together ------------------------


class ReplayStore:
    """Source tables and the replay cursor, versioned and published by manifest."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def manifest(self) -> dict:
        names = [n for n in fs.list_names(self.spark, f"{self.base}/manifests") if n.endswith(".json") and not n.startswith("_")]
        if not names:
            return {"seq": -1, "cursor": None, "tables": {}}
        return json.loads(fs.read_text(self.spark, f"{self.base}/manifests/{names[-1]}"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.manifest()["tables"][name])

    @property
    def cursor(self) -> int:
        return int(self.manifest()["cursor"] or 0)

    def publish(self, tables: dict[str, DataFrame], cursor: int, closed: int | None = None) -> dict:
        cur = self.manifest()
        seq = cur["seq"] + 1
        paths = dict(cur["tables"])
        for name, df in tables.items():  # parents first
            path = f"{self.base}/tables/{name}/v{seq}-{uuid.uuid4().hex[:12]}"  # an attempt that failed is not in the way
            df.write.parquet(path)
            paths[name] = path
        doc = {"seq": seq, "cursor": cursor, "closed": closed, "tables": paths}
        tmp = f"{self.base}/manifests/_tmp-{uuid.uuid4().hex}.json"
        fs.write_text(self.spark, tmp, json.dumps(doc))
        if not fs.rename(self.spark, tmp, f"{self.base}/manifests/{seq:012d}.json"):
            raise RuntimeError("another writer published the same replay version")
        return doc


def apply_batches(store: ReplayStore, bundles: str, upto: int | None = None) -> tuple[int, DataFrame | None]:
    """Apply every bundle after the cursor (up to ``upto``) in one set-based step.

    Equal to repeating the single step: orders of each applied batch are
    inserted in their initial state with their lines and payments (existing
    keys kept), the batch before each applied batch is finalised, and the
    cursor moves to the last applied batch.  The last batch stays open.
    Returns the new cursor and per-batch load counts (None if nothing applied).
    """
    spark = store.spark
    start = store.cursor + 1
    available = [b for b in bundle_batches(spark, bundles) if b >= start and (upto is None or b <= upto)]
    run = []
    for b in available:  # contiguous from the cursor; stop at the first gap
        if b != start + len(run):
            break
        run.append(b)
    if not run:
        return store.cursor, None
    last = run[-1]
    new = scan_bundles(spark, bundles, start - 1, last)
    orders_now = store.table("orders")
    counts = []
    inserted_orders = new["orders"].where(F.col("batch_id") >= start)
    rows = split.initial_state(inserted_orders)
    fresh_orders = _fresh(rows, orders_now, ["order_id"])
    counts.append(fresh_orders.groupBy("batch_id").agg(F.lit("orders").alias("table_name"), F.lit("insert").alias("action"), F.count(F.lit(1)).alias("rows")))
    next_orders = orders_now.unionByName(fresh_orders.select(*ORDERS.column_names))
    finals = new["orders"].where(F.col("batch_id") < last)
    next_orders = mutate.update_by_key(next_orders, finals.select("order_id", *FINAL_COLUMNS), ["order_id"], FINAL_COLUMNS)
    present = orders_now.select("order_id").unionByName(fresh_orders.select("order_id"))
    finalised = finals.join(present, "order_id", "left_semi")
    counts.append(
        finalised.groupBy((F.col("batch_id") + 1).alias("batch_id")).agg(
            F.lit("orders").alias("table_name"), F.lit("update").alias("action"), F.count(F.lit(1)).alias("rows")
        )
    )
    out = {"orders": next_orders}
    for name in ("order_items", "order_payments"):
        spec = BUNDLE_TABLES[name]
        cur = store.table(name)
        fresh = _fresh(new[name].where(F.col("batch_id") >= start), cur, list(spec.key))
        counts.append(fresh.groupBy("batch_id").agg(F.lit(name).alias("table_name"), F.lit("insert").alias("action"), F.count(F.lit(1)).alias("rows")))
        out[name] = cur.unionByName(fresh.select(*spec.column_names))
    store.publish(out, last)
    return last, mutate.union_all(counts).select("batch_id", "table_name", "action", F.col("rows").cast("bigint"))


def close_last_batch(store: ReplayStore, bundles: str) -> bool:
    """Finalise the last applied batch once no further bundle exists; returns whether it changed anything.

    The orders of the batch at the cursor get their final status and dates, all or
    none, and the cursor stays, so a bundle that arrives later is applied as
    the next one.
    """
    last = store.cursor
    if last == 0 or store.manifest().get("closed") == last or last + 1 in bundle_batches(store.spark, bundles):
        return False
    finals = scan_bundles(store.spark, bundles, last, last)["orders"].select("order_id", *FINAL_COLUMNS)
    store.publish({"orders": mutate.update_by_key(store.table("orders"), finals, ["order_id"], FINAL_COLUMNS)}, last, closed=last)
    return True


def _fresh(rows: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """New rows whose key is absent from ``target``; the first per key by batch wins."""
    from pyspark.sql import Window

    w = Window.partitionBy(*key).orderBy("batch_id")
    first = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.join(target.select(*key), key, "left_anti")


# -- initial load ------------------------------------------------------------------


def initial_load_tables(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> tuple[ReplayStore, DataFrame, DataFrame, str]:
    """Validate, split, load the initial part and write the replay bundles.

    Returns the store (cursor 0), the violations found, rows loaded per table
    and the bundle folder.  Seed rows are loaded as they are.
    """
    violations = relations.check_constraints(tables, SHOP_SPECS)
    violations.write.parquet(f"{base}/violations")
    ranked, batched, _ = plan_replay(tables["orders"])
    initial_ids = ranked.where(F.col("is_initial")).select("order_id")
    load = {
        "customers": tables["customers"],
        "sellers": tables["sellers"],
        "products": tables["products"],
        "product_category_name_translation": tables["product_category_name_translation"],
        "orders": tables["orders"].join(initial_ids, "order_id", "left_semi"),
        "order_items": tables["order_items"].join(initial_ids, "order_id", "left_semi"),
        "order_payments": tables["order_payments"].join(initial_ids, "order_id", "left_semi"),
    }
    store = ReplayStore(spark, f"{base}/source")
    store.publish(load, 0)
    bundles = f"{base}/bundles"
    export_bundles(spark, batched.select("batch_id", "purchase_rank", *ORDERS.column_names), tables["order_items"], tables["order_payments"], bundles)
    counts = mutate.union_all(
        [store.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in SHOP_SPECS]
    )
    return store, spark.read.parquet(f"{base}/violations"), counts, bundles


def _work(spark: SparkSession, job: str) -> str:
    from tidewater.session import new_work_dir

    return new_work_dir(spark, job)


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Whole initial load of the seed tables; rows loaded per source table."""
    _, _, counts, _ = initial_load_tables(spark, read_snapshots(spark, root), _work(spark, "initial_load"))
    return counts


def practice_subset_load(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Practice load: sample n orders, keep the rows they need, then load as the initial load does."""
    tables = read_snapshots(spark, root)
    sample = split.sample_exact(tables["orders"], n, ["order_id"], seed)
    subset = relations.referential_subset(tables, SHOP_SPECS, "orders", sample, whole=("product_category_name_translation",))
    _, _, counts, _ = initial_load_tables(spark, subset, _work(spark, "practice_subset_load"))
    return counts


# -- replay queries ------------------------------------------------------------------


def _batched_orders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    orders = read_snapshot(spark, root, "orders")
    _, batched, _ = plan_replay(orders)
    full = batched.select("batch_id", "purchase_rank", *ORDERS.column_names)
    return full, read_snapshot(spark, root, "order_items"), read_snapshot(spark, root, "order_payments")


def replay_bundle_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each replay batch with its lines and payments as one JSON bundle."""
    batched, lines, pays = _batched_orders(spark, root)
    return export_bundles(spark, batched, lines, pays, f"{_work(spark, 'replay_bundle_export')}/bundles")


def bundle_scan_query(spark: SparkSession, root: str, batch: int = 3, missing: int = 999999) -> DataFrame:
    """The orders of bundle ``batch``, typed back; a missing bundle yields no rows."""
    batched, lines, pays = _batched_orders(spark, root)
    path = f"{_work(spark, 'bundle_scan')}/bundles"
    export_bundles(spark, batched, lines, pays, path)
    _, more = bundle_scan(spark, path, missing)
    if more:
        raise RuntimeError(f"bundle {missing} should not exist")
    tables, _ = bundle_scan(spark, path, batch)
    return tables["orders"]


def _replay_store(spark: SparkSession, root: str, job: str) -> tuple[ReplayStore, str]:
    store, _, _, bundles = initial_load_tables(spark, read_snapshots(spark, root), _work(spark, job))
    return store, bundles


def replay_apply_next_batch(spark: SparkSession, root: str) -> DataFrame:
    """After batches 1 and 2, apply batch 3; the orders table afterwards."""
    store, bundles = _replay_store(spark, root, "replay_apply_next_batch")
    apply_batches(store, bundles, upto=1)
    apply_batches(store, bundles, upto=2)
    apply_batches(store, bundles, upto=3)
    return store.table("orders")


def replay_backfill_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Apply every bundle from cursor 0 until none is left; the last batch stays open."""
    store, bundles = _replay_store(spark, root, "replay_backfill_to_end")
    apply_batches(store, bundles)
    return store.table("orders")


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted and updated per replay batch and table during the backfill."""
    store, bundles = _replay_store(spark, root, "load_counts")
    _, counts = apply_batches(store, bundles)
    return counts.where(F.col("rows") > 0)


def replay_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """The whole replay as change events: I per order in its batch, final U in the next batch."""
    batched, lines, pays = _batched_orders(spark, root)
    last = batched.agg(F.max("batch_id")).first()[0]
    ids = batched.select("order_id", "batch_id")
    inserts = batched.select("batch_id", F.lit("orders").alias("src_table"), F.lit("I").alias("op"),
                             F.col("order_id").alias("row_key"), F.lit("processing").alias("order_status"))
    updates = batched.where(F.col("batch_id") < F.lit(last)).select(
        (F.col("batch_id") + 1).alias("batch_id"), F.lit("orders").alias("src_table"), F.lit("U").alias("op"),
        F.col("order_id").alias("row_key"), "order_status",
    )
    children = [
        df.join(ids, "order_id").select(
            "batch_id", F.lit(n).alias("src_table"), F.lit("I").alias("op"), mutate.key_text(BUNDLE_TABLES[n]).alias("row_key"),
            F.lit(None).cast("string").alias("order_status"),
        )
        for n, df in (("order_items", lines), ("order_payments", pays))
    ]
    return mutate.union_all([inserts, updates, *children]).withColumn("batch_id", F.col("batch_id").cast("int"))


def replay_close_last_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply every bundle, then finalise the last batch: all replayed orders are in their final state."""
    store, bundles = _replay_store(spark, root, "replay_close_last_batch")
    apply_batches(store, bundles)
    close_last_batch(store, bundles)
    return store.table("orders")
