"""Queries over the source tables: totals, checks, subsets, deletes, capture,
chronological split and the demo-order tools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import ntz_lit

from tidewater.operators import capture, mutate, relations, split
from tidewater.operators.merge import live_rows
from tidewater.plans import mirrors
from tidewater.sources.shop import SNAPSHOT_FILES, read_snapshot, read_snapshots
from tidewater.specs import SHOP_SPECS

ORDER_COLUMNS = SHOP_SPECS["orders"].column_names


def order_totals_of(lines: DataFrame) -> DataFrame:
    """Per order, the sum of price plus freight over its lines, exact to the cent."""
    return lines.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(12,2)").alias("payment_value")
    )


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payment value implied by each order's lines."""
    return order_totals_of(read_snapshot(spark, root, "order_items"))


def payment_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose recorded payments do not add up to their lines."""
    items = order_totals_of(read_snapshot(spark, root, "order_items")).withColumnRenamed("payment_value", "items_total")
    pays = (
        read_snapshot(spark, root, "order_payments")
        .groupBy("order_id")
        .agg(F.sum("payment_value").cast("decimal(12,2)").alias("payments_total"))
    )
    j = items.join(pays, "order_id", "full_outer")
    return j.where(~F.col("items_total").eqNullSafe(F.col("payments_total"))).select("order_id", "items_total", "payments_total")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys, missing required values and orphan references in the seven source tables."""
    return relations.check_constraints(read_snapshots(spark, root), SHOP_SPECS, SNAPSHOT_FILES)


def _row_keys(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    return mutate.union_all(
        [df.select(F.lit(names[t]).alias("table_name"), mutate.key_text(SHOP_SPECS[t]).alias("row_key")) for t, df in tables.items()]
    )


def referential_subset(spark: SparkSession, root: str, prefix: str = "0") -> DataFrame:
    """Orders whose id starts with ``prefix``, their children and referenced rows."""
    tables = read_snapshots(spark, root)
    roots = tables["orders"].where(F.col("order_id").startswith(prefix))
    kept = relations.referential_subset(tables, SHOP_SPECS, "orders", roots, whole=("product_category_name_translation",))
    return _row_keys(kept, SNAPSHOT_FILES)


def latest_orders_keys(orders: DataFrame, k: int) -> DataFrame:
    """The k orders with the latest purchase time (NULLs last, ties by id)."""
    return mutate.newest_rows(orders, F.lit(True), "order_purchase_timestamp", ["order_id"], k).select("order_id")


def cascade_delete(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Delete the k newest orders with all their payments and items; one row per removed row."""
    tables = {t: read_snapshot(spark, root, t) for t in ("orders", "order_items", "order_payments")}
    _, removed = mutate.cascade_delete(tables, SHOP_SPECS, "orders", latest_orders_keys(tables["orders"], k))
    return _row_keys(removed, SNAPSHOT_FILES)


FULL_LOAD_TIME = dt.datetime(2025, 5, 1, 0, 0, 0)
CAPTURE_END = dt.datetime(2025, 7, 1, 0, 0, 0)


def full_load_events(spark: SparkSession, root: str, load_time: dt.datetime = FULL_LOAD_TIME) -> DataFrame:
    """The orders snapshot as insert events stamped with one load time."""
    return capture.full_load_events(read_snapshot(spark, root, "orders"), SHOP_SPECS["orders"], load_time)


def capture_changes(spark: SparkSession, root: str, commit_ts: dt.datetime = CAPTURE_END) -> DataFrame:
    """Net change events from the orders snapshot to the live mirror at the end."""
    old = read_snapshot(spark, root, "orders")
    new = live_rows(mirrors.mirror_orders(spark, root)).select(*ORDER_COLUMNS)
    return capture.capture_changes(old, new, SHOP_SPECS["orders"], commit_ts)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Orders ranked by purchase time; the first 70 percent form the initial load."""
    ranked, _ = split.chronological_split(read_snapshot(spark, root, "orders"))
    return ranked.select("order_id", "purchase_rank", "is_initial")


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders numbered in consecutive batches of 100 by purchase rank."""
    ranked, cut = split.chronological_split(read_snapshot(spark, root, "orders"))
    return split.assign_batches(ranked, cut).select("order_id", "batch_id")


def initial_state(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders rewound to their just-placed state."""
    ranked, _ = split.chronological_split(read_snapshot(spark, root, "orders"))
    return split.initial_state(ranked.where(~F.col("is_initial"))).select(*ORDER_COLUMNS)


def sample_orders_exact(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, count) distinct orders, repeatable for the seed."""
    return split.sample_exact(read_snapshot(spark, root, "orders"), n, ["order_id"], seed)


# -- demo orders on the source at the end (the live mirrors) ---------------------

DEMO_PREFIX = "demo"
DELIVER_TIME = dt.datetime(2025, 7, 1, 0, 0, 0)


def _live_end(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        t: live_rows(mirrors.build_mirror(spark, root, t)).drop("_synced_at", "_deleted")
        for t in ("orders", "order_items", "order_payments")
    }


def newest_demo_of(orders: DataFrame, k: int = 1) -> DataFrame:
    demo = F.col("order_id").like(f"{DEMO_PREFIX}%")
    return mutate.newest_rows(orders, demo, "order_purchase_timestamp", ["order_id"], k).select(
        "order_id", "order_purchase_timestamp"
    )


def newest_demo_order(spark: SparkSession, root: str) -> DataFrame:
    """The newest live demo order by purchase time, ties to the smaller id."""
    return newest_demo_of(_live_end(spark, root)["orders"])


def demo_order_deliver(spark: SparkSession, root: str, now: dt.datetime = DELIVER_TIME) -> DataFrame:
    """Mark undelivered live demo orders delivered at ``now``; flag the changed rows."""
    orders = _live_end(spark, root)["orders"]
    t = ntz_lit(now)
    pred = F.col("order_id").like(f"{DEMO_PREFIX}%") & (F.col("order_status") != F.lit("delivered"))
    updated, _ = mutate.update_where(
        orders, pred, {"order_status": F.lit("delivered"), "order_delivered_carrier_date": t, "order_delivered_customer_date": t}
    )
    return updated.where(F.col("order_id").like(f"{DEMO_PREFIX}%")).select(
        "order_id", "order_status", "order_delivered_carrier_date", "order_delivered_customer_date", "changed"
    )


def demo_delete_events(removed: dict[str, DataFrame], commit_ts: dt.datetime) -> DataFrame:
    """D change events for every deleted row, as landed change rows.

    Children come first: their files sort before the parent's and are written
    with an earlier commit time, so a consumer applies them first.
    """
    order = {"order_items": 0, "order_payments": 1, "orders": 2}
    stamp = ntz_lit(commit_ts)
    # Row positions within each file: the rows of the deleted orders only, so
    # the unpartitioned window is bounded by what was deleted.
    return mutate.union_all(
        [
            df.select(
                F.lit(f"raw/{mirrors.CAPTURE_SCHEMA}/{t}/{commit_ts:%Y/%m/%d}/{commit_ts:%Y%m%d-%H%M%S}{order[t]:03d}-delete.parquet").alias("file_path"),
                (F.row_number().over(Window.orderBy(*SHOP_SPECS[t].key)) - 1).cast("bigint").alias("row_index"),
                stamp.alias("landed_at"),
                F.lit("D").alias("Op"),
                F.lit(capture.commit_text(commit_ts + dt.timedelta(microseconds=order[t]))).alias("dms_commit_ts"),
                F.to_json(F.struct(*SHOP_SPECS[t].column_names), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}).alias("row_image"),
            )
            for t, df in sorted(removed.items(), key=lambda kv: order[kv[0]])
        ]
    )


def demo_order_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete the newest live demo order with its live items and payments."""
    tables = _live_end(spark, root)
    keys = newest_demo_of(tables["orders"]).select("order_id")
    _, removed = mutate.cascade_delete(tables, SHOP_SPECS, "orders", keys)
    from tidewater.session import new_work_dir

    demo_delete_events(removed, DELIVER_TIME).write.parquet(f"{new_work_dir(spark, 'demo_order_delete')}/landed_changes.parquet")
    return _row_keys(removed, {t: t for t in removed})
