"""Mirrors built from a dataset folder: snapshot at capture start plus every
landed change, merged in 10-minute load batches.

These are lazy DataFrames; ``plans.sync`` is the scheduled job that writes
the raw log and publishes the mirrors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import ntz_lit

from tidewater.operators.decode import decode_payload, route_by_table
from tidewater.operators.envelope import raw_envelope
from tidewater.operators.latest import latest_per_key
from tidewater.operators.merge import live_rows, merge_winners, mirror_from_snapshot
from tidewater.sources.shop import read_landed, read_snapshot
from tidewater.specs import SHOP_SPECS

# The instant the source snapshots show; capture starts here.
CAPTURE_START = dt.datetime(2025, 5, 1, 0, 0, 0)
CAPTURE_SCHEMA = "ecommerce"
BATCH_MINUTES = 10


def _landed(spark: SparkSession, root: str, table: str | None) -> DataFrame:
    landed = read_landed(spark, root)
    if table is not None:
        # A path prefix reaches the Parquet scan as StringStartsWith.
        landed = landed.where(F.col("file_path").startswith(f"raw/{CAPTURE_SCHEMA}/{table}/"))
    return landed


def raw_log(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The raw change log of every landed row of the capture schema (or of one table)."""
    return raw_envelope(_landed(spark, root, table), CAPTURE_SCHEMA, BATCH_MINUTES)


def mirror_log(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The raw log as the merges read it: copies of a landed position are kept,
    since they cannot change a winner."""
    return raw_envelope(_landed(spark, root, table), CAPTURE_SCHEMA, BATCH_MINUTES, positions_once=False)


def table_events(raw: DataFrame, table: str, strict: bool = True) -> DataFrame:
    return decode_payload(route_by_table(raw, table), SHOP_SPECS[table], strict=strict)


def build_mirror(
    spark: SparkSession,
    root: str,
    table: str,
    upto: dt.datetime | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """One mirror after every batch (or every batch ending at or before ``upto``)."""
    spec = SHOP_SPECS[table]
    raw = raw if raw is not None else mirror_log(spark, root, table)
    events = table_events(raw, table)
    if upto is not None:
        events = events.where(F.col("loaded_at") <= ntz_lit(upto))
    winners = latest_per_key(events, spec.key)
    start = mirror_from_snapshot(read_snapshot(spark, root, table), spec, CAPTURE_START)
    return merge_winners(start, winners, spec)


def build_mirrors(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: build_mirror(spark, root, t) for t in SHOP_SPECS}


def mirror_orders(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of orders after all landed changes."""
    return build_mirror(spark, root, "orders")


def mirror_customers(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of customers after all landed changes."""
    return build_mirror(spark, root, "customers")


def mirror_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of sellers; NULL-key inserts add one row per batch."""
    return build_mirror(spark, root, "sellers")


def mirror_products(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of products, including the catalogue's hot key."""
    return build_mirror(spark, root, "products")


def mirror_categories(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of the category translation table."""
    return build_mirror(spark, root, "product_category_name_translation")


def mirror_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of order items, keyed by (order_id, order_item_id)."""
    return build_mirror(spark, root, "order_items")


def mirror_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Soft-deleting mirror of payments, keyed by (order_id, payment_sequential)."""
    return build_mirror(spark, root, "order_payments")


POINT_IN_TIME = dt.datetime(2025, 6, 1, 0, 0, 0)


def mirror_point_in_time(spark: SparkSession, root: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """The orders mirror as published after the last batch ending at or before ``at``."""
    return build_mirror(spark, root, "orders", upto=at)


def live_mirror(spark: SparkSession, root: str, table: str, raw: DataFrame | None = None) -> DataFrame:
    return live_rows(build_mirror(spark, root, table, raw=raw))
