"""Monitoring, analytics and change-history reports over a dataset folder.

Each function takes the session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import commit_time, ntz_lit, path_schema, path_table, window_start
from tidewater.operators.buckets import ROWS_PER_BUCKET, bucket_of, buckets_for
from tidewater.operators.decode import decode_payload, route_by_table
from tidewater.operators.envelope import distinct_positions
from tidewater.operators.history import applied_history, key_batch_winners
from tidewater.operators.keys import keyed_changes, snapshot_keys
from tidewater.operators.merge import live_rows
from tidewater.operators.topk import top_k_with_ties
from tidewater.plans import mirrors
from tidewater.sources.shop import read_landed, read_snapshots, read_task_runs
from tidewater.specs import SHOP_SPECS

ORDER_COLUMNS = SHOP_SPECS["orders"].column_names
UNSOLD_STATUSES = ["canceled", "unavailable"]


# -- raw log checks ---------------------------------------------------------


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw-log events per source table and operation."""
    return _positions(spark, root).groupBy("src_table", "op").agg(F.count(F.lit(1)).alias("rows_cnt")).orderBy("src_table", "op")


def route_orders(spark: SparkSession, root: str) -> DataFrame:
    """The raw-log rows of the orders table."""
    return route_by_table(mirrors.raw_log(spark, root, "orders"), "orders")


def decode_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw order events as typed order columns, op, commit time and lineage."""
    raw = route_by_table(mirrors.raw_log(spark, root, "orders"), "orders")
    return decode_payload(raw, SHOP_SPECS["orders"], keep=["src_file", "src_row"])


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """The winning order event per load batch and order key."""
    from tidewater.operators.latest import latest_per_key

    events = mirrors.table_events(mirrors.raw_log(spark, root, "orders"), "orders")
    winners = latest_per_key(events, ["order_id"])
    return winners.select("loaded_at", *ORDER_COLUMNS, "op", "commit_ts", "src_file", "src_row")


# -- mirror checks ----------------------------------------------------------


def live_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of live orders in the orders mirror."""
    return live_rows(mirrors.mirror_orders(spark, root)).agg(F.count(F.lit(1)).alias("live_orders"))


def live_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per status, largest first."""
    return status_counts(live_rows(mirrors.mirror_orders(spark, root)))


def status_counts(live_orders: DataFrame) -> DataFrame:
    return (
        live_orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("order_status").asc())
    )


def demo_orders_synced(spark: SparkSession, root: str) -> DataFrame:
    """Demo orders in the mirror, tombstones included, most recently synced first."""
    from tidewater.operators.mutate import recently_synced

    return recently_synced(mirrors.mirror_orders(spark, root), "order_id", "demo").select(
        "order_id", "order_status", "_deleted", "_synced_at"
    )


def mirror_counts(mirror_tables: dict[str, DataFrame]) -> DataFrame:
    """Live and tombstoned rows per mirror table."""
    parts = [
        m.agg(
            F.lit(name).alias("src_table"),
            F.count(F.when(~F.col("_deleted"), 1)).alias("live_rows"),
            F.count(F.when(F.col("_deleted"), 1)).alias("deleted_rows"),
        )
        for name, m in mirror_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mirror_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live and deleted rows of all seven mirrors after every landed change."""
    return mirror_counts(mirrors.build_mirrors(spark, root))


TOMBSTONE_AGE_CUTOFF = dt.datetime(2025, 6, 24, 0, 0, 0)


def tombstone_age_report(spark: SparkSession, root: str, cutoff: dt.datetime = TOMBSTONE_AGE_CUTOFF) -> DataFrame:
    """Per mirror, how many tombstones there are and how old they are."""
    parts = []
    for name, m in mirrors.build_mirrors(spark, root).items():
        dead = m.where(F.col("_deleted"))
        parts.append(
            dead.agg(
                F.lit(name).alias("src_table"),
                F.count(F.lit(1)).alias("tombstones"),
                F.min("_synced_at").alias("oldest_synced_at"),
                F.max("_synced_at").alias("newest_synced_at"),
                F.count(F.when(F.col("_synced_at") < ntz_lit(cutoff), 1)).alias("older_than_7d"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("tombstones") > 0)


# -- analytics over the live mirrors ---------------------------------------


def sold_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Live item rows whose order is live and neither canceled nor unavailable."""
    # A NULL status is not exactly one of the unsold statuses, so it counts as sold.
    unsold = F.coalesce(F.col("order_status").isin(UNSOLD_STATUSES), F.lit(False))
    sold_orders = live_rows(orders).where(~unsold).select(
        "order_id", "order_purchase_timestamp"
    )
    return live_rows(items).select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").join(
        sold_orders, "order_id"
    )


def _sold(spark: SparkSession, root: str, *also: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Sold lines, and the mirrors they come from with those of the tables named."""
    m = {t: mirrors.build_mirror(spark, root, t) for t in ("orders", "order_items", *also)}
    return sold_lines(m["order_items"], m["orders"]), m


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and freight per purchase day from the live mirrors."""
    lines, _ = _sold(spark, root)
    return lines.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(18,2)").alias("freight"),
    )


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category with its English name."""
    lines, m = _sold(spark, root, "products", "product_category_name_translation")
    products = live_rows(m["products"]).select("product_id", "product_category_name")
    categories = live_rows(m["product_category_name_translation"]).select(
        "product_category_name", F.col("product_category_name_english").alias("category_english")
    )
    with_cat = lines.join(products, "product_id", "left").join(categories, "product_category_name", "left")
    return with_cat.groupBy("product_category_name", "category_english").agg(
        F.sum("price").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def seller_revenue_rank(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top sellers by sold revenue, ties sharing a rank."""
    lines, m = _sold(spark, root, "sellers")
    per_seller = (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("price").cast("decimal(18,2)").alias("revenue"),
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    # One row per seller; checkpointed so the top-k threshold and the result
    # do not both rebuild the mirrors.
    top = top_k_with_ties(per_seller.checkpoint(), "revenue", k)
    sellers = live_rows(m["sellers"]).where(F.col("seller_id").isNotNull()).select("seller_id", "seller_state")
    return top.join(sellers, "seller_id", "left").select("seller_id", "seller_state", "revenue", "items", "orders", "rnk")


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """People with more than one live order, across their customer ids."""
    orders = live_rows(mirrors.build_mirror(spark, root, "orders"))
    customers = live_rows(mirrors.build_mirror(spark, root, "customers"))
    joined = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return (
        joined.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("customer_id").alias("customer_ids"),
            F.count(F.lit(1)).alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .where(F.col("orders") >= 2)
    )


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Live items and payments whose order is tombstoned or missing in the mirror."""
    orders = mirrors.build_mirror(spark, root, "orders")
    order_state = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max((~F.col("_deleted")).cast("int")).alias("_live"))
    )
    parts = []
    for table, seq in (("order_items", "order_item_id"), ("order_payments", "payment_sequential")):
        children = live_rows(mirrors.build_mirror(spark, root, table))
        j = children.join(order_state, "order_id", "left")
        parts.append(
            j.where(F.col("_live").isNull() | (F.col("_live") == 0)).select(
                F.lit(table).alias("table_name"),
                F.concat_ws("|", F.col("order_id"), F.col(seq).cast("string")).alias("row_key"),
                F.when(F.col("_live") == 0, "order_deleted").otherwise("order_missing").alias("reason"),
            )
        )
    return parts[0].unionByName(parts[1])


def _hours(later: str, earlier: str):
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(3_600_000_000.0)


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Delivery speed per purchase month for delivered live orders."""
    orders = live_rows(mirrors.mirror_orders(spark, root)).where(F.col("order_status") == "delivered")
    delivered = F.col("order_delivered_customer_date")
    return orders.groupBy(F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(_hours("order_approved_at", "order_purchase_timestamp")).alias("avg_approval_hours"),
        F.avg(_hours("order_delivered_carrier_date", "order_approved_at") / 24).alias("avg_carrier_days"),
        F.avg(_hours("order_delivered_customer_date", "order_delivered_carrier_date") / 24).alias("avg_delivery_days"),
        (
            F.try_divide(F.count(F.when(delivered <= F.col("order_estimated_delivery_date"), 1)), F.count(delivered))
        ).alias("on_time_share"),
    )


# -- landing zone health ----------------------------------------------------


def change_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each landed change file with its table, arrival time and row count."""
    landed = read_landed(spark, root)
    return landed.groupBy("file_path").agg(
        path_schema(F.first("file_path")).alias("schema_name"),
        path_table(F.first("file_path")).alias("src_table"),
        F.min("landed_at").alias("landed_at"),
        F.count_distinct("row_index").alias("row_count"),
    ).select("file_path", "schema_name", "src_table", "landed_at", "row_count")


def select_tables(spark: SparkSession, root: str, schema: str = "ecommerce", table_like: str = "%") -> DataFrame:
    """Landed rows of one schema whose table folder matches a LIKE pattern."""
    landed = read_landed(spark, root)
    return landed.where((path_schema("file_path") == F.lit(schema)) & path_table("file_path").like(table_like))


def _positions(spark: SparkSession, root: str, image: bool = False) -> DataFrame:
    """Landed positions of the capture schema, each once, with table and op.

    Row images are read and shuffled only on request.
    """
    landed = read_landed(spark, root).where(F.col("file_path").startswith(f"raw/{mirrors.CAPTURE_SCHEMA}/"))
    return distinct_positions(landed if image else landed.drop("row_image")).select(
        path_table("file_path").alias("src_table"),
        F.coalesce(F.col("Op"), F.lit("I")).alias("op"),
        "file_path",
        "row_index",
        "landed_at",
        "dms_commit_ts",
        *(["row_image"] if image else []),
    )


def change_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Change volume per source table and landing hour."""
    return _hourly(_positions(spark, root))


def _hourly(pos: DataFrame) -> DataFrame:
    return pos.groupBy("src_table", window_start("landed_at", 60).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("op") == "D", 1)).alias("deletes")
    )


def change_volume_anomalies(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    """Hours whose change volume is far above the table's normal hourly volume."""
    hourly = _hourly(_positions(spark, root))
    span = hourly.groupBy("src_table").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    # One row per hour of each table's span; bounded by the time span, not the data.
    grid = span.select(
        "src_table", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    full = grid.join(hourly, ["src_table", "hour_start"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    stats = full.groupBy("src_table").agg(
        F.avg("events").alias("mean"), F.stddev_pop("events").alias("stddev")
    )
    return (
        full.join(stats, "src_table")
        .where(F.col("events") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
        .select("src_table", "hour_start", F.col("events").cast("bigint").alias("events"), "mean", "stddev")
    )


def commit_time_quarantine_rows(landed: DataFrame) -> DataFrame:
    """Landed positions whose commit time is missing or unparsable."""
    pos = distinct_positions(landed)
    ts = F.col("dms_commit_ts")
    missing = ts.isNull() | (ts == F.lit(""))
    return pos.where(missing | commit_time(ts).isNull()).select(
        "file_path", "row_index", "dms_commit_ts", F.when(missing, "missing").otherwise("unparsable").alias("reason")
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Image keys and tables the mirrors do not know, with counts and first arrival."""
    pos = _positions(spark, root, image=True)
    keys = pos.select("src_table", "landed_at", F.explode(F.json_object_keys("row_image")).alias("column_name"))
    known = spark.createDataFrame(
        [(t, c) for t, s in SHOP_SPECS.items() for c in s.column_names], "src_table string, column_name string"
    )
    return (
        keys.join(F.broadcast(known), ["src_table", "column_name"], "left_anti")
        .groupBy("src_table", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed_at"))
    )


def duplicate_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes written more than once into different landed positions."""
    pos = distinct_positions(read_landed(spark, root)).withColumn("src_table", path_table("file_path"))
    change = [F.col("src_table"), F.col("Op"), F.col("dms_commit_ts"), F.col("row_image")]
    grouped = pos.groupBy(*change).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("file_path", "row_index")).alias("_first")
    )
    return grouped.where(F.col("copies") >= 2).select(
        "src_table", F.col("_first.file_path").alias("first_file"), F.col("_first.row_index").alias("first_row"), "copies"
    )


def replication_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Approximate p50/p95/p99 of commit-to-landing lag per source table."""
    pos = _positions(spark, root).withColumn("commit_ts", commit_time("dms_commit_ts"))
    lag = F.timestamp_diff("MICROSECOND", F.col("commit_ts"), F.col("landed_at")) / F.lit(1_000_000.0)
    lags = pos.where(F.col("commit_ts").isNotNull()).select("src_table", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("src_table").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("lag").alias("max_lag")).select(
        "src_table", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_lag"
    )


def distinct_keys_changed_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys changed per table and landing day (HyperLogLog++).

    Tables without a known key count as one NULL key a day.
    """
    keyless = _positions(spark, root).where(~F.col("src_table").isin(list(SHOP_SPECS)))
    ch = keyed_changes(read_landed(spark, root)).select("src_table", "landed_at", "row_key").unionByName(
        keyless.select("src_table", "landed_at", F.lit(None).cast("string").alias("row_key"))
    )
    # NULL keys count as one value; the marker cannot be a key text.
    key = F.coalesce(F.col("row_key"), F.lit("\u0000"))
    return ch.groupBy("src_table", F.to_date("landed_at").alias("landed_date")).agg(
        F.approx_count_distinct(key, rsd).alias("keys_changed")
    )


# -- key history -------------------------------------------------------------


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return keyed_changes(read_landed(spark, root), mirrors.CAPTURE_SCHEMA, mirrors.BATCH_MINUTES)


def key_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per source key, how often and when it changed, split by operation."""
    ch = _changes(spark, root)
    return ch.groupBy("src_table", "row_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op") == "I", 1)).alias("inserts"),
        F.count(F.when(F.col("op") == "U", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "D", 1)).alias("deletes"),
        F.min("commit_ts").alias("first_commit_ts"),
        F.max("commit_ts").alias("last_commit_ts"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _key_counts(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root).groupBy("src_table", "row_key").agg(F.count(F.lit(1)).alias("events"))


def hot_keys_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequently changed keys across the mirrored tables, exact, ties sharing a rank."""
    # Stored, so that the threshold and the result do not both count all changes.
    return top_k_with_ties(_key_counts(spark, root).checkpoint(), "events", k).select("src_table", "row_key", "events", "rnk")


def hot_keys_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all change events, with their counts."""
    from tidewater.operators.heavy import heavy_hitters

    return heavy_hitters(_changes(spark, root).select("src_table", "row_key"), ["src_table", "row_key"], share)


def _history(spark: SparkSession, root: str) -> DataFrame:
    winners = key_batch_winners(_changes(spark, root))
    return applied_history(winners, snapshot_keys(read_snapshots(spark, root)))


def merge_batch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and table: events, winners, inserts, updates, tombstones, ignored deletes, revivals."""
    events = _changes(spark, root).groupBy("batch_time", "src_table").agg(F.count(F.lit(1)).alias("events"))
    h = _history(spark, root)
    d = F.col("op") == "D"
    p = F.col("present")
    stats = h.groupBy("batch_time", "src_table").agg(
        F.count(F.lit(1)).alias("winners"),
        F.count(F.when(~d & ~p, 1)).alias("inserted"),
        F.count(F.when(~d & p, 1)).alias("updated"),
        F.count(F.when(d & p, 1)).alias("tombstoned"),
        F.count(F.when(d & ~p, 1)).alias("ignored_deletes"),
        F.count(F.when(~d & p & F.col("deleted_before"), 1)).alias("revived"),
    )
    return events.join(stats, ["batch_time", "src_table"]).select(
        "batch_time", "src_table", "events", "winners", "inserted", "updated", "tombstoned", "ignored_deletes", "revived"
    )


def merge_cost_by_batch(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per batch and mirror: keys touched, rows changed, rows written and rows held afterwards.

    A merge writes every bucket that holds a changed row, so the rows written are
    those of these buckets after the batch.  Sums over time run per bucket and
    per table, over at most one row for each batch.
    """
    snapshots = snapshot_keys(read_snapshots(spark, root))
    sizes = {r["src_table"]: r["count"] for r in snapshots.groupBy("src_table").count().collect()}
    bucket = None
    for table in SHOP_SPECS:
        number = bucket_of(F.to_json(F.split("row_key", "[|]")), buckets_for(sizes.get(table, 0), rows_per_bucket))
        cond = F.col("src_table") == F.lit(table)
        bucket = F.when(cond, number) if bucket is None else bucket.when(cond, number)
    start = snapshots.groupBy("src_table", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("start"))
    merged = _history(spark, root).groupBy("src_table", bucket.alias("bucket"), "batch_time").agg(
        F.count(F.lit(1)).alias("touched_keys"),
        F.count(F.when(F.col("applied"), 1)).alias("changed_rows"),
        F.count(F.when((F.col("op") != "D") & ~F.col("present"), 1)).alias("inserted"),
    )
    held = F.coalesce("start", F.lit(0)) + F.sum("inserted").over(Window.partitionBy("src_table", "bucket").orderBy("batch_time"))
    written = merged.join(start, ["src_table", "bucket"], "left").withColumn("written", F.when(F.col("changed_rows") > 0, held).otherwise(0))
    batches = written.groupBy("batch_time", "src_table").agg(
        *[F.sum(c).alias(c) for c in ("touched_keys", "changed_rows", "inserted")], F.sum("written").alias("rows_rewritten")
    )
    whole = start.groupBy("src_table").agg(F.sum("start").alias("start"))
    rows = F.coalesce("start", F.lit(0)) + F.sum("inserted").over(Window.partitionBy("src_table").orderBy("batch_time"))
    return batches.join(whole, "src_table", "left").select(
        "batch_time", "src_table", "touched_keys", "changed_rows", "rows_rewritten", rows.alias("mirror_rows")
    )


def revived_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys tombstoned by the merge that later came back to life."""
    h = _history(spark, root).where(F.col("row_key").isNotNull())
    d = F.col("op") == "D"
    revived = ~d & F.col("present") & F.col("deleted_before")
    per_key = h.groupBy("src_table", "row_key").agg(
        F.count(F.when(d & F.col("present"), 1)).alias("times_deleted"),
        F.count(F.when(revived, 1)).alias("times_revived"),
        F.max(F.when(revived, F.col("batch_time"))).alias("last_revived_at"),
        F.max(F.when(F.col("applied"), F.struct("batch_time", "op"))).alias("_last"),
    )
    return per_key.where(F.col("times_revived") > 0).select(
        "src_table", "row_key", "times_deleted", "times_revived", "last_revived_at",
        F.coalesce(F.col("_last.op") == "D", F.lit(False)).alias("final_deleted"),
    )


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes applied after a newer change of the same key, which they overwrite."""
    ch = _changes(spark, root).where(F.col("row_key").isNotNull() & F.col("commit_ts").isNotNull())
    # Reduce to one row per key and batch before the per-key window.
    per_batch = ch.groupBy("src_table", "row_key", "batch_time").agg(F.max("commit_ts").alias("_bmax"))
    earlier = Window.partitionBy("src_table", "row_key").orderBy("batch_time").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select("src_table", "row_key", "batch_time", F.max("_bmax").over(earlier).alias("newer_commit_ts"))
    return (
        ch.join(prior, ["src_table", "row_key", "batch_time"])
        .where(F.col("newer_commit_ts") > F.col("commit_ts"))
        .select("src_table", "row_key", "src_file", "src_row", "batch_time", "commit_ts", "newer_commit_ts")
    )


def raw_log_winners(spark: SparkSession, root: str) -> DataFrame:
    """The events that decide the mirrors.

    Per key, the winner of the last batch that touched it and, if that is a
    delete, the last one before it that is not, as the tombstone has its values.
    NULL keys match no mirror row, so each of their winners adds one unless it is
    a delete.
    """
    event = F.struct("batch_time", "op", "src_file", "src_row")
    winners = key_batch_winners(_changes(spark, root))
    keyed = winners.where(F.col("row_key").isNotNull()).groupBy("src_table", "row_key").agg(
        F.max(event).alias("last"), F.max(F.when(F.col("op") != "D", event)).alias("values")
    )
    kept = keyed.select("src_table", "row_key", F.explode(F.array_distinct(F.array("last", F.when(F.col("last.op") == "D", F.col("values")).otherwise(F.col("last"))))).alias("_w"))
    loose = winners.where(F.col("row_key").isNull() & (F.col("op") != "D")).select("src_table", "row_key", event.alias("_w"))
    return kept.where("_w is not null").unionByName(loose).select(
        "src_table", "row_key", F.col("_w.op").alias("op"), F.col("_w.src_file").alias("src_file"),
        F.col("_w.src_row").alias("src_row"), F.col("_w.batch_time").alias("loaded_at"),
    )


# -- scheduler history -------------------------------------------------------


def recent_runs(runs: DataFrame, names: tuple[str, ...] = ("LOAD_CHANGES", "MERGE_MIRROR"), limit: int = 20) -> DataFrame:
    """The newest runs that are of the named tasks; the limit applies before the name filter.

    ``runs`` is a scheduler's history or the job's own log (``schedule.RunLog``).
    """
    newest_first = [F.col("scheduled_time").desc(), F.col("run_id").desc()]
    newest = runs.orderBy(*newest_first).limit(limit).where(F.col("name").isin(list(names)))
    return newest.select("run_id", "name", "state", "scheduled_time", "error_message").orderBy(*newest_first)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Recent load and merge runs, newest first."""
    return recent_runs(read_task_runs(spark, root))


def incidents(runs: DataFrame) -> DataFrame:
    """Outages of each task, from its first failed run to its next success.

    A failed run belongs to the outage that the next success ends, so the number
    of successes before a run names its outage.  They are counted within days,
    which split a task's history over many tasks of the cluster, and summed over
    the days before.
    """
    task = ["database_name", "name"]
    order = ["scheduled_time", "attempt_number", "run_id"]
    ended = runs.where(F.col("state").isin("FAILED", "SUCCEEDED")).withColumn("_day", F.to_date("scheduled_time"))
    success = (F.col("state") == "SUCCEEDED").cast("long")
    earlier = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = ended.groupBy(*task, "_day").agg(F.sum(success).alias("_n"))
    before = days.select(*task, "_day", earlier(Window.partitionBy(*task).orderBy("_day")).alias("_before"))
    within = ended.withColumn("_n", success).withColumn("_in_day", earlier(Window.partitionBy(*task, "_day").orderBy(*order)))
    placed = within.join(before, [*task, "_day"]).withColumn("_outage", F.col("_before") + F.col("_in_day"))
    at = F.struct(*order)
    failed = placed.where(F.col("state") == "FAILED").groupBy(*task, "_outage").agg(
        F.min(at).alias("_first"), F.count(F.lit(1)).alias("failed_runs"), F.max_by(F.struct("error_message"), at).alias("_last")
    )
    recovered = placed.where(F.col("state") == "SUCCEEDED").select(*task, "_outage", F.col("run_id").alias("recovered_run_id"), F.col("completed_time").alias("recovered_at"))
    return failed.join(recovered, [*task, "_outage"], "left").select(
        *task, F.col("_first.run_id").alias("first_run_id"), F.col("_first.scheduled_time").alias("started_at"), "failed_runs",
        F.col("_last.error_message").alias("last_error_message"), "recovered_run_id", "recovered_at",
    )


def task_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Outages of the scheduled tasks, open ones without a recovery."""
    return incidents(read_task_runs(spark, root))


def task_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per task and state, retries and the most frequent error code."""
    runs = read_task_runs(spark, root)
    base = runs.groupBy("name", "state").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("scheduled_time").alias("last_scheduled_time"),
        F.count(F.when(F.col("attempt_number") > 1, 1)).alias("retried"),
    )
    codes = (
        runs.where(F.col("error_code").isNotNull())
        .groupBy("name", "state", "error_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("name", "state")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("error_code").alias("code"))).alias("_top"))
    )
    return base.join(codes, ["name", "state"], "left").select(
        "name", "state", "runs", "last_scheduled_time", "retried", F.col("_top.code").alias("top_error_code")
    )


def task_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Approximate median and p95 run time per task, with exact count and maximum."""
    runs = read_task_runs(spark, root).where(F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull())
    secs = F.timestamp_diff("MICROSECOND", F.col("query_start_time"), F.col("completed_time")) / F.lit(1_000_000.0)
    d = runs.select("name", secs.alias("s"))
    q = F.percentile_approx("s", [0.5, 0.95], accuracy)
    return d.groupBy("name").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"), F.max("s").alias("max_seconds")).select(
        "name", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "max_seconds"
    )


# -- health of the merge --------------------------------------------------------


def quarantine_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per table and landing day: rows with an unreadable commit time, and how many
    of them won their batch (the merge ranks them as newest)."""
    ch = _changes(spark, root)
    bad = ch.where(F.col("commit_ts").isNull())
    winners = key_batch_winners(ch).where(F.col("commit_ts").isNull()).select("src_file", "src_row", F.lit(1).alias("_won"))
    return (
        bad.join(winners, ["src_file", "src_row"], "left")
        .groupBy("src_table", F.to_date("landed_at").alias("landed_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("_won").alias("winning_rows"))
    )
