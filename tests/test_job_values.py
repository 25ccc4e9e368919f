"""Values of jobs that no SQL states, against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidewater.functions import ntz_lit
from tidewater.operators import mutate, split
from tidewater.operators.merge import live_rows
from tidewater.plans import mirrors, models, replay, reports, schedule, source_ops, sync
from tidewater.session import new_work_dir
from tidewater.sources.change_files import change_file_scan, landed_from_files, list_change_files
from tidewater.sources.shop import read_landed, read_snapshots, read_task_runs
from tidewater.specs import SHOP_SPECS


@pytest.fixture(scope="module")
def demo(spark, sf001):
    """Live demo orders, newest first."""
    orders = [r.asDict() for r in live_rows(mirrors.mirror_orders(spark, sf001)).collect() if r["order_id"].startswith("demo")]
    return sorted(orders, key=lambda r: (r["order_purchase_timestamp"] is None, -(r["order_purchase_timestamp"] or dt.datetime.min).timestamp(), r["order_id"]))


def test_demo_orders(spark, sf001, demo):
    assert [tuple(r) for r in source_ops.newest_demo_order(spark, sf001).collect()] == [(r["order_id"], r["order_purchase_timestamp"]) for r in demo[:1]]
    now, expected = dt.datetime(2025, 7, 1), []
    for r in demo:
        open_ = r["order_status"] not in (None, "delivered")
        dates = (now, now) if open_ else (r["order_delivered_carrier_date"], r["order_delivered_customer_date"])
        expected.append((r["order_id"], "delivered" if open_ else r["order_status"], *dates, open_))
    assert sorted(tuple(r) for r in source_ops.demo_order_deliver(spark, sf001).collect()) == sorted(expected)
    gone = {r["order_id"] for r in demo[:1]}
    rows = {(t, "|".join(str(r[k]) for k in SHOP_SPECS[t].key)) for t in ("orders", "order_items", "order_payments")
            for r in live_rows(mirrors.build_mirror(spark, sf001, t)).collect() if r["order_id"] in gone}
    assert {tuple(r) for r in source_ops.demo_order_delete(spark, sf001).collect()} == rows


def test_update_where_leaves_null_and_other_rows(spark):
    rows = [("a", "new", 1), ("b", None, 2), ("c", "done", 3)]
    table = spark.createDataFrame(rows, "id string, status string, n int")
    got, _ = mutate.update_where(table, F.col("status") != "done", {"status": F.lit("done"), "n": F.lit(None).cast("int")})
    assert spark_rows(got.select("id", "status", "n", "changed")) == [("a", "done", None, True), ("b", None, 2, False), ("c", "done", 3, False)]


def test_task_durations(spark, sf001):
    own = defaultdict(list)
    for r in read_task_runs(spark, sf001).collect():
        if r["query_start_time"] and r["completed_time"]:
            own[r["name"]].append((r["completed_time"] - r["query_start_time"]).total_seconds())
    got = {r["name"]: r for r in reports.task_duration_quantiles(spark, sf001).collect()}
    assert got.keys() == own.keys()
    for name, seconds in own.items():
        seconds.sort()
        at = lambda q: seconds[min(len(seconds) - 1, max(0, round(q * (len(seconds) - 1))))]
        assert got[name]["runs"] == len(seconds) and got[name]["max_seconds"] == pytest.approx(seconds[-1])
        for column, q in (("p50", 0.5), ("p95", 0.95)):
            assert at(q - 0.01) - 1e-6 <= got[name][column] <= at(q + 0.01) + 1e-6


def _loaded(tables: dict) -> dict[str, int]:
    """Rows that an initial load takes of each table."""
    orders = sorted(tables["orders"].collect(), key=lambda r: (r["order_purchase_timestamp"] is None, r["order_purchase_timestamp"] or dt.datetime.min, r["order_id"]))
    first = {r["order_id"] for r in orders[: len(orders) * 70 // 100]}
    children = {t: sum(r["order_id"] in first for r in tables[t].collect()) for t in ("order_items", "order_payments")}
    return {t: tables[t].count() for t in SHOP_SPECS} | children | {"orders": len(first)}


def test_loads(spark, sf001):
    tables = read_snapshots(spark, sf001)
    assert {r["table_name"]: r["rows"] for r in replay.initial_load(spark, sf001).collect()} == _loaded(tables)
    sample = {r["order_id"] for r in split.sample_exact(tables["orders"], 100, ["order_id"], 42).collect()}
    small = {t: df for t, df in tables.items()}
    for t in ("orders", "order_items", "order_payments"):
        small[t] = tables[t].where(F.col("order_id").isin(list(sample)))
    used = {c: {r[c] for r in small[t].select(c).collect()} for t, c in (("orders", "customer_id"), ("order_items", "product_id"), ("order_items", "seller_id"))}
    for t, c in (("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id")):
        small[t] = tables[t].where(F.col(c).isin([v for v in used[c] if v]))
    assert {r["table_name"]: r["rows"] for r in replay.practice_subset_load(spark, sf001, n=100).collect()} == _loaded(small)


def test_a_reload_has_the_rows_of_a_load(spark, sf001):
    assert spark_rows(sync.raw_reload(spark, sf001)) == spark_rows(sync.raw_ingest(spark, sf001))


def test_freshness_of_published_mirrors(spark, sf001):
    last = dt.datetime(2025, 6, 28)
    newest = defaultdict(lambda: dt.datetime.min)
    for r in read_landed(spark, sf001).where("file_path like 'raw/ecommerce/%'").select("file_path", "landed_at").collect():
        table = r["file_path"].split("/")[2]
        newest[table] = max(newest[table], r["landed_at"])
    store = sync.open_store(spark, sf001, "freshness")
    schedule.scheduled_run(store, read_landed(spark, sf001), last)
    merged = dt.datetime.fromisoformat(store.manifest()["last_batch"])
    got = {r["src_table"]: r["behind_seconds"] for r in schedule.mirror_freshness(spark, sf001, last).collect()}
    assert got == {t: pytest.approx(max(0.0, (newest[t] - merged).total_seconds())) if t in newest else 0.0 for t in SHOP_SPECS}
    assert got["orders"] > 0
    store.merge_pending()
    store.sync(read_landed(spark, sf001))
    assert schedule.freshness(store, read_landed(spark, sf001)).agg(F.max("behind_seconds")).first()[0] == 0


def test_times_in_images_keep_microseconds(spark):
    landing = f"{new_work_dir(spark, 'microseconds')}/landing"
    rows = spark.createDataFrame([("a",)], "order_id string").select(
        "order_id", ntz_lit(dt.datetime(2025, 5, 1, 1, 2, 3, 456789)).alias("at"), ntz_lit(dt.datetime(2025, 5, 1)).alias("day"), F.lit("I").alias("Op"), F.lit(None).cast("string").alias("dms_commit_ts"))
    rows.write.parquet(f"{landing}/ecommerce/orders")
    image = '{"order_id":"a","at":"2025-05-01 01:02:03.456789","day":"2025-05-01 00:00:00"}'
    assert [r["row_image"] for r in change_file_scan(spark, landing).collect()] == [image]
    files = [r["path"] for r in list_change_files(spark, landing).collect()]
    assert [r["row_image"] for r in landed_from_files(spark, landing, files).collect()] == [image]


def test_expected_delivery_is_the_mean_of_the_route(spark, sf001):
    features = [r.asDict() for r in models.order_features(models._live(spark, sf001)).collect()]
    routes, sellers, every = defaultdict(list), defaultdict(list), []
    for r in features:
        if r["transit_days"] is not None and r["transit_days"] >= 0:
            every.append(r["transit_days"])
            if r["seller_state"]:
                sellers[r["seller_state"]].append(r["transit_days"])
                if r["customer_state"]:
                    routes[r["seller_state"], r["customer_state"]].append(r["transit_days"])
    expected = {}
    for r in features:
        if r["order_delivered_carrier_date"] and not r["order_delivered_customer_date"]:
            known = routes.get((r["seller_state"], r["customer_state"])) or sellers.get(r["seller_state"]) or every
            expected[r["order_id"]] = pytest.approx(sum(known) / len(known))
    got = {r["order_id"]: r["expected_days"] for r in models.delivery_time_model(spark, sf001).collect()}
    assert got == expected and len(got) > 0


def test_late_orders_are_told_from_those_in_time(spark):
    # Made-up orders: those handed over after more than five days arrive late.
    rows = [(5.0 + i % 3, 0.1, i % 11 * 1.0, 1, 10.0, 2.0, "AB"[i % 2], "C", float(i % 11 > 5)) for i in range(600)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'n_items' else 'double'}" for c in models.NUMERIC) + ", seller_state string, customer_state string, label double")
    scored = models.late_delivery_estimator().fit(table.where("promised_days < 7")).transform(table.where("promised_days = 7"))
    assert scored.where("prediction = label").count() > 0.95 * scored.count() > 0
