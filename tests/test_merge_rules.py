"""The soft-delete merge rules, case by case, on rows built here.

Each case lists events per batch as (op, status, commit time).  The merge is
run once over all batches and once batch by batch; both must agree with the
expected mirror row.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.decode import decode_payload, route_by_table
from tidewater.operators.envelope import raw_envelope
from tidewater.operators.latest import latest_per_key
from tidewater.operators.merge import create_mirror, fold_events, merge_folded, merge_winners
from tidewater.specs import SHOP_SPECS

ORDERS = SHOP_SPECS["orders"]
ITEMS = SHOP_SPECS["order_items"]
LANDED = "file_path string, row_index bigint, landed_at timestamp_ntz, Op string, dms_commit_ts string, row_image string"
T0 = dt.datetime(2025, 5, 1, 0, 0, 0)


def _ts(minute):
    if minute is None:
        return None
    if isinstance(minute, str):
        return minute
    return (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S.%f")


def landed_rows(spark, batches, table="orders", key="o1", image=None):
    rows = []
    for b, events in enumerate(batches):
        for i, (op, status, commit) in enumerate(events):
            img = image(status) if image else {"order_id": key, "customer_id": "c1", "order_status": status}
            path = f"raw/ecommerce/{table}/2025/05/01/b{b:03d}-{i:03d}.parquet"
            rows.append((path, 0, T0 + dt.timedelta(minutes=10 * b + 1), op, _ts(commit), json.dumps(img)))
    return spark.createDataFrame(rows, LANDED)


def merged(spark, landed, spec=ORDERS, per_batch=False):
    events = decode_payload(route_by_table(raw_envelope(landed), spec.name), spec)
    winners = latest_per_key(events, spec.key)
    mirror = create_mirror(spark, spec)
    if not per_batch:
        return merge_winners(mirror, winners, spec)
    for (b,) in sorted(winners.select("loaded_at").distinct().collect()):
        mirror = merge_winners(mirror, winners.where(F.col("loaded_at") == F.lit(b)), spec)
        mirror = spark.createDataFrame(mirror.collect(), mirror.schema)
    return mirror


CASES = [
    ("insert", [[("I", "a", 1)]], [("a", False)]),
    ("update without insert", [[("U", "a", 1)]], [("a", False)]),
    ("missing op is insert", [[(None, "a", 1)]], [("a", False)]),
    ("out of order in a batch", [[("U", "b", 2), ("I", "a", 1)]], [("b", False)]),
    ("update to null", [[("I", "a", 1)], [("U", None, 2)]], [(None, False)]),
    ("delete keeps old values", [[("I", "a", 1)], [("D", "x", 2)]], [("a", True)]),
    ("delete of unknown key", [[("D", "a", 1)]], []),
    ("insert and delete together", [[("I", "a", 1), ("D", "a", 2)]], []),
    ("update and delete together", [[("I", "a", 1)], [("U", "b", 2), ("D", "b", 3)]], [("a", True)]),
    ("revival", [[("I", "a", 1)], [("D", "a", 2)], [("I", "b", 3)]], [("b", False)]),
    ("repeated delete", [[("I", "a", 1)], [("D", "a", 2)], [("D", "a", 2)]], [("a", True)]),
    ("late old event wins", [[("U", "b", 2)], [("U", "a", 1)]], [("a", False)]),
    ("tied commit time, later row wins", [[("U", "a", 1), ("U", "b", 1)]], [("b", False)]),
    ("unparsable commit time counts as newest", [[("U", "a", "junk"), ("U", "b", 2)]], [("a", False)]),
    ("missing commit time counts as newest", [[("U", "a", None), ("U", "b", 2)]], [("a", False)]),
    ("delete of unknown key then insert", [[("D", "a", 1)], [("I", "b", 2)]], [("b", False)]),
]


@pytest.mark.parametrize("per_batch", [False, True])
@pytest.mark.parametrize("name,batches,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_rule(spark, name, batches, expected, per_batch):
    out = merged(spark, landed_rows(spark, batches), per_batch=per_batch)
    got = [(r["order_status"], r["_deleted"]) for r in out.collect()]
    assert got == expected


def test_synced_at_is_last_batch_even_for_repeated_delete(spark):
    out = merged(spark, landed_rows(spark, [[("I", "a", 1)], [("D", "a", 2)], [("D", "a", 2)]])).collect()
    assert out[0]["_synced_at"] == dt.datetime(2025, 5, 1, 0, 30)


def test_null_key_inserts_one_row_per_batch(spark):
    def image(status):
        return {"order_id": None, "customer_id": "c1", "order_status": status}

    landed = landed_rows(spark, [[("I", "a", 1)], [("I", "b", 2)], [("D", "c", 3)]], image=image)
    for per_batch in (False, True):
        got = sorted((r["order_status"], r["_deleted"]) for r in merged(spark, landed, per_batch=per_batch).collect())
        assert got == [("a", False), ("b", False)]


def test_composite_key_needs_both_parts(spark):
    def line(n):
        def image(status):
            return {"order_id": "o1", "order_item_id": n, "product_id": status, "price": 1.5, "freight_value": 0}

        return image

    first = landed_rows(spark, [[("I", "p1", 1)]], table="order_items", image=line(1))
    second = landed_rows(spark, [[("I", "p2", 1)], [("D", "p2", 2)]], table="order_items", image=line(2))
    out = merged(spark, first.unionByName(second.withColumn("file_path", F.concat(F.col("file_path"), F.lit("x")))), ITEMS)
    got = sorted((r["order_item_id"], r["product_id"], r["_deleted"], str(r["price"])) for r in out.collect())
    assert got == [(1, "p1", False, "1.50"), (2, "p2", True, "1.50")]


def test_bad_time_becomes_null_but_bad_number_fails(spark):
    def bad_time(status):
        return {"order_id": "o1", "order_status": status, "order_approved_at": "junk"}

    out = merged(spark, landed_rows(spark, [[("I", "a", 1)]], image=bad_time)).collect()
    assert out[0]["order_approved_at"] is None

    def bad_number(status):
        return {"order_id": "o1", "order_item_id": 1, "price": "x"}

    landed = landed_rows(spark, [[("I", "a", 1)]], table="order_items", image=bad_number)
    with pytest.raises(Exception):
        merged(spark, landed, ITEMS).collect()


def test_merge_plan_reduces_before_the_shuffle(spark):
    landed = landed_rows(spark, [[("I", "a", 1), ("U", "b", 2)]])
    events = decode_payload(route_by_table(raw_envelope(landed), "orders"), ORDERS)
    plan = latest_per_key(events, ORDERS.key)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_broadcast_merge_equals_shuffled_merge(spark, sf001):
    from tests.compare import spark_rows
    from tidewater.operators.merge import mirror_from_snapshot
    from tidewater.plans import mirrors
    from tidewater.sources.shop import read_snapshot

    for table in ("orders", "sellers", "order_items"):
        spec = SHOP_SPECS[table]
        events = mirrors.table_events(mirrors.mirror_log(spark, sf001), table)
        winners = latest_per_key(events, spec.key)
        start = mirror_from_snapshot(read_snapshot(spark, sf001, table), spec, T0)
        shuffled = merge_winners(start, winners, spec)
        broadcast = merge_winners(start, winners, spec, broadcast_pending=True)
        assert spark_rows(broadcast) == spark_rows(shuffled)
        plan = broadcast._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "FullOuter" not in plan


@pytest.mark.parametrize("null_keys", [False, True])
def test_folding_all_events_at_once_equals_folding_winners(spark, null_keys):
    from tests.compare import spark_rows

    rng = random.Random(5)
    rows = []
    for i in range(600):
        key = rng.choice([None, *range(60)]) if null_keys else rng.randrange(60)
        image = {"order_id": None if key is None else f"o{key}", "customer_id": "c", "order_status": f"s{i}"}
        landed_at = T0 + dt.timedelta(minutes=rng.randrange(60))
        rows.append((f"raw/ecommerce/orders/{i % 50}.parquet", i, landed_at, rng.choice("IUUD"), _ts(rng.choice([None, *range(9)])), json.dumps(image)))
    events = decode_payload(route_by_table(raw_envelope(spark.createDataFrame(rows, LANDED)), "orders"), ORDERS)
    start = [(f"o{k}", "c", "old", *[None] * 4, None, T0, k % 2 == 0) for k in range(0, 90, 3)]
    mirror = spark.createDataFrame(start, create_mirror(spark, ORDERS).schema)
    expected = spark_rows(merge_winners(mirror, latest_per_key(events, ORDERS.key), ORDERS))
    for deletes in (sum(r[3] == "D" for r in rows), None):
        folded = fold_events(events, ORDERS, deletes, null_keys)
        assert spark_rows(merge_folded(mirror, folded, ORDERS)) == expected
        assert spark_rows(merge_folded(mirror, folded, ORDERS, broadcast_pending=True)) == expected
