"""Stored mirrors: buckets, expiry, repair, the run log, rows put aside and the wide table that follows them."""

import datetime as dt
import re
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidewater.operators.decode import decode_errors
from tidewater.operators.merge import live_rows
from tidewater.plans import erasure, mart, mirrors, repair, schedule, sync, widen
from tidewater.session import new_work_dir
from tidewater.sources import fs
from tidewater.sources.shop import read_landed, read_snapshots
from tidewater.specs import SHOP_SPECS

END = dt.datetime(2025, 7, 1)
at = lambda text: F.lit(text).cast("timestamp_ntz")


def landed_row(spark, table, key, when, op="U", **image):
    """One made-up change file with one row."""
    row = (f"raw/ecommerce/{table}/{key}-{when:%Y%m%d%H%M}.parquet", 0, when, op, f"{when:%Y-%m-%d %H:%M:%S}.000000", json.dumps(image))
    return spark.createDataFrame([row], "file_path string, row_index bigint, landed_at timestamp_ntz, Op string, dms_commit_ts string, row_image string")


@pytest.fixture(scope="module")
def sf(sf0001):
    return sf0001


@pytest.fixture(scope="module")
def full(spark, sf):
    """A store with every landed change merged."""
    store = sync.open_store(spark, sf, "upkeep")
    store.sync(read_landed(spark, sf))
    return store


def test_a_change_of_one_key_writes_one_bucket(spark, sf):
    store = sync.open_store(spark, sf, "one_key")
    key = store.mirror("customers").first()["customer_id"]
    before = store.version("customers")
    store.sync(landed_row(spark, "customers", key, dt.datetime(2025, 5, 2), customer_id=key, customer_city="Here"))
    after = store.version("customers")
    assert len(after["files"][after["version"]]) == 1 and len(after["files"][before["version"]]) == before["buckets"] - 1
    assert store.mirror("customers").where("customer_city = 'Here'").count() == 1
    assert store.mirror("customers").count() == store.rows("customers") == read_snapshots(spark, sf)["customers"].count()
    assert store.version("orders") == store.version("orders", store.manifest()["versions"]["orders"][0]["version"])
    # Deleting a key that is not there changes no row, so there is no new version.
    store.sync(landed_row(spark, "customers", "none", dt.datetime(2025, 5, 3), op="D", customer_id="none"))
    assert store.version("customers") == after and store.manifest()["last_batch"] == "2025-05-03T00:10:00"


def test_buckets_split_as_a_table_grows(spark, sf):
    store = sync.MirrorStore(spark, new_work_dir(spark, "growing"), rows_per_bucket=4)
    store.initialise(read_snapshots(spark, sf), mirrors.CAPTURE_START)
    store.rows_per_bucket = 2
    store.sync(read_landed(spark, sf))
    assert store.bucket_count("customers") > 8
    for table in SHOP_SPECS:
        assert spark_rows(store.mirror(table)) == spark_rows(mirrors.build_mirror(spark, sf, table)), table


def test_expired_versions_go_and_others_read_as_published(spark, sf):
    store = sync.open_store(spark, sf, "expiry")
    store.ingest(read_landed(spark, sf))
    contents = {}
    for time in (dt.datetime(2025, 5, 20), dt.datetime(2025, 6, 10), dt.datetime(2025, 6, 28), END):
        store.merge_pending(time, time)
        contents |= {(t, store.version(t)["version"]): spark_rows(store.mirror(t)) for t in SHOP_SPECS}
    removed = store.expire(END - dt.timedelta(days=7))
    left = {(v["table"], v["version"]) for v in store.versions()}
    assert removed["orders"] and all((t, v) not in left for t, own in removed.items() for v in own)
    assert {(t, store.version(t)["version"]) for t in SHOP_SPECS} <= left
    for table, version in left & contents.keys():
        assert spark_rows(store.read(table, store.version(table, version))) == contents[table, version]
    used = {(t, f, b) for t, v in left for f, own in store.version(t, v)["files"].items() for b in own}
    for table in SHOP_SPECS:
        for folder in (n for n in fs.list_names(spark, f"{store.base}/mirrors/{table}") if not n.endswith(".json")):
            found = {int(n.split("=")[1]) for n in fs.list_names(spark, f"{store.base}/mirrors/{table}/{folder}") if n.startswith("bucket=")}
            assert {(table, folder, b) for b in found} <= used
    assert store.expire(END - dt.timedelta(days=7)) == {}


def test_versions_of_earlier_runs_are_listed_not_deleted(spark, sf):
    first = sync.open_store(spark, sf, "earlier_run")
    later = sync.MirrorStore(spark, first.base)
    later.sync(read_landed(spark, sf))
    old = first.version("orders", first.manifest()["versions"]["orders"][0]["version"])
    assert later.expire(dt.datetime.max)["orders"] == {old["version"]}
    assert first.read("orders", old).count() == sum(old["rows"].values())
    listed = fs.list_names(spark, f"{first.base}/expired")
    assert any(old["version"] in p for p in json.loads(fs.read_text(spark, f"{first.base}/expired/{listed[0]}")))


def test_runs_are_logged_and_a_failed_merge_is_caught_up(spark, sf, full, monkeypatch):
    store, landed = sync.open_store(spark, sf, "runs"), read_landed(spark, sf)
    times = [dt.datetime(2025, 5, 16), dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 16), END, END + dt.timedelta(minutes=10)]
    before = None
    for i, time in enumerate(times):
        with monkeypatch.context() as m:
            if i == 1:
                before = store.manifest()

                def stop(*_):
                    raise RuntimeError("stopped before publishing")

                m.setattr(sync.MirrorStore, "publish", stop)
            schedule.scheduled_run(store, landed, time)
        if i == 1:
            assert store.manifest() == before
    log = schedule.RunLog(spark, store.base).runs()
    got = {(r["scheduled_time"], r["name"]): r for r in log.collect()}
    assert [got[t, "MERGE_MIRROR"]["state"] for t in times] == ["SUCCEEDED", "FAILED", "SUCCEEDED", "SUCCEEDED", "SKIPPED"]
    assert got[times[1], "MERGE_MIRROR"]["error_message"] == "stopped before publishing"
    for task in ("LOAD_CHANGES", "MERGE_MIRROR"):
        assert sum(got[t, task]["raw_rows"] for t in times) == store.read_log().count()
    for table in SHOP_SPECS:  # times of merges and tombstones are those of one run
        assert spark_rows(store.mirror(table)) == spark_rows(full.mirror(table)), table
    from tidewater.plans.reports import recent_runs

    assert recent_runs(log, limit=2).count() == 2
    assert schedule.RunLog(spark, store.base).runs(since=dt.date(2025, 7, 1)).count() == 4


def test_an_unfinished_window_waits(spark, sf):
    store = sync.open_store(spark, sf, "window")
    new, gone = dt.datetime(2025, 5, 2, 0, 1), dt.datetime(2025, 5, 2, 0, 6)
    rows = landed_row(spark, "customers", "x", new, op="I", customer_id="x")
    store.sync(rows, upto=dt.datetime(2025, 5, 2, 0, 5))
    assert store.mirror("customers").where("customer_id = 'x'").count() == 0
    store.sync(rows.unionByName(landed_row(spark, "customers", "x", gone, op="D", customer_id="x")), upto=dt.datetime(2025, 5, 2, 0, 10))
    assert store.mirror("customers").where("customer_id = 'x'").count() == 0 and store.pending().count() == 0


def test_undecodable_rows_are_put_aside(spark, sf, full):
    store, when = sync.open_store(spark, sf, "aside"), dt.datetime(2025, 5, 5)
    bad = landed_row(spark, "order_payments", "p", when, order_id="p", payment_sequential=1, payment_value="n/a", payment_installments="x")
    huge = landed_row(spark, "products", "q", when, op="D", product_id="q", product_weight_g=10**12)
    store.ingest(read_landed(spark, sf).unionByName(bad).unionByName(huge))
    assert store.merge_pending(put_aside=True).failed_batch is None
    assert spark_rows(store.undecodable().select("src_table", "column", "value")) == [
        ("order_payments", "payment_installments", "x"), ("order_payments", "payment_value", "n/a"), ("products", "product_weight_g", "1000000000000"),
    ]
    for table in SHOP_SPECS:
        assert spark_rows(store.mirror(table)) == spark_rows(full.mirror(table)), table
    assert store.read_log().where("src_file like '%/p-%'").count() == 1


def test_filters_parse_a_payload_once(spark, capsys):
    text = F.col("id").cast("string")
    raw = spark.range(3).select(*[text.alias(c) for c in ("src_table", "payload", "src_file", "src_row")])
    for rows, parser in ((raw.where(~decode_errors(SHOP_SPECS)), "parseJson"), (sync.quarantined(raw).select("file_path"), "get_json_object")):
        rows.explain()
        assert capsys.readouterr().out.count(parser) == 1


def test_a_full_load_repairs_lost_changes(spark, sf, full):
    landed = read_landed(spark, sf)
    store = sync.open_store(spark, sf, "repair")
    store.sync(landed.where(~F.col("landed_at").between(at("2025-06-01"), at("2025-06-20"))))
    before = {t: spark_rows(store.mirror(t)) for t in SHOP_SPECS}
    source = {t: live_rows(m).drop("_synced_at", "_deleted") for t, m in full.mirrors().items()}
    kept = store.mirror("customers").join(source["customers"], "customer_id", "left_semi").agg(F.min("customer_id")).first()[0]
    source["customers"] = source["customers"].where(F.col("customer_id") != kept)  # deleted at the source, which no change file told
    done = repair.resync(store, source, END)
    actions = {r["action"] for r in done.select("action").distinct().collect()}
    assert {"inserted", "overwritten", "tombstoned"} <= actions
    repaired = {(r["src_table"], r["row_key"]) for r in done.collect()}
    for table, spec in SHOP_SPECS.items():
        keyed = " and ".join(f"{k} is not null" for k in spec.key)
        now = store.mirror(table)
        assert spark_rows(live_rows(now).where(keyed).drop("_synced_at", "_deleted")) == spark_rows(source[table].where(keyed)), table
        width = len(spec.key)
        untouched = [r for r in before[table] if (table, "|".join(map(str, r[:width]))) not in repaired]
        assert set(map(str, untouched)) <= set(map(str, spark_rows(now))), table
    seq = store.manifest()["seq"]
    assert repair.resync(store, source, END).count() == 0 and store.manifest()["seq"] == seq


def test_the_wide_table_refreshed_merge_by_merge_equals_one_built_at_the_end(spark, sf, full):
    table = mart.order_line_mart(spark, sf)
    assert table.columns == mart.ORDER_LINES.column_names
    assert spark_rows(table) == spark_rows(mart.order_lines(full.mirror("order_items"), full.mirrors()))


def test_only_affected_lines_are_worked_out_anew(spark, sf):
    store = sync.open_store(spark, sf, "mart_step")
    lines = mart.OrderLineMart(spark, f"{store.base}/marts")
    assert lines.refresh(store) == lines.lines().count() and lines.refresh(store) == 0
    items = read_snapshots(spark, sf)["order_items"].where("seller_id is not null")
    seller = items.groupBy("seller_id").count().orderBy("count", "seller_id").first()
    store.sync(landed_row(spark, "sellers", "s", dt.datetime(2025, 5, 2), seller_id=seller["seller_id"], seller_state="ZZ"))
    assert lines.refresh(store) == seller["count"]
    assert spark_rows(lines.lines()) == spark_rows(mart.order_lines(store.mirror("order_items"), store.mirrors()))
    assert lines.lines().where("seller_state = 'ZZ'").count() > 0


def test_many_changes_work_out_every_line(spark, sf):
    store = sync.open_store(spark, sf, "mart_whole")
    lines = mart.OrderLineMart(spark, f"{store.base}/marts")
    lines.refresh(store)
    store.sync(read_landed(spark, sf))
    assert lines.refresh(store) == lines.lines().count()
    assert spark_rows(lines.lines()) == spark_rows(mart.order_lines(store.mirror("order_items"), store.mirrors()))


def test_only_copied_positions_are_shuffled_to_load(spark, monkeypatch):
    days = [dt.datetime(2025, 5, d) for d in (2, 3, 4)]
    one, two, three = (landed_row(spark, "customers", f"c{d.day}", d, customer_id=f"c{d.day}") for d in days)
    shuffled, distinct = [], sync.distinct_positions
    monkeypatch.setattr(sync, "distinct_positions", lambda rows: shuffled.append(rows.count()) or distinct(rows))
    store = sync.MirrorStore(spark, new_work_dir(spark, "copies"))
    assert store.ingest(one.union(three).union(three)) == 2 and shuffled == [2]
    assert store.ingest(one.union(three)) == 0
    assert store.ingest(one.union(two).union(three)) == 1  # landed before a row that comes again
    assert store.ingest(one.union(landed_row(spark, "customers", "c5", dt.datetime(2025, 5, 5), customer_id="c5"))) == 1
    assert store.read_log().count() == 4 and shuffled == [2]


def test_rows_stay_in_place_however_small_a_broadcast_may_be(spark):
    day = dt.datetime(2025, 5, 2)
    row, other = (landed_row(spark, "customers", k, day, customer_id=k) for k in ("c1", "c2"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = sync.MirrorStore(spark, new_work_dir(spark, "copies"))
        once = store._positions_once(row.union(row).union(other), store.stage())
        assert once.count() == 2
        assert "SortMergeJoin" not in once._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_features_of_orders_are_worked_out_once(spark, sf):
    from tidewater.plans import models

    files = models._stored_features(spark, sf).inputFiles()
    assert files and all("order_features" in f for f in files)


def test_only_rows_on_the_list_are_shuffled_to_erase(spark):
    rows = spark.range(1000).selectExpr("if(id % 2 = 0, 'orders', 'customers') as src_table", "if(id = 5, null, sha2(string(id div 2), 256)) as digest", "id")
    erased = rows.where("id in (4, 7)").select("src_table", "digest")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a list too long to be broadcast whole
    try:
        kept, gone = sync.held_against(rows, erased), sync.held_against(rows, erased, keep=False)
        assert {r["id"] for r in gone.collect()} == {4, 7}
        assert {r["id"] for r in kept.collect()} == {*range(1000)} - {4, 7}
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"BroadcastHashJoin \[_id.*LeftAnti", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_erased_people_stay_erased(spark, sf):
    store, landed = sync.open_store(spark, sf, "erasure"), read_landed(spark, sf)
    store.ingest(landed)
    store.merge_pending(dt.datetime(2025, 6, 10))
    store.merge_pending()
    log = store.read_log().select("src_table", "payload", "src_file", "src_row", "loaded_at")
    ids = erasure.persons_ids(store, read_snapshots(spark, sf), F.col("customer_unique_id").endswith("0")).collect()
    known = {t: {r["id"] for r in ids if r["src_table"] == t} for t in sync.ERASED_BY}
    assert known["customers"] and known["orders"] == known["order_reviews"]
    hit = lambda row: row[sync.ERASED_BY[row["src_table"]]] in known[row["src_table"]] if row["src_table"] in known else False
    logged = [r.asDict() | json.loads(r["payload"]) for r in log.collect()]
    count = lambda table: len([r for r in spark_rows(store.mirror(table)) if r[0] in known[table]])
    mirrored = {t: count(t) for t in known if t in SHOP_SPECS}
    kept = {t: [r for r in spark_rows(store.mirror(t)) if r[0] not in known.get(t, ())] for t in SHOP_SPECS}
    old_files = [p for p in store.read_log().inputFiles()]

    ids = spark.createDataFrame([tuple(r) for r in ids], "src_table string, id string")
    removed = {(r["store"], r["src_table"]): r["rows_removed"] for r in erasure.erase(store, ids).collect()}
    lost = {t: sum(hit(r) for r in logged if r["src_table"] == t) for t in known}
    assert removed == {("raw_log", t): n for t, n in lost.items() if n} | {("mirror", t): n for t, n in mirrored.items() if n}

    def clean(of):
        assert of.read_log().count() == len(logged) - sum(lost.values())
        assert not any(hit(r.asDict() | json.loads(r["payload"])) for r in of.read_log().collect())
        for table in SHOP_SPECS:
            assert spark_rows(of.mirror(table)) == kept[table], table
            for v in of.manifest()["versions"][table]:
                version = of.version(table, v["version"])
                rows = of.read(table, version).collect()
                assert len(rows) == sum(version["rows"].values()) and not [r for r in rows if r[0] in known.get(table, ())]

    clean(store)
    assert not any(fs.exists(spark, p) for p in old_files)
    assert store.ingest(landed) == 0  # rows of erased keys come again, and are held back
    again = sync.MirrorStore(spark, store.base)
    again.sync(landed)
    clean(again)
    person = next(iter(known["customers"]))
    again.sync(landed_row(spark, "customers", person, dt.datetime(2025, 7, 5), op="I", customer_id=person))
    clean(again)


def test_added_columns_are_filled_from_the_last_image_and_stay_current(spark, sf, full):
    store = sync.open_store(spark, sf, "widen")
    when = [dt.datetime(2025, 5, d) for d in (2, 3, 4)]
    key = store.mirror("sellers").where("seller_id is not null").agg(F.min("seller_id")).first()[0]
    made_up = [
        landed_row(spark, "sellers", key, when[0], seller_id=key, rating={"stars": 4, "by": None}),
        landed_row(spark, "sellers", key, when[1], op="D", seller_id=key, rating="of the delete"),
        landed_row(spark, "sellers", "had", when[0], seller_id="had", rating=" as is "),
        landed_row(spark, "sellers", "had", when[1], seller_id="had", seller_city="x"),
        landed_row(spark, "sellers", "none", when[1], seller_id=None, rating=1),
        landed_row(spark, "sellers", "none", when[2], seller_id=None, rating=2),
    ]
    landed = read_landed(spark, sf)
    for row in made_up:
        landed = landed.unionByName(row)
    store.sync(landed)
    before = {t: spark_rows(store.mirror(t)) for t in SHOP_SPECS}
    added = widen.unknown_keys(store)
    assert added["sellers"] == ["rating"] and set(added) <= {"sellers", "orders"}
    widen.add_columns(store, added)
    got = {r["seller_id"]: r["rating"] for r in store.mirror("sellers").where("seller_id is not null").collect()}
    assert json.loads(got.pop(key)) == {"stars": 4, "by": None} and set(got.values()) == {None}
    loose = store.mirror("sellers").where("seller_id is null and rating is not null")
    assert {(r["_synced_at"], r["rating"]) for r in loose.collect()} == {(when[1] + dt.timedelta(minutes=10), "1"), (when[2] + dt.timedelta(minutes=10), "2")}
    for table in SHOP_SPECS:
        assert spark_rows(store.mirror(table).drop(*added.get(table, []))) == before[table], table
    later = sync.MirrorStore(spark, store.base)
    later.sync(landed_row(spark, "sellers", "had", dt.datetime(2025, 7, 5), seller_id="had", rating="new"))
    assert [r["rating"] for r in later.mirror("sellers").where("seller_id = 'had'").collect()] == ["new"]
    assert widen.unknown_keys(later) == {}
