"""Properties of the jobs: round trips, idempotence, stream equals batch,
and the error bounds of the approximate reports."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidewater.operators import capture, heavy, mutate, relations, split
from tidewater.operators.decode import decode_payload
from tidewater.operators.latest import latest_per_key
from tidewater.operators.merge import live_rows, merge_winners, mirror_from_snapshot
from tidewater.plans import mirrors, replay, reports, seeds, source_ops, sync
from tidewater.sources import change_files
from tidewater.sources.connector import connector_events
from tidewater.sources.seed import conform, csv_scan, csv_sink
from tidewater.sources.shop import read_connector_messages, read_landed, read_snapshot, read_snapshots
from tidewater.specs import SHOP_SPECS
from tidewater.streaming import jobs as streams

ORDERS = SHOP_SPECS["orders"]


def test_capture_changes_round_trip(spark, sf001):
    old = read_snapshot(spark, sf001, "orders")
    new = live_rows(mirrors.mirror_orders(spark, sf001)).where(F.col("order_id").isNotNull()).select(*ORDERS.column_names)
    changes = capture.capture_changes(old, new, ORDERS, dt.datetime(2025, 7, 1))
    events = changes.withColumnsRenamed({"Op": "op"}).withColumn("loaded_at", F.lit(dt.datetime(2025, 7, 1)).cast("timestamp_ntz"))
    merged = merge_winners(mirror_from_snapshot(old, ORDERS, dt.datetime(2025, 5, 1)), events, ORDERS)
    assert spark_rows(live_rows(merged).select(*ORDERS.column_names)) == spark_rows(new)


def test_global_rank_equals_window_row_number(spark, sf001):
    orders = read_snapshot(spark, sf001, "orders")
    ours = split.global_rank(orders, split.purchase_order(), "r").select("order_id", "r")
    w = Window.orderBy(*split.purchase_order())
    plain = orders.select("order_id", F.row_number().over(w).alias("r"))
    assert spark_rows(ours) == spark_rows(plain)


def test_insert_if_absent_is_idempotent(spark, sf001):
    orders = read_snapshot(spark, sf001, "orders")
    target = orders.where(F.col("order_id") < "8")
    rows = orders.withColumn("_seq", F.lit(1)).unionByName(orders.withColumn("_seq", F.lit(2)).withColumn("order_status", F.lit("changed")))
    once = mutate.insert_if_absent(target, rows, ["order_id"], [F.col("_seq")])
    twice = mutate.insert_if_absent(once, rows, ["order_id"], [F.col("_seq")])
    assert once.count() == orders.count()
    assert once.where(F.col("order_status") == "changed").count() == 0
    assert spark_rows(once) == spark_rows(twice)


def test_cascade_delete_leaves_no_orphans(spark, sf001):
    tables = read_snapshots(spark, sf001)
    keys = source_ops.latest_orders_keys(tables["orders"], 100)
    remaining, removed = mutate.cascade_delete(tables, SHOP_SPECS, "orders", keys)
    assert removed["orders"].count() == 100
    before = relations.check_constraints(tables, SHOP_SPECS).where(F.col("rule") == "orphan")
    after = relations.check_constraints(remaining, SHOP_SPECS).where(F.col("rule") == "orphan")
    assert after.count() <= before.count()
    for child in ("order_items", "order_payments"):
        assert remaining[child].join(keys, "order_id", "left_semi").count() == 0


def test_sync_job_equals_lazy_mirrors_and_reruns_add_nothing(spark, sf001):
    store = sync.open_store(spark, sf001, "test_sync")
    first = store.sync(read_landed(spark, sf001))
    assert first.loaded_rows > 0 and first.failed_batch is None
    published = spark_rows(reports.mirror_counts(store.mirrors()))
    assert published == spark_rows(reports.mirror_table_counts(spark, sf001))
    seq = store.manifest()["seq"]
    again = store.sync(read_landed(spark, sf001))
    assert again.loaded_rows == 0 and store.manifest()["seq"] == seq
    for name in SHOP_SPECS:
        assert spark_rows(store.mirror(name)) == spark_rows(mirrors.build_mirror(spark, sf001, name))


def test_stream_equals_batch(spark, sf001):
    assert spark_rows(streams.mirror_sync_stream(spark, sf001)) == spark_rows(reports.mirror_table_counts(spark, sf001))
    assert spark_rows(streams.incremental_ingest_stream(spark, sf001)) == spark_rows(mirrors.raw_log(spark, sf001))
    assert spark_rows(streams.live_status_counts_stream(spark, sf001)) == spark_rows(reports.live_status_counts(spark, sf001))
    delivered = streams.change_stream_delivery(spark, sf001)
    assert delivered.count() == delivered.select("src_file", "src_row").distinct().count() == mirrors.raw_log(spark, sf001).count()


def test_windowed_stream_counts_every_parsable_row(spark, sf001):
    got = streams.change_volume_windows_stream(spark, sf001)
    raw = mirrors.raw_log(spark, sf001)
    parsable = decode_payload(raw, SHOP_SPECS["customers"], keep=[]).where(F.col("commit_ts").isNotNull()).count()
    assert got.agg(F.sum("events")).first()[0] == parsable


def test_connector_mirror_merges_per_message_window(spark, sf001):
    out = streams.connector_mirror_stream(spark, sf001)
    ev = connector_events(read_connector_messages(spark, sf001)).where(F.col("src_table") == "orders")
    keys = ev.select(F.get_json_object("payload", "$.order_id").alias("order_id")).distinct()
    assert out.select("order_id").distinct().count() == out.count()
    assert out.join(keys, "order_id", "left_anti").count() == 0


@pytest.mark.parametrize("odd, parts", [("plain, with a comma", True), ('a "quoted" word', True), ("two\nlines", False), ("a\rreturn", False)])
def test_seed_csv_is_read_in_parts_if_no_value_spans_lines(spark, tmp_path, odd, parts):
    rows = [(str(i), odd if i % 50 == 7 else f" Value {i} ", None if i % 3 else "x") for i in range(2000)]
    csv_sink(spark.createDataFrame(rows, "id string, text string, more string"), f"{tmp_path}/seed")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        back = csv_scan(spark, f"{tmp_path}/seed")
        assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == rows
        assert (back.rdd.getNumPartitions() > 1) == parts
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_seed_csv_round_trips(spark, sf001):
    back = seeds.seed_csv_write(spark, sf001)
    orders = read_snapshot(spark, sf001, "orders")
    text = orders.select(
        *[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if t == "timestamp_ntz" else F.col(c) for c, t in ORDERS.columns]
    )
    assert spark_rows(back) == spark_rows(text)


def test_conform_restores_products(spark, sf001):
    p = read_snapshot(spark, sf001, "products")
    spec = SHOP_SPECS["products"]
    text = p.select(
        *[F.coalesce(F.when(F.col(c).isNotNull(), F.format_string("%d.0", F.col(c))), F.lit("")).alias(c) if t == "int" else F.col(c) for c, t in spec.columns]
    ).drop("product_width_cm").withColumn("extra_column", F.lit("x"))
    assert spark_rows(conform(text, spec)) == spark_rows(p.withColumn("product_width_cm", F.lit(None).cast("int")))


def test_bundles_read_back_as_source_rows(spark, sf001):
    orders = read_snapshot(spark, sf001, "orders")
    got = replay.bundle_scan_query(spark, sf001)
    ranked, cut = split.chronological_split(orders)
    expected = split.assign_batches(ranked, cut).where(F.col("batch_id") == 3).select(*ORDERS.column_names)
    assert spark_rows(got) == spark_rows(expected)


def test_backfill_equals_set_based_history(spark, sf001):
    orders = read_snapshot(spark, sf001, "orders")
    final = replay.replay_backfill_to_end(spark, sf001)
    ranked, cut = split.chronological_split(orders)
    batched = split.assign_batches(ranked, cut)
    last = batched.agg(F.max("batch_id")).first()[0]
    open_ = split.initial_state(batched.where(F.col("batch_id") == last)).select(*ORDERS.column_names)
    closed = orders.join(batched.where(F.col("batch_id") == last).select("order_id"), "order_id", "left_anti")
    assert spark_rows(final) == spark_rows(closed.unionByName(open_))
    history = replay.replay_history_changes(spark, sf001)
    assert history.where("op = 'U'").count() == batched.where(F.col("batch_id") < last).count()


def test_change_files_round_trip(spark, sf001):
    back = change_files.change_file_write(spark, sf001)
    landed = read_landed(spark, sf001)
    assert back.count() == landed.count()
    norm = F.to_json(F.parse_json("row_image"))
    got = back.select("src_table", "op", "dms_commit_ts", norm.alias("img"))
    exp = landed.select(
        F.regexp_extract("file_path", r"^raw/[^/]+/([^/]+)/", 1).alias("src_table"), F.col("Op").alias("op"), "dms_commit_ts",
        F.to_json(F.parse_json("row_image")).alias("img"),
    )
    # Images compare as JSON values: numbers by value, null-valued keys as absent.
    def canon(df):
        members = F.map_filter(F.from_json("img", "map<string,string>"), lambda k, v: v.isNotNull())
        return df.select("src_table", "op", "dms_commit_ts", F.to_json(members).alias("img"))

    assert spark_rows(canon(got)) == spark_rows(canon(exp))


def test_sample_is_exact_and_repeatable(spark, sf001):
    a = source_ops.sample_orders_exact(spark, sf001)
    b = source_ops.sample_orders_exact(spark, sf001)
    assert a.count() == 1000 == a.select("order_id").distinct().count()
    assert spark_rows(a) == spark_rows(b)
    small = split.sample_exact(read_snapshot(spark, sf001, "orders").limit(10), 1000, ["order_id"])
    assert small.count() == 10


def _exact_counts(spark, root):
    return reports.key_change_history(spark, root).select("src_table", "row_key", "events")


def test_heavy_hitter_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in _exact_counts(spark, sf001).collect()}
    n = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in reports.hot_keys_approx(spark, sf001).collect()}
    for k, v in exact.items():
        if v >= 0.01 * n:
            assert k in got
        if v < 0.005 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n


def test_heavy_hitters_spread_over_partitions(spark):
    rows = [("hot" if i % 50 == 0 else f"k{i}",) for i in range(20_000)]
    got = heavy.heavy_hitters(spark.createDataFrame(rows, "k string").repartition(7), ["k"], share=0.02)
    assert [tuple(r) for r in got.collect()] == [("hot", 400)]
    assert "MapInPandas" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_hot_keys_topk_ties(spark, sf001):
    top = reports.hot_keys_topk(spark, sf001).collect()
    exact = sorted((r[2] for r in _exact_counts(spark, sf001).collect()), reverse=True)
    for r in top:
        assert r["rnk"] == 1 + sum(1 for e in exact if e > r["events"])
        assert r["rnk"] <= 10
    assert len(top) == sum(1 for e in exact if 1 + sum(1 for x in exact if x > e) <= 10)


def test_distinct_keys_within_bounds(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in reports.distinct_keys_changed_approx(spark, sf001).collect()}
    ch = reports._changes(spark, sf001)
    exact = ch.groupBy("src_table", F.to_date("landed_at").alias("d")).agg(
        F.count_distinct(F.coalesce("row_key", F.lit("\u0000"))).alias("n")
    )
    for r in exact.collect():
        a = approx[(r[0], r[1])]
        assert abs(a - r[2]) <= max(2 if r[2] < 40 else 0, 0.05 * r[2])


def _exact_quantile_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, int((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, int((q + 0.01) * n))]
    return lo <= got <= hi


def test_lag_quantiles_within_rank_error(spark, sf001):
    out = {r["src_table"]: r for r in reports.replication_lag_quantiles(spark, sf001).collect()}
    pos = reports._positions(spark, sf001).withColumn("c", F.expr("1"))
    from tidewater.functions import commit_time, seconds_between

    lags = pos.withColumn("ct", commit_time("dms_commit_ts")).where(F.col("ct").isNotNull()).select(
        "src_table", seconds_between("landed_at", "ct").alias("lag")
    )
    by_table = {}
    for r in lags.collect():
        by_table.setdefault(r[0], []).append(r[1])
    for t, vals in by_table.items():
        row = out[t]
        assert row["rows"] == len(vals) and row["max_lag"] == pytest.approx(max(vals))
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _exact_quantile_ok(vals, q, row[name])


def test_chronological_split_plan_has_no_single_partition_window(spark, sf001):
    ranked, _ = split.chronological_split(read_snapshot(spark, sf001, "orders"))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # The sorted rows are stored and read back; only the per-partition counts
    # (one row per partition, read without any other column) pass through a single task.
    assert "global_rank" in plan and "ReadSchema: struct<_pid:int>" in plan


def test_latest_per_key_keeps_one_row_per_batch_and_key(spark, sf001):
    events = mirrors.table_events(mirrors.raw_log(spark, sf001), "orders")
    w = latest_per_key(events, ["order_id"])
    assert w.count() == w.select("order_id", "loaded_at").distinct().count()


def test_merging_the_compacted_log_gives_the_mirrors(spark, sf0001):
    kept = sync.raw_log_compaction(spark, sf0001).selectExpr("src_file as file_path", "src_row as row_index")
    store = sync.open_store(spark, sf0001, "compacted")
    store.sync(read_landed(spark, sf0001).join(kept.distinct(), ["file_path", "row_index"], "left_semi"))
    for name in SHOP_SPECS:
        assert spark_rows(store.mirror(name)) == spark_rows(mirrors.build_mirror(spark, sf0001, name)), name


def test_load_without_ledger_entry_is_still_known(spark, sf001):
    from tidewater.sources import fs
    from tidewater.session import new_work_dir

    store = sync.MirrorStore(spark, new_work_dir(spark, "ledger_repair"))
    landed = read_landed(spark, sf001)
    first = landed.where(F.col("landed_at") < F.lit(dt.datetime(2025, 6, 1)).cast("timestamp_ntz"))
    store.ingest(first)
    # As if the job stopped after the load was renamed in, before its ledger entry.
    fs.rename(spark, f"{store.ledger_path}/load_id=0", f"{store.base}/_moved_ledger")
    assert store.ingest(first) == 0
    assert store.ingest(landed) > 0
    log = store.read_log()
    assert log.count() == log.select("src_file", "src_row").distinct().count() == mirrors.raw_log(spark, sf001).count()


def test_change_file_stream_loads_every_file_once(spark, sf0001):
    from tidewater.session import new_work_dir
    from tidewater.sources.change_files import change_file_sink

    work = new_work_dir(spark, "change_file_stream")
    landing = f"{work}/landing"
    landed = read_landed(spark, sf0001).where(F.col("file_path").startswith("raw/ecommerce/"))
    change_file_sink(spark, landed, landing)
    store = sync.MirrorStore(spark, f"{work}/store")
    streams.change_file_stream(spark, store, landing)
    streams.change_file_stream(spark, store, landing)  # restart: nothing new
    log = store.read_log()
    assert log.count() == landed.count()
    # Every file is new, so each written row is loaded once, with its op and image.
    table = F.regexp_extract("file_path", r"^raw/[^/]+/([^/]+)/", 1).alias("src_table")
    assert spark_rows(log.groupBy("src_table", "op").count()) == spark_rows(
        landed.groupBy(table, F.coalesce("Op", F.lit("I")).alias("op")).count()
    )
    # Written files hold every landed row, copies included, each at its own position.
    from tidewater.operators.envelope import raw_envelope

    def keys(df):
        return df.select("src_table", "op", F.get_json_object("payload", "$.order_id").alias("k"))

    assert spark_rows(keys(log)) == spark_rows(keys(raw_envelope(landed, positions_once=False)))


def test_quarantine_report(spark, sf001):
    changes = [r.asDict() for r in reports._changes(spark, sf001).collect()]
    best, rows, won = {}, Counter(), Counter()
    for r in changes:  # an unreadable commit time is the newest of its batch
        place = (r["src_table"], r["row_key"], r["batch_time"])
        best[place] = max(best.get(place, (False, dt.datetime.min, "", 0)), (r["commit_ts"] is None, r["commit_ts"] or dt.datetime.min, r["src_file"], r["src_row"]))
    for r in changes:
        if r["commit_ts"] is None:
            day = (r["src_table"], r["landed_at"].date())
            rows[day] += 1
            won[day] += best[r["src_table"], r["row_key"], r["batch_time"]][2:] == (r["src_file"], r["src_row"])
    got = {(r["src_table"], r["landed_date"]): (r["rows"], r["winning_rows"]) for r in reports.quarantine_by_table(spark, sf001).collect()}
    assert got == {day: (n, won[day]) for day, n in rows.items()} and sum(won.values()) > 0


def test_list_and_scan_change_files(spark, sf0001):
    from tidewater.session import new_work_dir
    from tidewater.sources.change_files import change_file_scan, change_file_sink, list_change_files

    landing = f"{new_work_dir(spark, 'list_change_files')}/landing"
    landed = read_landed(spark, sf0001)
    change_file_sink(spark, landed, landing)
    files = list_change_files(spark, landing)
    tables = {(r["schema_name"], r["src_table"]) for r in files.select("schema_name", "src_table").distinct().collect()}
    expected = {
        (r[0], r[1])
        for r in landed.select(
            F.regexp_extract("file_path", r"^raw/([^/]+)/", 1), F.regexp_extract("file_path", r"^raw/[^/]+/([^/]+)/", 1)
        ).distinct().collect()
    }
    assert tables == expected and files.where(F.col("length") <= 0).count() == 0
    only_orders = change_file_scan(spark, landing, pattern=r"/orders/")
    assert only_orders.select("src_table").distinct().collect()[0][0] == "orders"
    assert only_orders.count() == landed.where(F.col("file_path").startswith("raw/ecommerce/orders/")).count()


def test_replay_step_and_load_counts(spark, sf001):
    orders = read_snapshot(spark, sf001, "orders")
    ranked, cut = split.chronological_split(orders)
    batched = split.assign_batches(ranked, cut)
    got = replay.replay_apply_next_batch(spark, sf001)
    initial = ranked.where(F.col("is_initial")).select(*ORDERS.column_names)
    done = batched.where(F.col("batch_id") <= 2).select(*ORDERS.column_names)
    open_ = split.initial_state(batched.where(F.col("batch_id") == 3)).select(*ORDERS.column_names)
    assert spark_rows(got) == spark_rows(initial.unionByName(done).unionByName(open_))

    counts = {(r["batch_id"], r["table_name"], r["action"]): r["rows"] for r in replay.load_counts(spark, sf001).collect()}
    sizes = {r[0]: r[1] for r in batched.groupBy("batch_id").count().collect()}
    for b, n in sizes.items():
        assert counts[(b, "orders", "insert")] == n
        if b > 1:
            assert counts[(b, "orders", "update")] == sizes[b - 1]
    assert (1, "orders", "update") not in counts
    lines = read_snapshot(spark, sf001, "order_items").join(batched.select("order_id", "batch_id"), "order_id")
    for r in lines.groupBy("batch_id").count().collect():
        assert counts[(r[0], "order_items", "insert")] == r[1]


def test_two_runs_equal_one_and_read_only_new_loads(spark, sf001):
    landed = read_landed(spark, sf001)
    cut = F.lit(dt.datetime(2025, 6, 1)).cast("timestamp_ntz")
    store = sync.open_store(spark, sf001, "two_runs")
    store.sync(landed.where(F.col("landed_at") < cut))
    store.ingest(landed.where(F.col("landed_at") >= cut))
    pending_files = store.pending().inputFiles()
    assert pending_files and all("load_id=1" in f for f in pending_files)
    store.merge_pending()
    for name in SHOP_SPECS:
        assert spark_rows(store.mirror(name)) == spark_rows(mirrors.build_mirror(spark, sf001, name)), name
