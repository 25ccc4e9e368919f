"""Jobs that are stopped, run again, cut at any time or fed in parts give the result of one full run."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidewater.operators import split
from tidewater.plans import mirrors, reports, sync
from tidewater.sources.shop import read_landed
from tidewater.specs import SHOP_SPECS
from tidewater.streaming import jobs


def test_rank_over_many_partitions(spark):
    rows = spark.range(200_000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).alias("t"), "id", F.repeat(F.lit("x"), 50).alias("wide"), F.md5(F.col("id").cast("string")).alias("more"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = split.global_rank(rows, [F.col("t"), F.col("id")])
        assert ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 200_000, 1, 200_000)
        pairs = ranked.alias("a").join(ranked.alias("b"), F.expr("a.rank + 1 = b.rank")).where("struct(a.t, a.id) >= struct(b.t, b.id)")
        assert pairs.count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_that_land_in_a_merged_window_are_merged_next(spark, sf0001):
    landed = read_landed(spark, sf0001)
    micros = F.unix_micros(F.col("landed_at").cast("timestamp"))
    times = [r[0] for r in landed.select(micros).distinct().orderBy(micros).collect()]
    cut = next(b for a, b in zip(times[len(times) // 2 :], times[len(times) // 2 + 1 :]) if a // 600_000_000 == b // 600_000_000)
    store = sync.open_store(spark, sf0001, "late_rows")
    store.sync(landed.where(micros < cut))
    late = store.ingest(landed.where(micros >= cut))
    assert late > 0 and store.pending().count() == late
    store.merge_pending()
    assert store.pending().count() == 0
    live = lambda mirror: spark_rows(mirror.where("not _deleted").drop("_synced_at"))
    for name in SHOP_SPECS:
        assert live(store.mirror(name)) == live(mirrors.build_mirror(spark, sf0001, name)), name


@pytest.mark.parametrize("step", ["publish", "rename"])
def test_a_stopped_run_can_be_repeated(spark, sf0001, monkeypatch, step):
    store = sync.open_store(spark, sf0001, "stopped")
    landed = read_landed(spark, sf0001)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(*((sync.MirrorStore, "publish") if step == "publish" else (sync.fs, "rename")), stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.sync(landed)
    store.sync(landed)
    for name in SHOP_SPECS:
        assert spark_rows(store.mirror(name)) == spark_rows(mirrors.build_mirror(spark, sf0001, name)), name
    assert store.read_quarantine().count() == sync.quarantined(store.read_log()).count()


def test_streams_read_tables_of_part_files(spark, sf0001, tmp_path):
    for name in ("shop_customers", "shop_sellers", "shop_products", "category_names", "shop_orders", "order_lines", "payments"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/landed_changes.parquet").repartition(4).write.parquet(f"{tmp_path}/landed_changes.parquet")
    assert spark_rows(jobs.incremental_ingest_stream(spark, str(tmp_path))) == spark_rows(sync.raw_ingest(spark, sf0001))
    assert spark_rows(jobs.mirror_sync_stream(spark, str(tmp_path))) == spark_rows(sync.mirror_sync(spark, sf0001))


def test_small_part_files_are_loaded_together(spark, sf0001, tmp_path):
    read_landed(spark, sf0001).repartition(4).write.parquet(f"{tmp_path}/landed_changes.parquet")
    store = sync.MirrorStore(spark, f"{tmp_path}/store")
    jobs.ingest_stream(spark, store, str(tmp_path))
    assert store.load_ids() == [0]


def test_merges_store_nothing_but_mirrors(spark, sf0001):
    store = sync.open_store(spark, sf0001, "merge_only")
    store.ingest(read_landed(spark, sf0001))
    assert store.merge_pending().touched
    assert sync.fs.list_names(spark, f"{store.base}/_staging") == []


def test_event_counts_do_not_read_images(spark, sf0001):
    plan = reports.event_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "row_image" not in plan
