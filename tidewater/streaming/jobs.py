"""Structured Streaming forms of the load and merge jobs.

Every stream keeps its position in a checkpoint below the job's folder and
does its table work in ``foreachBatch`` with the batch functions, so the
streamed result equals the batch result.  Writes inside a batch are keyed by
the micro-batch id and renamed into place, so a batch replayed after a
failure is skipped instead of applied twice.

Merges run on 10-minute windows of landing time, whatever the trigger: a
window is merged once a row of a later window has arrived, and the last one
when the stream has drained.  ``row_number`` is not allowed on a streaming
DataFrame, so winners are chosen inside ``foreachBatch``; no watermark is
set, because late rows are never dropped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import commit_time, ntz_lit, window_end, window_start
from tidewater.operators.buckets import bucket_of, key_text
from tidewater.operators.envelope import RAW_COLUMNS, RAW_DDL
from tidewater.operators.latest import latest_per_key
from tidewater.operators.merge import live_rows
from tidewater.plans import mirrors as M
from tidewater.plans.reports import mirror_counts, status_counts
from tidewater.plans.sync import MergeFailed, MirrorStore, open_store
from tidewater.plans.versions import CODEC
from tidewater.sources import fs
from tidewater.sources.connector import MESSAGE_DDL, connector_events, connector_winner_order, decode_image
from tidewater.sources.shop import read_landed
from tidewater.specs import SHOP_SPECS

LANDED_DDL = "file_path string, row_index bigint, landed_at timestamp_ntz, Op string, dms_commit_ts string, row_image string"
MICRO_BATCH = 1 << 30  # bytes of files


def stream_table(spark: SparkSession, root: str, stem: str, ddl: str) -> DataFrame:
    """A table read as a file stream; new Parquet files are new input.

    The table is one file, or a folder of part files.  A micro-batch takes as many
    files as MICRO_BATCH holds, so that their number follows the data and not the files.
    """
    files = spark.readStream.format("parquet").schema(ddl).option("maxBytesPerTrigger", MICRO_BATCH)
    if fs.is_folder(spark, f"{root}/{stem}.parquet"):
        return files.option("pathGlobFilter", "*.parquet").load(f"{root}/{stem}.parquet")
    return files.option("pathGlobFilter", f"{stem}.parquet").load(root)


def run_available(
    stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None
):
    """Run ``fn`` on each micro-batch, restartable from ``checkpoint``.

    By default everything available is processed and the query stops; with
    ``every`` (such as ``"10 minutes"``) it keeps running on that
    processing-time trigger and the running query is returned.
    """
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if every is not None:
        return w.trigger(processingTime=every).start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _max_window_start(df: DataFrame, ts: str) -> dt.datetime | None:
    return df.agg(F.max(window_start(ts, M.BATCH_MINUTES)).alias("w")).first()["w"]


# -- raw log loading ------------------------------------------------------------


def ingest_stream(spark: SparkSession, store: MirrorStore, root: str) -> None:
    """Load newly landed rows into the store's raw log, one load per micro-batch."""

    def load(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, load_id=batch_id)

    run_available(stream_table(spark, root, "landed_changes", LANDED_DDL), load, f"{store.base}/checkpoints/ingest")


def incremental_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed load of landed change files into the raw log; a restart loads nothing twice."""
    from tidewater.session import new_work_dir

    store = MirrorStore(spark, new_work_dir(spark, "incremental_ingest_stream"))
    ingest_stream(spark, store, root)
    ingest_stream(spark, store, root)  # a restart from the checkpoint finds nothing new
    return store.read_log().select(*RAW_COLUMNS)


def change_file_stream(spark: SparkSession, store: MirrorStore, landing: str) -> None:
    """Load new Parquet change files under ``landing/<schema>/<table>/`` into the raw log.

    Only file paths are streamed (the binary content is never read), so one
    checkpoint covers every table, including tables and columns that appear
    later.  Each micro-batch reads its files per table folder and is loaded
    as one commit under its batch id.
    """
    from tidewater.sources.change_files import landed_from_files

    paths = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", 1000)
        .load(landing)
        .select("path")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        # One micro-batch of file names, bounded by maxFilesPerTrigger.
        names = [r["path"] for r in batch.collect()]
        if names:
            store.ingest(landed_from_files(spark, landing, names), load_id=batch_id)

    run_available(paths, load, f"{store.base}/checkpoints/change_files")


# -- delivery of raw rows to the merges -----------------------------------------

SECOND_LOAD_FROM = dt.datetime(2025, 6, 1, 0, 0, 0)


def deliver_stream(spark: SparkSession, store: MirrorStore, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand every raw-log row once to ``on_batch``, in load batches, across restarts."""
    raw = spark.readStream.format("parquet").schema(RAW_DDL + ", load_id int").load(store.log_path)
    run_available(raw, on_batch, f"{store.base}/checkpoints/deliver")


def change_stream_delivery(spark: SparkSession, root: str, split_at: dt.datetime = SECOND_LOAD_FROM) -> DataFrame:
    """Every raw row delivered exactly once to all seven merges.

    Rows landed before ``split_at`` are loaded first and the stream started;
    the rest are loaded afterwards and picked up by the restarted stream.
    """
    from tidewater.session import new_work_dir

    store = open_store(spark, root, "change_stream_delivery")
    delivered = f"{store.base}/delivered"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        target = f"{delivered}/batch_id={batch_id}"
        if fs.exists(spark, target):
            return
        result = store.merge_pending()  # all seven merges, over the rows of this delivery
        if result.failed_batch is not None:
            raise MergeFailed(result.failed_batch, result.error or "")
        stage = f"{store.base}/_staging/{uuid.uuid4().hex}"
        batch.select(*RAW_COLUMNS, F.col("loaded_at").alias("batch_time")).write.option("compression", CODEC).parquet(stage)
        fs.rename(spark, stage, target)

    landed = read_landed(spark, root)
    cut = ntz_lit(split_at)
    store.ingest(landed.where(F.col("landed_at") < cut))
    deliver_stream(spark, store, deliver)
    store.ingest(landed.where(F.col("landed_at") >= cut))
    deliver_stream(spark, store, deliver)
    return spark.read.parquet(delivered).drop("batch_id")


# -- streamed mirror sync -------------------------------------------------------


def sync_stream(
    spark: SparkSession,
    store: MirrorStore,
    root: str,
    on_publish: Callable[[MirrorStore], None] | None = None,
    every: str | None = None,
):
    """Stream landed rows into the raw log and merge every complete window.

    With ``every`` the query keeps running on a processing-time trigger (the
    scheduled job's interval), merges windows as they end and is returned.
    Otherwise it first loads all that is available, as part files need not come in
    the order of landing, and then merges every window at once.
    """

    def merge(upto: dt.datetime | None) -> None:
        before = store.manifest()["seq"]
        result = store.merge_pending(upto)
        if result.failed_batch is not None:
            raise MergeFailed(result.failed_batch, result.error or "")
        if on_publish is not None and store.manifest()["seq"] != before:
            on_publish(store)

    def step(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, load_id=batch_id)
        if every is None:
            return
        # Rows arrive in landing order, so windows ending before the newest
        # row's window started are complete; only this micro-batch is read.
        newest = _max_window_start(batch, "landed_at")
        if newest is not None:
            merge(newest)

    q = run_available(stream_table(spark, root, "landed_changes", LANDED_DDL), step, f"{store.base}/checkpoints/sync", every)
    if every is not None:
        return q
    merge(None)
    return q


def mirror_sync_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming form of the sync job; returns live and deleted rows per mirror."""
    store = open_store(spark, root, "mirror_sync_stream")
    sync_stream(spark, store, root)
    sync_stream(spark, store, root)  # restart: nothing new, nothing applied twice
    return mirror_counts(store.mirrors())


def live_status_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per status, rewritten after every published batch of the streamed merge."""
    store = open_store(spark, root, "live_status_counts_stream")
    counts = f"{store.base}/status_counts"

    def refresh(s: MirrorStore) -> None:
        version = f"{counts}/v{s.manifest()['seq']:012d}"
        if not fs.exists(spark, version):
            stage = f"{s.base}/_staging/{uuid.uuid4().hex}"
            status_counts(live_rows(s.mirror("orders"))).write.parquet(stage)
            fs.rename(spark, stage, version)

    sync_stream(spark, store, root, refresh)
    refresh(store)  # a run that stopped after publishing left no counts
    latest = [n for n in fs.list_names(spark, counts) if n.startswith("v")]
    return spark.read.parquet(f"{counts}/{latest[-1]}").orderBy(F.col("cnt").desc(), F.col("order_status").asc())


# -- windowed change volume -----------------------------------------------------


def change_volume_windows_stream(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Changes per table in 10-minute windows of commit time, kept up to date as late rows arrive.

    No watermark: every window stays open, so a late row still updates its
    window.  Each micro-batch's updated windows are merged into the result.
    """
    from tidewater.session import new_work_dir

    store = MirrorStore(spark, new_work_dir(spark, "change_volume_windows_stream"))
    store.ingest(read_landed(spark, root))
    result = f"{store.base}/windows"
    raw = spark.readStream.format("parquet").schema(RAW_DDL + ", load_id int").load(store.log_path)
    ts = commit_time(F.get_json_object("payload", "$.dms_commit_ts"))
    counts = (
        raw.withColumn("commit_ts", ts)
        .where(F.col("commit_ts").isNotNull())
        .groupBy("src_table", window_start("commit_ts", minutes).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def upsert(updated: DataFrame, batch_id: int) -> None:
        target = f"{result}/v{batch_id:012d}"
        if fs.exists(spark, target):
            return
        versions = [n for n in fs.list_names(spark, result) if n.startswith("v")]
        new = updated
        if versions:
            old = spark.read.parquet(f"{result}/{versions[-1]}")
            new = old.join(updated.select("src_table", "window_start"), ["src_table", "window_start"], "left_anti").unionByName(updated)
        stage = f"{store.base}/_staging/{uuid.uuid4().hex}"
        new.write.parquet(stage)
        fs.rename(spark, stage, target)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{store.base}/checkpoints/windows")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = [n for n in fs.list_names(spark, result) if n.startswith("v")]
    out = spark.read.parquet(f"{result}/{latest[-1]}")
    return out.select(
        "src_table", "window_start", window_end("window_start", minutes).alias("window_end"), "events"
    )


# -- connector mirror -------------------------------------------------------------


def connector_mirror_stream(spark: SparkSession, root: str) -> DataFrame:
    """Soft-delete mirror of the connector's orders topic, merged per 10-minute message-time window.

    Starts empty.  Redelivered messages are dropped, tombstones skipped; per
    window and key the greatest (commit time, partition, offset) wins.
    """
    from tidewater.session import new_work_dir

    spec = SHOP_SPECS["orders"]
    store = MirrorStore(spark, new_work_dir(spark, "connector_mirror_stream"), specs={"orders": spec})
    events_path = f"{store.base}/connector_events"

    def read_events() -> DataFrame | None:
        if not fs.list_names(spark, events_path):
            return None
        return spark.read.parquet(events_path)

    def merge(upto: dt.datetime | None) -> None:
        ev = read_events()
        if ev is None:
            return
        last = store.manifest().get("last_batch")
        if last:
            ev = ev.where(F.col("loaded_at") > ntz_lit(dt.datetime.fromisoformat(last)))
        if upto is not None:
            ev = ev.where(F.col("loaded_at") <= ntz_lit(upto))
        ev = ev.drop("batch_id").distinct()
        hi = ev.agg(F.max("loaded_at").alias("hi")).first()["hi"]
        if hi is None:
            return
        winners = latest_per_key(ev, ["order_id"], order=connector_winner_order())
        placed = winners.select(
            F.lit("orders").alias("src_table"), bucket_of(key_text([F.col("order_id")]), store.bucket_count("orders")).alias("bucket"), "loaded_at"
        )
        store.merge({"orders": winners}, store.touched_buckets(placed), hi)

    def step(batch: DataFrame, batch_id: int) -> None:
        target = f"{events_path}/batch_id={batch_id}"
        if not fs.exists(spark, target):
            ev = connector_events(batch).where(F.col("src_table") == F.lit("orders"))
            typed = decode_image(ev, spec).withColumn("loaded_at", window_end("msg_time", M.BATCH_MINUTES))
            if last := store.manifest()["last_batch"]:  # late messages belong to the next window
                typed = typed.withColumn("loaded_at", F.greatest("loaded_at", ntz_lit(store.next_batch(last))))
            stage = f"{store.base}/_staging/{uuid.uuid4().hex}"
            typed.write.parquet(stage)
            fs.rename(spark, stage, target)

    run_available(stream_table(spark, root, "connector_messages", MESSAGE_DDL), step, f"{store.base}/checkpoints/connector")
    merge(None)
    return store.mirror("orders")

