"""The scheduled job: load landed change rows into the raw log, merge every
complete batch into the seven mirrors and publish them together.

Layout below the store's base folder:

* ``raw_log/load_id=<n>/src_table=<t>/`` — the append-only log; each load is
  written to a staging folder and renamed into place, so a load appears
  whole or not at all, and a repeated load id is skipped;
* ``raw_log/load_id=<n>/_quarantine/`` — the load's rows whose commit time is missing or
  unparsable (they still reach the merge, which orders them as newest);
* ``raw_log_positions/load_id=<n>/`` — hashes of the landed positions of each load, checked
  before the next load so a row is loaded once;
* ``raw_log_loads/<n>-<newest batch>.json`` — the newest batch of each load, so a merge
  reads only the loads that can still hold pending batches;
* ``mirrors/<table>/`` — the versions of each mirror, stored in buckets (see ``plans.versions``);
* ``manifests/<seq>.json`` — which version of every table is current and the
  last merged batch.  A new manifest is written beside the old ones and
  renamed into place last, so the seven mirrors change together and a failed
  run leaves nothing in the way of the next.

Plain Parquet has no MERGE, so a merge rewrites the buckets that hold a
changed key; all others, and untouched tables, keep their files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import commit_time, ntz_lit, window_end
from tidewater.operators.buckets import ROWS_PER_BUCKET, bucket_of
from tidewater.operators.decode import bad_numbers, decode_errors, decode_payload, route_by_table
from tidewater.operators.envelope import RAW_COLUMNS, RAW_DDL, distinct_positions, position, raw_envelope
from tidewater.operators.merge import fold_events, mirror_from_snapshot
from tidewater.plans import mirrors as M
from tidewater.plans.reports import commit_time_quarantine_rows, mirror_counts
from tidewater.plans.versions import CODEC, VersionedTables, utc_now
from tidewater.sources import fs
from tidewater.sources.shop import read_landed, read_snapshots
from tidewater.specs import SHOP_SPECS, TableSpec, with_columns

# Pending winners are broadcast into the merge, so the mirror is streamed and
# not shuffled, only when there are at most this many events and they are at
# most this share of the mirror; otherwise both sides are shuffled.
BROADCAST_ROWS = 100_000
BROADCAST_SHARE = 0.02

MAIN_LOG = "raw_log"
BATCH_FORMAT = "%Y%m%dT%H%M%S"


POSITION_DDL = "_at bigint, _more int"


def _positions(rows: DataFrame, file: str, row: str, *others: str) -> DataFrame:
    return rows.select(*[c.alias(name) for name, c in position(file, row).items()], *others)


class MergeFailed(RuntimeError):
    def __init__(self, batch: dt.datetime, message: str):
        super().__init__(f"merge of batch {batch} failed: {message}")
        self.batch = batch
        self.message = message


@dataclass
class SyncResult:
    loaded_rows: int = 0
    last_batch: dt.datetime | None = None
    failed_batch: dt.datetime | None = None
    error: str | None = None
    touched: list[str] = field(default_factory=list)


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows whose commit time is missing or unparsable, by landed position."""
    ts = F.get_json_object("payload", "$.dms_commit_ts")
    missing = ts.isNull() | (ts == F.lit(""))
    # As the element of an array, the text is read from the payload once and not at each mention.
    return raw.where(F.exists(F.array(ts), lambda t: commit_time(t).isNull())).select(  # so are missing ones
        F.col("src_file").alias("file_path"),
        F.col("src_row").alias("row_index"),
        ts.alias("dms_commit_ts"),
        F.when(missing, "missing").otherwise("unparsable").alias("reason"),
    )


def event_key(specs: dict[str, TableSpec], v: Column) -> Column:
    """The typed key columns of a raw row as an array of texts, whose JSON is their ``key_text``; NULL for tables without a mirror.

    v: the parsed payload.
    """
    texts = lambda spec: F.array(*[F.try_variant_get(v, F.lit(f"$.{c}"), spec.type_of(c)).cast("string") for c in spec.key])
    return F.coalesce(*[F.when(F.col("src_table") == F.lit(name), texts(spec)) for name, spec in specs.items()])


# The column of a raw row's payload that names what an erasure covers.
ERASED_BY = {"customers": "customer_id", **dict.fromkeys(("orders", "order_items", "order_payments", "order_reviews"), "order_id")}


def erased_digest() -> Column:
    """The digest of the id that erasures of a raw row go by, so that the list of erased ids names nobody.

    NULL for tables that they never cover.
    """
    found = [F.when(F.col("src_table") == table, F.get_json_object("payload", f"$.{column}")) for table, column in ERASED_BY.items()]
    return F.sha2(F.coalesce(*found), 256)


# Up to so many positions that landed more than once are broadcast.
COPIES_AT_ONCE = 2_000_000

# Up to so many erased ids are broadcast, as hashes.
ERASED_AT_ONCE = 5_000_000


def held_against(rows: DataFrame, erased: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose (src_table, digest) is not on the list of erased ids, or, with ``keep`` false, those whose is.

    Hashes of the ids are broadcast to find the rows that can be on the list, so
    that only these are shuffled and compared exactly, and all others stay where they are.
    """
    key = ["src_table", "digest"]
    if erased.count() > ERASED_AT_ONCE:
        return rows.join(erased, key, "left_anti" if keep else "left_semi")
    hashed = F.xxhash64(*key).alias("_id")
    near, placed = F.broadcast(erased.select(hashed).distinct()), rows.select("*", hashed)
    listed, others = (placed.join(near, "_id", how).drop("_id") for how in ("left_semi", "left_anti"))
    return others.unionByName(listed.join(erased, key, "left_anti")) if keep else listed.join(erased, key, "left_semi")


class MirrorStore(VersionedTables):
    """Raw log, quarantine, mirror versions and manifests below one folder."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        specs: dict[str, TableSpec] = SHOP_SPECS,
        schema: str = M.CAPTURE_SCHEMA,
        batch_minutes: int = M.BATCH_MINUTES,
        log_name: str | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, base, specs, rows_per_bucket)
        self.schema = schema
        self.batch_minutes = batch_minutes
        state = self.manifest()
        self.specs = with_columns(specs, state.get("added", {}))
        self.log_name = log_name or state.get("log", MAIN_LOG)

    # -- paths -----------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.base}/{self.log_name}"

    @property
    def ledger_path(self) -> str:
        """Hashes of the loaded positions: far smaller than the log they guard."""
        return f"{self.base}/{self.log_name}_positions"

    def loaded_positions(self) -> DataFrame:
        """Positions already in the log, as ``position`` gives them."""
        ledger_ids = {
            int(n.split("=", 1)[1])
            for n in fs.list_names(self.spark, self.ledger_path)
            if n.startswith("load_id=") and fs.exists(self.spark, f"{self.ledger_path}/{n}/_SUCCESS")
        }
        missing = [i for i in self.load_ids() if i not in ledger_ids]
        known = self.spark.createDataFrame([], POSITION_DDL)
        if ledger_ids:
            paths = [f"{self.ledger_path}/load_id={i}" for i in sorted(ledger_ids)]
            known = self.spark.read.schema(POSITION_DDL).parquet(*paths)
        if missing:
            known = known.unionByName(_positions(self.read_log().where(F.col("load_id").isin(missing)), "src_file", "src_row"))
        return known

    # -- raw log ---------------------------------------------------------------
    def load_ids(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(self.spark, self.log_path) if n.startswith("load_id="))

    def read_log(self) -> DataFrame:
        if not self.load_ids():
            return self.spark.createDataFrame([], RAW_DDL + ", load_id int")
        return self.spark.read.schema(RAW_DDL + ", load_id int").parquet(self.log_path)

    def ingest(self, landed: DataFrame, load_id: int | None = None) -> int:
        """Append landed rows that are not in the log yet; returns rows appended.

        A file delivered again, or a rerun, adds nothing; a file whose rows
        arrive in several parts is loaded part by part.  The load is renamed into
        place at once.  Rows whose window has been merged already belong to the
        next one, so none is left behind.
        """
        ids = self.load_ids()
        load_id = (ids[-1] + 1 if ids else 0) if load_id is None else load_id
        target = f"{self.log_path}/load_id={load_id}"
        if fs.exists(self.spark, target):
            return 0
        landed = landed.where(F.col("file_path").startswith(f"raw/{self.schema}/"))
        if ids:
            landed = self._not_loaded(landed)
            if landed is None:
                return 0
        stage = self.stage()
        rows = raw_envelope(self._positions_once(landed, stage), self.schema, self.batch_minutes, positions_once=False)
        merged = self.manifest()
        rows = self._without_erased(rows, merged)
        if merged["last_batch"] and self.log_name == merged.get("log", MAIN_LOG):  # another log is loaded from the start
            rows = rows.withColumn("loaded_at", F.greatest("loaded_at", ntz_lit(self.next_batch(merged["last_batch"]))))
        appended = self.add_load(rows, load_id)
        fs.delete_own(self.spark, stage)
        return appended

    def _not_loaded(self, landed: DataFrame) -> DataFrame | None:
        """Landed rows whose position is not in the log yet; None if there are none.

        Positions are compared as hashes.  Where all new rows landed after those
        that came again, the landing time tells them apart; else the log's positions do.
        """
        given = _positions(landed, "file_path", "row_index", "landed_at").withColumn("old", F.lit(False))
        known = self.loaded_positions().withColumns({"landed_at": F.lit(None).cast("timestamp_ntz"), "old": F.lit(True)})
        places = given.unionByName(known).groupBy("_at", "_more").agg(F.max("old").alias("old"), F.min("landed_at").alias("first"), F.max("landed_at").alias("latest"))
        times = places.agg(F.min(F.when(~F.col("old"), F.col("first"))).alias("new"), F.max(F.when(F.col("old"), F.col("latest"))).alias("old")).first()
        if times["new"] is None:
            return None
        recent = landed.where(F.col("landed_at") >= ntz_lit(times["new"]))
        if times["old"] is None or times["old"] < times["new"]:
            return recent
        seen = self.read_log().select(F.col("src_file").alias("file_path"), F.col("src_row").alias("row_index"))
        return recent.join(seen, ["file_path", "row_index"], "left_anti")

    def _positions_once(self, landed: DataFrame, stage: str) -> DataFrame:
        """Each landed position once.

        Positions that come more than once are found by their hashes first, so
        that only their rows are shuffled and all others stay in the order of landing.
        They are stored in the folder ``stage``, which must stay until the rows were read.
        """
        place = position("file_path", "row_index")
        _positions(landed, "file_path", "row_index").groupBy(*place).count().where("count > 1").drop("count").write.parquet(stage)
        copied = self.spark.read.schema(POSITION_DDL).parquet(stage)
        found = copied.count()
        if not found:
            return landed
        if found <= COPIES_AT_ONCE:  # else both joins would shuffle every row with its image
            copied = F.broadcast(copied)
        placed = landed.withColumns(place)
        single, several = (placed.join(copied, list(place), how).select(*landed.columns) for how in ("left_anti", "left_semi"))
        return single.unionByName(distinct_positions(several))

    def _without_erased(self, rows: DataFrame, manifest: dict) -> DataFrame:
        """Raw rows without those of keys that were erased for good (see ``plans.erasure``)."""
        if not manifest.get("erased"):
            return rows
        blocked = self.spark.read.parquet(*[f"{self.base}/erased/{name}" for name in manifest["erased"]])
        return held_against(rows.withColumn("digest", erased_digest()), blocked).drop("digest")

    def add_load(self, rows: DataFrame, load_id: int) -> int:
        """Put raw rows in place as one load of the log; returns their number."""
        stage = self.stage()
        rows.select(*RAW_COLUMNS).write.partitionBy("src_table").option("compression", CODEC).parquet(stage)
        staged = self.spark.read.schema(RAW_DDL).parquet(stage)
        summary = staged.agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("hi")).first()
        appended = summary["n"]
        if appended == 0:
            fs.delete_own(self.spark, stage)
            return 0
        quarantined(staged).write.parquet(f"{stage}/_quarantine")
        target = f"{self.log_path}/load_id={load_id}"
        fs.rename(self.spark, stage, target)
        self._made.add(target)
        # The load's newest batch is in the name, so that later merges skip loads already merged without opening a file.
        fs.write_text(self.spark, f"{self.base}/{self.log_name}_loads/{load_id:012d}-{summary['hi']:{BATCH_FORMAT}}.json", json.dumps({"rows": appended}))
        # Written after the load is in place, so the ledger never names a position
        # the log lacks; a load without its ledger entry is read from the log.
        _positions(self.spark.read.schema(RAW_DDL).parquet(target), "src_file", "src_row").write.parquet(f"{self.ledger_path}/load_id={load_id}")
        return appended

    def read_quarantine(self) -> DataFrame:
        ddl = "file_path string, row_index bigint, dms_commit_ts string, reason string"
        paths = [f"{self.log_path}/load_id={i}/_quarantine" for i in self.load_ids()]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], ddl)

    def next_batch(self, last: str) -> dt.datetime:
        """The end of the window after a merged one."""
        return dt.datetime.fromisoformat(last) + dt.timedelta(minutes=self.batch_minutes)

    def initialise(self, snapshots: dict[str, DataFrame], synced_at: dt.datetime) -> dict:
        """Publish mirrors of source snapshots, all live, as the first version."""
        return self.replace({name: mirror_from_snapshot(snapshots[name], spec, synced_at) for name, spec in self.specs.items()}, synced_at, notes={"started_at": synced_at.isoformat()})

    # -- merge -----------------------------------------------------------------
    def pending_loads(self, last: str | None) -> list[int] | None:
        """Loads that may hold batches after ``last``; None if some load has no index entry."""
        ids = self.load_ids()
        named = [n.removesuffix(".json").split("-") for n in fs.list_names(self.spark, f"{self.base}/{self.log_name}_loads") if not n.startswith("_")]
        index = {int(load): dt.datetime.strptime(newest, BATCH_FORMAT) for load, newest in named}
        if any(i not in index for i in ids):
            return None
        if last is None:
            return ids
        cut = dt.datetime.fromisoformat(last)
        return [i for i in ids if index[i] > cut]

    def pending(self, upto: dt.datetime | None = None) -> DataFrame:
        """Raw rows of batches not yet merged (and ending at or before ``upto``).

        Only loads whose newest batch is after the last merged one are read, so
        a merge costs the new data, not the whole history of the log.
        """
        last = self.manifest().get("last_batch")
        loads = self.pending_loads(last)
        if loads is None:
            log = self.read_log()
        elif not loads:
            return self.spark.createDataFrame([], RAW_DDL + ", load_id int")
        else:
            paths = [f"{self.log_path}/load_id={i}" for i in loads]
            log = self.spark.read.schema(RAW_DDL + ", load_id int").option("basePath", self.log_path).parquet(*paths)
        if last:
            log = log.where(F.col("loaded_at") > ntz_lit(dt.datetime.fromisoformat(last)))
        if upto is not None:
            log = log.where(F.col("loaded_at") <= ntz_lit(upto))
        return log

    def merge_pending(self, upto: dt.datetime | None = None, at: dt.datetime | None = None, put_aside: bool = False) -> SyncResult:
        """Merge every pending batch into all mirrors and publish them together.

        Numbers decode strictly: if a batch holds one that does not cast, the
        batches before it are merged and published, that batch and later ones
        stay pending, and the result names the failed batch.  With ``put_aside``
        such rows are set aside instead, before winners are chosen, and all others
        are merged.  ``at`` is the time of publishing, by default now.
        """
        result = SyncResult()
        pending = self.pending(upto)
        aside = None
        if put_aside:
            aside = self._put_aside(pending)
            pending = pending.where(~decode_errors(self.specs))
        # One pass over the pending rows: per table and bucket, rows, first and newest
        # batch and the first batch holding a number that does not cast.
        buckets = {name: self.bucket_count(name) for name in self.specs}
        stats = _batches(pending, self.specs, buckets, strict=not put_aside)
        bads = [r["bad"] for r in stats if r["bad"] is not None]
        first_bad = min(bads) if bads else None
        result.failed_batch = first_bad
        if first_bad is not None:
            result.error = "a number in the batch does not cast to its column type"
            pending = pending.where(F.col("loaded_at") < ntz_lit(first_bad))
            stats = _batches(pending, self.specs, buckets, strict=False)
        rows: dict[str, int] = {}
        deletes: dict[str, int] = {}
        null_keys: set[str] = set()
        touched: dict[str, dict[int, dt.datetime]] = {}
        for r in stats:
            if r["src_table"] in self.specs:
                rows[r["src_table"]] = rows.get(r["src_table"], 0) + r["n"]
                deletes[r["src_table"]] = deletes.get(r["src_table"], 0) + r["deletes"]
                null_keys |= {r["src_table"]} if r["null_keys"] else set()
                touched.setdefault(r["src_table"], {})[r["bucket"]] = r["first"]
        notes = {"put_aside": [*self.manifest().get("put_aside", []), aside]} if aside else {}
        if not stats and not notes:
            return result
        # Rows of tables without a mirror are done with, too.
        last = max([r["hi"] for r in stats] + ([self._newest_aside(aside)] if aside else []))
        changes = {}
        for name in sorted(rows):
            # The log is stored by table, and typed columns are far narrower than payloads to sort and shuffle.
            events = decode_payload(route_by_table(pending, name), self.specs[name], keep=["loaded_at", "src_file", "src_row"])
            changes[name] = fold_events(events, self.specs[name], deletes[name] if deletes[name] <= BROADCAST_ROWS else None, name in null_keys)
        small = [t for t in changes if rows[t] <= min(BROADCAST_ROWS, BROADCAST_SHARE * self.rows(t))]
        result.touched = self.merge(changes, touched, last, at, small, notes, folded=True)
        result.last_batch = last
        return result

    def _put_aside(self, pending: DataFrame) -> str | None:
        """Write the pending rows with undecodable numbers: position, batch, column and value; the folder, if there are any."""
        bad = pending.withColumn("_bad", bad_numbers(pending, self.specs)).where(F.size("_bad") > 0)
        name = uuid.uuid4().hex
        bad.select("src_table", "src_file", "src_row", "loaded_at", F.inline("_bad")).write.parquet(f"{self.base}/undecodable/{name}")
        return name if self._aside([name]).limit(1).count() else None

    def _aside(self, names: list[str]) -> DataFrame:
        ddl = "src_table string, src_file string, src_row bigint, loaded_at timestamp_ntz, column string, value string"
        paths = [f"{self.base}/undecodable/{n}" for n in names]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], ddl)

    def _newest_aside(self, name: str) -> dt.datetime:
        return self._aside([name]).agg(F.max("loaded_at")).first()[0]

    def undecodable(self) -> DataFrame:
        """The values that published merges put aside: one row per landed position and column."""
        return self._aside(self.manifest().get("put_aside", []))

    def sync(self, landed: DataFrame, upto: dt.datetime | None = None) -> SyncResult:
        """One run: load new files, then merge if anything is pending.

        By default only windows that have ended are merged, so that a window's
        rows meet in one batch whenever the job runs.
        """
        upto = upto or utc_now()
        loaded = self.ingest(landed)
        if not self.pending(upto).limit(1).collect():
            return SyncResult(loaded_rows=loaded)
        result = self.merge_pending(upto)
        result.loaded_rows = loaded
        return result


def _batches(pending: DataFrame, specs: dict[str, TableSpec], buckets: dict[str, int], strict: bool) -> list:
    """Per table and bucket: rows, deletes, rows with a NULL key, first and newest batch, and, if strict, the first batch with a bad row."""
    parsed = pending.select("src_table", "loaded_at", "op", F.parse_json("payload").alias("_v"))
    bad = decode_errors(specs, F.col("_v")) if strict else F.lit(False)
    keyed = parsed.select("src_table", "loaded_at", "op", event_key(specs, F.col("_v")).alias("key"), bad.alias("bad"))
    bucket = F.coalesce(*[F.when(F.col("src_table") == F.lit(name), bucket_of(F.to_json("key"), buckets[name])) for name in specs])
    return keyed.groupBy("src_table", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("op") == "D").alias("deletes"), F.count_if(F.exists("key", lambda k: k.isNull())).alias("null_keys"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("hi"), F.min(F.when(F.col("bad"), F.col("loaded_at"))).alias("bad")
    ).collect()


def open_store(spark: SparkSession, root: str, job: str) -> MirrorStore:
    """A fresh store below the shared folder, mirrors initialised from the snapshots."""
    from tidewater.session import new_work_dir

    store = MirrorStore(spark, new_work_dir(spark, job))
    store.initialise(read_snapshots(spark, root), M.CAPTURE_START)
    return store


def mirror_sync(spark: SparkSession, root: str) -> DataFrame:
    """Whole job over a dataset folder: ingest every landed file, merge, publish;
    returns live and deleted rows per published mirror."""
    store = open_store(spark, root, "mirror_sync")
    result = store.sync(read_landed(spark, root))
    if result.failed_batch is not None:
        raise MergeFailed(result.failed_batch, result.error or "")
    return mirror_counts(store.mirrors())


def counts_with_undecodable(store: MirrorStore) -> DataFrame:
    """Live and deleted rows per mirror, and the landed rows of its table that merges put aside."""
    aside = store.undecodable().select("src_table", "src_file", "src_row").distinct().groupBy("src_table").agg(F.count(F.lit(1)).alias("n"))
    return mirror_counts(store.mirrors()).join(aside, "src_table", "left").select("src_table", "live_rows", "deleted_rows", F.coalesce("n", F.lit(0)).alias("quarantined_rows"))


def end_of_windows(landed: DataFrame, least: dt.datetime) -> dt.datetime:
    """The end of the latest window that holds a landed row, or ``least`` if that is later."""
    newest = landed.agg(F.max(window_end("landed_at", M.BATCH_MINUTES))).first()[0]
    return max(newest or least, least)


# When mirror_version_expiry publishes, besides the end of the last window, and how long replaced versions stay.
PUBLISHED_AT = (dt.datetime(2025, 6, 10), dt.datetime(2025, 6, 20), dt.datetime(2025, 6, 28))
KEPT_FOR = dt.timedelta(days=7)


def mirror_version_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mirrors four times, then remove the versions that were replaced over seven days ago.

    One row for every version ever published, and whether it was removed.
    """
    store = open_store(spark, root, "mirror_version_expiry")
    landed = read_landed(spark, root)
    store.ingest(landed)
    end = end_of_windows(landed, dt.datetime(2025, 7, 1))
    for at in (*PUBLISHED_AT, end):
        store.merge_pending(at, at)
    versions = store.versions()
    removed = store.expire(end - KEPT_FOR, end)
    rows = [(v["table"], v["published_at"].isoformat(), v["superseded_at"] and v["superseded_at"].isoformat(), v["rows"], v["version"] in removed.get(v["table"], ())) for v in versions]
    told = spark.createDataFrame(rows, "src_table string, published_at string, superseded_at string, mirror_rows long, removed boolean")
    return told.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("published_at", "superseded_at")})


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file into a new raw log; a second load adds nothing."""
    from tidewater.session import new_work_dir

    store = MirrorStore(spark, new_work_dir(spark, "raw_ingest"))
    store.ingest(read_landed(spark, root))
    return store.read_log().select(*RAW_COLUMNS)


def raw_reload(spark: SparkSession, root: str) -> DataFrame:
    """Force-reload every landed file into a new, empty raw log beside the old one.

    The old log and the mirrors are left as they are; the new log starts its
    own load ids and manifests are not touched.
    """
    from tidewater.session import new_work_dir

    store = MirrorStore(spark, new_work_dir(spark, "raw_reload"))
    landed = read_landed(spark, root)
    store.ingest(landed)
    fresh = MirrorStore(spark, store.base, log_name=f"raw_log_reload_{uuid.uuid4().hex[:8]}")
    fresh.ingest(landed)
    return fresh.read_log().select(*RAW_COLUMNS)


def commit_time_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with a missing or unparsable commit time, written to their own table."""
    from tidewater.session import new_work_dir

    base = new_work_dir(spark, "commit_time_quarantine")
    commit_time_quarantine_rows(read_landed(spark, root)).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def compact_log(store: MirrorStore, winners: DataFrame, version: str) -> str:
    """Write the raw rows named by ``winners`` (src_file, src_row) as a new log version."""
    keep = winners.select("src_file", "src_row")
    path = f"{store.base}/{version}"
    store.read_log().join(keep, ["src_file", "src_row"], "left_semi").select(*RAW_COLUMNS).write.partitionBy(
        "src_table"
    ).parquet(path)
    return path


def raw_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the raw log to the one event per key that decides the mirror.

    The kept events are written as a new raw-log version beside the full log.
    """
    from tidewater.plans.reports import raw_log_winners
    from tidewater.session import new_work_dir

    store = MirrorStore(spark, new_work_dir(spark, "raw_log_compaction"))
    store.ingest(read_landed(spark, root))
    winners = raw_log_winners(spark, root)
    path = compact_log(store, winners, f"raw_log_compacted_{uuid.uuid4().hex[:8]}")
    kept = spark.read.parquet(path).select("src_file", "src_row")
    return winners.join(kept, ["src_file", "src_row"], "left_semi").select(
        "src_table", "row_key", "op", "src_file", "src_row", "loaded_at"
    )
