"""Tables that are published together, in versions that share their unchanged files.

Layout below the base folder:

* ``mirrors/<table>/<version>/bucket=<n>/`` — the buckets that a version rewrote.  A row's
  bucket follows from its key, so a merge reads and writes only the buckets
  that hold a changed key;
* ``mirrors/<table>/<version>.json`` — where each bucket of the version is, with its rows;
* ``manifests/<seq>.json`` — the versions of all tables that can still be read, newest
  last.  It is written under another name and renamed into place, which
  publishes the new versions of all tables at once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.buckets import LEAST_BUCKETS, ROWS_PER_BUCKET, bucket_of, buckets_for, key_text
from tidewater.operators.merge import merge_folded, merge_winners, mirror_schema
from tidewater.sources import fs
from tidewater.specs import TableSpec

#: Codec of the stored log and mirrors.
CODEC = "zstd"

#: Up to so many buckets, the tasks of a merge write their rows of each bucket themselves.
UNSPREAD_BUCKETS = 16


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def at_once(jobs: dict[str, Callable]) -> dict:
    """Runs independent Spark jobs together; any failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: f.result() for name, f in futures.items()}


class VersionedTables:
    """Reads, merges, publishes and expires versions of the tables in ``specs``."""

    def __init__(self, spark: SparkSession, base: str, specs: dict[str, TableSpec], rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.base = base.rstrip("/")
        self.specs = specs
        self.rows_per_bucket = rows_per_bucket
        self._made: set[str] = set()

    def schema_of(self, table: str) -> T.StructType:
        return mirror_schema(self.specs[table])

    def stage(self) -> str:
        """A new folder for rows that a job stores between its steps."""
        return f"{self.base}/_staging/{uuid.uuid4().hex}"

    # -- manifests ---------------------------------------------------------------
    def manifest(self) -> dict:
        names = [n for n in fs.list_names(self.spark, f"{self.base}/manifests") if n.endswith(".json") and not n.startswith("_")]
        if not names:
            return {"seq": -1, "last_batch": None, "versions": {}}
        return json.loads(fs.read_text(self.spark, f"{self.base}/manifests/{names[-1]}"))

    def publish(self, new: dict[str, dict], last_batch: dt.datetime | None = None, at: dt.datetime | None = None, removed: dict[str, set[str]] | None = None, notes: dict | None = None) -> dict:
        """Make new versions current, all together, and forget removed ones; notes are kept in the manifest."""
        current = self.manifest()
        seq = current["seq"] + 1
        published = (at or utc_now()).isoformat()
        versions = {t: [v for v in own if v["version"] not in (removed or {}).get(t, ())] for t, own in current["versions"].items()}
        for table, version in new.items():
            fs.write_text(self.spark, f"{self._folder(table, version['version'])}.json", json.dumps(version))
            versions.setdefault(table, []).append({"version": version["version"], "published_at": published})
        doc = {**current, **(notes or {}), "seq": seq, "last_batch": last_batch.isoformat() if last_batch else current["last_batch"], "versions": versions}
        return self.commit(doc)

    def commit(self, manifest: dict) -> dict:
        """Put a manifest in place, which is what publishes."""
        waiting = f"{self.base}/manifests/_tmp-{uuid.uuid4().hex}.json"
        fs.write_text(self.spark, waiting, json.dumps(manifest))
        if not fs.rename(self.spark, waiting, f"{self.base}/manifests/{manifest['seq']:012d}.json"):
            raise RuntimeError("another writer published the same manifest version")
        return manifest

    # -- reading -----------------------------------------------------------------
    def _folder(self, table: str, version: str) -> str:
        return f"{self.base}/mirrors/{table}/{version}"

    def version(self, table: str, name: str | None = None) -> dict:
        """Where the buckets of a version are: the current one, or the one named."""
        if name is None:
            own = self.manifest()["versions"].get(table)
            if not own:
                return {"version": None, "buckets": LEAST_BUCKETS, "files": {}, "rows": {}}
            name = own[-1]["version"]
        return json.loads(fs.read_text(self.spark, f"{self._folder(table, name)}.json"))

    def read(self, table: str, version: dict, buckets: Collection[int] | None = None) -> DataFrame:
        """The rows of a version, or of some of its buckets."""
        paths = [
            f"{self._folder(table, folder)}/bucket={b}"
            for folder, own in version["files"].items()
            for b in own
            if buckets is None or b in buckets
        ]
        schema = self.schema_of(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def mirror(self, table: str) -> DataFrame:
        return self.read(table, self.version(table))

    def mirrors(self) -> dict[str, DataFrame]:
        return {t: self.mirror(t) for t in self.specs}

    def rows(self, table: str) -> int:
        return sum(self.version(table)["rows"].values())

    def bucket_count(self, table: str) -> int:
        return self.version(table)["buckets"]

    # -- writing -----------------------------------------------------------------
    def write_version(self, table: str, rows: DataFrame, buckets: int, seq: int, spread: bool = True) -> tuple[str, dict[int, tuple]]:
        """Write rows as buckets of a new version: its name, and the rows and newest sync time of each.

        ``spread`` brings the rows of a bucket together first, where there are so many
        buckets that a file of each task for each would be too many; rows that
        come bucket by bucket already need no shuffle.
        """
        name = f"v{seq}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        key = key_text([F.col(c) for c in self.specs[table].key])
        placed = rows.withColumn("bucket", bucket_of(key, buckets))
        placed = placed.hint("rebalance", F.col("bucket")) if spread and buckets > UNSPREAD_BUCKETS else placed
        placed.write.partitionBy("bucket").option("compression", CODEC).parquet(self._folder(table, name))
        written = self.spark.read.schema(T.StructType([*self.schema_of(table).fields, T.StructField("bucket", T.IntegerType())])).parquet(self._folder(table, name))
        newest = F.max("_synced_at") if "_synced_at" in written.columns else F.lit(None)
        return name, {r["bucket"]: (r["n"], r["newest"]) for r in written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), newest.alias("newest")).collect()}

    def changed_version(self, table: str, old: dict, name: str, written: dict[int, int], replaced: Collection[int] | None, buckets: int) -> dict:
        """The version in which ``replaced`` buckets (None: all) are those written under ``name``, and others stay."""
        kept = {} if replaced is None else {f: [b for b in own if b not in replaced] for f, own in old["files"].items()}
        files = {f: own for f, own in kept.items() if own}
        stay = {b for own in files.values() for b in own}
        return {
            "version": name,
            "buckets": buckets,
            "files": files | ({name: sorted(written)} if written else {}),
            "rows": {b: n for b, n in old["rows"].items() if int(b) in stay} | {str(b): n for b, n in written.items()},
        }

    def replace(self, tables: dict[str, DataFrame], at: dt.datetime | None = None, last_batch: dt.datetime | None = None, notes: dict | None = None, sizes: dict[str, int] | None = None) -> dict:
        """Publish whole new contents of tables together; sizes: about how many rows they have, where that is known."""
        seq = self.manifest()["seq"] + 1

        def one(table: str, rows: DataFrame) -> dict:
            buckets = buckets_for(sizes[table] if sizes else rows.count(), self.rows_per_bucket)
            name, written = self.write_version(table, rows, buckets, seq)
            return self.changed_version(table, {"files": {}, "rows": {}}, name, {b: n for b, (n, _) in written.items()}, None, buckets)

        return self.publish(at_once({t: (lambda t=t, df=df: one(t, df)) for t, df in tables.items()}), last_batch, at, None, notes)

    def touched_buckets(self, staged: DataFrame) -> dict[str, dict[int, dt.datetime]]:
        """Per table, the buckets of stored rows (src_table, bucket, loaded_at) with their first batch."""
        found: dict[str, dict[int, dt.datetime]] = {}
        for r in staged.groupBy("src_table", "bucket").agg(F.min("loaded_at").alias("first")).collect():
            found.setdefault(r["src_table"], {})[r["bucket"]] = r["first"]
        return found

    def merge(
        self,
        winners: dict[str, DataFrame],
        touched: dict[str, dict[int, dt.datetime]],
        last_batch: dt.datetime | None,
        at: dt.datetime | None = None,
        small: Collection[str] = (),
        notes: dict | None = None,
        folded: bool = False,
    ) -> list[str]:
        """Merge winners, or what ``fold_events`` made of events, into their mirrors and publish all of them together.

        Only the touched buckets are read and written.  A bucket in which no row
        changed keeps its file, and a mirror without any change its version.
        Tables in ``small`` have few winners, which are broadcast.  Returns the tables with a new version.
        """
        seq = self.manifest()["seq"] + 1

        def one(table: str) -> dict | None:
            old = self.version(table)
            buckets = buckets_for(sum(old["rows"].values()), self.rows_per_bucket, old["buckets"])
            whole = buckets != old["buckets"]
            mirror = self.read(table, old, None if whole else touched[table])
            merged = (merge_folded if folded else merge_winners)(mirror, winners[table], self.specs[table], broadcast_pending=table in small)
            name, written = self.write_version(table, merged, buckets, seq, spread=whole or table not in small)
            first = min(touched[table].values())
            changed = {b: n for b, (n, newest) in written.items() if newest >= (first if whole else touched[table][b])}
            if not changed:
                fs.delete_own(self.spark, self._folder(table, name))
                return None
            if whole:
                return self.changed_version(table, old, name, {b: n for b, (n, _) in written.items()}, None, buckets)
            return self.changed_version(table, old, name, changed, changed, buckets)

        made = at_once({t: (lambda t=t: one(t)) for t in winners})
        new = {t: v for t, v in made.items() if v}
        self.publish(new, last_batch, at, None, notes)
        return sorted(new)

    # -- expiry ------------------------------------------------------------------
    def versions(self) -> list[dict]:
        """Every version that can be read: table, version, published_at, superseded_at (None if current) and rows."""
        out = []
        for table, own in self.manifest()["versions"].items():
            times = [dt.datetime.fromisoformat(v["published_at"]) for v in own]
            for v, published, superseded in zip(own, times, [*times[1:], None]):
                rows = sum(self.version(table, v["version"])["rows"].values())
                out.append({"table": table, "version": v["version"], "published_at": published, "superseded_at": superseded, "rows": rows})
        return out

    def expire(self, replaced_before: dt.datetime, at: dt.datetime | None = None) -> dict[str, set[str]]:
        """Remove versions replaced before a time; returns them by table.  Current versions stay, however old.

        They leave the manifest first.  Then the buckets that no remaining version
        uses are deleted if this object wrote them; those of earlier runs are
        listed in ``expired/<seq>.json``, for the clean-up of the storage.
        """
        removed: dict[str, set[str]] = {}
        for v in self.versions():
            if v["superseded_at"] is not None and v["superseded_at"] < replaced_before:
                removed.setdefault(v["table"], set()).add(v["version"])
        if not removed:
            return {}
        old = {t: [self.version(t, v) for v in own] for t, own in removed.items()}
        manifest = self.publish({}, at=at, removed=removed)
        unused = {}
        for table, gone in old.items():
            files = lambda versions: {(f, b) for v in versions for f, own in v["files"].items() for b in own}
            kept = files(self.version(table, v["version"]) for v in manifest["versions"][table])
            unused |= {f"{self._folder(table, f)}/bucket={b}": f in self._made for f, b in sorted(files(gone) - kept)}
        self.discard(unused, manifest["seq"])
        return removed

    def discard(self, paths: dict[str, bool], seq: int) -> None:
        """Delete the folders that this object wrote itself, and list the others for the clean-up of the storage."""
        for path, own in paths.items():
            if own:
                fs.delete_own(self.spark, path)
        if left := [path for path, own in paths.items() if not own]:
            fs.write_text(self.spark, f"{self.base}/expired/{seq:012d}.json", json.dumps(left))
