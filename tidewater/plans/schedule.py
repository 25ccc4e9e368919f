"""The scheduled job with its run log: load new change rows, then merge them.

Every task of a run writes what became of it below ``runs/day=<date>/``: one
entry when it starts and one when it ends, also if it fails.  A task whose
process was stopped keeps its first entry and shows as executing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import path_schema, path_table, seconds_between
from tidewater.plans.sync import MergeFailed, MirrorStore, open_store
from tidewater.plans.versions import utc_now
from tidewater.sources import fs
from tidewater.sources.shop import read_landed

LOAD, MERGE = "LOAD_CHANGES", "MERGE_MIRROR"

RUN_DDL = (
    "run_id string, name string, state string, scheduled_time timestamp_ntz, query_start_time timestamp_ntz, "
    "completed_time timestamp_ntz, raw_rows bigint, error_message string"
)


class RunLog:
    """The runs of a store's tasks."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.path = f"{base.rstrip('/')}/runs"

    def _write(self, entry: dict, step: int) -> None:
        day = entry["scheduled_time"][:10]
        fs.write_text(self.spark, f"{self.path}/day={day}/{entry['run_id']}-{step}.json", json.dumps(entry))

    def logged(self, name: str, scheduled: dt.datetime, task: Callable[[], int | None]) -> bool:
        """Run a task and log its outcome; returns whether it went well.

        The task returns the raw rows it handled, or None if there was nothing
        to do, which counts as skipped.  An error fails the run, not the caller:
        the next run takes up what this one left.
        """
        entry = {"run_id": uuid.uuid4().hex, "name": name, "state": "EXECUTING", "scheduled_time": scheduled.isoformat(),
                 "query_start_time": utc_now().isoformat(), "completed_time": None, "raw_rows": 0, "error_message": None}
        self._write(entry, 0)
        try:
            rows = task()
        except Exception as error:
            entry |= {"state": "FAILED", "error_message": str(error) or type(error).__name__}
        else:
            entry |= {"state": "SKIPPED"} if rows is None else {"state": "SUCCEEDED", "raw_rows": rows}
        entry["completed_time"] = utc_now().isoformat()
        self._write(entry, 1)
        return entry["state"] != "FAILED"

    def runs(self, since: dt.date | None = None) -> DataFrame:
        """One row per run of a task, with its latest state; only days from ``since`` on are read."""
        if not fs.list_names(self.spark, self.path):
            return self.spark.createDataFrame([], RUN_DDL)
        entries = self.spark.read.schema(RUN_DDL + ", day date").json(self.path)
        if since is not None:
            entries = entries.where(F.col("day") >= F.lit(since))
        columns = [c for c in entries.columns if c not in ("run_id", "day")]
        last = F.max_by(F.struct(*columns), F.col("completed_time").isNotNull())
        return entries.groupBy("run_id").agg(last.alias("_last")).select("run_id", "_last.*")


def scheduled_run(store: MirrorStore, landed: DataFrame, at: dt.datetime) -> None:
    """One run of the job: load the rows landed before ``at``, then merge all windows that have ended by then.

    The merge follows a load that went well, and is skipped if nothing is pending.
    """
    log = RunLog(store.spark, store.base)

    def merge() -> int | None:
        rows = store.pending(at).count()
        if not rows:
            return None
        result = store.merge_pending(at, at)
        if result.failed_batch is not None:
            raise MergeFailed(result.failed_batch, result.error or "")
        return rows

    if log.logged(LOAD, at, lambda: store.ingest(landed.where(F.col("landed_at") < F.lit(at.isoformat()).cast("timestamp_ntz")))):
        log.logged(MERGE, at, merge)


def freshness(store: MirrorStore, landed: DataFrame) -> DataFrame:
    """Per published mirror: when it last changed, its newest landed row, and how far it is behind.

    ``behind_seconds`` is how much later than the last merged batch the table's newest
    row landed; 0 for a table whose rows are all merged.
    """
    spark, merged = store.spark, store.manifest()["last_batch"]
    synced = [m.agg(F.lit(t).alias("src_table"), F.max("_synced_at").alias("last_synced_at")) for t, m in store.mirrors().items()]
    newest = landed.where(path_schema("file_path") == store.schema).groupBy(path_table("file_path").alias("src_table")).agg(F.max("landed_at").alias("newest_landed_at"))
    behind = seconds_between("newest_landed_at", F.lit(merged or store.manifest()["started_at"]).cast("timestamp_ntz"))
    rows = reduce(DataFrame.unionByName, synced).join(newest, "src_table", "left")
    return rows.withColumn("behind_seconds", F.coalesce(F.greatest(F.lit(0.0), behind), F.lit(0.0)))


# When the merge of mirror_freshness last ran.
LAST_MERGE = dt.datetime(2025, 6, 28)


def mirror_freshness(spark: SparkSession, root: str, last_merge: dt.datetime = LAST_MERGE) -> DataFrame:
    """How far the published mirrors are behind the landed rows if no merge has run since a time."""
    store, landed = open_store(spark, root, "mirror_freshness"), read_landed(spark, root)
    scheduled_run(store, landed, last_merge)
    return freshness(store, landed)
