"""Runs grouped into outages, the cost of merges and the end of a replay, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

from tests.compare import spark_rows
from tidewater.plans import mirrors, replay, reports
from tidewater.sources.shop import read_snapshot, read_task_runs
from tidewater.specs import SHOP_SPECS

RUNS = "run_id long, database_name string, name string, state string, scheduled_time timestamp_ntz, completed_time timestamp_ntz, attempt_number int, error_message string"


def outages(runs):
    """Walks through the runs of each task in order."""
    out, tasks = [], defaultdict(list)
    for r in sorted(runs, key=lambda r: (r["scheduled_time"], r["attempt_number"], r["run_id"])):
        tasks[r["database_name"], r["name"]].append(r)
    for task, own in tasks.items():
        current = None
        for r in own:
            if r["state"] == "FAILED":
                current = current or [*task, r["run_id"], r["scheduled_time"], 0, None]
                current[4], current[5] = current[4] + 1, r["error_message"]
            elif r["state"] == "SUCCEEDED" and current:
                out.append((*current, r["run_id"], r["completed_time"]))
                current = None
        if current:
            out.append((*current, None, None))
    return sorted(out, key=lambda o: o[2])


def test_incidents(spark, sf001):
    rng, start = random.Random(5), dt.datetime(2025, 5, 1)
    made_up = [
        (i, rng.choice("ab"), rng.choice(("LOAD", "load")), rng.choice(("FAILED", "FAILED", "SUCCEEDED", "SKIPPED", "CANCELLED", "EXECUTING")),
         start + dt.timedelta(hours=rng.randrange(200)), start + dt.timedelta(days=20, seconds=i), rng.choice((1, 2)), rng.choice((None, f"line\n{i}")))
        for i in range(600)
    ]
    for runs in (spark.createDataFrame(made_up, RUNS), spark.createDataFrame([], RUNS), read_task_runs(spark, sf001)):
        got = sorted((tuple(r) for r in reports.incidents(runs).collect()), key=lambda o: o[2])
        assert got == outages(runs.collect())


def test_merge_costs(spark, sf0001):
    costs = reports.merge_cost_by_batch(spark, sf0001).collect()
    stats = {(r["batch_time"], r["src_table"]): r for r in reports.merge_batch_stats(spark, sf0001).collect()}
    assert {(r["batch_time"], r["src_table"]) for r in costs} == stats.keys()
    last = {}
    for r in sorted(costs, key=lambda r: r["batch_time"]):
        s = stats[r["batch_time"], r["src_table"]]
        assert r["touched_keys"] == s["winners"] and r["changed_rows"] == s["inserted"] + s["updated"] + s["tombstoned"]
        assert r["changed_rows"] <= r["rows_rewritten"] <= r["mirror_rows"]
        last[r["src_table"]] = r["mirror_rows"]
    assert last == {t: mirrors.build_mirror(spark, sf0001, t).count() for t in last}
    assert set(last) <= set(SHOP_SPECS)
    whole = reports.merge_cost_by_batch(spark, sf0001, rows_per_bucket=1).agg({"rows_rewritten": "sum"}).first()[0]
    assert whole < sum(r["rows_rewritten"] for r in costs)  # smaller buckets mean fewer rows to write


def test_the_last_replay_batch_is_closed_once_no_bundle_is_left(spark, sf001):
    store, bundles = replay._replay_store(spark, sf001, "close")
    assert not replay.close_last_batch(store, bundles)  # nothing was replayed yet
    last = max(replay.bundle_batches(spark, bundles))
    replay.apply_batches(store, bundles, upto=last - 1)
    seq = store.manifest()["seq"]
    assert not replay.close_last_batch(store, bundles) and store.manifest()["seq"] == seq  # a bundle is left
    replay.apply_batches(store, bundles)
    final = spark_rows(read_snapshot(spark, sf001, "orders"))
    assert spark_rows(store.table("orders")) != final
    assert replay.close_last_batch(store, bundles) and store.cursor == last
    assert spark_rows(store.table("orders")) == final
    assert not replay.close_last_batch(store, bundles)


def test_a_bundle_that_arrives_after_closing_is_applied_next(spark, sf001):
    from tidewater.session import new_work_dir
    from tidewater.sources import fs

    store, bundles = replay._replay_store(spark, sf001, "late_bundle")
    last = max(replay.bundle_batches(spark, bundles))
    there, away = f"{replay.current_run(spark, bundles)}/batch_id={last}", f"{new_work_dir(spark, 'not_yet')}/bundle"
    fs.rename(spark, there, away)
    replay.apply_batches(store, bundles)
    assert store.cursor == last - 1 and replay.close_last_batch(store, bundles)
    fs.rename(spark, away, there)
    replay.apply_batches(store, bundles)
    assert store.cursor == last and replay.close_last_batch(store, bundles)
    assert spark_rows(store.table("orders")) == spark_rows(read_snapshot(spark, sf001, "orders"))
