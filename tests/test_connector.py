"""The connector feed against plain-Python versions of the same rules."""

import datetime as dt
import json

from tidewater.plans import connector
from tidewater.sources.shop import read_connector_messages
from tidewater.specs import SHOP_SPECS
from tidewater.streaming import jobs as streams

OPS = {"c": "I", "r": "I", "u": "U", "d": "D"}
EPOCH = dt.datetime(1970, 1, 1)


def _messages(spark, root):
    rows = read_connector_messages(spark, root).collect()
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if pos in seen:
            continue
        seen.add(pos)
        out.append(r)
    return out


def _events(spark, root):
    events = []
    for r in _messages(spark, root):
        if r["msg_value"] is None:
            continue
        env = json.loads(r["msg_value"])
        env = env.get("payload", env) if "payload" in env else env
        image = env["before"] if env["op"] == "d" else env["after"]
        events.append({
            "src_table": env["source"]["table"],
            "op": OPS[env["op"]],
            "image": image,
            "commit_ts": EPOCH + dt.timedelta(milliseconds=env["source"]["ts_ms"]),
            "pos": (r["kafka_partition"], r["kafka_offset"]),
            "topic": r["topic"],
            "msg_time": r["msg_time"],
        })
    return events


def test_ingest_matches_plain_python(spark, sf001):
    got = sorted(
        (r["src_table"], r["op"], json.dumps(json.loads(r["payload"]), sort_keys=True), r["commit_ts"], r["topic"], r["kafka_partition"], r["kafka_offset"])
        for r in connector.connector_ingest(spark, sf001).collect()
    )
    exp = sorted(
        (e["src_table"], e["op"], json.dumps(e["image"], sort_keys=True), e["commit_ts"], e["topic"], *e["pos"])
        for e in _events(spark, sf001)
    )
    assert got == exp


def _window_end(t):
    start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
    return start + dt.timedelta(minutes=10)


def test_streamed_connector_mirror_matches_batch_by_batch_merge(spark, sf001):
    cols = SHOP_SPECS["orders"].column_names
    batches = {}
    for e in _events(spark, sf001):
        if e["src_table"] == "orders":
            batches.setdefault(_window_end(e["msg_time"]), []).append(e)
    mirror = {}
    for end in sorted(batches):
        winners = {}
        for e in batches[end]:
            k = e["image"]["order_id"]
            if k not in winners or (e["commit_ts"], *e["pos"]) > (winners[k]["commit_ts"], *winners[k]["pos"]):
                winners[k] = e
        for k, e in winners.items():
            if k in mirror:
                if e["op"] == "D":
                    mirror[k] = {**mirror[k], "_deleted": True, "_synced_at": end}
                else:
                    mirror[k] = {**e["image"], "_deleted": False, "_synced_at": end}
            elif e["op"] != "D":
                mirror[k] = {**e["image"], "_deleted": False, "_synced_at": end}

    def as_time(v):
        return None if v is None else EPOCH + dt.timedelta(milliseconds=v)

    exp = sorted(
        tuple(as_time(row.get(c)) if c.endswith(("_timestamp", "_at", "_date")) else row.get(c) for c in cols)
        + (row["_synced_at"], row["_deleted"])
        for row in mirror.values()
    )
    got = sorted(tuple(r[c] for c in cols) + (r["_synced_at"], r["_deleted"]) for r in streams.connector_mirror_stream(spark, sf001).collect())
    assert got == exp
