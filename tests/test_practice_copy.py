"""The masked copy: nobody can be recognised, and every join and total still holds."""

import re
from collections import Counter

from tests.compare import spark_rows
from tidewater.operators.merge import live_rows
from tidewater.plans import mirrors, practice
from tidewater.session import new_work_dir
from tidewater.specs import SHOP_SPECS


def test_masked_copy(spark, odd):
    live = {t: live_rows(mirrors.build_mirror(spark, odd, t)).drop("_synced_at", "_deleted") for t in SHOP_SPECS}
    path = f"{new_work_dir(spark, 'copy')}/tables"
    copy = practice.write_practice_copy(spark, live, path, "a secret for this test")
    found: dict[str, dict] = {c: {} for c in practice.MASKED_IDS}
    for table, df in live.items():
        same = [c for c in df.columns if c not in practice.MASKED_IDS + practice.PLACES]
        assert spark_rows(copy[table].select(*same)) == spark_rows(df.select(*same)), table
        for c in set(practice.MASKED_IDS) & set(df.columns):
            counts = lambda frame: Counter(r[0] for r in frame.select(c).collect())
            real, masked = counts(df), counts(copy[table])
            assert sorted(real.values()) == sorted(masked.values()) and real[None] == masked[None]
            assert not (real.keys() - {None}) & masked.keys() and all(re.fullmatch("[0-9a-f]{32}", m) for m in masked if m)
            pairs = {r[0]: r[1] for r in df.select(c, practice.pseudonym(c, "a secret for this test")).collect()}
            assert all(found[c].setdefault(k, v) == v for k, v in pairs.items())
        assert all(copy[table].where(f"{c} is not null").count() == 0 for c in practice.PLACES if c in df.columns)
    values = ["order_status", "order_purchase_timestamp", "items", "payments", "items_value", "payments_value"]
    assert spark_rows(practice.order_summary(copy), values) == spark_rows(practice.order_summary(live), values)
    people = lambda tables: sorted(Counter(r[0] for r in practice.order_summary(tables).select("customer_unique_id").collect() if r[0]).values())
    assert people(copy) == people(live)


def test_the_secret_decides_the_copy(spark, odd):
    ids = lambda secret: {r["order_id"] for r in practice.masked_practice_copy(spark, odd, secret).collect()}
    assert ids("one") == ids("one") and not ids("one") & ids("two")
