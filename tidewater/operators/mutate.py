"""Set-based mutations of source tables: idempotent insert, keyed update,
conditional update and cascading delete.  Each returns the next snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.specs import TableSpec


def insert_if_absent(target: DataFrame, rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Add rows whose key is not in ``target``; among new rows with one key the
    first by ``order`` wins.  Running it again with the result as target
    changes nothing."""
    w = Window.partitionBy(*key).orderBy(*order)
    first = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    fresh = first.join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def update_by_key(target: DataFrame, updates: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of matching rows with the update's values, NULLs
    included; keys absent from ``target`` are ignored."""
    upd = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    j = target.join(upd, key, "left")
    hit = F.col("_hit").isNotNull()
    out = [F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in target.columns]
    return j.select(*out)


def update_where(target: DataFrame, predicate: Column, values: dict[str, Column]) -> tuple[DataFrame, Column]:
    """Set ``values`` on rows matching ``predicate`` (a NULL predicate is false).

    Returns the new table and a flag column name ``changed`` marking updated rows.
    """
    hit = F.coalesce(predicate, F.lit(False))
    out = target.withColumn("changed", hit)
    out = out.select(
        *[F.when(F.col("changed"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in target.columns],
        "changed",
    )
    return out, F.col("changed")


def cascade_delete(
    tables: dict[str, DataFrame],
    specs: dict[str, TableSpec],
    root: str,
    keys: DataFrame,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete parent rows of ``root`` whose key is in ``keys`` with every child
    row pointing at them.  Returns (remaining tables, removed rows per table).

    Children are walked along their references to ``root``; each removal is an
    anti join (the removed rows a semi join), so nothing is collected.
    """
    spec = specs[root]
    kcol = list(spec.key)
    remaining = dict(tables)
    removed: dict[str, DataFrame] = {}
    for name, child in specs.items():
        refs = [r for r in child.references if r.parent == root]
        if name not in tables or not refs:
            continue
        ref = refs[0]
        parent_keys = keys.select(F.col(kcol[0]).alias(ref.column))
        removed[name] = tables[name].join(parent_keys, ref.column, "left_semi")
        remaining[name] = tables[name].join(parent_keys, ref.column, "left_anti")
    removed[root] = tables[root].join(keys.select(*kcol), kcol, "left_semi")
    remaining[root] = tables[root].join(keys.select(*kcol), kcol, "left_anti")
    return remaining, removed


def recently_synced(mirror: DataFrame, key: str, prefix: str) -> DataFrame:
    """Mirror rows whose ``key`` starts with ``prefix``, tombstones included, last synced first."""
    return mirror.where(F.col(key).startswith(prefix)).orderBy(F.col("_synced_at").desc(), F.col(key).asc())


def newest_rows(df: DataFrame, predicate: Column, ts: str, key: list[str], k: int = 1) -> DataFrame:
    """Top ``k`` rows matching ``predicate`` by ``ts`` descending (NULLs last), then key ascending.

    Planned as a distributed take-ordered: each partition keeps its own top k.
    """
    return df.where(predicate).orderBy(F.col(ts).desc_nulls_last(), *[F.col(c).asc() for c in key]).limit(k)


def key_text(spec: TableSpec) -> Column:
    """Key columns as text joined by '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in spec.key])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
