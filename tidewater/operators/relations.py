"""Key and reference checks, and foreign-key-consistent subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.mutate import union_all
from tidewater.specs import TableSpec

VIOLATION_DDL = "table_name string, rule string, column_name string, bad_value string, rows bigint"


def check_constraints(tables: dict[str, DataFrame], specs: dict[str, TableSpec], names: dict[str, str] | None = None) -> DataFrame:
    """Duplicate keys, NULLs in required columns and orphan references.

    ``names`` maps a spec name to the table name reported.  A NULL reference
    is allowed; only a non-NULL value absent from the parent is an orphan.
    """
    names = names or {t: t for t in tables}
    parts: list[DataFrame] = []
    for t, df in tables.items():
        spec = specs[t]
        label = F.lit(names[t])
        key = list(spec.key)
        keytext = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
        parts.append(
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(label.alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.lit("|".join(key)).alias("column_name"), keytext.alias("bad_value"), "rows")
        )
        for c in spec.required:
            parts.append(
                df.where(F.col(c).isNull())
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 0)
                .select(label.alias("table_name"), F.lit("null_required").alias("rule"), F.lit(c).alias("column_name"),
                        F.lit(None).cast("string").alias("bad_value"), "rows")
            )
        for ref in spec.references:
            if ref.parent not in tables:
                continue
            pkey = specs[ref.parent].key[0]
            parent = tables[ref.parent].select(F.col(pkey).alias(ref.column)).distinct()
            parts.append(
                df.where(F.col(ref.column).isNotNull())
                .join(parent, ref.column, "left_anti")
                .groupBy(ref.column)
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(label.alias("table_name"), F.lit("orphan").alias("rule"), F.lit(ref.column).alias("column_name"),
                        F.col(ref.column).cast("string").alias("bad_value"), "rows")
            )
    return union_all(parts)


def referential_subset(
    tables: dict[str, DataFrame], specs: dict[str, TableSpec], root: str, root_rows: DataFrame, whole: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Keep ``root_rows`` of ``root``, the children pointing at them, and the
    parents those rows reference; tables in ``whole`` are kept entirely.

    Every step is a semi join on a key set, which Spark broadcasts when the set
    is small and shuffles otherwise; no key list reaches the driver.
    """
    rkey = list(specs[root].key)
    kept: dict[str, DataFrame] = {root: tables[root].join(root_rows.select(*rkey).distinct(), rkey, "left_semi")}
    # Down: children of the root.
    for name, spec in specs.items():
        for ref in spec.references:
            if ref.parent == root and name in tables:
                keys = kept[root].select(F.col(rkey[0]).alias(ref.column))
                kept[name] = tables[name].join(keys, ref.column, "left_semi")
    # Up: parents referenced by anything kept so far.
    for name in list(kept):
        for ref in specs[name].references:
            if ref.parent == root or ref.parent not in tables:
                continue
            pk = specs[ref.parent].key[0]
            refs = kept[name].where(F.col(ref.column).isNotNull()).select(F.col(ref.column).alias(pk))
            sel = tables[ref.parent].join(refs, pk, "left_semi")
            kept[ref.parent] = kept[ref.parent].unionByName(sel).distinct() if ref.parent in kept else sel
    for name in whole:
        kept[name] = tables[name]
    return kept
