"""Landed changes of the mirrored tables with their row key.

One pass over the landed rows: each image is parsed once and the key is
read with the key columns of the row's own table, so the seven tables need
no union of seven scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import commit_time, path_table, window_end
from tidewater.operators.envelope import distinct_positions
from tidewater.specs import SHOP_SPECS, TableSpec


def _key_text(v: Column, spec: TableSpec) -> Column:
    parts = [F.variant_get(v, F.lit(f"$.{c}"), spec.type_of(c)).cast("string") for c in spec.key]
    present = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    return F.when(present, F.concat_ws("|", *parts))


def row_key_of(table: Column, image: Column, specs: dict[str, TableSpec] = SHOP_SPECS) -> Column:
    """``key columns as text joined by '|'`` of the image's table; NULL if a part is NULL."""
    v = F.parse_json(image)
    expr = None
    for name, spec in specs.items():
        branch = _key_text(v, spec)
        expr = F.when(table == F.lit(name), branch) if expr is None else expr.when(table == F.lit(name), branch)
    return expr


def keyed_changes(
    landed: DataFrame,
    schema: str = "ecommerce",
    batch_minutes: int = 10,
    specs: dict[str, TableSpec] = SHOP_SPECS,
) -> DataFrame:
    """Each landed position of a mirrored table once, with key, op, commit time and batch.

    Columns: src_table, row_key, op, commit_ts, src_file, src_row, landed_at, batch_time.
    """
    rows = distinct_positions(landed.where(F.col("file_path").startswith(f"raw/{schema}/")))
    table = path_table("file_path")
    return (
        rows.withColumn("src_table", table)
        .where(F.col("src_table").isin(list(specs)))
        .select(
            "src_table",
            row_key_of(F.col("src_table"), F.col("row_image"), specs).alias("row_key"),
            F.coalesce(F.col("Op"), F.lit("I")).alias("op"),
            commit_time("dms_commit_ts").alias("commit_ts"),
            F.col("file_path").alias("src_file"),
            F.col("row_index").alias("src_row"),
            F.col("landed_at"),
            window_end("landed_at", batch_minutes).alias("batch_time"),
        )
    )


def snapshot_keys(snapshots: dict[str, DataFrame], specs: dict[str, TableSpec] = SHOP_SPECS) -> DataFrame:
    """(src_table, row_key) of every snapshot row, for the tables given."""
    parts = []
    for name, df in snapshots.items():
        spec = specs[name]
        key = F.when(
            reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key]),
            F.concat_ws("|", *[F.col(c).cast("string") for c in spec.key]),
        )
        parts.append(df.select(F.lit(name).alias("src_table"), key.alias("row_key")))
    return reduce(lambda a, b: a.unionByName(b), parts)
