"""Change files in the landing zone: Parquet, one folder per schema and table,
with the table's columns plus ``Op`` and ``dms_commit_ts``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidewater.functions import path_schema, path_table, utc_wall_clock
from tidewater.sources import fs

_FIELD = re.compile(r"\s*([^:]+):\s*(.+)\s*")


def _split_top(body: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in body:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    return parts


def object_fields(schema: str) -> list[tuple[str, str]]:
    """Fields of a flat ``OBJECT<name: TYPE, ...>`` schema string; all-NULL keys become STRING."""
    body = schema.strip()
    if not body.upper().startswith("OBJECT<"):
        return []
    body = body[len("OBJECT<") : -1]
    out = []
    for part in _split_top(body):
        m = _FIELD.fullmatch(part)
        if m:
            name, typ = m.group(1).strip().strip("`"), m.group(2).strip()
            out.append((name, "string" if typ.upper() == "VOID" else typ.lower()))
    return out


def image_schemas(landed: DataFrame) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """Column names and types of the images of each (schema, table), merged over all rows.

    One aggregate per table folder; the result has one small row per table.
    """
    rows = (
        landed.groupBy(path_schema("file_path").alias("s"), path_table("file_path").alias("t"))
        .agg(F.schema_of_variant_agg(F.parse_json("row_image")).alias("schema"))
        .collect()
    )
    return {(r["s"], r["t"]): object_fields(r["schema"]) for r in rows}


def row_image(df: DataFrame, columns: list[str]) -> Column:
    """The columns as one JSON object, times as text with all their fraction digits (JSON writers cut them)."""
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))}
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) if c in times else F.col(c) for c in columns]))


def change_file_sink(spark: SparkSession, landed: DataFrame, root: str) -> list[str]:
    """Write landed rows as Parquet change files under ``root/<schema>/<table>/``.

    Files are appended next to existing ones, never overwriting them.  Every
    row is written, repeats included.  Returns the table folders written.
    """
    folders = []
    for (schema, table), fields in sorted(image_schemas(landed).items()):
        v = F.parse_json("row_image")
        cols = [F.variant_get(v, F.lit(f"$.{name}"), typ).alias(name) for name, typ in fields]
        folder = f"{root.rstrip('/')}/{schema}/{table}"
        rows = landed.where((path_schema("file_path") == F.lit(schema)) & (path_table("file_path") == F.lit(table)))
        rows.select(*cols, "Op", "dms_commit_ts").write.mode("append").parquet(folder)
        folders.append(folder)
    return folders


def list_change_files(spark: SparkSession, root: str) -> DataFrame:
    """The change files under ``root/<schema>/<table>/``: path, size, arrival time, schema and table.

    Only file metadata is read, never the content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = F.substring(F.regexp_replace("path", SCHEME, "/"), len(_plain(root.rstrip("/"))) + 2, 1 << 20)
    return files.select(
        "path",
        "length",
        utc_wall_clock("modificationTime").alias("landed_at"),
        F.split(rel, "/")[0].alias("schema_name"),
        F.split(rel, "/")[1].alias("src_table"),
    )


def change_file_scan(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Read every table folder under ``root/<schema>/`` back as (src_table, op, dms_commit_ts, row_image).

    Each folder is read with its own merged schema, so tables with different
    columns, or a column added later, read correctly.  ``pattern`` keeps only
    files whose path matches the regular expression; the filter is applied to
    the file path the reader exposes.
    """
    frames = []
    for schema in fs.list_names(spark, root):
        if schema.startswith(("_", ".")):
            continue
        for table in fs.list_names(spark, f"{root.rstrip('/')}/{schema}"):
            if table.startswith(("_", ".")):
                continue
            df = spark.read.option("mergeSchema", "true").parquet(f"{root.rstrip('/')}/{schema}/{table}")
            image = [c for c in df.columns if c not in ("Op", "dms_commit_ts")]
            if pattern is not None:
                df = df.where(F.col("_metadata.file_path").rlike(pattern))
            frames.append(
                df.select(
                    F.lit(table).alias("src_table"),
                    F.col("Op").alias("op"),
                    F.col("dms_commit_ts"),
                    row_image(df, image).alias("row_image"),
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# A URI scheme and its slashes ("file:///", "s3a://"), replaced by one "/".
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+"


def _plain(path: str) -> str:
    return re.sub(SCHEME, "/", path)


def landed_from_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Change files as landed rows: path relative to ``root`` as ``raw/...``,
    position in the file, arrival time, Op, commit time and the row image.

    Files are grouped by their table folder and each group is read with
    ``mergeSchema``, so tables with different columns, or a column added
    later, read correctly.  ``paths`` is one micro-batch of file names, so the
    list is bounded by the trigger size.
    """
    base = _plain(root.rstrip("/"))
    groups: dict[str, list[str]] = {}
    for p in paths:
        rel = _plain(p)[len(base) + 1 :]
        folder = "/".join(rel.split("/")[:2])
        groups.setdefault(folder, []).append(p)
    frames = []
    for folder, files in sorted(groups.items()):
        df = spark.read.option("mergeSchema", "true").parquet(*files)
        image = [c for c in df.columns if c not in ("Op", "dms_commit_ts")]
        op = F.col("Op") if "Op" in df.columns else F.lit(None).cast("string")
        ts = F.col("dms_commit_ts") if "dms_commit_ts" in df.columns else F.lit(None).cast("string")
        plain = F.regexp_replace(F.col("_metadata.file_path"), SCHEME, "/")
        frames.append(
            df.select(
                F.concat(F.lit("raw/"), F.substring(plain, len(base) + 2, 1 << 20)).alias("file_path"),
                F.col("_metadata.row_index").alias("row_index"),
                utc_wall_clock(F.col("_metadata.file_modification_time")).alias("landed_at"),
                op.alias("Op"),
                ts.cast("string").alias("dms_commit_ts"),
                row_image(df, image).alias("row_image"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def change_file_write(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows written back as change files and read back unchanged."""
    from tidewater.session import new_work_dir
    from tidewater.sources.shop import read_landed

    landing = f"{new_work_dir(spark, 'change_file_write')}/landing"
    change_file_sink(spark, read_landed(spark, root), landing)
    return change_file_scan(spark, landing)
