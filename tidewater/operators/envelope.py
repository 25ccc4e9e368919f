"""The raw change log envelope.

Every landed change row becomes ``(src_table, op, payload, src_file,
src_row, loaded_at)``: the table is read from the file's folder, a missing
operation means insert, and the payload is the whole file row as one JSON
object.  The log is append-only and shared by all tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import path_schema, path_table, window_end

RAW_COLUMNS = ["src_table", "op", "payload", "src_file", "src_row", "loaded_at"]
RAW_DDL = (
    "src_table string, op string, payload string, src_file string, src_row bigint, loaded_at timestamp_ntz"
)


def distinct_positions(landed: DataFrame) -> DataFrame:
    """Each landed position ``(file_path, row_index)`` once.

    Rows that share a position are copies (a file delivered twice), so a
    plain ``distinct`` keeps exactly one of them.  Copies are rare, so rows are
    brought together by position first: a hash table of whole rows before the
    shuffle would outgrow the memory of a task and drop next to nothing.
    """
    return landed.repartition("file_path", "row_index").distinct()


def position(file: str, row: str) -> dict[str, Column]:
    """A landed position as 96 bits of hashes, far narrower to shuffle than its path."""
    at = [F.col(file), F.col(row).cast("bigint")]
    return {"_at": F.xxhash64(*at), "_more": F.hash(*at)}


def file_row_payload(image: Column, op: Column, commit_ts: Column) -> Column:
    """The file row as one JSON object: the image's keys plus Op and dms_commit_ts.

    Both extra values are added in front of the image's members; a NULL one
    is left out, which JSON readers treat like a null-valued key.
    """
    meta = F.to_json(F.struct(op.alias("Op"), commit_ts.alias("dms_commit_ts")))
    body = F.trim(image)
    members = F.when(body.startswith("{"), F.substr(body, F.lit(2))).otherwise(body)
    joined = F.concat(F.substr(meta, F.lit(1), F.length(meta) - 1), F.lit(","), members)
    return F.when(meta == F.lit("{}"), body).when(body == F.lit("{}"), meta).otherwise(joined)


def raw_envelope(
    landed: DataFrame, schema: str = "ecommerce", batch_minutes: int = 10, positions_once: bool = True
) -> DataFrame:
    """Wrap landed rows of one capture schema into raw-log rows.

    ``loaded_at`` is the end of the ``batch_minutes`` window holding the
    row's landing time, so every load batch is a fixed, replayable window.
    Rows of other schemas (such as a replay cursor captured by mistake) are
    not loaded; tables the mirrors do not know are kept.

    ``positions_once=False`` skips removing copies of a position.  Merges may
    use it: copies are identical, so the winner of a key and batch is the
    same, and the full shuffle of every landed row is saved.
    """
    rows = landed.where(F.col("file_path").startswith(f"raw/{schema}/"))
    if positions_once:
        rows = distinct_positions(rows)
    return rows.select(
        path_table("file_path").alias("src_table"),
        F.coalesce(F.col("Op"), F.lit("I")).alias("op"),
        file_row_payload(F.col("row_image"), F.col("Op"), F.col("dms_commit_ts")).alias("payload"),
        F.col("file_path").alias("src_file"),
        F.col("row_index").alias("src_row"),
        window_end("landed_at", batch_minutes).alias("loaded_at"),
    )


def landed_in_schema(landed: DataFrame, schema: str) -> DataFrame:
    return landed.where(path_schema("file_path") == F.lit(schema))
