"""Log-based connector messages (a JSON envelope per message) as change events.

The envelope holds ``before``, ``after``, ``op`` (c, r, u, d) and ``source``
(db, table, ts_ms); some topics wrap it as ``{"schema": ..., "payload": ...}``.
A delete is followed by a tombstone message with a NULL value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.specs import TableSpec

MESSAGE_DDL = (
    "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, msg_time timestamp_ntz"
)
POSITION = ["topic", "kafka_partition", "kafka_offset"]


def epoch_millis_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ in UTC, without the session zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (ms.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,6)")
    )


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """Each topic position once; copies at one position are identical."""
    return messages.distinct()


def connector_events(messages: DataFrame) -> DataFrame:
    """Normalise messages to change events: table, I/U/D, image JSON, commit time, position.

    Tombstones (NULL value) are dropped; ``c`` and ``r`` become I, ``u`` U and
    ``d`` D with the before image.  The raw op decides the branch, because a
    JSON null image is not a SQL NULL.
    """
    v = F.parse_json("msg_value")
    env = F.coalesce(F.try_variant_get(v, F.lit("$.payload"), "variant"), v)
    raw_op = F.variant_get(env, F.lit("$.op"), "string")
    image = F.when(raw_op == F.lit("d"), F.variant_get(env, F.lit("$.before"), "variant")).otherwise(
        F.variant_get(env, F.lit("$.after"), "variant")
    )
    op = F.when(raw_op.isin("c", "r"), "I").when(raw_op == "u", "U").when(raw_op == "d", "D")
    return (
        dedupe_redeliveries(messages)
        .where(F.col("msg_value").isNotNull())
        .select(
            F.variant_get(env, F.lit("$.source.table"), "string").alias("src_table"),
            op.alias("op"),
            F.to_json(image).alias("payload"),
            epoch_millis_ntz(F.variant_get(env, F.lit("$.source.ts_ms"), "bigint")).alias("commit_ts"),
            *POSITION,
            "msg_time",
        )
    )


def decode_image(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed table columns from the image JSON; times are epoch milliseconds."""
    img = F.parse_json("payload")
    cols = []
    for c, t in spec.columns:
        path = F.lit(f"$.{c}")
        if t == "timestamp_ntz":
            cols.append(epoch_millis_ntz(F.try_variant_get(img, path, "bigint")).alias(c))
        else:
            cols.append(F.variant_get(img, path, t).alias(c))
    rest = [c for c in events.columns if c != "payload"]
    return events.select(*cols, *[F.col(c) for c in rest if c not in spec.column_names])


def connector_winner_order() -> list[Column]:
    """Greatest commit time, then partition, then offset."""
    return [F.col("commit_ts").desc_nulls_first(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()]
