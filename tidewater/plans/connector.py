"""Batch queries over the connector feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.connector import connector_events, dedupe_redeliveries
from tidewater.sources.shop import read_connector_messages


def connector_redelivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Each topic position once; tombstones kept."""
    return dedupe_redeliveries(read_connector_messages(spark, root))


def connector_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Connector messages as raw change-log envelopes, without tombstones or redeliveries."""
    return connector_events(read_connector_messages(spark, root)).select(
        "src_table", "op", "payload", "commit_ts", "topic", "kafka_partition", "kafka_offset"
    )
