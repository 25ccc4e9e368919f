"""Seed-file export and import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.sources.seed import csv_scan, csv_sink
from tidewater.sources.shop import read_snapshot


def seed_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """Export the orders as one UTF-8 header CSV seed file and read it back as text."""
    path = f"{new_work_dir(spark, 'seed_csv_write')}/orders_csv"
    csv_sink(read_snapshot(spark, root, "orders"), path)
    return csv_scan(spark, path)
