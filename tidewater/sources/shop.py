"""Readers for the shop dataset: source snapshots, landed change rows,
connector messages and the scheduler's run log.

A dataset folder holds one Parquet table per name.  The snapshot tables are
stored under their own file names; ``SNAPSHOT_FILES`` maps each source table
to its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.specs import SHOP_SPECS

# Source table name -> file stem of its snapshot in a dataset folder.
SNAPSHOT_FILES = {
    "customers": "shop_customers",
    "sellers": "shop_sellers",
    "products": "shop_products",
    "product_category_name_translation": "category_names",
    "orders": "shop_orders",
    "order_items": "order_lines",
    "order_payments": "payments",
}

LANDED_COLUMNS = ["file_path", "row_index", "landed_at", "Op", "dms_commit_ts", "row_image"]


def table_path(root: str, stem: str) -> str:
    return f"{root.rstrip('/')}/{stem}.parquet"


def read_table(spark: SparkSession, root: str, stem: str) -> DataFrame:
    return spark.read.parquet(table_path(root, stem))


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One source table at the capture start, in its spec's column order and types."""
    spec = SHOP_SPECS[table]
    df = read_table(spark, root, SNAPSHOT_FILES[table])
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_snapshots(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_snapshot(spark, root, name) for name in SHOP_SPECS}


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every change-file row that reached the landing zone."""
    return read_table(spark, root, "landed_changes").select(*LANDED_COLUMNS)


def read_connector_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "connector_messages")


def read_task_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_runs")
