"""A copy of the live mirrors for practice use, in which no person or seller can be recognised."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import live_rows
from tidewater.plans import mirrors
from tidewater.plans.versions import at_once
from tidewater.session import new_work_dir
from tidewater.specs import SHOP_SPECS

# Ids that get a pseudonym wherever they stand, and columns that tell where someone lives.
MASKED_IDS = ("customer_id", "customer_unique_id", "seller_id", "order_id")
PLACES = ("customer_city", "customer_zip_code_prefix", "seller_city", "seller_zip_code_prefix")


def pseudonym(column: str, secret: str) -> Column:
    """32 hexadecimal digits for each id of a column, the same wherever the id stands; NULL stays NULL.

    The secret is hashed in twice, around the id, so a pseudonym can neither be
    worked out from an id nor be continued to another one without it.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}|{column}|"), F.col(column)), 256)
    return F.substring(F.sha2(F.concat(F.lit(f"{secret}|"), inner), 256), 1, 32)


def masked(table: DataFrame, secret: str) -> DataFrame:
    """A table with pseudonyms for its ids and without places; all else stays."""
    changes = {c: pseudonym(c, secret) for c in MASKED_IDS if c in table.columns}
    changes |= {c: F.lit(None).cast("string") for c in PLACES if c in table.columns}
    return table.withColumns(changes)


def order_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order: its customer's person, its status and time, and the number and value of its items and payments."""
    zero = F.lit(0).cast("decimal(18,2)")
    amount = lambda *columns: F.sum(sum((F.coalesce(c, zero) for c in columns[1:]), F.coalesce(columns[0], zero))).cast("decimal(18,2)")
    items = tables["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), amount("price", "freight_value").alias("items_value"))
    payments = tables["order_payments"].groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), amount("payment_value").alias("payments_value"))
    joined = (
        tables["orders"].join(tables["customers"].select("customer_id", "customer_unique_id"), "customer_id", "left")
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
    )
    counted = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("items", "payments")} | {c: F.coalesce(c, zero) for c in ("items_value", "payments_value")}
    return joined.withColumns(counted).select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "order_purchase_timestamp", "items", "payments", "items_value", "payments_value"
    )


def write_practice_copy(spark: SparkSession, tables: dict[str, DataFrame], path: str, secret: str) -> dict[str, DataFrame]:
    """Write masked tables below a path and read them back.  The secret is not part of the copy."""
    at_once({t: (lambda t=t, df=df: masked(df, secret).write.parquet(f"{path}/{t}")) for t, df in tables.items()})
    return {t: spark.read.schema(df.schema).parquet(f"{path}/{t}") for t, df in tables.items()}


def masked_practice_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Copy the live mirrors with masked people and sellers, and sum up the copy's orders.

    The same secret gives the same copy; without one, a new secret is drawn and forgotten.
    """
    live = {t: live_rows(mirrors.build_mirror(spark, root, t)).drop("_synced_at", "_deleted") for t in SHOP_SPECS}
    copy = write_practice_copy(spark, live, new_work_dir(spark, "masked_practice_copy"), secret or secrets.token_hex(32))
    return order_summary(copy)
