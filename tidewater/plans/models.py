"""Delivery models trained on the live mirrors.

* ``delivery_time_model``: expected days from carrier hand-over to delivery
  per route (seller state to customer state), learned as a grouped mean with
  a fallback to the seller state and then to all routes; applied to orders
  in transit.
* ``late_delivery_model``: a logistic regression on order features for
  whether a shipped order arrives after its estimate; scores open orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.merge import live_rows
from tidewater.plans import mirrors
from tidewater.session import new_work_dir


NUMERIC = ["promised_days", "approval_days", "handover_days", "n_items", "value", "freight"]

# What the models read of an order.
FEATURES = [
    "order_id", "seller_state", "customer_state", *NUMERIC, "transit_days",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]


def _live(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        t: live_rows(mirrors.build_mirror(spark, root, t))
        for t in ("orders", "order_items", "customers", "sellers")
    }


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The features of all live orders, stored once: a model goes over them many times."""
    path = f"{new_work_dir(spark, 'order_features')}/features"
    order_features(_live(spark, root)).select(*FEATURES).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _days(later: str, earlier: str):
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(86_400_000_000.0)


def order_features(m: dict[str, DataFrame]) -> DataFrame:
    """Per order: route states, item count, value, freight and time gaps."""
    items = m["order_items"]
    first_line = Window.partitionBy("order_id").orderBy("order_item_id")
    lead_seller = (
        items.withColumn("_rn", F.row_number().over(first_line)).where(F.col("_rn") == 1).select("order_id", "seller_id")
    )
    totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").cast("double").alias("value"),
        F.sum("freight_value").cast("double").alias("freight"),
    )
    sellers = m["sellers"].where(F.col("seller_id").isNotNull()).select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    customers = m["customers"].select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    return (
        m["orders"]
        .join(totals, "order_id", "left")
        .join(lead_seller, "order_id", "left")
        .join(sellers, "seller_id", "left")
        .join(customers, "customer_id", "left")
        .withColumn("promised_days", _days("order_estimated_delivery_date", "order_purchase_timestamp"))
        .withColumn("approval_days", _days("order_approved_at", "order_purchase_timestamp"))
        .withColumn("handover_days", _days("order_delivered_carrier_date", "order_purchase_timestamp"))
        .withColumn("transit_days", _days("order_delivered_customer_date", "order_delivered_carrier_date"))
    )


def delivery_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery for orders handed to the carrier but not delivered."""
    f = _stored_features(spark, root)
    done = f.where(F.col("transit_days").isNotNull() & (F.col("transit_days") >= 0))
    by_route = done.groupBy("seller_state", "customer_state").agg(
        F.avg("transit_days").alias("route_days"), F.count(F.lit(1)).alias("route_n")
    )
    by_seller = done.groupBy("seller_state").agg(F.avg("transit_days").alias("seller_days"))
    overall = done.agg(F.avg("transit_days").alias("all_days")).first()["all_days"] or 0.0
    open_ = f.where(F.col("order_delivered_carrier_date").isNotNull() & F.col("order_delivered_customer_date").isNull())
    pred = (
        open_.join(by_route, ["seller_state", "customer_state"], "left")
        .join(by_seller, "seller_state", "left")
        .withColumn("expected_days", F.coalesce("route_days", "seller_days", F.lit(float(overall))))
    )
    return pred.select(
        "order_id",
        "seller_state",
        "customer_state",
        "order_delivered_carrier_date",
        F.col("expected_days"),
        (F.col("order_delivered_carrier_date") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("expected_days") * 86400).cast("decimal(18,6)"))).alias("expected_delivery"),
        F.coalesce(F.col("route_n"), F.lit(0)).alias("route_orders"),
    )


def late_delivery_estimator():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    imputed = [f"{c}_i" for c in NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=["seller_state", "customer_state"], outputCols=["ss_i", "cs_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["ss_i", "cs_i"], outputCols=["ss_v", "cs_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=imputed + ["ss_v", "cs_v"], outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def late_training_rows(features: DataFrame) -> DataFrame:
    delivered = features.where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return delivered.withColumn("label", late.cast("double")).withColumn(
        "seller_state", F.coalesce("seller_state", F.lit("?"))
    ).withColumn("customer_state", F.coalesce("customer_state", F.lit("?")))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each shipped, undelivered order arrives after its estimate."""
    f = _stored_features(spark, root)
    train = late_training_rows(f)
    model = late_delivery_estimator().fit(train)
    open_ = (
        f.where(F.col("order_delivered_carrier_date").isNotNull() & F.col("order_delivered_customer_date").isNull())
        .withColumn("seller_state", F.coalesce("seller_state", F.lit("?")))
        .withColumn("customer_state", F.coalesce("customer_state", F.lit("?")))
    )
    scored = model.transform(open_)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "order_id",
        "order_estimated_delivery_date",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
    )
