"""Table specifications: name, columns, key, required columns and references.

The seven merges, the constraint checks and the subset walk differ only in
these values, so every operator takes a ``TableSpec`` instead of naming
columns itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


def spark_type(name: str) -> T.DataType:
    """The Spark type of a column type name used in the specs."""
    simple = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "timestamp_ntz": T.TimestampNTZType()}
    if name in simple:
        return simple[name]
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = (int(x) for x in name[len("decimal(") : -1].split(","))
        return T.DecimalType(precision, scale)
    raise ValueError(f"unknown column type {name}")


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent``'s key."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.key]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, spark_type(t), True) for c, t in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


_TS = "timestamp_ntz"
_MONEY = "decimal(10,2)"

CUSTOMERS = TableSpec(
    "customers",
    (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    key=("customer_id",),
    required=("customer_id",),
)

SELLERS = TableSpec(
    "sellers",
    (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    key=("seller_id",),
    required=("seller_id",),
)

# The spelling "lenght" is the source's column name and part of the data's schema.
PRODUCTS = TableSpec(
    "products",
    (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_lenght", "int"),
        ("product_description_lenght", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "int"),
        ("product_length_cm", "int"),
        ("product_height_cm", "int"),
        ("product_width_cm", "int"),
    ),
    key=("product_id",),
    required=("product_id",),
)

CATEGORIES = TableSpec(
    "product_category_name_translation",
    (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
    key=("product_category_name",),
    required=("product_category_name",),
)

ORDERS = TableSpec(
    "orders",
    (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    key=("order_id",),
    required=("order_id", "customer_id"),
    references=(Reference("customer_id", "customers"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    key=("order_id", "order_item_id"),
    required=("order_id", "order_item_id"),
    references=(
        Reference("order_id", "orders"),
        Reference("product_id", "products"),
        Reference("seller_id", "sellers"),
    ),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", _MONEY),
    ),
    key=("order_id", "payment_sequential"),
    required=("order_id", "payment_sequential"),
    references=(Reference("order_id", "orders"),),
)

# Parents before children: the order in which loads replace table contents.
SHOP_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (CUSTOMERS, SELLERS, PRODUCTS, CATEGORIES, ORDERS, ORDER_ITEMS, ORDER_PAYMENTS)
}


def with_columns(specs: dict[str, TableSpec], added: dict[str, list[str]]) -> dict[str, TableSpec]:
    """The specifications with further text columns after each table's own."""
    return {t: replace(s, columns=s.columns + tuple((c, "string") for c in added.get(t, ()))) for t, s in specs.items()}
