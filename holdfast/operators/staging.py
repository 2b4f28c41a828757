"""The staging layer: standardizes raw column names and types without adding or removing rows.

Each projection is defined once, as SQL expressions, so that it can be applied to a DataFrame or
published as a view that other sessions can query.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructType

from holdfast import schemas
from holdfast.frames import require_columns
from holdfast.schemas import TEXT

# Inclusive weight and volume (length x height x width) thresholds for heavy or bulky products.
MIN_HEAVY_WEIGHT_G = 5_000
MIN_BULKY_VOLUME_CM3 = 45_000


@dataclass(frozen=True)
class StagingView:
    """A view that casts raw table ``source`` to the ``inputs`` schema and selects ``outputs``."""

    name: str
    source: str
    inputs: StructType
    outputs: Sequence[str]

    def apply(self, raw: DataFrame) -> DataFrame:
        return raw.selectExpr(*self._typed_inputs(raw.schema)).selectExpr(*self.outputs)

    def query(self, relation: str, schema: StructType) -> str:
        """Build the SQL equivalent of ``apply`` for a relation with the given schema."""
        casts_sql = ", ".join(self._typed_inputs(schema))
        return f"SELECT {', '.join(self.outputs)} FROM (SELECT {casts_sql} FROM {relation})"

    def _typed_inputs(self, source_schema: StructType) -> list[str]:
        """Build casts to the declared types. Blank strings become null in non-string columns."""
        require_columns(source_schema.names, self.inputs.names, self.source)
        casts = []
        for field in self.inputs:
            expr = field.name
            if source_schema[field.name].dataType == TEXT and field.dataType != TEXT:
                expr = f"nullif(trim({expr}), '')"
            casts.append(
                f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
            )
        return casts


ORDERS = StagingView(
    "orders",
    "features_orders",
    schemas.ORDERS,
    [
        "order_id",
        "cust_uid",
        "order_purchase_timestamp AS order_ts",
        "order_delivered_customer_date AS delivered_ts",
        "order_estimated_delivery_date AS eta_ts",
        "customer_id",
        "cust_state",
        "gmv",
        "merchandise_total",
        "freight_total",
        "pay_total",
        "review_score",
        "main_payment_type",
        "any_heavy_bulky",
        "if(order_delivered_customer_date <= order_estimated_delivery_date, 1, 0) AS ontime_flag",
    ],
)
ORDER_ITEMS = StagingView(
    "order_items",
    "order_items_clean",
    schemas.ITEMS,
    [
        "order_id",
        "product_id",
        "seller_id",
        "coalesce(price, 0) AS item_price",
        "coalesce(freight_value, 0) AS item_freight",
    ],
)
_MEASURED_PRODUCTS = StructType(
    [
        c
        for c in schemas.PRODUCTS
        if c.name not in ("product_volume_cm3", "is_heavy_bulky")
    ]
)
PRODUCTS = StagingView(
    "products",
    "products_clean",
    schemas.PRODUCTS,
    [
        *_MEASURED_PRODUCTS.names,
        "product_volume_cm3",
        "if(is_heavy_bulky, 1, 0) AS heavy_bulky_flag",
    ],
)
REVIEWS = StagingView(
    "reviews",
    "order_reviews_dedup",
    schemas.layout(order_id=TEXT, review_score=DecimalType(10, 2)),
    ["order_id", "review_score"],
)
PAYMENTS = StagingView(
    "payments",
    "payments_order_agg",
    schemas.PAYMENTS,
    [
        "order_id",
        "main_payment_type AS payment_type",
        "pay_total AS payment_value",
        "installments_max",
        "n_payment_methods",
    ],
)
VIEWS = (ORDERS, ORDER_ITEMS, PRODUCTS, REVIEWS, PAYMENTS)


def measured_products_view(
    min_weight_g: float = MIN_HEAVY_WEIGHT_G,
    min_volume_cm3: float = MIN_BULKY_VOLUME_CM3,
) -> StagingView:
    """Build a products view that flags by weight and volume instead of ``is_heavy_bulky``."""
    weight, volume = (
        f"{Decimal(str(limit)):f}BD" for limit in (min_weight_g, min_volume_cm3)
    )
    # Spark keeps only six of the multiplication's eighteen decimal places, so scale both sides to
    # avoid precision loss. Fall back to floating point only on decimal overflow.
    area = "product_length_cm * product_height_cm"
    is_bulky = (
        f"coalesce(try_multiply({area}, product_width_cm * 1E12BD) >= {volume} * 1E12BD, "
        f"{area} * double(product_width_cm) >= {volume})"
    )
    heavy_or_bulky = (
        f"if(product_weight_g >= {weight} OR {is_bulky}, 1, 0) AS heavy_bulky_flag"
    )
    outputs = [*_MEASURED_PRODUCTS.names, heavy_or_bulky]
    return StagingView(PRODUCTS.name, PRODUCTS.source, _MEASURED_PRODUCTS, outputs)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage orders with shortened timestamp column names and ``ontime_flag``.

    An order with a null actual or estimated delivery timestamp is treated as late.
    """
    return ORDERS.apply(raw)


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Stage order items, defaulting null ``item_price`` and ``item_freight`` to 0."""
    return ORDER_ITEMS.apply(raw)


def stage_products(raw: DataFrame) -> DataFrame:
    """Stage products, converting the seller-declared ``is_heavy_bulky`` to a 0/1 flag."""
    return PRODUCTS.apply(raw)


def flag_heavy_bulky(
    raw: DataFrame,
    min_weight_g: float = MIN_HEAVY_WEIGHT_G,
    min_volume_cm3: float = MIN_BULKY_VOLUME_CM3,
) -> DataFrame:
    """Flag products whose weight or computed volume meets or exceeds its threshold."""
    return measured_products_view(min_weight_g, min_volume_cm3).apply(raw)


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Stage reviews, rounding scores to two decimal places and dropping the comments."""
    return REVIEWS.apply(raw)


def stage_payments(raw: DataFrame) -> DataFrame:
    """Stage payments with the standard ``payment_type`` and ``payment_value`` column names."""
    return PAYMENTS.apply(raw)
