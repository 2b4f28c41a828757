"""Shared data types and the schemas of the input extracts. All columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 6)
TOTAL = DecimalType(28, 6)
RATE = DecimalType(10, 6)
TEXT = StringType()
TIME = TimestampNTZType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = layout(
    order_id=TEXT,
    cust_uid=TEXT,
    customer_id=TEXT,
    cust_state=TEXT,
    order_purchase_timestamp=TIME,
    order_delivered_customer_date=TIME,
    order_estimated_delivery_date=TIME,
    gmv=AMOUNT,
    merchandise_total=AMOUNT,
    freight_total=AMOUNT,
    pay_total=AMOUNT,
    review_score=AMOUNT,
    main_payment_type=TEXT,
    any_heavy_bulky=BooleanType(),
)
ITEMS = layout(
    order_id=TEXT, product_id=TEXT, seller_id=TEXT, price=AMOUNT, freight_value=AMOUNT
)
PRODUCTS = layout(
    product_id=TEXT,
    product_category_name=TEXT,
    product_weight_g=AMOUNT,
    product_length_cm=AMOUNT,
    product_height_cm=AMOUNT,
    product_width_cm=AMOUNT,
    product_volume_cm3=AMOUNT,
    is_heavy_bulky=BooleanType(),
)
REVIEWS = layout(order_id=TEXT, review_score=AMOUNT, review_comment=TEXT)
PAYMENTS = layout(
    order_id=TEXT,
    main_payment_type=TEXT,
    pay_total=AMOUNT,
    installments_max=LongType(),
    n_payment_methods=LongType(),
)
SCORES = layout(cust_uid=TEXT, churn_prob=DoubleType())
ORDER_CHANGES = StructType(
    layout(change_id=LongType(), changed_at=TIME, is_deleted=BooleanType()).fields
    + ORDERS.fields
)
CONTACTS = layout(
    contact_id=LongType(),
    cust_uid=TEXT,
    experiment=TEXT,
    arm=TEXT,
    discount=AMOUNT,
    sent_at=TIME,
)

# Schemas of the five extracts in the raw layer, keyed by table name.
RAW_TABLES = {
    "features_orders": ORDERS,
    "order_items_clean": ITEMS,
    "products_clean": PRODUCTS,
    "order_reviews_dedup": REVIEWS,
    "payments_order_agg": PAYMENTS,
}
EXTRACTS = {
    **RAW_TABLES,
    "campaign_scores": SCORES,
    "order_changes": ORDER_CHANGES,
    "campaign_contacts": CONTACTS,
    "campaign_orders": ORDERS,
}
