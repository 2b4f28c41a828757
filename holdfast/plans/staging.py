"""Jobs that publish the staging views over the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import staging
from holdfast.operators.staging import StagingView
from holdfast.sources.warehouse import Warehouse


def publish_staging_view(warehouse: Warehouse, view: StagingView) -> DataFrame:
    """Create or replace a view and return its rows; fail if its raw table is missing a column."""
    raw_table = warehouse.raw(view.source)
    raw_df = raw_table.read()
    # Re-register the table: it may have been loaded in an earlier session whose catalog is gone.
    raw_table.register()
    warehouse.publish_view(view.name, view.query(raw_table.sql_name, raw_df.schema))
    return view.apply(raw_df)


def _stage_extract(
    spark: SparkSession, source: str, warehouse: str | None, view: StagingView
) -> DataFrame:
    target_warehouse = Warehouse(spark, warehouse)
    target_warehouse.attach_extract(source, view.source)
    return publish_staging_view(target_warehouse, view)


def stage_orders(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish ``staging.orders``: every order row with short time names and an on-time flag."""
    return _stage_extract(spark, source, warehouse, staging.ORDERS)


def stage_order_items(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish ``staging.order_items``: every item row, with missing amounts as zero."""
    return _stage_extract(spark, source, warehouse, staging.ORDER_ITEMS)


def stage_products(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish ``staging.products`` with the heavy or bulky flag that sellers declared."""
    return _stage_extract(spark, source, warehouse, staging.PRODUCTS)


def flag_heavy_bulky(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    min_weight_g: float = staging.MIN_HEAVY_WEIGHT_G,
    min_volume_cm3: float = staging.MIN_BULKY_VOLUME_CM3,
) -> DataFrame:
    """Publish ``staging.products`` with the flag measured from weight and size instead."""
    view = staging.measured_products_view(min_weight_g, min_volume_cm3)
    return _stage_extract(spark, source, warehouse, view)


def stage_reviews(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish ``staging.reviews``: each review's order ID and score, rounded to two decimals."""
    return _stage_extract(spark, source, warehouse, staging.REVIEWS)


def stage_payments(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish ``staging.payments``: all payments, with standardized column names."""
    return _stage_extract(spark, source, warehouse, staging.PAYMENTS)
