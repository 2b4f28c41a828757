"""Read-only reports on revenue, sellers, products and payments."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import products, revenue, sellers, staging
from holdfast.sources.extracts import read_extract
from holdfast.sources.staged import read_staged_items, read_staged_orders


def revenue_by_all_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Compute dashboard totals for every combination of month, state and payment type."""
    return revenue.revenue_by_all_dimensions(read_staged_orders(spark, source))


def approx_distinct_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly, trailing-quarter and cumulative distinct customers per state."""
    return revenue.approx_distinct_customers(read_staged_orders(spark, source))


def approx_delivery_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate percentiles of delivery time in days per state."""
    return revenue.approx_delivery_percentiles(read_staged_orders(spark, source))


def payment_installment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments by method and number of installments."""
    payments = staging.stage_payments(read_extract(spark, source, "payments_order_agg"))
    return revenue.payment_installment_profile(payments)


def seller_gmv(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seller's revenue from items with a matching order."""
    return sellers.seller_gmv(
        read_staged_items(spark, source), read_staged_orders(spark, source)
    )


def seller_dominant_state(spark: SparkSession, source: str) -> DataFrame:
    """Return the state to which each seller ships the most items."""
    return sellers.seller_dominant_state(
        read_staged_items(spark, source), read_staged_orders(spark, source)
    )


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each seller's customers, repeat customers, on-time rate and review scores."""
    return sellers.seller_scorecard(
        read_staged_items(spark, source), read_staged_orders(spark, source)
    )


def state_seller_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure seller revenue concentration per state and month."""
    items = read_staged_items(spark, source)
    orders = read_staged_orders(spark, source)
    return sellers.state_seller_concentration(items, orders)


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare product categories by units, revenue and review score."""
    return products.category_performance(
        read_staged_items(spark, source),
        read_extract(spark, source, "products_clean"),
        read_extract(spark, source, "order_reviews_dedup"),
    )


def heavy_bulky_delivery_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare delivery, freight and reviews by state and measured heavy/bulky flag."""
    return products.heavy_bulky_delivery_impact(
        read_staged_orders(spark, source),
        read_staged_items(spark, source),
        staging.flag_heavy_bulky(read_extract(spark, source, "products_clean")),
    )
