"""Product reports: category performance and the delivery impact of heavy or bulky goods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.frames import join_null_safe
from holdfast.functions.arithmetic import fraction, mean, zero_if_null, total
from holdfast.functions.orders import (
    SECONDS_PER_DAY,
    delivery_seconds,
    item_revenue,
    state_or_unknown,
)
from holdfast.operators.joins import look_up
from holdfast.operators.ranking import with_grand_totals
from holdfast.sources.scratch import materialize


def category_performance(
    items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate units, orders, sellers, revenue and mean review by category, including null.

    A product listed under several categories is assigned the first in byte order. Each order's
    mean score counts once per category, regardless of how many of its items are in that category.
    """
    categories = products.groupBy("product_id").agg(
        F.min("product_category_name").alias("category")
    )
    categorized_items = materialize(
        look_up(items, categories, "product_id").select(
            "category", "order_id", "seller_id", item_revenue().alias("revenue")
        )
    )
    category_orders = categorized_items.groupBy("category", "order_id").agg(
        F.count("*").alias("units"), F.sum("revenue").alias("revenue")
    )
    order_scores = reviews.groupBy("order_id").agg(mean("review_score").alias("score"))
    sales = (
        category_orders.join(order_scores, "order_id", "left")
        .groupBy("category")
        .agg(
            F.sum("units").alias("units"),
            F.count("order_id").alias("orders"),
            total("revenue").alias("gmv"),
            F.avg("score").alias("avg_review"),
        )
    )
    seller_counts = categorized_items.groupBy("category").agg(
        F.count_distinct("seller_id").alias("sellers")
    )
    return with_grand_totals(
        join_null_safe(sales, seller_counts, ["category"]), ["gmv"]
    ).select(
        "category",
        "units",
        "orders",
        "sellers",
        "gmv",
        fraction("gmv", "gmv_total").alias("gmv_share"),
        "avg_review",
    )


def heavy_bulky_delivery_impact(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare late rate, delivery days, freight and reviews of heavy and other orders by state.

    An order is heavy if one of its items is a product with ``heavy_bulky_flag`` set in any row.
    """
    heavy_products = (
        products.filter("heavy_bulky_flag = 1").select("product_id").distinct()
    )
    heavy_orders = (
        look_up(items, heavy_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.lit(1).alias("heavy"))
    )
    return (
        look_up(orders, heavy_orders, "order_id")
        .groupBy(
            state_or_unknown().alias("state"),
            zero_if_null("heavy").alias("heavy_bulky_flag"),
        )
        .agg(
            F.count("*").alias("orders"),
            mean(1 - F.col("ontime_flag")).alias("late_rate"),
            (mean(delivery_seconds()) / SECONDS_PER_DAY).alias("avg_delivery_days"),
            mean("freight_total").alias("avg_freight"),
            mean("review_score").alias("avg_review"),
        )
    )
