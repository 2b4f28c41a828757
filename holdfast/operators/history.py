"""Point-in-time purchase history features for each customer order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import zero_if_null
from holdfast.functions.orders import (
    SECONDS_PER_DAY,
    TRAILING_DAYS,
    is_customer_purchase,
)
from holdfast.schemas import TOTAL
from holdfast.sources.scratch import materialize

# Customers with more order rows than this are treated as skewed and split across tasks.
MAX_ROWS_PER_WINDOW = 50_000

_MICROS_PER_MINUTE = 60 * 10**6
_COUNTS = ("prior_orders", *(f"orders_{days}d" for days in TRAILING_DAYS))
_FEATURES = (_COUNTS[0], "prior_gmv", *_COUNTS[1:], "recency_days")


def purchase_history_features(
    orders: DataFrame, max_rows_per_window: int = MAX_ROWS_PER_WINDOW
) -> DataFrame:
    """Compute features for each dated order row from the customer's strictly earlier rows.

    Most customers need one shuffle and one window. Skewed customers, such as resellers, have too
    many rows for that and are partitioned by minute.
    """
    purchases = orders.filter(is_customer_purchase()).selectExpr(
        "order_id",
        "cust_uid",
        "order_ts",
        "(order_ts - TIMESTAMP_NTZ'0001-01-01') div INTERVAL 1 MICROSECOND AS instant",
        "1 AS orders",
        "gmv",
    )
    row_counts = purchases.groupBy("cust_uid").count()
    skewed_keys = materialize(
        row_counts.filter(F.col("count") > max_rows_per_window).select("cust_uid")
    )
    columns = ("order_id", "cust_uid", "order_ts", *_FEATURES)
    if skewed_keys.isEmpty():
        return _with_history_features(purchases, ["cust_uid"]).select(*columns)
    regular_df = _with_history_features(
        purchases.join(skewed_keys, "cust_uid", "left_anti"), ["cust_uid"]
    )
    skewed_df = _with_history_features_by_minute(
        purchases.join(skewed_keys, "cust_uid", "left_semi")
    )
    return regular_df.select(*columns).union(skewed_df.select(*columns))


def _with_history_features(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add history features from ``orders`` and ``gmv`` at earlier timestamps in each partition."""
    window = Window.partitionBy(*partition_cols)
    prior_window = window.orderBy("instant").rangeBetween(Window.unboundedPreceding, -1)
    prior_orders = zero_if_null(F.sum("orders").over(prior_window))

    def count_trailing_orders(days: int) -> Column:
        expired_window = window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -days
        )
        return (
            prior_orders - zero_if_null(F.sum("orders").over(expired_window))
        ).alias(f"orders_{days}d")

    return df.withColumn(
        "day", F.expr(f"int(instant div {SECONDS_PER_DAY * 10**6})")
    ).select(
        "*",
        prior_orders.alias("prior_orders"),
        zero_if_null(F.sum("gmv").over(prior_window)).cast(TOTAL).alias("prior_gmv"),
        *map(count_trailing_orders, TRAILING_DAYS),
        (F.col("day") - F.max("day").over(prior_window)).alias("recency_days"),
    )


def _with_history_features_by_minute(purchases: DataFrame) -> DataFrame:
    """Add history features by combining totals from earlier minutes and the current minute.

    One window has a row per minute and the other a row per timestamp within a minute, so both
    are bounded by time granularity rather than by the number of orders.
    """
    aggregations = (F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"))
    minute = F.expr(f"instant - instant % {_MICROS_PER_MINUTE}")
    instant_totals = materialize(
        purchases.groupBy("cust_uid", "instant").agg(*aggregations)
    )
    minute_totals = instant_totals.groupBy("cust_uid", minute.alias("instant")).agg(
        *aggregations
    )
    minute_offsets = _with_history_features(minute_totals, ["cust_uid"]).selectExpr(
        "cust_uid",
        "instant AS minute",
        *(f"{name} AS before_{name}" for name in _FEATURES),
    )
    minute_keys = ["cust_uid", "minute"]
    joined_df = instant_totals.withColumn("minute", minute).join(
        minute_offsets, minute_keys
    )
    history = _with_history_features(joined_df, minute_keys).selectExpr(
        "cust_uid",
        "instant",
        *(f"before_{name} + prior_orders AS {name}" for name in _COUNTS),
        f"CAST(before_prior_gmv + prior_gmv AS {TOTAL.simpleString()}) AS prior_gmv",
        "coalesce(recency_days, before_recency_days) AS recency_days",
    )
    return purchases.join(history, ["cust_uid", "instant"])
