"""Seller and regional reports that join items to orders.

An item counts once for every order row with the same ``order_id``. To avoid join fan-out, order
rows are pre-aggregated to counts, which are used to weight the items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import fraction, zero_if_null, rounded_ratio, total
from holdfast.functions.orders import item_revenue, state_or_unknown, purchase_month
from holdfast.operators.joins import find_skewed_keys, look_up
from holdfast.operators.ranking import with_grand_totals, with_running_totals
from holdfast.operators.reach import seller_reach
from holdfast.schemas import AMOUNT, RATE
from holdfast.sources.scratch import materialize


def order_row_counts(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count rows per non-null ``order_id`` and combination of dimensions, as ``order_rows``."""
    valid_orders = orders.filter("order_id IS NOT NULL")
    return valid_orders.groupBy("order_id", *dimensions).agg(
        F.count("*").alias("order_rows")
    )


def _aggregate_seller_orders(items: DataFrame) -> DataFrame:
    return (
        items.filter("order_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("units"), total(item_revenue()).alias("revenue"))
    )


def _select_item_units(items: DataFrame) -> DataFrame:
    units = F.lit(1).alias("units")
    revenue = item_revenue().alias("revenue")
    return items.select("order_id", "seller_id", units, revenue)


def _aggregate_sales(joined: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return joined.groupBy("seller_id", *dimensions).agg(
        F.sum(F.col("units") * F.col("order_rows")).alias("items"),
        total(F.col("revenue") * F.col("order_rows")).alias("gmv"),
    )


def seller_sales(
    items: DataFrame, orders: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``items`` and ``gmv`` by seller and the given order dimensions.

    Each table is shuffled once, by ``order_id``. Skewed keys that would overload a task are
    handled separately, with both sides pre-aggregated before the join.
    """
    skewed_keys = find_skewed_keys("order_id", items, orders)
    is_skewed = F.col("order_id").isin(skewed_keys)
    counts = order_row_counts(
        orders.filter(~is_skewed).repartition("order_id"), dimensions
    )
    joined = _select_item_units(items.filter(~is_skewed)).join(counts, "order_id")
    if skewed_keys:
        counts = order_row_counts(orders.filter(is_skewed), dimensions)
        totals = _aggregate_seller_orders(items.filter(is_skewed))
        joined = joined.unionByName(look_up(totals, counts, "order_id", "inner"))
    return _aggregate_sales(joined, dimensions)


def sales_from_counts(
    items: DataFrame, counts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute ``seller_sales`` from materialized ``order_row_counts`` output."""
    return _aggregate_sales(
        _select_item_units(items).join(counts, "order_id"), dimensions
    )


def seller_gmv(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum price plus freight per seller for items that match an order."""
    sales = seller_sales(items, orders)
    return sales.select("seller_id", F.col("gmv").cast(AMOUNT).alias("gmv"))


def _sellers_with_state(items: DataFrame, orders: DataFrame) -> DataFrame:
    top_state = F.min(
        F.struct(-F.col("items"), F.isnull("cust_state"), "cust_state")
    ).cust_state
    state = state_or_unknown(F.when(F.isnotnull("seller_id"), top_state))
    return (
        seller_sales(items, orders, ["cust_state"])
        .groupBy("seller_id")
        .agg(state.alias("state"), total("gmv", AMOUNT).alias("gmv"))
    )


def seller_dominant_state(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the state each seller ships the most items to, breaking ties by byte order."""
    return _sellers_with_state(items, orders).select("seller_id", "state")


def seller_pareto(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each seller's dominant state, revenue rank and cumulative share of total revenue.

    Sellers with equal revenue get the same rank and a cumulative share that includes all of them.
    """
    sellers = materialize(_sellers_with_state(items, orders))
    ties = sellers.groupBy("gmv").agg(
        F.count("*").alias("tied"), F.sum("gmv").alias("revenue")
    )
    ranks = with_running_totals(ties, [F.desc("gmv")], ["tied", "revenue"]).select(
        "gmv",
        F.expr("int(tied_through - tied + 1) AS rank"),
        rounded_ratio("revenue_through", "revenue_total", RATE).alias(
            "cumulative_share"
        ),
    )
    return sellers.join(ranks, "gmv").select("seller_id", "state", *ranks.columns)


def geo_state(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute each state's share of customers, ``sellers`` (by dominant state) and revenue.

    ``desert_index``, customer share minus seller share, is high where a state is underserved.
    A customer with orders in two states is counted in both.
    """
    demand = orders.groupBy(state_or_unknown().alias("state")).agg(
        F.count_distinct("cust_uid").alias("customers"), F.sum("gmv").alias("gmv")
    )
    supply = sellers.groupBy("state").agg(F.count("*").alias("sellers"))
    states = demand.join(supply, "state", "full").select(
        "state",
        zero_if_null("customers").cast("decimal(19,0)").alias("customers"),
        zero_if_null("sellers").cast("decimal(19,0)").alias("sellers"),
        zero_if_null("gmv").alias("gmv"),
    )
    gap = F.expr("customers * sellers_total - sellers * customers_total")
    return with_grand_totals(states, ["customers", "sellers", "gmv"]).select(
        "state",
        rounded_ratio("customers", "customers_total", RATE).alias("cust_share"),
        rounded_ratio("sellers", "sellers_total", RATE).alias("seller_share"),
        rounded_ratio("gmv", "gmv_total", RATE).alias("gmv_share"),
        rounded_ratio(gap, F.expr("customers_total * sellers_total"), RATE).alias(
            "desert_index"
        ),
    )


def seller_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute orders, GMV, customers, repeat customers, on-time rate and mean review per seller.

    Each item counts once. Each order row counts once per seller, regardless of its item count.
    """
    seller_orders = materialize(
        _aggregate_seller_orders(items.filter("seller_id IS NOT NULL")).drop("units")
    )
    orders = orders.filter("order_id IS NOT NULL")
    order_metrics = materialize(
        orders.groupBy("order_id").agg(
            F.count("*").alias("order_rows"),
            F.sum("ontime_flag").alias("ontime_rows"),
            F.sum("review_score").alias("review_points"),
            F.count("review_score").alias("reviews"),
        )
    )
    seller_metrics = (
        seller_orders.join(order_metrics, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            total("revenue").alias("gmv"),
            fraction(F.sum("ontime_rows"), F.sum("order_rows")).alias("ontime_rate"),
            fraction(F.sum("review_points"), F.sum("reviews")).alias("avg_review"),
        )
    )
    buyers = (
        orders.filter("cust_uid IS NOT NULL").select("order_id", "cust_uid").distinct()
    )
    reach = seller_reach(
        seller_orders.select("order_id", "seller_id"), buyers, order_metrics
    )
    return seller_metrics.join(reach, "seller_id", "left").select(
        "seller_id",
        "orders",
        "gmv",
        zero_if_null("customers").alias("customers"),
        zero_if_null("repeat_customers").alias("repeat_customers"),
        "ontime_rate",
        "avg_review",
    )


def state_seller_concentration(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Measure revenue concentration per month and state among sellers with positive GMV.

    ``sellers_for_80pct`` is the minimum number of sellers that account for 80% of revenue.
    ``concentration`` is the Herfindahl index: the sum of the sellers' squared shares.
    """
    group_cols = ["month", "state"]
    dated_orders = orders.filter("order_ts IS NOT NULL").select(
        "order_id", purchase_month().alias("month"), state_or_unknown().alias("state")
    )
    sales = seller_sales(
        items.filter("seller_id IS NOT NULL"), dated_orders, group_cols
    )
    positive_sales = sales.filter("gmv > 0").drop("items")
    return (
        with_running_totals(
            positive_sales, [F.desc("gmv"), "seller_id"], ["gmv"], within=group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("sellers"),
            total("gmv").alias("gmv"),
            F.expr("max(if(gmv_through = gmv, seller_id, NULL)) AS top_seller_id"),
            F.expr(
                "count_if((gmv_through - gmv) * 5 < gmv_total * 4) AS sellers_for_80pct"
            ),
            F.sum(fraction("gmv", "gmv_total") ** 2).alias("concentration"),
        )
    )
