"""Distinct and repeat customer counts per seller.

An order links each of its sellers to each of its customers. A real order yields one or two pairs,
but a placeholder ID shared by many rows would produce nearly a cross join of sellers and
customers. To avoid this, sellers and customers are each grouped by their set of large orders, and
only those groups are joined, in equal-sized tiles. The result is exact in both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import tiled_skew_join, look_up
from holdfast.sources.scratch import materialize

# Orders with more rows than this are treated as large.
LARGE_ORDER_THRESHOLD = 100


def seller_reach(
    sellers: DataFrame,
    buyers: DataFrame,
    order_sizes: DataFrame,
    crowd_size: int = LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Count ``customers`` and ``repeat_customers`` per seller.

    ``sellers`` and ``buyers`` hold each order's distinct ``seller_id`` and ``cust_uid`` values.
    ``order_sizes`` holds its ``order_rows``, an upper bound on its number of customers.
    """
    large_orders = order_sizes.filter(F.col("order_rows") > crowd_size)
    large_order_ids = materialize(
        large_orders.select("order_id", F.monotonically_increasing_id().alias("crowd"))
    )
    pairs = (
        sellers.join(large_order_ids, "order_id", "left_anti")
        .join(buyers, "order_id")
        .groupBy("seller_id", "cust_uid")
        .agg(F.count("*").alias("shared"))
    )
    if large_order_ids.isEmpty():
        counts = pairs.selectExpr(
            "seller_id", "1 AS customers", "int(shared > 1) repeat_customers"
        )
    else:
        counts = _count_reach_with_large_orders(
            pairs,
            sellers.join(large_order_ids, "order_id"),
            buyers.join(large_order_ids, "order_id"),
        )
    return counts.groupBy("seller_id").agg(
        F.sum("customers").alias("customers"),
        F.sum("repeat_customers").alias("repeat_customers"),
    )


def _count_reach_with_large_orders(
    pairs: DataFrame, sellers: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return each seller's counts from large orders, plus increments from regular-order pairs."""
    order_set = F.sort_array(F.collect_set("crowd"))
    seller_order_sets = materialize(
        sellers.groupBy("seller_id").agg(order_set.alias("sold_in"))
    )
    buyer_order_sets = materialize(
        buyers.groupBy("cust_uid").agg(order_set.alias("bought_in"))
    )
    shared_orders = F.array_intersect("sold_in", "bought_in")

    seller_groups = seller_order_sets.select("sold_in").distinct()
    buyer_groups = buyer_order_sets.groupBy("bought_in").count()
    # Groups match once per shared large order: the first counts customers, the second repeats.
    large_order_counts = (
        tiled_skew_join(
            seller_groups.withColumn("crowd", F.explode("sold_in")),
            buyer_groups.withColumn("crowd", F.explode("bought_in")),
            "crowd",
        )
        .withColumn("meeting", F.array_position(shared_orders, F.col("crowd")))
        .groupBy("sold_in")
        .agg(*(F.expr(f"sum(if(meeting = {n}, count, 0)) AS met_{n}") for n in (1, 2)))
    )
    pair_increments = (
        pairs.join(buyer_order_sets, "cust_uid", "left")
        .join(seller_order_sets, "seller_id", "left")
        .withColumn("met", F.coalesce(F.array_size(shared_orders), F.lit(0)))
        .selectExpr(
            "seller_id",
            "int(met = 0) AS customers",
            "int(met < 2 AND met + shared > 1) AS repeat_customers",
        )
    )
    return pair_increments.union(
        look_up(seller_order_sets, large_order_counts, "sold_in", "inner").drop(
            "sold_in"
        )
    )
