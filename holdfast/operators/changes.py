"""Change data capture (CDC) for orders, with incremental updates to downstream aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.frames import join_null_safe
from holdfast.functions.arithmetic import zero_if_null, total
from holdfast.operators.rfm import purchase_totals
from holdfast.schemas import AMOUNT

# Sort key for changes to the same order; the highest value takes precedence.
PRECEDENCE_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order.

    Handles out-of-order and duplicate events, and supports streaming DataFrames.
    """
    latest_change = F.max_by(F.struct(*changes.columns), F.struct(*PRECEDENCE_COLUMNS))
    return (
        changes.groupBy("order_id")
        .agg(latest_change.alias("winner"))
        .select("winner.*")
    )


def filter_unapplied_changes(
    latest_changes: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return the changes that are newer than any already applied to the same order."""
    applied_versions = applied.select(
        F.col("order_id").alias("known_id"),
        F.struct(*PRECEDENCE_COLUMNS).alias("known"),
    )
    is_stale = [
        F.col("order_id") == F.col("known_id"),
        F.struct(*PRECEDENCE_COLUMNS) <= F.col("known"),
    ]
    return latest_changes.join(applied_versions, is_stale, "left_anti")


def recompute_customer_totals(orders: DataFrame, affected_ids: DataFrame) -> DataFrame:
    """Recompute ``purchase_totals`` for affected customers; totals are null if no orders remain."""
    affected_orders = join_null_safe(orders, affected_ids, ["cust_uid"], "left_semi")
    return join_null_safe(
        affected_ids, purchase_totals(affected_orders), ["cust_uid"], "left"
    )


def restated_days(daily: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes to ``daily`` caused by removed and added revenue."""
    deltas = removed.selectExpr("d", "-orders AS orders", "-gmv AS gmv").unionByName(
        added
    )
    net_deltas = (
        deltas.groupBy("d")
        .agg(F.sum("orders").alias("orders_shift"), total("gmv").alias("gmv_shift"))
        .filter("orders_shift != 0 OR gmv_shift != 0")
    )
    before = zero_if_null("orders")
    after = before + F.col("orders_shift")
    action = (
        F.when(before == 0, "insert").when(after == 0, "delete").otherwise("update")
    )
    return net_deltas.join(daily, "d", "left").select(
        "d",
        action.alias("action"),
        before.alias("orders_before"),
        after.cast("int").alias("orders_after"),
        zero_if_null("gmv").alias("gmv_before"),
        (zero_if_null("gmv") + F.col("gmv_shift")).cast(AMOUNT).alias("gmv_after"),
    )
