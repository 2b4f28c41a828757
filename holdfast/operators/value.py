"""Customer value reports: rolling spend, revenue at risk, and the dashboard's customer list."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import rounded_ratio, total
from holdfast.functions.orders import (
    CHURN_DAYS,
    is_customer_purchase,
    state_or_unknown,
    purchase_day,
    seconds_between,
)
from holdfast.operators.campaigns import dedupe_predictions
from holdfast.operators.rfm import resolve_reference_date
from holdfast.schemas import AMOUNT


def aggregate_customer_days(orders: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``gmv`` by ``cust_uid`` and day ``d``, keeping null keys."""
    return orders.groupBy("cust_uid", purchase_day().alias("d")).agg(
        F.count("*").alias("orders"), total("gmv").alias("gmv")
    )


def customer_daily_gmv(orders: DataFrame) -> DataFrame:
    """Return ``gmv`` per customer and purchase day ``d``."""
    daily_totals = aggregate_customer_days(orders.filter(is_customer_purchase()))
    return daily_totals.select("cust_uid", "d", F.col("gmv").cast(AMOUNT))


def clv_proxy(orders: DataFrame, window_days: int = CHURN_DAYS) -> DataFrame:
    """Compute ``clv_90d``, the trailing-window mean daily spend, per customer and purchase day."""
    return clv_of_days(
        aggregate_customer_days(orders.filter(is_customer_purchase())), window_days
    )


def clv_of_days(days: DataFrame, window_days: int = CHURN_DAYS) -> DataFrame:
    """Compute ``clv_proxy`` from ``aggregate_customer_days`` output that has no null keys.

    The window runs over daily totals, so it holds at most one row per customer and calendar day.
    Rows are range-partitioned by customer ID, so a lookup on the stored table reads a single file.
    """
    if window_days < 1:
        raise ValueError(f"window_days must be at least 1, not {window_days}")
    customer_window = Window.partitionBy("cust_uid").orderBy(F.unix_date("d"))
    trailing_window = customer_window.rangeBetween(1 - window_days, 0)
    avg_daily_spend = rounded_ratio(
        F.sum("gmv").over(trailing_window), F.lit(window_days)
    )
    return days.repartitionByRange("cust_uid").select(
        "cust_uid", F.col("d").alias("as_of_date"), avg_daily_spend.alias("clv_90d")
    )


def rfm_customers(
    scored_customers: DataFrame,
    snapshot: DataFrame,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Enrich scored customers with snapshot averages and churn probability, where available."""
    averages = snapshot.selectExpr(
        "cust_uid", "avg_order_value AS aov", "ontime_rate", "heavy_bulky_share"
    )
    scores = scored_customers.select("cust_uid", "r", "f", "m", "rfm_sum")
    customers = scores.join(averages, "cust_uid", "left")
    if predictions is None:
        return customers.withColumn("churn_prob", F.lit(None).cast("double"))
    return customers.join(dedupe_predictions(predictions), "cust_uid", "left")


def revenue_at_risk(
    orders: DataFrame, predictions: DataFrame, ref_date: date | str | None = None
) -> DataFrame:
    """Compute each state's spend over the last 90 days, in total and weighted by churn score.

    Customers are assigned to the state of their latest purchase, breaking ties by byte order.
    """
    as_of = F.lit(resolve_reference_date(orders, ref_date)).cast("date")
    recency_key = F.struct(
        seconds_between(F.col("order_ts"), as_of.cast("timestamp_ntz")),
        F.isnull("cust_state"),
        "cust_state",
    )
    recent_spend = F.when(F.datediff(as_of, purchase_day()) < CHURN_DAYS, F.col("gmv"))
    customers = (
        orders.filter(is_customer_purchase())
        .groupBy("cust_uid")
        .agg(
            F.min(recency_key).cust_state.alias("cust_state"),
            total(recent_spend).alias("spend"),
        )
    )
    return (
        customers.join(dedupe_predictions(predictions), "cust_uid", "left")
        .groupBy(state_or_unknown().alias("state"))
        .agg(
            F.count("*").alias("customers"),
            F.count("churn_prob").alias("scored_customers"),
            total("spend").alias("gmv_90d"),
            total(F.col("churn_prob") * F.col("spend"), "double").alias("gmv_at_risk"),
        )
    )
