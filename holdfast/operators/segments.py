"""Reports on RFM segment size and value, and customer migration between segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import fraction, mean, total
from holdfast.functions.orders import CHURN_DAYS, purchase_day
from holdfast.operators import rfm
from holdfast.operators.quantiles import exact_cut_points
from holdfast.operators.ranking import with_grand_totals
from holdfast.schemas import AMOUNT
from holdfast.sources.scratch import materialize


def rfm_segment_summary(scored_customers: DataFrame) -> DataFrame:
    """Compute customer share, spend share and mean recency and frequency per (r, f, m) segment."""
    segments = scored_customers.groupBy("r", "f", "m").agg(
        F.count("*").alias("customers"),
        total("monetary").alias("monetary"),
        mean("recency_days").alias("avg_recency_days"),
        mean("frequency").alias("avg_frequency"),
    )
    return with_grand_totals(segments, ["customers", "monetary"]).select(
        "r",
        "f",
        "m",
        "customers",
        fraction("customers", "customers_total").alias("customer_share"),
        "monetary",
        fraction("monetary", "monetary_total").alias("monetary_share"),
        "avg_recency_days",
        "avg_frequency",
    )


def rfm_migration(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Count customers by total RFM score at the latest purchase day and ``days`` earlier.

    ``from_score`` is null for new customers.
    """
    customers = materialize(
        _compute_current_and_previous_rfm(orders, days).drop("cust_uid")
    )
    null_if_new_customer = "if(earlier_recency_days IS NULL, NULL, {})".format
    keys = {f"to_{name}": sort_key for name, sort_key in rfm.rfm_sort_keys().items()}
    for name, sort_key in rfm.rfm_sort_keys("earlier_").items():
        keys[f"from_{name}"] = null_if_new_customer(sort_key)
    cut_points = exact_cut_points(customers, keys, rfm.SCORE_LEVELS)
    scores = {
        name: F.expr(rfm.quintile_score(keys[name], cut_points[name])) for name in keys
    }
    transitions = (
        customers.withColumns(scores)
        .groupBy(
            F.expr(null_if_new_customer("from_r + from_f + from_m")).alias(
                "from_score"
            ),
            F.expr("to_r + to_f + to_m").alias("to_score"),
        )
        .agg(
            F.count("*").alias("customers"),
            total(F.col("monetary") - F.col("earlier_monetary")).alias(
                "monetary_change"
            ),
        )
    )
    share = fraction(
        "customers", F.sum("customers").over(Window.partitionBy("from_score"))
    )
    return transitions.select(
        "from_score", "to_score", "customers", share.alias("share"), "monetary_change"
    )


def _compute_current_and_previous_rfm(orders: DataFrame, days: int) -> DataFrame:
    """Compute current and previous RFM metrics in a single pass.

    Both measure recency from the current reference date, which does not affect the ranking.
    """
    age_days = F.datediff(F.lit(rfm.resolve_reference_date(orders)), purchase_day())
    per_order = (
        orders.filter("cust_uid IS NOT NULL")
        .groupBy("cust_uid", "order_id")
        .agg(
            F.min(age_days).alias("age"),
            F.sum("gmv").alias("gmv"),
            F.min(F.when(age_days >= days, age_days)).alias("earlier_age"),
            F.sum(F.when(age_days >= days, F.col("gmv"))).alias("earlier_gmv"),
        )
    )
    return per_order.groupBy("cust_uid").agg(
        F.min("age").alias("recency_days"),
        F.count("order_id").alias("frequency"),
        total("gmv", AMOUNT).alias("monetary"),
        F.min("earlier_age").alias("earlier_recency_days"),
        F.count(F.when(F.isnotnull("earlier_age"), F.col("order_id"))).alias(
            "earlier_frequency"
        ),
        total("earlier_gmv", AMOUNT).alias("earlier_monetary"),
    )
