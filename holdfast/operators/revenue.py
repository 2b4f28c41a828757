"""Order, revenue, delivery and payment reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import (
    indicator,
    fraction,
    rounded_ratio,
    total,
    integer_divide,
)
from holdfast.functions.orders import (
    SECONDS_PER_DAY,
    delivery_seconds,
    is_customer_purchase,
    state_or_unknown,
    month_index,
    purchase_day,
    purchase_month,
    rounded_review_score,
)
from holdfast.functions.sketches import hll_sketch_sql
from holdfast.operators.ranking import with_grand_totals, with_running_totals
from holdfast.schemas import AMOUNT, RATE


def daily_kpis(orders: DataFrame, with_undated: bool = False) -> DataFrame:
    """Compute daily order row count, GMV, on-time and late rates, mean review and heavy share.

    ``with_undated`` adds a null-date row for orders without a purchase timestamp. Those orders
    are counted, but their GMV and review scores are excluded.
    """
    is_dated = F.isnotnull("order_ts")
    row_count = F.count("*")
    ontime_count = F.sum("ontime_flag")
    gmv = F.when(is_dated, F.col("gmv"))
    review = F.when(is_dated, F.col("review_score"))
    return (
        (orders if with_undated else orders.filter(is_dated))
        .groupBy(purchase_day().alias("d"))
        .agg(
            row_count.cast("int").alias("orders"),
            total(gmv, AMOUNT).alias("gmv"),
            rounded_ratio(ontime_count, row_count, RATE).alias("ontime_rate"),
            rounded_ratio(row_count - ontime_count, row_count, RATE).alias("late_rate"),
            rounded_ratio(F.sum(review), F.count(review), RATE).alias("avg_review"),
            rounded_ratio(F.count_if("any_heavy_bulky"), row_count, RATE).alias(
                "heavy_bulky_share"
            ),
        )
    )


def daily_revenue(orders: DataFrame, with_undated: bool = False) -> DataFrame:
    """Return the order row count and GMV per purchase day from ``daily_kpis``."""
    return daily_kpis(orders, with_undated).select("d", "orders", "gmv")


def review_distribution(orders: DataFrame) -> DataFrame:
    """Compute the count and share of order rows by on-time flag and rounded review score."""
    grouped = orders.groupBy(
        "ontime_flag", rounded_review_score("review_score").alias("review_score")
    )
    return with_grand_totals(grouped.agg(F.count("*").alias("n")), ["n"]).select(
        "ontime_flag",
        "review_score",
        F.col("n").cast("int").alias("n"),
        rounded_ratio("n", "n_total", RATE).alias("pct"),
    )


def revenue_by_all_dimensions(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, exact distinct customers and GMV by month, state and payment type.

    ``level`` is a grouping ID bitmask of the rolled-up dimensions (month = 4, state = 2, payment
    type = 1), which distinguishes subtotal nulls from nulls in the data.

    ``cube`` with a distinct count would shuffle every order eight times. Instead, the deduplicated
    rows are repartitioned by customer once and exploded to the eight levels within each partition.
    """
    dimensions = {
        "month": purchase_month(),
        "state": F.col("cust_state"),
        "payment_type": F.lower("main_payment_type"),
    }
    facts = orders.withColumns(dimensions)
    masked_dimensions = {
        name: F.expr(f"if(level & {bit} = 0, {name}, NULL)")
        for name, bit in zip(dimensions, (4, 2, 1), strict=True)
    }

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(sequence(0, 7)) AS level").withColumns(
            masked_dimensions
        )

    totals = facts.groupBy(*dimensions).agg(
        F.count("*").alias("orders"), F.sum("gmv").alias("gmv")
    )
    customer_keys = (
        facts.filter("cust_uid IS NOT NULL").select("cust_uid", *dimensions).distinct()
    )
    customers = expand_grouping_sets(customer_keys.repartition("cust_uid")).distinct()
    return (
        expand_grouping_sets(totals)
        .unionByName(customers, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(
            F.sum("orders").alias("orders"),
            F.count("cust_uid").alias("customers"),
            total("gmv").alias("gmv"),
        )
    )


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate monthly, trailing three-month and cumulative distinct customers per state.

    Only one HLL sketch per state and month is shuffled; the longer periods merge those sketches.
    """
    monthly = (
        orders.filter(is_customer_purchase())
        .groupBy(state_or_unknown().alias("state"), purchase_month().alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.expr(hll_sketch_sql("cust_uid")).alias("buyers"),
        )
    )
    window = Window.partitionBy("state").orderBy(month_index("month"))
    merged_sketch = F.hll_union_agg("buyers")
    return monthly.select(
        "state",
        "month",
        "orders",
        F.hll_sketch_estimate("buyers").alias("customers"),
        F.hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-2, 0))).alias(
            "customers_3m"
        ),
        F.hll_sketch_estimate(merged_sketch.over(window)).alias("customers_to_date"),
    )


def approx_delivery_percentiles(orders: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per state, with rank error up to ``n / accuracy``."""
    delivery_days = fraction(delivery_seconds(), F.lit(SECONDS_PER_DAY))
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.select(state_or_unknown().alias("state"), delivery_days.alias("days"))
        .filter("days IS NOT NULL")
        .groupBy("state")
        .agg(F.count("*").alias("deliveries"), quantiles.alias("at"))
        .selectExpr(
            "state", "deliveries", "at[0] p50_days", "at[1] p90_days", "at[2] p99_days"
        )
    )


def payment_installment_profile(payments: DataFrame) -> DataFrame:
    """Compute volume, exact median and multi-method share by payment type and installment count.

    Payments are skewed towards one type, so the median is derived from distributed running counts
    over the distinct amounts. The built-in ``median`` would collect them in a single buffer.
    """
    group_cols = ["payment_type", "installments_max"]
    amount_counts = (
        payments.withColumn("payment_type", F.lower("payment_type"))
        .groupBy(*group_cols, "payment_value")
        .agg(
            F.count("*").alias("payments"),
            F.count("payment_value").alias("valued"),
            F.sum("payment_value").alias("paid"),
            F.sum(indicator(F.col("n_payment_methods") > 1)).alias("multi_method"),
        )
    )
    rank_bounds = F.expr("valued_through - valued + 1"), F.col("valued_through")
    median_ranks = (
        integer_divide(F.col("valued_total") + offset, 2) for offset in (1, 2)
    )
    lower_median, upper_median = (
        F.max(F.when(rank.between(*rank_bounds), F.col("payment_value")))
        for rank in median_ranks
    )
    return (
        with_running_totals(
            amount_counts, ["payment_value"], ["valued"], within=group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("payments").alias("payments"),
            total("paid").alias("pay_total"),
            fraction(lower_median + upper_median, F.lit(2)).alias("median_payment"),
            fraction(F.sum("multi_method"), F.sum("payments")).alias(
                "multi_method_share"
            ),
        )
    )
