"""Customer lifecycle metrics: acquisition, retention, churn and reactivation.

Orders are aggregated to one row per customer and day (or month) before any window runs. Window
partition size is therefore bounded by the date range, regardless of a customer's order count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import indicator, fraction, mean, zero_if_null, total
from holdfast.functions.orders import (
    CHURN_DAYS,
    TRAILING_DAYS,
    is_customer_purchase,
    month_index,
    purchase_day,
    purchase_month,
    rounded_review_score,
)
from holdfast.operators.features import snapshot_split
from holdfast.operators.rfm import resolve_reference_date


def _get_purchase_days(orders: DataFrame) -> DataFrame:
    """Return each customer's purchase days, with the previous and next one and an on-time flag."""
    customer_window = Window.partitionBy("cust_uid").orderBy("day")
    return (
        orders.filter(is_customer_purchase())
        .groupBy("cust_uid", purchase_day().alias("day"))
        .agg(F.min("ontime_flag").alias("all_ontime"))
        .withColumn("previous_day", F.lag("day").over(customer_window))
        .withColumn("next_day", F.lead("day").over(customer_window))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative GMV per customer for each first-purchase cohort."""
    customer_months = (
        orders.filter(is_customer_purchase())
        .groupBy("cust_uid", purchase_month().alias("month"))
        .agg(total("gmv").alias("gmv"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_uid")))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), total("gmv").alias("gmv")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        fraction("active_customers", cohort_size).alias("retention"),
        "gmv",
        fraction(F.sum("gmv").over(cohort_window), cohort_size).alias(
            "cumulative_gmv_per_customer"
        ),
    )


def customer_lifecycle_monthly(
    orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month.

    A customer lapses ``churn_days`` after a purchase unless they buy again within that period.
    """
    reference_date = F.lit(resolve_reference_date(orders)).cast("date")
    month = F.trunc("day", "month")
    buyer_status = (
        F.when(F.isnull("previous_day"), "new")
        .when(F.col("previous_day") >= month, None)
        .when(F.datediff("day", "previous_day") <= churn_days, "retained")
        .otherwise("won_back")
    )
    lapse_day = F.date_add("day", churn_days)
    has_lapsed = (lapse_day <= reference_date) & (
        F.isnull("next_day") | (F.col("next_day") > lapse_day)
    )
    lapse_month = F.trunc(lapse_day, "month")
    events = F.stack(
        F.lit(2), month, buyer_status, lapse_month, F.when(has_lapsed, "lapsed")
    )
    statuses = ("new", "retained", "won_back", "lapsed")
    return (
        _get_purchase_days(orders)
        .select(events.alias("month", "kind"))
        .filter("kind IS NOT NULL")
        .groupBy("month")
        .agg(
            *(
                F.count_if(F.col("kind") == status).alias(f"{status}_customers")
                for status in statuses
            )
        )
    )


def repurchase_survival_curve(orders: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days to repurchase, for on-time and late first deliveries.

    Customers who have not repurchased are right-censored at the latest purchase date in the data.
    """
    end_date = F.coalesce(
        "next_day", F.lit(resolve_reference_date(orders)).cast("date")
    )
    durations = (
        _get_purchase_days(orders)
        .filter("previous_day IS NULL")
        .groupBy(
            F.col("all_ontime").alias("first_ontime"),
            F.datediff(end_date, "day").alias("days"),
        )
        .agg(F.count("*").alias("ended"), F.count("next_day").alias("returned"))
    )
    curve_window = Window.partitionBy("first_ontime")
    at_risk = F.sum("ended").over(curve_window.orderBy(F.desc("days")))
    survival = F.product(1 - fraction("returned", "at_risk")).over(
        curve_window.orderBy("days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "first_ontime",
        "days",
        "at_risk",
        "returned",
        (F.col("ended") - F.col("returned")).alias("censored"),
        survival.alias("survival"),
    )


def active_customers_daily(orders: DataFrame) -> DataFrame:
    """Compute exact counts of active, known and churned customers for every calendar day.

    To avoid exploding customers into one row per active day, each activity interval emits +1 at
    its start and -1 at its end. A running sum of these deltas gives the counts.
    """
    first_day, last_day = orders.agg(
        F.min(purchase_day()), F.max(purchase_day())
    ).first()
    calendar_days = (last_day - first_day).days + 1 if last_day else 0
    # Known customers are those active in a lookback window longer than the full date range.
    lookbacks = {f"active_{days}d": days for days in TRAILING_DAYS}
    lookbacks["known_customers"] = calendar_days + max(TRAILING_DAYS) + 1
    span_col = F.explode(F.lit(list(lookbacks.values()))).alias("span")

    is_start = F.expr("previous_day IS NULL OR datediff(day, previous_day) > span")
    is_end = F.expr("next_day IS NULL OR datediff(next_day, day) > span")
    deltas = F.stack(
        F.lit(2),
        "day",
        indicator(is_start),
        F.date_add("day", "span"),
        -indicator(is_end),
    )
    changes = (
        _get_purchase_days(orders)
        .select("*", span_col)
        .select("span", deltas.alias("d", "change"))
    )
    date_col = F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("d")
    date_spine = orders.sparkSession.range(calendar_days).select(
        span_col, date_col, F.lit(0)
    )

    running_window = Window.partitionBy("span").orderBy("d")
    daily_counts = (
        changes.filter((F.col("change") != 0) & (F.col("d") <= F.lit(last_day)))
        .union(date_spine)
        .groupBy("span", "d")
        .agg(F.sum(F.sum("change")).over(running_window).alias("customers"))
    )
    count_cols = (
        zero_if_null(F.max(F.when(F.col("span") == span, F.col("customers")))).alias(
            name
        )
        for name, span in lookbacks.items()
    )
    churned = F.col("known_customers") - F.col(f"active_{CHURN_DAYS}d")
    return (
        daily_counts.groupBy("d")
        .agg(*count_cols)
        .withColumn("churned_customers", churned)
    )


def churn_by_delivery_experience(
    orders: DataFrame, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute churn rates by on-time flag and review score of the last order before the snapshot.

    If several rows tie on the latest purchase time, the lowest value of each column is used.
    """
    is_history = F.col("period") == "history"

    def get_min_at_latest_purchase(column: str) -> Column:
        sort_key = F.struct("order_ts", (-F.col(column)).alias("badness"))
        return -F.max(F.when(is_history, sort_key)).badness

    customers = (
        snapshot_split(orders, horizon_days)
        .filter("cust_uid IS NOT NULL")
        .groupBy("cust_uid")
        .agg(
            get_min_at_latest_purchase("ontime_flag").alias("ontime_flag"),
            rounded_review_score(get_min_at_latest_purchase("review_score")).alias(
                "review_score"
            ),
            indicator(F.bool_and(is_history)).alias("churned"),
        )
    )
    return (
        customers.filter("ontime_flag IS NOT NULL")
        .groupBy("ontime_flag", "review_score")
        .agg(
            F.count("*").alias("customers"),
            F.sum("churned").alias("churners"),
            mean("churned").alias("churn_rate"),
        )
    )


def build_single_day_sessions(orders: DataFrame) -> DataFrame:
    """Build one session per customer and purchase day, as input to ``merge_sessions``."""
    return (
        orders.filter(is_customer_purchase())
        .groupBy("cust_uid", purchase_day().alias("first_purchase_day"))
        .agg(
            F.max(purchase_day()).alias("last_purchase_day"),
            F.count("*").alias("orders"),
            total("gmv").alias("gmv"),
        )
    )


def merge_sessions(sessions: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Merge each customer's purchase sessions that are at most ``churn_days`` apart.

    Adds ``alert_day``, when the customer counts as churned after the session, and
    ``returned_day``, when their next session starts. The output can be merged again.
    """
    customer_window = Window.partitionBy("cust_uid").orderBy(
        "first_purchase_day", "last_purchase_day"
    )
    max_prior_end = F.max("last_purchase_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = indicator(
        F.datediff("first_purchase_day", max_prior_end) > churn_days
    )
    merged_sessions = (
        sessions.withColumn("opens", is_new_session)
        .withColumn("spell", F.sum("opens").over(customer_window))
        .groupBy("cust_uid", "spell")
        .agg(
            F.min("first_purchase_day").alias("first_purchase_day"),
            F.max("last_purchase_day").alias("last_purchase_day"),
            F.sum("orders").alias("orders"),
            total("gmv").alias("gmv"),
        )
    )
    return merged_sessions.select(
        "cust_uid",
        "first_purchase_day",
        "last_purchase_day",
        F.date_add("last_purchase_day", churn_days).alias("alert_day"),
        "orders",
        "gmv",
        F.lead("first_purchase_day").over(customer_window).alias("returned_day"),
    )
