"""A/B testing for campaigns, to measure the discount response assumed in policy evaluation."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.frames import stack
from holdfast.functions.arithmetic import indicator, fraction, zero_if_null, total
from holdfast.functions.orders import CHURN_DAYS, SECONDS_PER_DAY, seconds_between
from holdfast.operators.campaigns import Z_95, targeting_order
from holdfast.operators.ranking import with_row_number, with_running_totals
from holdfast.schemas import AMOUNT
from holdfast.sources.scratch import materialize

DEFAULT_FRACTION = 0.3
DEFAULT_EXPERIMENT = "retention"
TREATED, CONTROL = "treated", "control"


def assign_arms(
    scores: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Assign a ``priority`` and ``arm`` to the top ``fraction`` of customers by churn risk.

    ``scores`` must have one row per customer. Matched-pair randomisation treats one customer in
    each pair of consecutive priorities, balancing the arms in size and churn risk. Assignment
    hashes the experiment name and pair index, so it is reproducible but differs by experiment.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1: {fraction}")
    ranked, audience_size = with_row_number(scores, targeting_order(), "priority")
    pair_hash = F.md5(
        F.concat(F.lit(f"{experiment}:"), F.expr("string((priority + 1) div 2)"))
    )
    is_treated = (pair_hash < "8") == (F.col("priority") % 2 == 1)
    targeted = ranked.filter(F.col("priority") <= math.ceil(fraction * audience_size))
    return targeted.withColumn("arm", F.when(is_treated, TREATED).otherwise(CONTROL))


def _in_attribution_window(horizon_days: int) -> Column:
    """Check whether a purchase follows ``sent_at`` by at most ``horizon_days`` 24-hour periods."""
    elapsed = seconds_between(F.col("sent_at"), F.col("order_ts"))
    return (elapsed > 0) & (elapsed <= horizon_days * SECONDS_PER_DAY)


def build_experiment_members(
    contacts: DataFrame, orders: DataFrame, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Return one row per experiment and customer, with the outcomes ``returned`` and ``gmv``.

    A customer's earliest timestamped contact sets their arm, discount and start time, with ties
    broken by lowest ``contact_id``. Reminders and later assignments to the other arm are ignored.
    """
    first_contact = F.min(F.struct("sent_at", "contact_id", "arm", "discount")).alias(
        "first"
    )
    members = (
        contacts.dropna(subset=["cust_uid", "sent_at"])
        .groupBy("experiment", "cust_uid")
        .agg(first_contact)
        .select("experiment", "cust_uid", "first.*")
    )
    in_window = _in_attribution_window(horizon_days)
    return (
        members.join(orders.select("cust_uid", "order_ts", "gmv"), "cust_uid", "left")
        .groupBy("experiment", "cust_uid", "arm", "discount")
        .agg(
            F.max(indicator(in_window)).alias("returned"),
            total(F.when(in_window, F.col("gmv"))).alias("gmv"),
        )
    )


def summarise_experiments(members: DataFrame) -> DataFrame:
    """Compute return rate, spend and lift over control for each experiment, arm and discount.

    ``lift_abs`` is the difference in return rates, and its 95% confidence interval uses unpooled
    variances. Both are null for the control group and for experiments without one.
    """
    rate = fraction(F.sum("returned"), F.count("*"))
    arm_stats = members.groupBy("experiment", "arm", "discount").agg(
        F.count("*").alias("members"),
        F.sum("returned").alias("returned"),
        rate.alias("return_rate"),
        fraction(F.sum("gmv"), F.count("*")).alias("gmv_per_member"),
        (rate * (1 - rate) / F.count("*")).alias("variance"),
    )

    def get_control_value(name: str) -> Column:
        control_value = F.when(F.col("arm") == CONTROL, F.col(name))
        return F.max(control_value).over(Window.partitionBy("experiment"))

    lift = F.when(
        F.col("arm") == TREATED, F.col("return_rate") - get_control_value("return_rate")
    )
    ci_margin = Z_95 * F.sqrt(F.col("variance") + get_control_value("variance"))
    effect = {
        "lift_abs": lift,
        "lift_ci_lo": lift - ci_margin,
        "lift_ci_hi": lift + ci_margin,
    }
    return arm_stats.withColumns(effect).drop("variance")


def attribute_orders(
    orders: DataFrame, contacts: DataFrame, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Return every order row with its last-touch offer within the horizon and its discount cost.

    Offers and purchases are sorted into one timeline per customer, where a running offer count
    identifies the latest offer before each purchase. This avoids a many-to-many join and lets
    skewed keys, such as resellers, be range-partitioned. Ties go to the higher ``contact_id``.
    """
    event_keys = ["cust_uid", "order_ts"]
    offers = contacts.filter(F.col("arm") == TREATED).selectExpr(
        "cust_uid",
        "sent_at AS order_ts",
        "1 AS offer",
        "contact_id",
        "experiment",
        "discount",
    )
    events = stack([offers, orders.selectExpr(*event_keys, "0 AS offer")]).dropna(
        subset=event_keys
    )
    sort_keys = ["order_ts", "offer", "contact_id"]
    timeline = materialize(
        with_running_totals(events.distinct(), sort_keys, ["offer"], ["cust_uid"])
    )
    offer_events = timeline.filter("offer = 1").withColumnRenamed("order_ts", "sent_at")
    attributed = (
        timeline.filter("offer = 0")
        .select(*event_keys, "offer_through")
        .join(offer_events, ["cust_uid", "offer_through"])
        .filter(_in_attribution_window(horizon_days))
    )
    elapsed = seconds_between(F.col("sent_at"), F.col("order_ts"))
    return orders.join(attributed, event_keys, "left").select(
        "order_id",
        *event_keys,
        "gmv",
        "contact_id",
        "experiment",
        fraction(elapsed, F.lit(SECONDS_PER_DAY)).alias("days_since_offer"),
        (zero_if_null("gmv") * F.col("discount")).cast(AMOUNT).alias("discount_cost"),
    )
