"""Customer reports, computed from the extracts without persisting any results."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.orders import CHURN_DAYS
from holdfast.operators import (
    features,
    history,
    identity,
    lifecycle,
    rfm,
    segments,
    value,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.staged import read_delivered_scores, read_staged_orders


def rfm_customers(spark: SparkSession, source: str) -> DataFrame:
    """Build the dashboard customer list: RFM scores, snapshot averages and optional churn score."""
    orders = read_staged_orders(spark, source)
    reference_date = rfm.resolve_reference_date(orders)
    rfm_scores = rfm.rfm_score(materialize(rfm.rfm(orders, reference_date)))
    snapshot = features.build_unscored_snapshots(
        orders, [features.days_before(reference_date, CHURN_DAYS)]
    )
    return value.rfm_customers(
        rfm_scores, snapshot, read_delivered_scores(spark, source, optional=True)
    )


def approx_rfm_score(spark: SparkSession, source: str) -> DataFrame:
    """Compute RFM scores from 5 to 1 using single-pass approximate quantiles as boundaries."""
    return rfm.approx_rfm_score(materialize(rfm.rfm(read_staged_orders(spark, source))))


def rfm_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the customer count and monetary value of each (r, f, m) segment."""
    customers = materialize(rfm.rfm(read_staged_orders(spark, source)).drop("cust_uid"))
    return segments.rfm_segment_summary(rfm.rfm_score(customers))


def rfm_migration(spark: SparkSession, source: str) -> DataFrame:
    """Summarize customer transitions between total RFM scores over the last 90 days."""
    return segments.rfm_migration(read_staged_orders(spark, source))


def trailing_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each customer's order rows in the last 30, 60 and 90 days."""
    return features.trailing_order_counts(read_staged_orders(spark, source))


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each customer's orders paid by card, boleto and voucher."""
    return features.payment_mix(read_staged_orders(spark, source))


def forward_churn_label(spark: SparkSession, source: str) -> DataFrame:
    """Label each customer known 90 days ago as churned if they have not purchased since."""
    return features.forward_churn_label(read_staged_orders(spark, source))


def customer_daily_gmv(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate GMV by customer and purchase date."""
    return value.customer_daily_gmv(read_staged_orders(spark, source))


def purchase_history_features(spark: SparkSession, source: str) -> DataFrame:
    """Build point-in-time purchase history features for each order, for scoring at checkout."""
    return history.purchase_history_features(read_staged_orders(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention and cumulative GMV per customer by month for each monthly cohort."""
    return lifecycle.cohort_retention(read_staged_orders(spark, source))


def customer_lifecycle_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month."""
    return lifecycle.customer_lifecycle_monthly(read_staged_orders(spark, source))


def repurchase_survival_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate time-to-repurchase survival curves for on-time and late first deliveries."""
    return lifecycle.repurchase_survival_curve(read_staged_orders(spark, source))


def active_customers_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count 30-, 60- and 90-day active customers and churned customers for each day."""
    return lifecycle.active_customers_daily(read_staged_orders(spark, source))


def churn_by_delivery_experience(spark: SparkSession, source: str) -> DataFrame:
    """Compute churn rates by the on-time flag and review score of the last pre-snapshot order."""
    return lifecycle.churn_by_delivery_experience(read_staged_orders(spark, source))


def revenue_at_risk(spark: SparkSession, source: str) -> DataFrame:
    """Compute recent GMV per state and the amount at risk based on the delivered churn scores."""
    return value.revenue_at_risk(
        read_staged_orders(spark, source), read_delivered_scores(spark, source)
    )


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer IDs by shared checkout profiles so that each buyer is counted once."""
    return identity.customer_identity_groups(read_staged_orders(spark, source))
