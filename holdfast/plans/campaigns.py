"""Jobs that evaluate discount campaigns from churn scores and measure past campaign results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.frames import require_columns
from holdfast.functions.orders import CHURN_DAYS
from holdfast.ml.uplift import fit_uplift_model
from holdfast.operators import campaigns, experiments, features
from holdfast.operators.campaigns import (
    DEFAULT_CAMPAIGN,
    FINE_GRID,
    POLICY_COLUMNS,
    Campaign,
)
from holdfast.operators.experiments import DEFAULT_EXPERIMENT, DEFAULT_FRACTION
from holdfast.operators.staging import stage_orders
from holdfast.sources.csv_input import read_csv_columns
from holdfast.sources.csv_output import export_csv, read_export
from holdfast.sources.extracts import read_extract
from holdfast.sources.scratch import materialize
from holdfast.sources.staged import read_delivered_scores, read_staged_orders
from holdfast.sources.warehouse import Warehouse

POLICIES_EXPORT = "ab_sim_results.csv"
_ORDER_VALUES = schemas.layout(cust_uid=schemas.TEXT, avg_order_value=schemas.AMOUNT)


def _build_latest_snapshot(spark: SparkSession, source: str) -> DataFrame:
    orders = read_staged_orders(spark, source)
    return features.build_unscored_snapshots(
        orders, [features.latest_snapshot_date(orders)]
    )


def campaign_audience(spark: SparkSession, source: str) -> DataFrame:
    """Build one row per scored customer, with return probability and snapshot order value."""
    return campaigns.build_campaign_audience(
        read_delivered_scores(spark, source), _build_latest_snapshot(spark, source)
    )


def publish_policies(
    warehouse: Warehouse, audience: DataFrame, campaign: Campaign
) -> DataFrame:
    """Evaluate policies, export them best first with profit intervals, and report the top five."""
    policies = campaigns.evaluate_policies(audience, campaign)
    path = warehouse.output_path(POLICIES_EXPORT)
    sort_order = [
        F.desc_nulls_last("delta_profit_expectation"),
        "target_pct",
        "discount",
    ]
    export_csv(policies, path, sort_order, one_piece=True)
    exported = read_export(warehouse.spark, path, policies.schema)
    top_policies = [
        policy.asDict() for policy in campaigns.rank_policies(exported).collect()
    ]
    warehouse.report("best_policies", {"policies": top_policies})
    return campaigns.select_policy_value(exported)


def campaign_policy_values(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute and publish each policy's expected lift, profit change and ROI on discount cost."""
    audience = campaign_audience(spark, source)
    return publish_policies(Warehouse(spark, warehouse), audience, campaign)


def value_campaigns_from_csv(
    spark: SparkSession,
    scores_path: str,
    *,
    snapshot_path: str | None = None,
    warehouse: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Evaluate policies from a churn scores CSV and an optional snapshot CSV."""
    audience = _read_audience_from_csv(spark, scores_path, snapshot_path)
    return publish_policies(Warehouse(spark, warehouse), audience, campaign)


def _read_audience_from_csv(
    spark: SparkSession, scores_path: str, snapshot_path: str | None
) -> DataFrame:
    scores = read_csv_columns(spark, scores_path, schemas.SCORES)
    if snapshot_path is None:
        return campaigns.build_campaign_audience(scores)
    snapshot = read_csv_columns(spark, snapshot_path, _ORDER_VALUES, optional=True)
    return campaigns.build_campaign_audience(scores, snapshot)


def campaign_without_snapshot(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Export only the scores to CSV, then evaluate policies using the fallback order value."""
    store = Warehouse(spark, warehouse)
    scores_path = store.output_path("handover", "churn_scores.csv")
    export_csv(read_delivered_scores(spark, source), scores_path)
    audience = _read_audience_from_csv(
        spark, scores_path, store.output_path("handover", "snapshot.csv")
    )
    return publish_policies(store, audience, campaign)


def campaign_target_lists(
    spark: SparkSession, source: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the customers to contact for each targeting fraction, ranked by priority."""
    targeted = campaigns.target_top_fraction(campaign_audience(spark, source), campaign)
    return campaigns.fill_segment_aov(targeted)


def policy_profit_interval(
    spark: SparkSession, source: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute a 95% prediction interval for each policy's profit change."""
    policies = campaigns.evaluate_policies(campaign_audience(spark, source), campaign)
    return campaigns.select_policy_interval(policies)


def top_policies_fine_grid(
    spark: SparkSession, source: str, *, campaign: Campaign = FINE_GRID, top: int = 5
) -> DataFrame:
    """Grid search 2,000 policies (1-100% targeted, 1-20% off) and return the most profitable."""
    policies = campaigns.evaluate_policies(campaign_audience(spark, source), campaign)
    profits = policies.select(*POLICY_COLUMNS, "delta_profit_expectation", "treat_roi")
    return campaigns.rank_policies(profits, top)


def campaign_best_offers(
    spark: SparkSession, source: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Select each customer's most profitable discount, with cumulative cost for budget cutoffs."""
    return campaigns.select_best_offers(campaign_audience(spark, source), campaign)


def campaign_experiment_arms(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Assign the highest-risk customers to treatment and control arms balanced on churn risk."""
    scores = campaigns.dedupe_predictions(read_delivered_scores(spark, source))
    return experiments.assign_arms(scores, fraction, experiment)


def _read_contacts_and_orders(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    contacts = read_extract(spark, source, "campaign_contacts")
    require_columns(contacts.columns, schemas.CONTACTS.names, "the contact list")
    return contacts, stage_orders(read_extract(spark, source, "campaign_orders"))


def campaign_experiment_readout(
    spark: SparkSession, source: str, *, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Measure each experiment's lift from its contact list and subsequent orders."""
    members = experiments.build_experiment_members(
        *_read_contacts_and_orders(spark, source), horizon_days
    )
    return experiments.summarise_experiments(members)


def campaign_order_attribution(
    spark: SparkSession, source: str, *, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Attribute each order to the latest preceding offer (last touch) to avoid double counting."""
    contacts, orders = _read_contacts_and_orders(spark, source)
    return experiments.attribute_orders(orders, contacts, horizon_days)


def campaign_uplift_model(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    held_out: str = "midyear_winback",
    discounts: tuple[float, ...] = DEFAULT_CAMPAIGN.discounts,
) -> DataFrame:
    """Predict the uplift in return probability for each customer and discount.

    The model is trained on all experiments except ``held_out``. Predicted and measured lift are
    both reported for that holdout experiment.
    """
    customers = features.churn_features(read_staged_orders(spark, source))
    members = materialize(
        experiments.build_experiment_members(*_read_contacts_and_orders(spark, source))
    )
    members = members.join(customers, "cust_uid")
    is_held_out = F.col("experiment") == held_out
    predictions = fit_uplift_model(members.filter(~is_held_out)).predict(
        customers, discounts
    )

    holdout_members = members.filter(is_held_out)
    measured = experiments.summarise_experiments(holdout_members).selectExpr(
        "double(discount) AS discount", "members", "lift_abs AS measured_lift"
    )
    predicted = (
        predictions.join(holdout_members, "cust_uid", "left_semi")
        .groupBy("discount")
        .agg(F.avg("uplift").alias("predicted_lift"))
    )
    lifts = [
        row.asDict()
        for row in sorted(predicted.join(measured, "discount", "left").collect())
    ]
    Warehouse(spark, warehouse).report(
        "campaign_uplift", {"held_out": held_out, "lifts": lifts}
    )
    return predictions
