"""Jobs that each rebuild one mart, from the extracts or from other marts, and return its rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.orders import CHURN_DAYS
from holdfast.operators import features, revenue, sellers, value
from holdfast.operators import rfm as scoring_rules
from holdfast.operators.rfm import DEFAULT_SCORING, parse_date, get_scorer
from holdfast.operators.staging import stage_orders
from holdfast.plans.publishing import OrderProfile, publish_from_totals, publish_mart
from holdfast.sources.extracts import get_extract_version
from holdfast.sources.scratch import materialize
from holdfast.sources.staged import read_staged_items, read_staged_orders
from holdfast.sources.warehouse import Warehouse

# Fixed reference date used to reproduce earlier results.
PINNED_DATE = date(2018, 10, 17)


def _load_warehouse_and_orders(
    spark: SparkSession, source: str, warehouse: str | None
) -> tuple[Warehouse, DataFrame]:
    """Return the warehouse and the staged orders, including changes merged in the warehouse."""
    store = Warehouse(spark, warehouse)
    return store, stage_orders(store.current_rows(source, "features_orders"))


def rfm(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    ref_date: date | str | None = None,
) -> DataFrame:
    """Rebuild ``mart.rfm``: each customer's recency, order count and spend."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    profile = OrderProfile.of(orders_df)
    rfm_df = scoring_rules.rfm(orders_df, parse_date(ref_date) or profile.latest_day)
    return publish_mart(store, "rfm", rfm_df, profile)


def rfm_score(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    ref_date: date | str | None = None,
    scoring: str = DEFAULT_SCORING,
) -> DataFrame:
    """Rebuild ``mart.rfm_scored``, by default from 5 (best) to 1 with equal scores for ties."""
    scorer = get_scorer(scoring)
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    profile = OrderProfile.of(orders_df)
    rfm_df = materialize(
        scoring_rules.rfm(orders_df, parse_date(ref_date) or profile.latest_day)
    )
    return publish_mart(store, "rfm_scored", scorer(rfm_df), profile)


def rfm_score_equal_groups(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.rfm_scored`` with equal-sized quintiles per metric, where 1 is best."""
    return rfm_score(spark, source, warehouse=warehouse, scoring="equal_groups")


def rfm_score_unclamped(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.rfm_scored`` with scores from 5 to 0. Only the worst tie group scores 0."""
    return rfm_score(spark, source, warehouse=warehouse, scoring="unclamped")


def churn_features(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    ref_date: date | str | None = None,
    scoring: str = DEFAULT_SCORING,
) -> DataFrame:
    """Rebuild ``mart.churn_features``: the 17 model features of every customer."""
    scorer = get_scorer(scoring)
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    profile = OrderProfile.of(orders_df)
    features_df = features.churn_features(
        orders_df, parse_date(ref_date) or profile.latest_day, scorer
    )
    return publish_mart(store, "churn_features", features_df, profile)


def churn_features_pinned_date(
    spark: SparkSession, source: str, *, ref_date: date | str = PINNED_DATE
) -> DataFrame:
    """Return churn features with recency and order counts as of a fixed date. Writes nothing."""
    return features.churn_features(read_staged_orders(spark, source), ref_date)


def churn_snapshot(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.churn_snapshot`` as of 90 days before the latest order, with churn labels."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    profile = OrderProfile.of(orders_df)
    snapshot_date = features.days_before(profile.latest_day, CHURN_DAYS)
    snapshot_df = features.churn_snapshot(orders_df, snapshot_date=snapshot_date)
    return publish_mart(store, "churn_snapshot", snapshot_df, profile)


def churn_snapshot_backfill(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    count: int = 12,
    step_days: int = 30,
    rebuild: bool = False,
    only_date: date | str | None = None,
) -> DataFrame:
    """Complete ``mart.churn_snapshot_history`` with the last ``count`` snapshots, and return them.

    A date is skipped if it was built from the orders as they are now, unless ``rebuild`` is set.
    ``only_date`` rebuilds and returns that one date. The rows of other dates are left alone.
    """
    if count < 1 or step_days < 1:
        raise ValueError("count and step_days must be at least 1")
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    latest_date = features.latest_snapshot_date(orders_df)
    snapshot_dates = [
        features.days_before(latest_date, step * step_days) for step in range(count)
    ]
    if only_date:
        snapshot_dates, rebuild = [parse_date(only_date)], True
        if not latest_date or snapshot_dates[0] > latest_date:
            raise ValueError(
                f"the orders do not cover the {CHURN_DAYS} days after {only_date}"
            )
    history_table = store.mart("churn_snapshot_history")
    raw_table = store.raw("features_orders")
    versions_by_date = history_table.note()
    source_version = [
        get_extract_version(spark, source, "features_orders"),
        raw_table.version_number(),
    ]
    if dates_to_build := [
        day
        for day in snapshot_dates
        if rebuild or versions_by_date.get(str(day)) != source_version
    ]:
        versions_by_date |= {str(day): source_version for day in dates_to_build}
        history_table.replace_partitions(
            features.build_snapshots(orders_df, dates_to_build),
            "snapshot_date",
            dates_to_build,
            versions_by_date,
        )
    return history_table.read().filter(F.col("snapshot_date").isin(snapshot_dates))


def clv_proxy(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.clv_proxy``: trailing 90-day mean daily spend as of each purchase date."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    return publish_from_totals(
        store, "clv_proxy", value.aggregate_customer_days(orders_df), value.clv_of_days
    )


def _to_single_partition(days: DataFrame) -> DataFrame:
    return days.coalesce(1)


def daily_revenue(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.daily_revenue``: order rows and revenue per purchase day."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    daily_df = revenue.daily_revenue(orders_df, with_undated=True)
    return publish_from_totals(store, "daily_revenue", daily_df, _to_single_partition)


def daily_kpis(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.bi_orders_daily``: dashboard KPIs per purchase date."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    daily_df = revenue.daily_kpis(orders_df, with_undated=True)
    return publish_from_totals(store, "bi_orders_daily", daily_df, _to_single_partition)


def review_distribution(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.law3_scores``: the review score distribution for on-time and late orders."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    return publish_mart(store, "law3_scores", revenue.review_distribution(orders_df))


def seller_pareto(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.seller_pareto``: sellers ranked by revenue, with the cumulative share."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    pareto_df = sellers.seller_pareto(read_staged_items(spark, source), orders_df)
    return publish_mart(store, "seller_pareto", pareto_df)


def geo_state(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``mart.geo_state``: each state's share of customers, sellers and revenue."""
    store, orders_df = _load_warehouse_and_orders(spark, source, warehouse)
    seller_states_df = sellers.seller_dominant_state(
        read_staged_items(spark, source), orders_df
    )
    return publish_mart(
        store, "geo_state", sellers.geo_state(orders_df, seller_states_df)
    )


def churn_features_from_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild ``mart.churn_features`` on the published ``rfm`` and ``rfm_scored`` as they are."""
    store = Warehouse.open(spark, warehouse)
    scores_df = store.mart("rfm_scored").read().select("cust_uid", "r", "f", "m")
    scored_rfm_df = store.mart("rfm").read().join(scores_df, "cust_uid")
    orders_df = stage_orders(store.raw("features_orders").read())
    profile = OrderProfile.of(orders_df)
    features_df = features.churn_features_from_scores(
        scored_rfm_df, orders_df, profile.latest_day
    )
    return publish_mart(store, "churn_features", features_df, profile)


def geo_state_from_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild ``mart.geo_state`` on the published ``seller_pareto``, without reading any item."""
    store = Warehouse.open(spark, warehouse)
    seller_states_df = store.mart("seller_pareto").read()
    orders_df = stage_orders(store.raw("features_orders").read())
    return publish_mart(
        store, "geo_state", sellers.geo_state(orders_df, seller_states_df)
    )
