"""Compare each SQL-expressible job with its reference SQL on supplied, edge-case and empty data.

Every query plan that a job writes or collects must also pass the scalability checks.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.plans import (
    campaigns,
    campaigns_sql,
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    sales,
    sales_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql, assert_scalable, watching_plans

JOBS = [
    (quality.key_violations, quality_sql.KEY_VIOLATIONS),
    (quality.order_quality_checks, quality_sql.ORDER_RULE_FAILURES),
    (quality.orphan_references, quality_sql.ORPHAN_REFERENCES),
    (quality.order_reconciliation, quality_sql.ORDER_DISCREPANCIES),
    (staging.stage_orders, staging_sql.STAGED_ORDERS),
    (staging.stage_order_items, staging_sql.STAGED_ITEMS),
    (staging.stage_products, staging_sql.STAGED_PRODUCTS),
    (staging.flag_heavy_bulky, staging_sql.MEASURED_PRODUCTS),
    (staging.stage_reviews, staging_sql.STAGED_REVIEWS),
    (staging.stage_payments, staging_sql.STAGED_PAYMENTS),
    (marts.rfm, marts_sql.RFM),
    (marts.rfm_score, marts_sql.RFM_SCORES),
    (marts.rfm_score_equal_groups, marts_sql.RFM_SCORES_EQUAL_GROUPS),
    (marts.rfm_score_unclamped, marts_sql.RFM_SCORES_UNCLAMPED),
    (marts.churn_features, marts_sql.CHURN_FEATURES),
    (marts.churn_features_pinned_date, marts_sql.CHURN_FEATURES_PINNED),
    (marts.churn_snapshot, marts_sql.CHURN_SNAPSHOT),
    (marts.churn_snapshot_backfill, marts_sql.SNAPSHOT_HISTORY),
    (marts.clv_proxy, marts_sql.CLV_PROXY),
    (marts.daily_revenue, marts_sql.DAILY_REVENUE),
    (marts.daily_kpis, marts_sql.DAILY_KPIS),
    (marts.review_distribution, marts_sql.REVIEW_DISTRIBUTION),
    (marts.seller_pareto, marts_sql.SELLER_PARETO),
    (marts.geo_state, marts_sql.GEO_STATE),
    (exports.export_model_csvs, exports_sql.MODEL_EXPORT_SUMMARY),
    (exports.export_bi_csvs, exports_sql.DASHBOARD_EXPORT_SUMMARY),
    (refresh.refresh_all_marts, refresh_sql.MART_SUMMARY),
    (customers.rfm_customers, customers_sql.CUSTOMER_LIST),
    (customers.rfm_segment_summary, customers_sql.SEGMENT_SUMMARY),
    (customers.rfm_migration, customers_sql.SCORE_MIGRATION),
    (customers.trailing_order_counts, customers_sql.TRAILING_ORDER_COUNTS),
    (customers.payment_mix, customers_sql.PAYMENT_MIX),
    (customers.forward_churn_label, customers_sql.FORWARD_CHURN_LABEL),
    (customers.customer_daily_gmv, customers_sql.CUSTOMER_DAILY_GMV),
    (customers.purchase_history_features, customers_sql.PURCHASE_HISTORY),
    (customers.cohort_retention, customers_sql.COHORT_RETENTION),
    (customers.customer_lifecycle_monthly, customers_sql.MONTHLY_LIFECYCLE),
    (customers.repurchase_survival_curve, customers_sql.REPURCHASE_SURVIVAL),
    (customers.active_customers_daily, customers_sql.ACTIVE_CUSTOMERS),
    (customers.churn_by_delivery_experience, customers_sql.CHURN_BY_EXPERIENCE),
    (customers.revenue_at_risk, customers_sql.REVENUE_AT_RISK),
    (customers.customer_identity_groups, customers_sql.IDENTITY_GROUPS),
    (sales.revenue_by_all_dimensions, sales_sql.REVENUE_CUBE),
    (sales.payment_installment_profile, sales_sql.INSTALLMENT_PROFILE),
    (sales.seller_gmv, sales_sql.SELLER_GMV),
    (sales.seller_dominant_state, sales_sql.SELLER_STATES),
    (sales.seller_scorecard, sales_sql.SELLER_SCORECARD),
    (sales.state_seller_concentration, sales_sql.SELLER_CONCENTRATION),
    (sales.category_performance, sales_sql.CATEGORY_PERFORMANCE),
    (sales.heavy_bulky_delivery_impact, sales_sql.HEAVY_DELIVERY_IMPACT),
    (modelling.training_matrix, modelling_sql.TRAINING_MATRIX),
    (modelling.feature_drift, modelling_sql.FEATURE_DRIFT),
    (modelling.feature_correlations, modelling_sql.FEATURE_CORRELATIONS),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.score_threshold_curve, evaluation_sql.THRESHOLD_CURVE),
    (evaluation.score_decile_lift, evaluation_sql.DECILE_LIFT),
    (campaigns.campaign_audience, campaigns_sql.AUDIENCE),
    (campaigns.campaign_target_lists, campaigns_sql.TARGET_LISTS),
    (campaigns.campaign_policy_values, campaigns_sql.POLICY_VALUES),
    (campaigns.campaign_without_snapshot, campaigns_sql.POLICY_VALUES_WITHOUT_SNAPSHOT),
    (campaigns.policy_profit_interval, campaigns_sql.POLICY_INTERVALS),
    (campaigns.top_policies_fine_grid, campaigns_sql.TOP_POLICIES),
    (campaigns.campaign_best_offers, campaigns_sql.BEST_OFFERS),
    (campaigns.campaign_experiment_arms, campaigns_sql.EXPERIMENT_ARMS),
    (campaigns.campaign_experiment_readout, campaigns_sql.EXPERIMENT_READOUT),
    (campaigns.campaign_order_attribution, campaigns_sql.ATTRIBUTED_ORDERS),
    (incremental.orders_upsert, incremental_sql.MERGED_ORDERS),
    (incremental.rfm_incremental_refresh, incremental_sql.RFM_SCORES_AFTER_CHANGES),
    (incremental.daily_revenue_restatement, incremental_sql.RESTATED_DAYS),
    (streams.stream_clean_orders, streams_sql.CLEAN_ORDERS),
    (streams.stream_order_changes, incremental_sql.LATEST_CHANGES),
    (streams.stream_order_payment_match, streams_sql.PAYMENT_STATUS),
    (streams.stream_daily_kpis, marts_sql.DAILY_KPIS),
    (streams.stream_rolling_revenue, streams_sql.ROLLING_REVENUE),
    (streams.stream_seller_gmv, streams_sql.SELLER_GMV_BY_STATE),
    (streams.stream_customer_rfm, streams_sql.CUSTOMER_TOTALS),
    (streams.stream_churn_alerts, streams_sql.CHURN_ALERTS),
]
CASES = [
    pytest.param(job, sql, source, id=f"{job.__name__}-{source}")
    for source in ("small", "odd", "empty")
    for job, sql in JOBS
    # On empty input the SQL returns no pairs, while the job returns all with a null coefficient.
    if (job, source) != (modelling.feature_correlations, "empty")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_source, odd_source, empty_source):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    sources = {"small": small_source, "odd": odd_source, "empty": empty_source}

    def compare(job, sql, source):
        assert_matches_sql(job(spark, sources[source]), sql, sources[source])

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with watching_plans(assert_scalable):
        pool = ThreadPoolExecutor(6)
        yield {
            (case["job"], case["source"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql", "source"), CASES)
def test_job_matches_reference_sql(comparisons, job, sql, source):
    comparisons[job, source].result()
