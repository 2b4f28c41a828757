"""DuckDB SQL equivalent of the mart refresh summary."""

from holdfast.plans import marts_sql

_CONTROL_TOTALS = (
    ("rfm", marts_sql.RFM, "monetary"),
    ("rfm_scored", marts_sql.RFM_SCORES, "rfm_sum"),
    ("churn_features", marts_sql.CHURN_FEATURES, "orders_90d"),
    ("churn_snapshot", marts_sql.CHURN_SNAPSHOT, "churn_90d"),
    ("daily_revenue", marts_sql.DAILY_REVENUE, "gmv"),
    ("clv_proxy", marts_sql.CLV_PROXY, "clv_90d"),
    ("bi_orders_daily", marts_sql.DAILY_KPIS, "orders"),
    ("seller_pareto", marts_sql.SELLER_PARETO, "gmv"),
    ("geo_state", marts_sql.GEO_STATE, "cust_share"),
    ("law3_scores", marts_sql.REVIEW_DISTRIBUTION, "n"),
)

MART_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{mart}' AS mart, count(*) AS row_count,
               ifnull(sum({control_column}), 0)::DECIMAL(28, 6) AS control_total FROM ({query})"""
    for mart, query, control_column in _CONTROL_TOTALS
)
