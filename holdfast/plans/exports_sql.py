"""DuckDB SQL for the expected summaries of the CSV exports."""

from holdfast.operators.features import FEATURES
from holdfast.plans import marts_sql
from holdfast.plans.customers_sql import CUSTOMER_LIST

_FEATURES = ",".join(FEATURES)

MODEL_EXPORTS = (
    (
        "rfm_scored",
        marts_sql.RFM_SCORES,
        "monetary",
        "cust_uid,recency_days,frequency,monetary,r,f,m,rfm_sum",
    ),
    ("clv_proxy", marts_sql.CLV_PROXY, "clv_90d", "cust_uid,as_of_date,clv_90d"),
    ("churn_features", marts_sql.CHURN_FEATURES, "monetary", f"cust_uid,{_FEATURES}"),
    (
        "churn_snapshot",
        marts_sql.CHURN_SNAPSHOT,
        "monetary",
        f"cust_uid,snapshot_date,churn_90d,{_FEATURES}",
    ),
)

MODEL_EXPORT_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{name}.csv' AS file_name, '{header}' AS header_line, count(*) AS row_count,
               min(cust_uid) AS first_cust_uid, max(cust_uid) AS last_cust_uid,
               ifnull(sum({control_column}), 0)::DECIMAL(28, 6) AS control_total
        FROM ({query})"""
    for name, query, control_column, header in MODEL_EXPORTS
)

DASHBOARD_EXPORTS = (
    (
        "bi_orders_daily",
        marts_sql.DAILY_KPIS,
        "gmv",
        "d,orders,gmv,ontime_rate,late_rate,avg_review,heavy_bulky_share",
    ),
    (
        "bi_seller_pareto",
        marts_sql.SELLER_PARETO,
        "gmv",
        "seller_id,state,gmv,rank,cumulative_share",
    ),
    (
        "bi_geo_state",
        marts_sql.GEO_STATE,
        "cust_share",
        "state,cust_share,seller_share,gmv_share,desert_index",
    ),
    (
        "bi_law3_scores",
        marts_sql.REVIEW_DISTRIBUTION,
        "n",
        "ontime_flag,review_score,n,pct",
    ),
    (
        "bi_rfm_customers",
        CUSTOMER_LIST,
        "rfm_sum",
        "cust_uid,r,f,m,rfm_sum,aov,ontime_rate,heavy_bulky_share,churn_prob",
    ),
)

DASHBOARD_EXPORT_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{name}.csv' AS file_name, '{header}' AS header_line, count(*) AS row_count,
               {" + ".join(f"count(*) - count({c})" for c in header.split(","))} AS null_fields,
               ifnull(sum({control_column}), 0)::DECIMAL(28, 6) AS control_total
        FROM ({query})"""
    for name, query, control_column, header in DASHBOARD_EXPORTS
)
