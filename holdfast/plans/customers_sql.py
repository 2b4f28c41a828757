"""Brute-force DuckDB SQL equivalents of the customer reports."""

from holdfast.plans.campaigns_sql import MAX_CHURN_SCORES
from holdfast.plans.marts_sql import (
    CHURN_FEATURES,
    CHURN_SNAPSHOT,
    RFM_SCORES,
    rfm_scores_sql,
)
from holdfast.plans.staging_sql import DATED_ORDERS

PURCHASES = (
    f"(SELECT * FROM {DATED_ORDERS} WHERE cust_uid IS NOT NULL AND day IS NOT NULL)"
)
_PURCHASE_DAYS = f"(SELECT DISTINCT cust_uid, day, latest_day FROM {PURCHASES})"

CUSTOMER_LIST = f"""
SELECT cust_uid, now.r, now.f, now.m, rfm_sum, avg_order_value AS aov, ontime_rate,
       heavy_bulky_share, churn_prob
FROM ({RFM_SCORES}) now
LEFT JOIN ({CHURN_SNAPSHOT}) USING (cust_uid)
LEFT JOIN {MAX_CHURN_SCORES} USING (cust_uid)"""

SEGMENT_SUMMARY = f"""
SELECT r, f, m, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
       sum(s.monetary)::DECIMAL(28, 6) AS monetary,
       sum(s.monetary) / nullif(sum(sum(s.monetary)) OVER (), 0) AS monetary_share,
       avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency
FROM ({RFM_SCORES}) s GROUP BY r, f, m"""

SCORE_MIGRATION = f"""
SELECT earlier.rfm_sum AS from_score, now.rfm_sum AS to_score, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.rfm_sum) AS share,
       sum(now.monetary - ifnull(earlier.monetary, 0))::DECIMAL(28, 6) AS monetary_change
FROM ({RFM_SCORES}) now
LEFT JOIN ({rfm_scores_sql(f"(FROM {DATED_ORDERS} WHERE day <= latest_day - 90)")}) earlier
    USING (cust_uid)
GROUP BY earlier.rfm_sum, now.rfm_sum"""

TRAILING_ORDER_COUNTS = f"SELECT cust_uid, COLUMNS('^orders_') FROM ({CHURN_FEATURES})"
PAYMENT_MIX = f"SELECT cust_uid, COLUMNS('^pay_share_') FROM ({CHURN_FEATURES})"
FORWARD_CHURN_LABEL = f"SELECT cust_uid, churn_90d FROM ({CHURN_SNAPSHOT})"

CUSTOMER_DAILY_GMV = f"""
SELECT cust_uid, day AS d, sum(ifnull(gmv, 0))::DECIMAL(18, 6) AS gmv
FROM {PURCHASES} GROUP BY ALL"""

_PRIOR_ROWS_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
_COUNT_BEFORE_WINDOW = (
    "count(*) OVER (by_day RANGE BETWEEN UNBOUNDED PRECEDING AND {} PRECEDING)"
)

PURCHASE_HISTORY = f"""
SELECT order_id, cust_uid, order_ts, count(*) OVER earlier AS prior_orders,
       ifnull(sum(gmv) OVER earlier, 0)::DECIMAL(28, 6) AS prior_gmv,
       count(*) OVER earlier - {_COUNT_BEFORE_WINDOW.format(30)} AS orders_30d,
       count(*) OVER earlier - {_COUNT_BEFORE_WINDOW.format(60)} AS orders_60d,
       count(*) OVER earlier - {_COUNT_BEFORE_WINDOW.format(90)} AS orders_90d,
       (day - max(day) OVER earlier)::INT AS recency_days
FROM {PURCHASES}
WINDOW earlier AS (PARTITION BY cust_uid ORDER BY order_ts {_PRIOR_ROWS_FRAME}),
       by_day AS (PARTITION BY cust_uid ORDER BY day - latest_day)"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT cust_uid, date_trunc('month', min(day))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {PURCHASES} GROUP BY cust_uid),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
           count(DISTINCT cust_uid) AS active_customers, sum(ifnull(gmv, 0))::DECIMAL(28, 6) AS gmv
    FROM {PURCHASES} JOIN cohorts USING (cust_uid) GROUP BY ALL)
SELECT * EXCLUDE (gmv), active_customers / cohort_size AS retention, gmv,
       sum(gmv) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS cumulative_gmv_per_customer
FROM cells"""

MONTHLY_LIFECYCLE = f"""
WITH days AS {_PURCHASE_DAYS},
openers AS (
    SELECT cust_uid, min(day) AS day FROM days GROUP BY cust_uid, date_trunc('month', day)),
events AS (
    SELECT o.day, CASE WHEN p.day IS NULL THEN 'new' WHEN o.day - p.day <= 90 THEN 'retained'
                       ELSE 'won back' END AS kind
    FROM openers o ASOF LEFT JOIN days p ON o.cust_uid = p.cust_uid AND o.day > p.day
    UNION ALL
    SELECT day + 90, 'lapsed' FROM days d
    WHERE day + 90 <= latest_day AND NOT EXISTS (
        FROM days n WHERE n.cust_uid = d.cust_uid AND n.day - d.day BETWEEN 1 AND 90))
SELECT date_trunc('month', day)::DATE AS month,
       count(*) FILTER (kind = 'new') AS new_customers,
       count(*) FILTER (kind = 'retained') AS retained_customers,
       count(*) FILTER (kind = 'won back') AS won_back_customers,
       count(*) FILTER (kind = 'lapsed') AS lapsed_customers
FROM events GROUP BY ALL"""

REPURCHASE_SURVIVAL = f"""
WITH customers AS (
    SELECT min(ontime_flag) FILTER (day = first_day) AS first_ontime,
           min(day) FILTER (day > first_day) AS second_day,
           (ifnull(second_day, max(latest_day)) - min(day))::INT AS days
    FROM (SELECT *, min(day) OVER (PARTITION BY cust_uid) AS first_day FROM {PURCHASES})
    GROUP BY cust_uid),
steps AS (
    SELECT first_ontime, days,
           (SELECT count(*) FROM customers o
            WHERE o.first_ontime = c.first_ontime AND o.days >= c.days) AS at_risk,
           count(second_day) AS returned, count(*) - count(second_day) AS censored
    FROM customers c GROUP BY first_ontime, days)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY first_ontime ORDER BY days) AS survival
FROM steps"""

ACTIVE_CUSTOMERS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d
    FROM {DATED_ORDERS})
SELECT d,
       count(DISTINCT cust_uid) FILTER (d - day < 30) AS active_30d,
       count(DISTINCT cust_uid) FILTER (d - day < 60) AS active_60d,
       count(DISTINCT cust_uid) FILTER (d - day < 90) AS active_90d,
       count(DISTINCT cust_uid) AS known_customers,
       known_customers - active_90d AS churned_customers
FROM calendar LEFT JOIN {_PURCHASE_DAYS} ON day <= d GROUP BY d"""

CHURN_BY_EXPERIENCE = f"""
WITH last_rows AS (
    SELECT * FROM {PURCHASES} WHERE day <= latest_day - 90
    QUALIFY order_ts = max(order_ts) OVER (PARTITION BY cust_uid)),
experience AS (
    SELECT cust_uid, min(ontime_flag) AS ontime_flag,
           round(ifnull(min(review_score), 0))::INT AS review_score
    FROM last_rows GROUP BY cust_uid)
SELECT ontime_flag, review_score, count(*) AS customers, sum(churn_90d)::BIGINT AS churners,
       avg(churn_90d) AS churn_rate
FROM experience JOIN ({FORWARD_CHURN_LABEL}) USING (cust_uid) GROUP BY ALL"""

REVENUE_AT_RISK = f"""
WITH customers AS (
    SELECT cust_uid,
           ifnull(first(cust_state ORDER BY order_ts DESC, cust_state NULLS LAST), 'UNK') AS state,
           ifnull(sum(gmv) FILTER (day > latest_day - 90), 0) AS spend
    FROM {PURCHASES} GROUP BY cust_uid)
SELECT state, count(*) AS customers, count(churn_prob) AS scored_customers,
       sum(spend)::DECIMAL(28, 6) AS gmv_90d, ifnull(sum(churn_prob * spend), 0) AS gmv_at_risk
FROM customers LEFT JOIN {MAX_CHURN_SCORES} USING (cust_uid) GROUP BY state"""

IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT cust_uid, customer_id FROM features_orders WHERE cust_uid IS NOT NULL),
links AS (
    SELECT DISTINCT a.cust_uid AS here, b.cust_uid AS there
    FROM uses a JOIN uses b USING (customer_id)),
reach AS (
    SELECT cust_uid, cust_uid AS member FROM uses
    UNION SELECT cust_uid, there FROM reach JOIN links ON member = here),
spend AS (SELECT cust_uid AS member, sum(ifnull(gmv, 0)) AS gmv FROM features_orders GROUP BY ALL)
SELECT cust_uid, min(member) AS group_uid, count(*) AS group_size,
       sum(gmv)::DECIMAL(28, 6) AS group_monetary
FROM reach JOIN spend USING (member) GROUP BY cust_uid"""
