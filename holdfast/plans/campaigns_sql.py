"""DuckDB SQL equivalents of the campaign jobs, computed with one row per customer and policy."""

from holdfast.plans.marts_sql import CHURN_SNAPSHOT

MAX_CHURN_SCORES = """(
SELECT cust_uid, max(churn_prob) FILTER (NOT isnan(churn_prob)) AS churn_prob
FROM campaign_scores WHERE cust_uid IS NOT NULL GROUP BY cust_uid)"""

_P0 = "CASE WHEN churn_prob IS NOT NULL THEN least(greatest(1 - churn_prob, 1e-6), 1 - 1e-6) END"

AUDIENCE = f"""
SELECT cust_uid, churn_prob, {_P0} AS p0, ifnull(avg_order_value, 0)::DOUBLE AS aov
FROM {MAX_CHURN_SCORES} LEFT JOIN ({CHURN_SNAPSHOT}) USING (cust_uid)"""


def _target_lists_sql(
    audience_sql: str, target_percents: str = "[10, 20, 25, 30]"
) -> str:
    return f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY churn_prob DESC NULLS LAST, cust_uid) AS priority,
           count(*) OVER () AS n
    FROM ({audience_sql})),
listed AS (SELECT *, unnest({target_percents}) / 100 AS target_pct FROM ranked)
SELECT target_pct, cust_uid, priority, churn_prob, p0,
       if(bool_and(aov = 0) OVER (PARTITION BY target_pct), 100, aov) AS aov
FROM listed WHERE priority <= ceil(target_pct * n)"""


def _policy_values_sql(
    target_lists_sql: str, discount_percents: str = "[5, 7, 10]"
) -> str:
    return f"""
WITH offers AS (SELECT *, unnest({discount_percents}) / 100 AS discount FROM ({target_lists_sql})),
outcomes AS (SELECT *, p0 + 0.5 * discount * (1 - p0) AS p1 FROM offers),
figures AS (
    SELECT target_pct, discount, count(*) AS n_target, avg(aov) AS avg_aov,
           if(count(p0) = count(*), 1, NULL) AS known,
           known * avg(p0) AS avg_p0, known * avg(p1) AS avg_p1, known * avg(p1 - p0) AS lift_abs,
           known * sum(p1 * aov * (0.25 - discount) - p0 * aov * 0.25) AS delta_profit_expectation,
           known * sqrt(sum(
               aov ^ 2 * ((0.25 - discount) ^ 2 * p1 * (1 - p1) + 0.0625 * p0 * (1 - p0))
           )) AS delta_profit_sd,
           sum(p1 * aov * discount) AS cost
    FROM outcomes GROUP BY target_pct, discount)
SELECT * EXCLUDE (known, cost), if(cost > 0, delta_profit_expectation / cost, NULL) AS treat_roi
FROM figures"""


TARGET_LISTS = _target_lists_sql(AUDIENCE)

POLICY_VALUES = (
    f"SELECT * EXCLUDE (delta_profit_sd) FROM ({_policy_values_sql(TARGET_LISTS)})"
)

POLICY_VALUES_WITHOUT_SNAPSHOT = f"""
SELECT * EXCLUDE (delta_profit_sd)
FROM ({_policy_values_sql(_target_lists_sql(f"SELECT *, {_P0} AS p0, 0::DOUBLE AS aov FROM {MAX_CHURN_SCORES}"))})"""

POLICY_INTERVALS = f"""
SELECT target_pct, discount, n_target, delta_profit_expectation, delta_profit_sd,
       delta_profit_expectation - 1.959964 * delta_profit_sd AS delta_profit_ci_lo,
       delta_profit_expectation + 1.959964 * delta_profit_sd AS delta_profit_ci_hi
FROM ({_policy_values_sql(TARGET_LISTS)})"""

TOP_POLICIES = f"""
SELECT (row_number() OVER (
           ORDER BY round(delta_profit_expectation, 6) DESC, target_pct, discount))::INT AS rank,
       target_pct, discount, n_target, delta_profit_expectation, treat_roi
FROM ({_policy_values_sql(_target_lists_sql(AUDIENCE, "range(1, 101)"), "range(1, 21)")})
WHERE delta_profit_expectation IS NOT NULL QUALIFY rank <= 5"""

BEST_OFFERS = f"""
WITH offers AS (
    SELECT *, unnest([5, 7, 10]) / 100 AS discount
    FROM ({AUDIENCE}) WHERE churn_prob IS NOT NULL AND aov > 0),
valued AS (
    SELECT *, p0 + 0.5 * discount * (1 - p0) AS p1,
           p1 * aov * (0.25 - discount) - p0 * aov * 0.25 AS expected_gain,
           p1 * aov * discount AS expected_cost
    FROM offers),
best AS (
    SELECT * FROM valued
    QUALIFY row_number() OVER (PARTITION BY cust_uid ORDER BY expected_gain DESC, discount) = 1)
SELECT cust_uid, row_number() OVER queue AS priority, churn_prob, discount, expected_gain,
       expected_cost, sum(expected_cost) OVER queue AS cumulative_cost
FROM best WHERE expected_gain > 0 WINDOW queue AS (ORDER BY churn_prob DESC, cust_uid)"""

EXPERIMENT_ARMS = f"""
SELECT cust_uid, churn_prob,
       row_number() OVER (ORDER BY churn_prob DESC NULLS LAST, cust_uid) AS priority,
       if((md5('retention:' || ((priority + 1) // 2)) < '8') = (priority % 2 = 1),
          'treated', 'control') AS arm
FROM {MAX_CHURN_SCORES} QUALIFY priority <= ceil(0.3::DOUBLE * count(*) OVER ())"""

_IN_ATTRIBUTION_WINDOW = """order_purchase_timestamp > sent_at
    AND order_purchase_timestamp <= sent_at + INTERVAL 90 DAY"""

EXPERIMENT_MEMBERS = f"""
SELECT experiment, m.cust_uid, arm, discount, (count(o.cust_uid) > 0)::INT AS came_back,
       ifnull(sum(gmv), 0) AS spend
FROM (SELECT DISTINCT ON (experiment, cust_uid) * FROM campaign_contacts
      WHERE cust_uid IS NOT NULL AND sent_at IS NOT NULL ORDER BY sent_at, contact_id) m
LEFT JOIN campaign_orders o ON o.cust_uid = m.cust_uid AND {_IN_ATTRIBUTION_WINDOW}
GROUP BY ALL"""

EXPERIMENT_READOUT = f"""
WITH arms AS (
    SELECT experiment, arm, discount, count(*) AS members, sum(came_back)::BIGINT AS returned,
           avg(came_back) AS return_rate, avg(spend) AS gmv_per_member,
           var_pop(came_back) / count(*) AS variance
    FROM ({EXPERIMENT_MEMBERS}) GROUP BY ALL)
SELECT a.* EXCLUDE (variance), a.return_rate - c.return_rate AS lift_abs,
       lift_abs - 1.959964 * sqrt(a.variance + c.variance) AS lift_ci_lo,
       2 * lift_abs - lift_ci_lo AS lift_ci_hi
FROM arms a LEFT JOIN arms c
  ON c.experiment = a.experiment AND a.arm = 'treated' AND c.arm = 'control'"""

ATTRIBUTED_ORDERS = f"""
SELECT DISTINCT ON (n) order_id, o.cust_uid, order_purchase_timestamp AS order_ts, gmv, contact_id,
       experiment, (epoch_us(order_ts) - epoch_us(sent_at)) / 86400e6 AS days_since_offer,
       round(ifnull(gmv, 0)::DECIMAL(24, 6) * discount, 6)::DECIMAL(18, 6) AS discount_cost
FROM (SELECT *, row_number() OVER () AS n FROM campaign_orders) o
LEFT JOIN campaign_contacts c ON c.cust_uid = o.cust_uid AND arm = 'treated' AND {_IN_ATTRIBUTION_WINDOW}
ORDER BY sent_at DESC, contact_id DESC"""
