"""DuckDB batch SQL for the expected final output of the streaming jobs."""

from holdfast.plans.customers_sql import PURCHASES
from holdfast.plans.marts_sql import SOLD_ITEMS
from holdfast.plans.staging_sql import DATED_ORDERS

CLEAN_ORDERS = """
SELECT DISTINCT * FROM features_orders
WHERE order_id IS NOT NULL AND cust_uid IS NOT NULL AND order_purchase_timestamp IS NOT NULL"""

PAYMENT_STATUS = """
SELECT order_id, expected, received,
       CASE WHEN placed.order_id IS NULL THEN 'no_order'
            WHEN paid.order_id IS NULL THEN 'no_payment'
            WHEN abs(expected - received) <= 0.01 THEN 'matched' ELSE 'mismatch' END AS status
FROM (SELECT order_id, max(pay_total) AS expected FROM features_orders GROUP BY ALL) placed
FULL JOIN (SELECT order_id, sum(pay_total)::DECIMAL(28, 6) AS received
           FROM payments_order_agg GROUP BY ALL) paid USING (order_id)
WHERE order_id IS NOT NULL"""

ROLLING_REVENUE = f"""
SELECT ifnull(cust_state, 'UNK') AS state, end_day, count(*) AS orders,
       sum(ifnull(gmv, 0))::DECIMAL(28, 6) AS gmv
FROM (SELECT *, day + unnest(range(30))::INT AS end_day FROM {DATED_ORDERS} WHERE day IS NOT NULL)
GROUP BY ALL"""

SELLER_GMV_BY_STATE = f"""
SELECT seller_id, cust_state, count(*) AS items, sum(revenue)::DECIMAL(28, 6) AS gmv
FROM {SOLD_ITEMS} GROUP BY ALL"""

CUSTOMER_TOTALS = f"""
SELECT cust_uid, max(day) AS last_purchase_day, count(DISTINCT order_id)::INT AS frequency,
       sum(ifnull(gmv, 0))::DECIMAL(18, 6) AS monetary
FROM {DATED_ORDERS} WHERE cust_uid IS NOT NULL GROUP BY cust_uid"""

CHURN_ALERTS = f"""
WITH purchases AS {PURCHASES},
spell_ends AS (
    SELECT cust_uid, day AS last_purchase_day,
           lead(day) OVER (PARTITION BY cust_uid ORDER BY day) AS returned_day
    FROM (SELECT DISTINCT cust_uid, day FROM purchases)
    QUALIFY returned_day IS NULL OR returned_day - day > 90)
SELECT p.cust_uid, min(day) AS first_purchase_day, last_purchase_day,
       last_purchase_day + 90 AS alert_day, count(*) AS orders,
       sum(ifnull(gmv, 0))::DECIMAL(28, 6) AS gmv, returned_day
FROM purchases p ASOF JOIN spell_ends e ON p.cust_uid = e.cust_uid AND day <= last_purchase_day
GROUP BY p.cust_uid, last_purchase_day, returned_day
HAVING last_purchase_day + 90 <= max(latest_day)"""
