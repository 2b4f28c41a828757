"""DuckDB SQL equivalents of the revenue, seller, product and payment reports."""

from holdfast.plans.marts_sql import SELLER_PARETO, SOLD_ITEMS
from holdfast.plans.staging_sql import DATED_ORDERS, MEASURED_PRODUCTS, STAGED_ITEMS

REVENUE_CUBE = f"""
SELECT grouping(month, state, payment_type)::INT AS level, month, state, payment_type,
       count(*) AS orders, count(DISTINCT cust_uid) AS customers,
       sum(ifnull(gmv, 0))::DECIMAL(28, 6) AS gmv
FROM (SELECT *, date_trunc('month', day)::DATE AS month, cust_state AS state,
             lower(main_payment_type) AS payment_type FROM {DATED_ORDERS})
GROUP BY CUBE (month, state, payment_type) HAVING count(*) > 0"""

INSTALLMENT_PROFILE = """
SELECT lower(main_payment_type) AS payment_type, installments_max, count(*) AS payments,
       sum(ifnull(p.pay_total, 0))::DECIMAL(28, 6) AS pay_total,
       median(p.pay_total::DOUBLE) AS median_payment,
       count(*) FILTER (n_payment_methods > 1) / count(*) AS multi_method_share
FROM payments_order_agg p GROUP BY ALL"""

SELLER_GMV = f"SELECT seller_id, gmv FROM ({SELLER_PARETO})"
SELLER_STATES = f"SELECT seller_id, state FROM ({SELLER_PARETO})"

SELLER_SCORECARD = f"""
WITH sold AS (
    SELECT * FROM ({STAGED_ITEMS})
    WHERE seller_id IS NOT NULL AND order_id IN (SELECT order_id FROM features_orders)),
served AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY seller_id, cust_uid) AS their_orders
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN {DATED_ORDERS} USING (order_id))
SELECT seller_id, count(DISTINCT order_id) AS orders,
       (SELECT sum(item_price + item_freight) FROM sold WHERE sold.seller_id = served.seller_id
       )::DECIMAL(28, 6) AS gmv,
       count(DISTINCT cust_uid) AS customers,
       count(DISTINCT cust_uid) FILTER (their_orders > 1) AS repeat_customers,
       avg(ontime_flag) AS ontime_rate, avg(review_score) AS avg_review
FROM served GROUP BY seller_id"""

SELLER_CONCENTRATION = f"""
WITH earners AS (
    SELECT date_trunc('month', day)::DATE AS month, ifnull(cust_state, 'UNK') AS state, seller_id,
           sum(revenue) AS earned
    FROM {SOLD_ITEMS} WHERE seller_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL HAVING earned > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER (PARTITION BY month, state) AS market
    FROM earners WINDOW best_first AS (PARTITION BY month, state ORDER BY earned DESC, seller_id))
SELECT month, state, count(*) AS sellers, sum(earned)::DECIMAL(28, 6) AS gmv,
       arg_min(seller_id, place) AS top_seller_id,
       min(place) FILTER (so_far * 10 >= market * 8) AS sellers_for_80pct,
       sum((earned / market) ^ 2) AS concentration
FROM ranked GROUP BY month, state"""

CATEGORY_PERFORMANCE = f"""
WITH sold AS (
    SELECT *, item_price + item_freight AS revenue,
           (SELECT min(product_category_name) FROM products_clean p
            WHERE p.product_id = i.product_id) AS category,
           (SELECT avg(review_score) FROM order_reviews_dedup r
            WHERE r.order_id = i.order_id) AS score
    FROM ({STAGED_ITEMS}) i),
numbered AS (SELECT *, row_number() OVER (PARTITION BY category, order_id) AS nth FROM sold)
SELECT category, count(*) AS units, count(DISTINCT order_id) AS orders,
       count(DISTINCT seller_id) AS sellers, sum(revenue)::DECIMAL(28, 6) AS gmv,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS gmv_share,
       avg(score) FILTER (nth = 1) AS avg_review
FROM numbered GROUP BY category"""

HEAVY_DELIVERY_IMPACT = f"""
WITH heavy AS (
    SELECT order_id FROM order_items_clean JOIN ({MEASURED_PRODUCTS}) USING (product_id)
    WHERE heavy_bulky_flag = 1)
SELECT ifnull(cust_state, 'UNK') AS state, heavy_bulky_flag, count(*) AS orders,
       avg(1 - ontime_flag) AS late_rate,
       avg(epoch_us(delivered_ts) - epoch_us(order_ts)) / 86400e6 AS avg_delivery_days,
       avg(freight_total) AS avg_freight, avg(review_score) AS avg_review
FROM (SELECT *, ((order_id IN (FROM heavy)) IS TRUE)::INT AS heavy_bulky_flag FROM {DATED_ORDERS})
GROUP BY ALL"""
