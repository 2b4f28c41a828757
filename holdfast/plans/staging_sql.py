"""DuckDB SQL equivalents of the staging views."""

STAGED_ORDERS = """
SELECT order_id, cust_uid,
       order_purchase_timestamp AS order_ts,
       order_delivered_customer_date AS delivered_ts,
       order_estimated_delivery_date AS eta_ts,
       customer_id, cust_state, gmv, merchandise_total, freight_total, pay_total, review_score,
       main_payment_type, any_heavy_bulky,
       ((delivered_ts <= eta_ts) IS TRUE)::INT AS ontime_flag
FROM features_orders"""

STAGED_ITEMS = """
SELECT * EXCLUDE (price, freight_value),
       ifnull(price, 0) AS item_price, ifnull(freight_value, 0) AS item_freight
FROM order_items_clean"""

STAGED_PRODUCTS = """
SELECT * EXCLUDE (is_heavy_bulky), (is_heavy_bulky IS TRUE)::INT AS heavy_bulky_flag
FROM products_clean"""

MEASURED_PRODUCTS = """
SELECT * EXCLUDE (product_volume_cm3, is_heavy_bulky),
       ((product_weight_g >= 5000
         OR product_length_cm::DECIMAL(38, 6) * product_height_cm * product_width_cm >= 45000
        ) IS TRUE)::INT AS heavy_bulky_flag
FROM products_clean"""

STAGED_REVIEWS = """
SELECT order_id, round(review_score, 2)::DECIMAL(10, 2) AS review_score FROM order_reviews_dedup"""

STAGED_PAYMENTS = """
SELECT * RENAME (main_payment_type AS payment_type, pay_total AS payment_value)
FROM payments_order_agg"""

# Base subquery for most other queries: staged orders with their date and the table's latest date.
DATED_ORDERS = f"""(
SELECT *, order_ts::DATE AS day, max(order_ts::DATE) OVER () AS latest_day
FROM ({STAGED_ORDERS}))"""
