"""DuckDB reference queries for the data quality checks."""

from holdfast.plans.marts_sql import rounded_division_sql

_KEYS = (
    ("features_orders", "order_id"),
    ("products_clean", "product_id"),
    ("order_reviews_dedup", "order_id"),
    ("payments_order_agg", "order_id"),
)

KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n,
               count(DISTINCT whole_row) AS versions
        FROM {table} whole_row GROUP BY {key} HAVING n > 1 OR {key} IS NULL"""
    for table, key in _KEYS
)

ORDER_RULE_FAILURES = """
WITH tested AS (
    SELECT order_id IS NULL AS null_order_id,
           cust_uid IS NULL AS null_cust_uid,
           cust_state IS NULL AS null_cust_state,
           order_purchase_timestamp IS NULL AS null_purchase_time,
           count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_order_id,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           gmv < 0 AS negative_gmv,
           review_score NOT BETWEEN 1 AND 5 AS review_out_of_range
    FROM features_orders),
counted AS (
    SELECT count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS any_rule FROM tested))
SELECT *, failed_rows / nullif((SELECT count(*) FROM features_orders), 0) AS failed_share
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME rule VALUE failed_rows)"""

_RELATIONS = (
    ("item_without_order", "order_id", "order_items_clean", "features_orders"),
    ("review_without_order", "order_id", "order_reviews_dedup", "features_orders"),
    ("payment_without_order", "order_id", "payments_order_agg", "features_orders"),
    ("item_without_product", "product_id", "order_items_clean", "products_clean"),
    ("order_without_item", "order_id", "features_orders", "order_items_clean"),
    ("order_without_payment", "order_id", "features_orders", "payments_order_agg"),
)

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{relation}' AS relation, {join_key} AS key_value, count(*) AS n
        FROM {source_table} ANTI JOIN {referenced_table} USING ({join_key}) WHERE {join_key} IS NOT NULL GROUP BY {join_key}"""
    for relation, join_key, source_table, referenced_table in _RELATIONS
)

_MEASURES = (
    ("merchandise_total", "sum(price)", "order_items_clean"),
    ("freight_total", "sum(freight_value)", "order_items_clean"),
    ("pay_total", "sum(pay_total)", "payments_order_agg"),
    (
        "review_score",
        rounded_division_sql("sum(review_score)", "count(review_score)"),
        "order_reviews_dedup",
    ),
)

ORDER_DISCREPANCIES = "\nUNION ALL\n".join(
    f"""SELECT order_id, '{measure}' AS measure, stated, recomputed,
               (stated - recomputed)::DECIMAL(28, 6) AS difference
        FROM (SELECT DISTINCT order_id, {measure} AS stated FROM features_orders)
        LEFT JOIN (SELECT order_id, ({agg_expr})::DECIMAL(28, 6) AS recomputed
                   FROM {detail_table} GROUP BY order_id) USING (order_id)
        WHERE order_id IS NOT NULL
          AND ifnull(abs(stated - recomputed) > 0.01, stated IS DISTINCT FROM recomputed)"""
    for measure, agg_expr, detail_table in _MEASURES
)
