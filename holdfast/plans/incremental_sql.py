"""DuckDB SQL equivalents of the order change feed jobs, computed as full rebuilds."""

from holdfast.plans.marts_sql import DAILY_REVENUE, RFM_SCORES

LATEST_CHANGES = """
SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY changed_at DESC, change_id DESC"""

MERGED_ORDERS = f"""
SELECT * FROM features_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted)
FROM ({LATEST_CHANGES}) WHERE NOT is_deleted"""


def with_merged_orders(query: str) -> str:
    """Wrap ``query`` so that it reads the merged orders instead of the original extract."""
    return f"""
WITH merged AS ({MERGED_ORDERS})
FROM (WITH features_orders AS (FROM merged) FROM ({query}))"""


RFM_SCORES_AFTER_CHANGES = with_merged_orders(RFM_SCORES)

RESTATED_DAYS = f"""
SELECT d, CASE WHEN b.orders IS NULL THEN 'insert' WHEN a.orders IS NULL THEN 'delete'
               ELSE 'update' END AS action,
       ifnull(b.orders, 0) AS orders_before, ifnull(a.orders, 0) AS orders_after,
       ifnull(b.gmv, 0) AS gmv_before, ifnull(a.gmv, 0) AS gmv_after
FROM ({DAILY_REVENUE}) b FULL JOIN ({with_merged_orders(DAILY_REVENUE)}) a USING (d)
WHERE orders_before <> orders_after OR gmv_before <> gmv_after"""
