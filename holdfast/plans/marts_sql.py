"""DuckDB reference queries for the marts, using plain joins and global windows."""

from holdfast.plans.staging_sql import DATED_ORDERS, STAGED_ITEMS


def rounded_division_sql(numerator: str, denominator: str, precision: int = 18) -> str:
    """Build a division rounded half away from zero. Uses integers, as DuckDB divides in doubles."""
    a = f"(({numerator})::DECIMAL(31, 6) * 1000000)::HUGEINT"
    b = f"nullif((({denominator})::DECIMAL(31, 6) * 1000000)::HUGEINT, 0)"
    scaled_quotient = (
        f"sign({a}) * sign({b}) * ((abs({a}) * 2000000 + abs({b})) // (2 * abs({b})))"
    )
    return f"(({scaled_quotient})::DECIMAL(30, 0) * 0.000001)::DECIMAL({precision}, 6)"


_RFM_SORT_ORDER = {
    "r": "recency_days NULLS LAST",
    "f": "frequency DESC",
    "m": "monetary DESC",
}


def _quintile_index_sql(measure: str, partition: str = "") -> str:
    cumulative_count = (
        f"count(*) OVER ({partition} ORDER BY {_RFM_SORT_ORDER[measure]})"
    )
    return f"(5 * {cumulative_count}) // count(*) OVER ({partition})"


def _score_sql(measure: str, partition: str = "") -> str:
    return f"greatest(5 - {_quintile_index_sql(measure, partition)}, 1)"


def _with_scores(customers_sql: str, score_fn=_score_sql) -> str:
    score_columns = ", ".join(
        f"({score_fn(measure)})::INT AS {measure}" for measure in _RFM_SORT_ORDER
    )
    return f"SELECT *, r + f + m AS rfm_sum FROM (SELECT *, {score_columns} FROM ({customers_sql}))"


def _rfm_columns(as_of: str) -> str:
    return f"""min({as_of} - day)::INT AS recency_days,
       count(DISTINCT order_id)::INT AS frequency,
       sum(ifnull(gmv, 0))::DECIMAL(18, 6) AS monetary"""


def rfm_scores_sql(orders: str) -> str:
    """Build the default RFM scoring query for a relation with the ``DATED_ORDERS`` schema."""
    return _with_scores(
        f"SELECT cust_uid, {_rfm_columns('latest_day')} FROM {orders} "
        "WHERE cust_uid IS NOT NULL GROUP BY ALL"
    )


def _share_sql(condition: str, precision: int = 18) -> str:
    return rounded_division_sql(f"count(*) FILTER ({condition})", "count(*)", precision)


def _behaviour_columns(as_of: str) -> str:
    delivery_micros = "epoch_us(delivered_ts) - epoch_us(order_ts)"
    return f"""
       count(*) FILTER ({as_of} - day < 30)::INT AS orders_30d,
       count(*) FILTER ({as_of} - day < 60)::INT AS orders_60d,
       count(*) FILTER ({as_of} - day < 90)::INT AS orders_90d,
       {rounded_division_sql("sum(ifnull(gmv, 0))", "count(*)")} AS avg_order_value,
       {rounded_division_sql(f"sum({delivery_micros})", f"count({delivery_micros}) * 86400000000")} AS avg_delivery_days,
       {rounded_division_sql("sum(review_score)", "count(review_score)")} AS avg_review_score,
       {_share_sql("lower(main_payment_type) = 'credit_card'")} AS pay_share_card,
       {_share_sql("lower(main_payment_type) = 'boleto'")} AS pay_share_boleto,
       {_share_sql("lower(main_payment_type) = 'voucher'")} AS pay_share_voucher,
       {_share_sql("any_heavy_bulky")} AS heavy_bulky_share,
       {_share_sql("ontime_flag = 1")} AS ontime_rate"""


_BEHAVIOUR_COLUMNS = "COLUMNS('^(orders_|avg_|pay_share_|heavy_|ontime_)')"


def equal_groups(measure: str) -> str:
    """Build an ``ntile`` expression that scores a measure in five equally sized groups."""
    return f"ntile(5) OVER (ORDER BY {_RFM_SORT_ORDER[measure]}, cust_uid)"


def churn_features_sql(as_of: str, score_fn=_score_sql) -> str:
    """Build the churn features query for the given reference date and scoring function."""
    unscored_sql = f"""
SELECT cust_uid, {_rfm_columns(as_of)}, {_behaviour_columns(as_of)}
FROM {DATED_ORDERS} WHERE cust_uid IS NOT NULL GROUP BY cust_uid"""
    return f"""
SELECT cust_uid, recency_days, frequency, monetary, r, f, m, {_BEHAVIOUR_COLUMNS}
FROM ({_with_scores(unscored_sql, score_fn)})"""


def snapshots_sql(days_ago: list[int]) -> str:
    """Build the query for snapshots taken ``days_ago`` days before the latest purchase day."""
    return f"""
WITH seen AS (
    SELECT *, latest_day - unnest({days_ago}) AS snapshot_date
    FROM {DATED_ORDERS} WHERE cust_uid IS NOT NULL),
returners AS (
    SELECT DISTINCT cust_uid, snapshot_date, 0 AS label
    FROM seen WHERE day - snapshot_date BETWEEN 1 AND 90),
known AS (
    SELECT cust_uid, snapshot_date, {_rfm_columns("snapshot_date")},
           {_behaviour_columns("snapshot_date")}
    FROM seen WHERE day <= snapshot_date GROUP BY cust_uid, snapshot_date)
SELECT cust_uid, snapshot_date, ifnull(label, 1) AS churn_90d, recency_days, frequency, monetary,
       {_score_sql("r", "PARTITION BY snapshot_date")}::INT AS r,
       CASE frequency WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 4 WHEN 4 THEN 4 ELSE 5 END AS f,
       {_score_sql("m", "PARTITION BY snapshot_date")}::INT AS m,
       {_BEHAVIOUR_COLUMNS}
FROM known LEFT JOIN returners USING (cust_uid, snapshot_date)"""


RFM = f"""
SELECT cust_uid, {_rfm_columns("latest_day")}
FROM {DATED_ORDERS} WHERE cust_uid IS NOT NULL GROUP BY ALL"""

RFM_SCORES = _with_scores(RFM)
RFM_SCORES_UNCLAMPED = _with_scores(
    RFM, lambda measure: f"5 - {_quintile_index_sql(measure)}"
)
RFM_SCORES_EQUAL_GROUPS = _with_scores(RFM, equal_groups)
CHURN_FEATURES = churn_features_sql("latest_day")
CHURN_FEATURES_PINNED = churn_features_sql("DATE '2018-10-17'")
CHURN_SNAPSHOT = snapshots_sql([90])
SNAPSHOT_HISTORY = snapshots_sql(list(range(90, 421, 30)))

CLV_PROXY = f"""
WITH spend AS (
    SELECT cust_uid, day, sum(ifnull(gmv, 0)) AS gmv FROM {DATED_ORDERS} GROUP BY ALL)
SELECT today.cust_uid, today.day AS as_of_date, {rounded_division_sql("sum(past.gmv)", "90")} AS clv_90d
FROM spend today JOIN spend past
  ON past.cust_uid = today.cust_uid AND today.day - past.day BETWEEN 0 AND 89
GROUP BY today.cust_uid, today.day"""

DAILY_KPIS = f"""
SELECT day AS d, count(*)::INT AS orders, sum(ifnull(gmv, 0))::DECIMAL(18, 6) AS gmv,
       {_share_sql("ontime_flag = 1", 10)} AS ontime_rate,
       {_share_sql("ontime_flag = 0", 10)} AS late_rate,
       {rounded_division_sql("sum(review_score)", "count(review_score)", 10)} AS avg_review,
       {_share_sql("any_heavy_bulky", 10)} AS heavy_bulky_share
FROM {DATED_ORDERS} WHERE day IS NOT NULL GROUP BY day"""

DAILY_REVENUE = f"SELECT d, orders, gmv FROM ({DAILY_KPIS})"

REVIEW_DISTRIBUTION = f"""
SELECT *, {rounded_division_sql("n", "SELECT count(*) FROM features_orders", 10)} AS pct
FROM (SELECT ontime_flag, round(ifnull(review_score, 0))::INT AS review_score, count(*)::INT AS n
      FROM {DATED_ORDERS} GROUP BY ALL)"""

# Each item joins to every row with its order_id, so duplicate orders fan out.
SOLD_ITEMS = f"""(
SELECT *, item_price + item_freight AS revenue
FROM ({STAGED_ITEMS}) JOIN {DATED_ORDERS} USING (order_id))"""

SELLER_PARETO = f"""
WITH routes AS (
    SELECT seller_id, cust_state, count(*) AS pairs, sum(revenue) AS revenue
    FROM {SOLD_ITEMS} GROUP BY ALL),
sellers AS (
    SELECT seller_id, first(cust_state ORDER BY pairs DESC, cust_state NULLS LAST) AS busiest,
           sum(revenue)::DECIMAL(18, 6) AS gmv
    FROM routes GROUP BY seller_id)
SELECT seller_id, if(seller_id IS NULL OR busiest IS NULL, 'UNK', busiest) AS state, gmv,
       (rank() OVER richest_first)::INT AS rank,
       {rounded_division_sql("sum(gmv) OVER richest_first", "sum(gmv) OVER ()", 10)} AS cumulative_share
FROM sellers WINDOW richest_first AS (ORDER BY gmv DESC)"""

GEO_STATE = f"""
WITH parts AS (
    SELECT ifnull(cust_state, 'UNK') AS state, count(DISTINCT cust_uid) AS c, 0 AS s,
           sum(ifnull(gmv, 0)) AS g
    FROM features_orders GROUP BY ALL
    UNION ALL SELECT state, 0, 1, 0 FROM ({SELLER_PARETO})),
states AS (
    SELECT state, sum(c) AS buyers, sum(s) AS sellers, sum(g) AS revenue,
           sum(sum(c)) OVER () AS all_buyers, sum(sum(s)) OVER () AS all_sellers,
           sum(sum(g)) OVER () AS all_revenue
    FROM parts GROUP BY state)
SELECT state,
       {rounded_division_sql("buyers", "all_buyers", 10)} AS cust_share,
       {rounded_division_sql("sellers", "all_sellers", 10)} AS seller_share,
       {rounded_division_sql("revenue", "all_revenue", 10)} AS gmv_share,
       {rounded_division_sql("buyers * all_sellers - sellers * all_buyers", "all_buyers * all_sellers", 10)}
           AS desert_index
FROM states"""
