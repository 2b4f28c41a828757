"""Tests that approximate jobs stay within their stated error bounds of the exact results."""

import math

import pytest

from holdfast.plans import customers, marts_sql, quality, sales
from holdfast.plans.customers_sql import PURCHASES
from holdfast.plans.staging_sql import DATED_ORDERS
from holdfast.schemas import RAW_TABLES, TEXT
from tests.compare import assert_matches_sql, connect


@pytest.fixture(params=["medium_source", "odd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def run_reference_query(source, sql):
    with connect(source) as conn:
        return conn.sql(sql).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_rfm_scores_within_rank_tolerance(spark, source):
    scores_df = customers.approx_rfm_score(spark, source)
    assert_matches_sql(scores_df.drop("r", "f", "m", "rfm_sum"), marts_sql.RFM, source)
    scores = scores_df.toPandas()
    sort_keys = {
        "r": scores.recency_days.fillna(math.inf),
        "f": -scores.frequency,
        "m": -scores.monetary,
    }
    for name, sort_key in sort_keys.items():
        pct_rank = sort_key.astype(float).rank(method="max", pct=True)
        tol = 0.005 + 1 / max(len(scores), 1)
        upper, lower = (
            5 - ((pct_rank + shift) * 5 // 1).clip(0, 4) for shift in (-tol, tol)
        )
        assert scores[name].between(lower, upper).all()
        assert (scores.groupby(sort_key)[name].nunique() == 1).all()


def test_approx_distinct_customers_within_tolerance(spark, source):
    monthly_counts_sql = f"""
        WITH bought AS (
            SELECT cust_uid, ifnull(cust_state, 'UNK') AS state,
                   date_trunc('month', day)::DATE AS month FROM {PURCHASES})
        SELECT state, m.month, count(*) FILTER (b.month = m.month),
               count(DISTINCT cust_uid) FILTER (b.month = m.month),
               count(DISTINCT cust_uid) FILTER (date_diff('month', b.month, m.month) < 3),
               count(DISTINCT cust_uid)
        FROM (SELECT DISTINCT state, month FROM bought) m JOIN bought b USING (state)
        WHERE b.month <= m.month GROUP BY ALL"""
    expected = {
        row[:3]: approx_count(row[3:])
        for row in run_reference_query(source, monthly_counts_sql)
    }
    estimates = sales.approx_distinct_customers(spark, source).collect()
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_approx_delivery_percentiles_within_rank_tolerance(spark, source):
    delivery_days_sql = f"""
        SELECT ifnull(cust_state, 'UNK'),
               list_sort(list((epoch_us(delivered_ts) - epoch_us(order_ts)) / 86400e6))
        FROM {DATED_ORDERS} WHERE delivered_ts - order_ts IS NOT NULL GROUP BY ALL"""
    sorted_days = dict(run_reference_query(source, delivery_days_sql))
    estimates = sales.approx_delivery_percentiles(spark, source).collect()
    assert {row.state: row.deliveries for row in estimates} == {
        s: len(v) for s, v in sorted_days.items()
    }
    for state, n, *quantiles in estimates:
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((p - 0.002) * n), 1)
            high = min(math.ceil((p + 0.002) * n) + 1, n)
            assert (
                sorted_days[state][low - 1] - 1e-9
                <= estimate
                <= sorted_days[state][high - 1] + 1e-9
            )


def test_column_profile_matches_reference(spark, source):
    expected = {}
    for table, schema in RAW_TABLES.items():
        for column in schema:
            name = column.name
            text_aggs = (
                f"count(*) FILTER (replace({name}, ' ', '') = ''), max(length({name}))"
            )
            aggs = f"count(*), count(*) - count({name}), "
            aggs += text_aggs if column.dataType == TEXT else "NULL, NULL"
            [(*counts, distinct_count)] = run_reference_query(
                source, f"SELECT {aggs}, count(DISTINCT {name}) FROM {table}"
            )
            expected[(table, name, *counts)] = approx_count(distinct_count)
    profile = quality.raw_column_profile(spark, source).collect()
    assert {row[:-1]: row.distinct_values for row in profile} == expected
