"""Tests that jobs prune unused columns and avoid unnecessary shuffles."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from holdfast.operators import features, revenue, sellers
from holdfast.operators.ranking import with_running_totals
from holdfast.plans import campaigns, customers, marts, sales
from holdfast.sources.staged import read_staged_items, read_staged_orders
from tests.compare import (
    assert_rows_equal,
    assert_scalable,
    get_physical_plan,
    collect_rows,
    watching_plans,
)


def get_scanned_columns(df: DataFrame) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {column for scan in scans for column in re.findall(r"(\w+)#", scan)}


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("job", "columns", "expected_shuffles"),
    [
        (customers.payment_mix, "cust_uid main_payment_type", 1),
        (customers.trailing_order_counts, "cust_uid order_purchase_timestamp", 1),
        (
            campaigns.campaign_audience,
            "cust_uid churn_prob order_purchase_timestamp gmv",
            2,
        ),
        (sales.seller_gmv, "order_id seller_id price freight_value", 2),
    ],
)
def test_jobs_prune_columns_and_avoid_extra_shuffles(
    spark, odd_source, job, columns, expected_shuffles
):
    result = job(spark, odd_source)
    assert get_scanned_columns(result) == set(columns.split())
    assert count_shuffles(result) == expected_shuffles


def test_running_totals_shuffle_once_with_one_partition_per_range(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = with_running_totals(session.range(1000), ["id"], ["id"])
    assert count_shuffles(totals) == 1
    rows = totals.selectExpr("spark_partition_id() AS task", "id_through").collect()
    assert len({row.task for row in rows}) == 8


def test_clv_proxy_files_have_disjoint_customer_ranges(spark, odd_source):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    customer_files = marts.clv_proxy(session, odd_source).selectExpr(
        "_metadata.file_name", "cust_uid"
    )
    key_ranges = (
        customer_files.toPandas().groupby("file_name").cust_uid.agg(["min", "max"])
    )
    assert len(key_ranges) > 1
    assert (key_ranges["max"].to_numpy()[:-1] < key_ranges["min"].to_numpy()[1:]).all()


def test_seller_sales_shuffles_each_fact_table_once(spark, odd_source):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_tables = read_staged_items(session, odd_source), read_staged_orders(
        session, odd_source
    )
    plan = get_physical_plan(sellers.seller_sales(*fact_tables, ["cust_state"]))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "seller_id",
        *["order_id"] * 2,
    ]


@pytest.mark.parametrize(
    "job", [marts.daily_kpis, marts.daily_revenue, marts.clv_proxy]
)
def test_marts_without_reference_date_scan_orders_once(spark, odd_source, job):
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        job(spark, odd_source)
    uncached_plan_text = "".join(
        plan.partition("InMemoryRelation")[0] for plan in plans
    )
    assert "order_purchase_timestamp" not in uncached_plan_text
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert len(re.findall("Exchange (hash|range)partitioning", uncached_plan_text)) == 1


def test_snapshot_partitions_each_hold_one_snapshot_date(spark, odd_source):
    orders = read_staged_orders(spark, odd_source)
    plans = []
    latest_date = features.latest_snapshot_date(orders)
    dates = [latest_date - timedelta(days_ago) for days_ago in (0, 1, 47)]
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        history = features.build_snapshots(orders, dates, with_future_gmv=True)
        partition_dates = set(
            history.selectExpr(
                "spark_partition_id() AS task", "snapshot_date"
            ).collect()
        )
    assert not re.search(r"keys=\[cust_uid#\d+, snapshot_date#", "".join(plans))
    assert (
        len({row.task for row in partition_dates}) == len(partition_dates) >= len(dates)
    )
    per_date_snapshots = (
        features.build_snapshots(orders, [day], with_future_gmv=True) for day in dates
    )
    assert_rows_equal(
        history,
        [row for snapshot in per_date_snapshots for row in collect_rows(snapshot)],
    )


def test_plan_check_detects_cross_join_before_mart_write(
    spark, odd_source, monkeypatch
):
    original_daily_kpis = revenue.daily_kpis

    def build_kpis_with_cross_join(orders, **kwargs):
        return original_daily_kpis(orders.crossJoin(spark.range(2)), **kwargs)

    monkeypatch.setattr(revenue, "daily_kpis", build_kpis_with_cross_join)
    with watching_plans(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        marts.daily_kpis(spark, odd_source)
