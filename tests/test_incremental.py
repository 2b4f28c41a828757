"""Tests for applying successive change feeds and refreshing marts after an interruption."""

from datetime import date

import pytest

from holdfast.plans import incremental, incremental_sql
from holdfast.sources.tables import Table
from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import change, order

STORED_ORDERS = [
    order("o1", "A", "2018-01-01", 10),
    order("o2", "B", "2018-01-02", 20),
    order("o3", None, "2018-01-09", 5),
]


@pytest.fixture
def apply(spark, warehouse):
    warehouse.raw("features_orders").replace(
        samples.raw(spark, "features_orders", STORED_ORDERS)
    )
    return lambda *changes: incremental.apply_order_changes(
        warehouse, samples.raw(spark, "order_changes", changes)
    )


def test_stale_or_replayed_changes_are_ignored(warehouse, apply):
    deletion = change(2, "2018-02-02", {"order_id": "o1"}, deleted=True)
    assert apply(deletion)
    assert not apply(
        deletion, change(3, "2018-02-01", order("o1", "A", "2018-01-01", 99))
    )
    assert_rows_equal(
        warehouse.raw("features_orders").read().select("order_id"), [("o2",), ("o3",)]
    )
    assert apply(change(3, "2018-02-02", order("o1", "A", None)))
    assert_rows_equal(
        warehouse.raw("features_orders").read().select("gmv"), [(None,), (20,), (5,)]
    )


def test_changes_can_be_reapplied_after_full_reload(spark, warehouse, apply):
    orders = warehouse.raw("features_orders")
    first, second = (
        change(n, "2018-02-02", {"order_id": f"o{n}"}, deleted=True) for n in (1, 2)
    )
    apply(first, second)
    orders.replace(samples.raw(spark, "features_orders", STORED_ORDERS))
    assert apply(first) and apply(second)
    assert_rows_equal(orders.read().select("order_id"), [("o3",)])


def test_rfm_refresh_processes_multiple_pending_feeds(warehouse, apply):
    incremental.refresh_rfm_scores(warehouse)
    apply(change(1, "2018-02-01", order("o1", "C", "2018-01-01", 10)))
    apply(change(2, "2018-02-01", {"order_id": "o3"}, deleted=True))
    scores_df = incremental.refresh_rfm_scores(warehouse)
    assert_rows_equal(
        scores_df.select("cust_uid", "recency_days", "monetary"),
        [("B", 0, 20), ("C", 1, 10)],
    )
    removed, added = warehouse.table("state", "customer_totals").changes_since(1)
    assert_rows_equal(
        removed.union(added).select("cust_uid"), [("A",), ("C",), (None,)]
    )


def test_revenue_is_restated_after_full_reload(spark, warehouse, apply, empty_source):
    incremental.daily_revenue_restatement(spark, empty_source, warehouse=warehouse.root)
    reloaded = [
        order("o1", "A", "2018-01-01", 11),
        STORED_ORDERS[1],
        order("o4", "A", "2018-01-03"),
    ]
    warehouse.raw("features_orders").replace(
        samples.raw(spark, "features_orders", reloaded)
    )
    assert_rows_equal(
        incremental.restate_daily_revenue(warehouse),
        [
            (date(2018, 1, 1), "update", 1, 1, 10, 11),
            (date(2018, 1, 3), "insert", 0, 1, 0, 0),
            (date(2018, 1, 9), "delete", 1, 0, 5, 0),
        ],
    )
    assert incremental.restate_daily_revenue(warehouse).isEmpty()
    assert_rows_equal(
        warehouse.mart("daily_revenue").read().select("gmv"), [(11,), (20,), (0,)]
    )


@pytest.mark.parametrize("stop_before", ["applied_order_changes", "customer_totals"])
def test_refresh_recovers_from_failure_between_steps(
    spark, odd_source, warehouse, monkeypatch, stop_before
):
    original_upsert = Table.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.path.endswith(stop_before):
            raise ConnectionError
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "upsert", failing_upsert)
        incremental.rfm_incremental_refresh(spark, odd_source, warehouse=warehouse.root)
    scores_df = incremental.rfm_incremental_refresh(
        spark, odd_source, warehouse=warehouse.root
    )
    assert_matches_sql(scores_df, incremental_sql.RFM_SCORES_AFTER_CHANGES, odd_source)
