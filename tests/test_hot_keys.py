"""Tests that skew handling for very large customers, orders or groups leaves results unchanged."""

import random

import pytest

from holdfast.frames import create_small_dataframe
from holdfast.operators import history, identity, reach, sellers
from holdfast.operators.joins import (
    find_skewed_keys,
    tiled_skew_join,
    prepare_join_keys,
    look_up,
)
from holdfast.plans import customers_sql, sales_sql
from holdfast.sources.staged import read_staged_items, read_staged_orders
from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_scalable,
    get_physical_plan,
)
from tests.samples import order


@pytest.mark.parametrize("max_rows", [0, 4])
def test_purchase_history_partitioned_by_minute(spark, odd_source, max_rows):
    result = history.purchase_history_features(
        read_staged_orders(spark, odd_source), max_rows
    )
    assert_scalable(result)
    assert_matches_sql(result, customers_sql.PURCHASE_HISTORY, odd_source)


@pytest.mark.parametrize(
    "crowd_size", [0, 3], ids=["every order a crowd", "some crowds"]
)
def test_seller_reach_with_skewed_orders(spark, odd_source, crowd_size):
    orders = read_staged_orders(spark, odd_source).dropna(subset="order_id")
    result = reach.seller_reach(
        read_staged_items(spark, odd_source)
        .select("order_id", "seller_id")
        .dropna()
        .distinct(),
        orders.select("order_id", "cust_uid").dropna().distinct(),
        orders.groupBy("order_id").count().toDF("order_id", "order_rows"),
        crowd_size,
    )
    reference_sql = (
        f"SELECT seller_id, COLUMNS('customers') FROM ({sales_sql.SELLER_SCORECARD})"
    )
    assert_scalable(result)
    assert_matches_sql(result, f"{reference_sql} WHERE customers > 0", odd_source)


def test_identity_groups_resolve_long_chains_and_high_degree_ids(spark):
    chain_uids = random.Random(5).sample([f"c{n:03d}" for n in range(200)], 200)
    kiosk_uids = [f"k{n:03d}" for n in range(150)]
    edges = [
        (uid, f"link{n + offset}")
        for n, uid in enumerate(chain_uids)
        for offset in (0, 1)
    ]
    edges += [(uid, "kiosk") for uid in kiosk_uids]
    edges += [("x", None), ("y", None), (None, "kiosk"), (None, "link0")]
    orders = samples.orders(
        spark,
        [
            order("o", uid, None, 1, customer_id=customer_id)
            for uid, customer_id in edges
        ],
    )
    expected = [(uid, "c000", 200, 400) for uid in chain_uids]
    expected += [(uid, "k000", 150, 150) for uid in kiosk_uids]
    expected += [("x", "x", 1, 1), ("y", "y", 1, 1)]
    assert_rows_equal(identity.customer_identity_groups(orders), expected)


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 0) key"
    )
    joined = look_up(df, df.groupBy("key").count(), "key").filter("id + count < 0")
    assert joined.collect() == []
    assert "skew=true" in get_physical_plan(joined)


def test_seller_reach_with_many_overlapping_skewed_orders(spark):
    rng = random.Random(2)
    order_ids = [f"o{n}" for n in range(200)]
    seller_orders, buyer_orders = (
        [set(rng.sample(order_ids, 6)) for _ in range(count)] for count in (60, 900)
    )
    buyers = create_small_dataframe(
        spark,
        [(order_id, n) for n, ids in enumerate(buyer_orders) for order_id in ids],
        "order_id string, cust_uid int",
    )
    result = reach.seller_reach(
        create_small_dataframe(
            spark,
            [(order_id, n) for n, ids in enumerate(seller_orders) for order_id in ids],
            "order_id string, seller_id int",
        ),
        buyers,
        buyers.groupBy("order_id").count().toDF("order_id", "order_rows"),
        crowd_size=5,
    )
    overlaps = [
        [len(sold & bought) for bought in buyer_orders] for sold in seller_orders
    ]
    assert_rows_equal(
        result,
        [
            (n, sum(k > 0 for k in counts), sum(k > 1 for k in counts))
            for n, counts in enumerate(overlaps)
        ],
    )


def test_tiled_skew_join_balances_single_key_across_partitions(spark):
    left, right = (
        spark.range(600).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    pairs = tiled_skew_join(left, right, "key", tile_side=20)
    partition_sizes = [
        row[1]
        for row in pairs.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 600**2
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_seller_sales_aggregates_skewed_order_id_separately(spark):
    ids = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS order_id"
    )
    orders = ids.selectExpr("order_id", "if(id < 3, 'RJ', 'SP') AS cust_state")
    items = ids.selectExpr(
        "order_id", "id % 2 AS seller_id", "1.0 item_price", "1.0 item_freight"
    )
    assert find_skewed_keys("order_id", items, orders) == ["hot"]
    pair_counts = {"RJ": 5000 + 1, "SP": 5000 * 9999 + 9999}
    expected = [
        (seller, state, n, 2 * n)
        for seller in (0, 1)
        for state, n in pair_counts.items()
    ]
    assert_rows_equal(sellers.seller_sales(items, orders, ["cust_state"]), expected)


@pytest.mark.parametrize(
    ("most", "join"), [(10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")]
)
def test_join_keys_are_broadcast_only_up_to_threshold(spark, most, join):
    joined = spark.range(50).join(
        prepare_join_keys(spark.range(10), most), "id", "left_anti"
    )
    assert join in get_physical_plan(joined) and joined.count() == 40
