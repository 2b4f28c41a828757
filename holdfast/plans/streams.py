"""Jobs that replay the extracts through a streaming query and return its sink table.

When rerun on the same warehouse, a job resumes from its checkpoint and reads only unprocessed data.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.staging import stage_order_items, stage_orders
from holdfast.sources.tables import Table
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import customers, orders, revenue
from holdfast.streaming.buckets import BUCKET
from holdfast.streaming.replay import StreamReplay


def _prepare_replay_and_sink(
    spark: SparkSession, source: str, warehouse: str | None, name: str
) -> tuple[StreamReplay, Table]:
    target_warehouse = Warehouse(spark, warehouse)
    return StreamReplay(target_warehouse, source, job=name), target_warehouse.table(
        "live", name
    )


def _read_order_stream(replay: StreamReplay, *columns: str) -> DataFrame:
    """Return a stream of staged orders with only the given columns."""
    return replay.stream(
        "features_orders", lambda raw_df: stage_orders(raw_df).select(*columns)
    )


def stream_clean_orders(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append incoming orders to ``live/orders``, excluding duplicates and rows with a null key."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "orders")
    quarantine = replay.warehouse.table("quarantine", "live_orders")
    replay.run(*orders.clean_orders(replay.stream("features_orders"), sink, quarantine))
    return sink.read().drop(orders.EPOCH_DAY)


def stream_order_changes(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each changed order into ``live/order_changes``."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "order_changes")
    replay.run(orders.order_changes(replay.stream("order_changes"), sink))
    return sink.read()


def stream_order_payment_match(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile orders with payments and upsert each order's status to ``live/payment_status``."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "payment_status")
    order_stream, payment_stream = (
        replay.stream(name, lambda raw_df: raw_df.select("order_id", "pay_total"))
        for name in ("features_orders", "payments_order_agg")
    )
    replay.run(orders.upsert_payment_matches(order_stream, payment_stream, sink))
    return sink.read()


def stream_daily_kpis(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Maintain the daily dashboard KPIs in ``live/daily_kpis``."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "daily_kpis")
    columns = ("order_ts", "gmv", "ontime_flag", "review_score", "any_heavy_bulky")
    replay.run(revenue.daily_kpis(_read_order_stream(replay, *columns), sink))
    return sink.read()


def stream_rolling_revenue(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Maintain each state's trailing 30-day order count and revenue in ``live/rolling_revenue``."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "rolling_revenue")
    daily_totals = replay.warehouse.table("state", "revenue_by_state_and_day")
    order_stream = _read_order_stream(replay, "cust_state", "order_ts", "gmv")
    replay.run(revenue.rolling_revenue(order_stream, sink, daily_totals))
    return sink.read()


def stream_seller_gmv(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Maintain each seller's revenue by destination state in ``live/seller_gmv``."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "seller_gmv")
    destinations = replay.stored("features_orders", revenue.order_destinations)
    item_stream = replay.stream("order_items_clean", stage_order_items)
    replay.run(revenue.seller_gmv(item_stream, destinations, sink))
    return sink.read()


def stream_customer_rfm(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Maintain last purchase date, order count and spend per customer in ``live/customer_rfm``."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "customer_rfm")
    order_stream = _read_order_stream(replay, "cust_uid", "order_id", "order_ts", "gmv")
    order_ids = replay.warehouse.table("state", "customer_order_ids")
    replay.run(customers.customer_rfm(order_stream, sink, order_ids))
    return sink.read().drop(BUCKET)


def stream_churn_alerts(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Maintain ``live/churn_alerts``: customers with no purchase for 90 days, and return dates."""
    replay, sink = _prepare_replay_and_sink(spark, source, warehouse, "churn_alerts")
    sessions, timers = (
        replay.warehouse.table("state", n) for n in ("buying_spells", "alert_days")
    )
    order_stream = _read_order_stream(replay, "cust_uid", "order_ts", "gmv")
    replay.run(customers.churn_alerts(order_stream, sink, sessions, timers))
    return sink.read()
