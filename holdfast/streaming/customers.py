"""Streams that keep customer-level tables current. They take staged orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.frames import stack
from holdfast.functions.arithmetic import total
from holdfast.functions.orders import purchase_day
from holdfast.operators.lifecycle import merge_sessions, build_single_day_sessions
from holdfast.operators.rfm import parse_date
from holdfast.schemas import AMOUNT
from holdfast.sources.tables import Table
from holdfast.streaming.buckets import BUCKET, build_pruning_filter, with_bucket
from holdfast.streaming.dedupe import deduplicate_batch
from holdfast.streaming.sinks import (
    make_batch_metadata,
    is_batch_committed,
    write_idempotently,
)

_CUSTOMER_KEY = [BUCKET, "cust_uid"]


def _read_customer_rows(table: Table, customers: DataFrame) -> DataFrame:
    """These customers' rows of a table that is stored by customer bucket."""
    customers = with_bucket(customers.select("cust_uid"), "cust_uid")
    return (
        table.read()
        .filter(build_pruning_filter(customers))
        .join(customers, "cust_uid", "left_semi")
    )


def customer_rfm(orders: DataFrame, table: Table, order_ids: Table) -> DataStreamWriter:
    """Keep each customer's last purchase day, exact number of distinct orders, and spend.

    ``order_ids`` remembers which batch first brought each customer's order ids. It has a row per
    id rather than a set per customer, so a customer with very many orders is spread over all of it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = with_bucket(
            batch.select("cust_uid", "order_id").dropna(), "cust_uid", "order_id"
        )
        if not is_batch_committed(order_ids, batch_id):
            new = deduplicate_batch(
                ids, order_ids.read() if order_ids.exists() else None, BUCKET
            )
            marked = new.withColumn("batch_id", F.lit(batch_id).cast("long"))
            order_ids.append(marked, make_batch_metadata(batch_id), sort_by=[BUCKET])
        new_ids = order_ids.read().filter(F.col("batch_id") == batch_id)
        parts = [
            batch.select("cust_uid", purchase_day().alias("last_purchase_day"), "gmv"),
            new_ids.selectExpr("cust_uid", "1 AS frequency"),
        ]
        if table.exists():
            parts.append(
                _read_customer_rows(table, batch).withColumnRenamed("monetary", "gmv")
            )
        customers = (
            stack(parts)
            .groupBy("cust_uid")
            .agg(
                F.max("last_purchase_day").alias("last_purchase_day"),
                total("frequency", "int").alias("frequency"),
                total("gmv", AMOUNT).alias("monetary"),
            )
        )
        _upsert_customers(table, customers, make_batch_metadata(batch_id))

    return write_idempotently(orders.filter("cust_uid IS NOT NULL"), table, write)


def _upsert_customers(table: Table, customers: DataFrame, note: dict) -> None:
    table.upsert(
        with_bucket(customers, "cust_uid").orderBy(*_CUSTOMER_KEY),
        _CUSTOMER_KEY,
        note=note,
    )


def churn_alerts(
    orders: DataFrame, alerts: Table, spells: Table, timers: Table
) -> DataStreamWriter:
    """Keep one alert for each buying spell that was followed by 90 days without a purchase.

    The clock is the latest purchase day seen. A batch merges its purchases into the ``spells`` of
    their customers and rewrites those customers' alerts, which corrects or withdraws alerts after
    late rows. It also raises the alerts of everyone else whose 90 days ran out as the clock moved,
    whom ``timers`` lists by day. Event-time timers would need a watermark, which drops late rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        before = parse_date(alerts.note().get("clock")) or date.min
        now = max(before, batch.agg(F.max(purchase_day())).first()[0] or date.min)
        note = make_batch_metadata(batch_id) | {"clock": now.isoformat()}
        was_pending, is_pending = (
            F.expr(f"alert_day > DATE'{day}'") for day in (before, now)
        )
        days = build_single_day_sessions(batch)
        if not is_batch_committed(timers, batch_id):
            ends = (
                merge_sessions(days).filter(is_pending).select("alert_day", "cust_uid")
            )
            timers.append(ends, note, sort_by=ends.columns)
        if not is_batch_committed(spells, batch_id):
            earlier = (
                [_read_customer_rows(spells, batch).select(days.columns)]
                if spells.exists()
                else []
            )
            _upsert_customers(spells, merge_sessions(stack([days, *earlier])), note)
        newly_due = timers.read().filter(was_pending & ~is_pending)
        affected = _read_customer_rows(spells, stack([batch, newly_due])).drop(BUCKET)
        alerts.upsert(affected, ["cust_uid"], delete_if=is_pending, note=note)

    return write_idempotently(
        orders.select("cust_uid", "order_ts", "gmv"), alerts, write
    )
