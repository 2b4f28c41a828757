"""Streaming jobs that maintain order-level tables. Inputs use the extract schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.frames import stack
from holdfast.operators.changes import get_latest_changes
from holdfast.operators.quality import TOLERANCE
from holdfast.schemas import TOTAL
from holdfast.sources.tables import Table
from holdfast.streaming.dedupe import deduplicate_batch
from holdfast.streaming.sinks import (
    append_to,
    make_batch_metadata,
    upsert_into,
    write_idempotently,
)

EPOCH_DAY = "epoch_day"


def _missing_key_reason() -> Column:
    keys = ("order_id", "cust_uid", "order_purchase_timestamp")
    return F.coalesce(*(F.when(F.isnull(key), f"null_{key}") for key in keys))


def clean_orders(
    orders: DataFrame, accepted: Table, quarantine: Table
) -> list[DataStreamWriter]:
    """Deduplicate and append valid orders; quarantine rows with a null key, recording the reason.

    Accepted rows are sorted by purchase ``epoch_day``, since duplicates always share that day.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_batch(
            batch_df, accepted.read() if accepted.exists() else None, EPOCH_DAY
        )
        accepted.append(
            new_df, make_batch_metadata(batch_id), sort_by=[EPOCH_DAY, "order_id"]
        )

    epoch_day = F.unix_date(F.col("order_purchase_timestamp").cast("date"))
    valid_df = orders.filter(_missing_key_reason().isNull()).withColumn(
        EPOCH_DAY, epoch_day
    )
    rejected_df = orders.withColumn("reason", _missing_key_reason()).filter(
        "reason IS NOT NULL"
    )
    return [
        write_idempotently(valid_df, accepted, write_batch),
        append_to(rejected_df, quarantine),
    ]


def order_changes(changes: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert each order's latest change, keeping tombstones so older changes can't undo deletes."""
    return upsert_into(get_latest_changes(changes), table, ["order_id"])


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return ``expected`` and ``received`` amounts and a ``status`` per order ID in either input.

    A stream-stream join would buffer every row of both sides, and could emit unmatched rows only
    after a watermark. Aggregating their union keeps one small state row per order instead.
    """
    combined_df = stack(
        [
            orders.selectExpr("order_id", "pay_total AS expected", "true AS is_order"),
            payments.selectExpr(
                "order_id", "pay_total AS received", "false AS is_order"
            ),
        ]
    )
    expected = F.max("expected")
    received = F.sum("received").cast(TOTAL)
    status = (
        F.when(~F.bool_or("is_order"), "no_order")
        .when(F.bool_and("is_order"), "no_payment")
        .when(F.abs(expected - received) <= F.expr(TOLERANCE), "matched")
        .otherwise("mismatch")
    )
    return (
        combined_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expected.alias("expected"),
            received.alias("received"),
            status.alias("status"),
        )
    )


def upsert_payment_matches(
    orders: DataFrame, payments: DataFrame, table: Table
) -> DataStreamWriter:
    """Upsert ``match_payments`` results, whether the order or its payment arrives first."""
    return upsert_into(match_payments(orders, payments), table, ["order_id"])
