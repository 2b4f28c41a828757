"""Streaming jobs that maintain revenue aggregates from staged orders and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.frames import join_null_safe
from holdfast.functions.arithmetic import total
from holdfast.functions.orders import state_or_unknown, purchase_day
from holdfast.operators import revenue, sellers
from holdfast.sources.scratch import cached
from holdfast.sources.tables import Table
from holdfast.streaming.buckets import BUCKET, build_pruning_filter, with_bucket
from holdfast.streaming.sinks import (
    make_batch_metadata,
    is_batch_committed,
    upsert_into,
    write_idempotently,
)


def daily_kpis(orders: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert the daily dashboard KPIs, computed by the same operator as the mart."""
    return upsert_into(revenue.daily_kpis(orders), table, ["d"])


def rolling_revenue(
    orders: DataFrame, table: Table, daily_table: Table, window_days: int = 30
) -> DataStreamWriter:
    """Maintain order counts and revenue per state and day over the trailing ``window_days``.

    A sliding window would duplicate each order into every window it falls in. Instead, orders are
    pre-aggregated into ``daily_table``, and only windows containing a changed day are recomputed.
    """
    daily_df = (
        orders.filter("order_ts IS NOT NULL")
        .groupBy(state_or_unknown().alias("state"), purchase_day().alias("day"))
        .agg(F.count("*").alias("orders"), total("gmv").alias("gmv"))
    )
    key_cols = ["state", "end_day"]

    def explode_windows(df: DataFrame) -> DataFrame:
        last_end_day = F.date_add("day", window_days - 1)
        return df.withColumn("end_day", F.explode(F.sequence("day", last_end_day)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not is_batch_committed(daily_table, batch_id):
                daily_table.upsert(
                    batch_df, ["state", "day"], note=make_batch_metadata(batch_id)
                )
            affected_windows_df = explode_windows(batch_df).select(*key_cols).distinct()
            window_totals_df = (
                explode_windows(daily_table.read())
                .join(affected_windows_df, key_cols, "left_semi")
                .groupBy(*key_cols)
                .agg(F.sum("orders").alias("orders"), total("gmv").alias("gmv"))
            )
            table.upsert(window_totals_df, key_cols, note=make_batch_metadata(batch_id))

    return write_idempotently(daily_df, table, write_batch)


def order_destinations(orders: DataFrame) -> DataFrame:
    """Count rows per order and state, bucketed and sorted as a lookup table for ``seller_gmv``."""
    counts_df = sellers.order_row_counts(orders, ["cust_state"])
    return with_bucket(counts_df, "order_id").orderBy(BUCKET, "order_id")


def seller_gmv(
    items: DataFrame, destinations: DataFrame, table: Table
) -> DataStreamWriter:
    """Maintain item counts and revenue per seller and state, joining to ``order_destinations``.

    The join runs per micro-batch, so it reads only the buckets containing that batch's orders. The
    stored totals are the only streaming state, and only those the batch affects are recomputed.
    """
    key_cols = ["seller_id", "cust_state"]
    agg_exprs = F.sum("items").alias("items"), total("gmv").alias("gmv")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_df = destinations.filter(
            build_pruning_filter(with_bucket(batch_df, "order_id"))
        )
        with cached(
            sellers.sales_from_counts(batch_df, pruned_df, ["cust_state"])
        ) as sales_df:
            if table.exists():
                existing_df = join_null_safe(
                    table.read(), sales_df.select(*key_cols), key_cols, "left_semi"
                )
                sales_df = (
                    sales_df.unionByName(existing_df).groupBy(*key_cols).agg(*agg_exprs)
                )
            table.upsert(sales_df, key_cols, note=make_batch_metadata(batch_id))

    return write_idempotently(items.drop("product_id"), table, write_batch)
