"""Jobs that apply the order change feed and refresh marts incrementally.

Each mart records the version of the raw orders it reflects. An incremental refresh uses the before
and after images of the orders upserted since that version. The merge and each refresh are separate
atomic steps, so rerunning them recovers from an interruption at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.errors import MissingInputError
from holdfast.frames import require_columns
from holdfast.operators import changes, revenue, rfm
from holdfast.operators.staging import stage_orders
from holdfast.plans.publishing import publish_mart
from holdfast.sources.extracts import get_extract_version, read_extract
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import TableChanges, Table
from holdfast.sources.warehouse import LOADED_FROM, MERGED_WITH, Warehouse

ORDERS = "features_orders"
_ORDERS_VERSION_KEY = "orders_version"


def apply_order_changes(warehouse: Warehouse, change_feed: DataFrame) -> bool:
    """Merge a change feed into the raw orders atomically. Return whether it had new changes.

    ``audit/applied_order_changes`` tracks each order's latest change, so a replayed or out-of-order
    feed cannot overwrite newer data. A full reload of the orders resets it.
    """
    require_columns(change_feed.columns, schemas.ORDER_CHANGES.names, "the change feed")
    orders = warehouse.raw(ORDERS)
    applied_changes = warehouse.table("audit", "applied_order_changes")
    if not orders.exists():
        raise MissingInputError(
            f"the warehouse at {warehouse.root} has no orders to change"
        )
    if applied_changes.exists() and MERGED_WITH not in orders.note():
        applied_changes.replace(applied_changes.read().limit(0))
    latest_changes = changes.get_latest_changes(change_feed)
    if applied_changes.exists():
        latest_changes = changes.filter_unapplied_changes(
            latest_changes, applied_changes.read()
        )
    latest_changes = materialize(latest_changes)
    if latest_changes.isEmpty():
        return False
    metadata = orders.note() | {MERGED_WITH: "order_changes"}
    orders.upsert(
        latest_changes, ["order_id"], delete_if=F.col("is_deleted"), note=metadata
    )
    applied_changes.upsert(
        latest_changes.select("order_id", *changes.PRECEDENCE_COLUMNS), ["order_id"]
    )
    return True


def _get_pending_changes(derived_table: Table, orders: Table) -> TableChanges | None:
    """Return the staged order rows removed and added since a derived table was last refreshed.

    Returns None if the changes cannot be determined because either table was fully overwritten.
    """
    processed_version = derived_table.note().get(_ORDERS_VERSION_KEY)
    raw_changes = orders.changes_since(processed_version) if processed_version else None
    return raw_changes and TableChanges(*map(stage_orders, raw_changes))


def refresh_rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh ``mart.rfm_scored`` from the raw orders and return it.

    Totals are recomputed only for the previous and current customers of changed orders. Recency and
    scores for all customers are then derived from the stored totals, without reading their orders.
    """
    orders = warehouse.raw(ORDERS)
    rfm_mart = warehouse.mart("rfm_scored")
    version_metadata = {_ORDERS_VERSION_KEY: orders.version_number()}
    if rfm_mart.note() == version_metadata:
        return rfm_mart.read()
    totals_table = warehouse.table("state", "customer_totals")
    if totals_table.note() != version_metadata:
        _refresh_customer_totals(totals_table, orders, version_metadata)
    # Materialize because scoring takes several passes, each of which would reapply the upserts.
    totals = materialize(totals_table.read())
    reference_date = totals.agg(F.max("last_purchase_day")).first()[0]
    rfm_scores = rfm.rfm_score(rfm.rfm_from_totals(totals, reference_date))
    return publish_mart(warehouse, "rfm_scored", rfm_scores, note=version_metadata)


def _refresh_customer_totals(
    totals_table: Table, orders: Table, metadata: dict
) -> None:
    staged_orders = stage_orders(orders.read())
    pending_changes = _get_pending_changes(totals_table, orders)
    if pending_changes is None:
        totals_table.replace(rfm.purchase_totals(staged_orders), metadata)
        return
    affected_customers = materialize(
        pending_changes.removed.union(pending_changes.added)
        .select("cust_uid")
        .distinct()
    )
    updated_totals = changes.recompute_customer_totals(
        staged_orders, affected_customers
    )
    totals_table.upsert(
        updated_totals, ["cust_uid"], delete_if=F.isnull("frequency"), note=metadata
    )


def restate_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Correct the days of ``mart.daily_revenue`` that the raw orders now contradict; list them."""
    orders = warehouse.raw(ORDERS)
    revenue_mart = warehouse.mart("daily_revenue")
    pending_changes = _get_pending_changes(revenue_mart, orders)
    if pending_changes is None:
        removed = revenue_mart.read()
        added = revenue.daily_revenue(stage_orders(orders.read()))
    else:
        removed, added = map(revenue.daily_revenue, pending_changes)
    restatements = warehouse.table("audit", "daily_revenue_restatement").replace(
        changes.restated_days(revenue_mart.read(), removed, added)
    )
    version_metadata = {_ORDERS_VERSION_KEY: orders.version_number()}
    if revenue_mart.note() != version_metadata:
        updates = restatements.selectExpr(
            "d", "orders_after AS orders", "gmv_after AS gmv"
        )
        revenue_mart.upsert(
            updates, ["d"], delete_if=F.col("orders") == 0, note=version_metadata
        )
    return restatements


def orders_upsert(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored raw orders and return the full table.

    Loads the orders first if the table does not exist. If the feed has new changes, it is applied a
    second time to verify that the merge is idempotent.
    """
    store = Warehouse(spark, warehouse)
    orders = store.raw(ORDERS)
    if not orders.exists():
        source_metadata = {LOADED_FROM: get_extract_version(spark, source, ORDERS)}
        orders.replace(read_extract(spark, source, ORDERS), source_metadata)
    change_feed = read_extract(spark, source, "order_changes")
    if apply_order_changes(store, change_feed) and apply_order_changes(
        store, change_feed
    ):
        raise RuntimeError(
            "the change feed still holds new changes after it was applied"
        )
    return orders.read()


def _open_warehouse_with_orders(
    spark: SparkSession, source: str, warehouse: str | None
) -> Warehouse:
    store = Warehouse(spark, warehouse)
    if not store.raw(ORDERS).exists():
        store.attach_extract(source, ORDERS)
    return store


def rfm_incremental_refresh(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply the change feed and update the stored RFM scores, building them first if absent."""
    store = _open_warehouse_with_orders(spark, source, warehouse)
    if not store.mart("rfm_scored").exists():
        refresh_rfm_scores(store)
    apply_order_changes(store, read_extract(spark, source, "order_changes"))
    return refresh_rfm_scores(store)


def daily_revenue_restatement(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply the change feed and restate the stored daily revenue, building it first if absent."""
    store = _open_warehouse_with_orders(spark, source, warehouse)
    if not store.mart("daily_revenue").exists():
        orders = store.raw(ORDERS)
        daily_revenue = revenue.daily_revenue(stage_orders(orders.read()))
        publish_mart(
            store,
            "daily_revenue",
            daily_revenue,
            note={_ORDERS_VERSION_KEY: orders.version_number()},
        )
    apply_order_changes(store, read_extract(spark, source, "order_changes"))
    return restate_daily_revenue(store)
