"""Data contracts for the marts, and helpers that validate them before publishing."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import BadDataError
from holdfast.functions.arithmetic import total
from holdfast.functions.orders import purchase_day
from holdfast.operators.quality import validate_primary_key
from holdfast.sources.scratch import cached
from holdfast.sources.tables import Table
from holdfast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A mart's unique, non-null ``key`` and the ``control`` column summed for reconciliation.

    ``needs`` lists the required order columns; rows with a null in any of them are excluded.
    If ``is_sorted`` is set, files are sorted by key to enable data skipping on lookups.
    """

    control: str
    key: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    is_sorted: bool = False


_CUSTOMER = ("cust_uid",)
_TIME = ("order_ts",)
_CUSTOMER_DAY = ("cust_uid", "as_of_date")
MARTS = {
    "rfm": Mart("monetary", _CUSTOMER, _CUSTOMER),
    "rfm_scored": Mart("rfm_sum", _CUSTOMER, _CUSTOMER),
    "churn_features": Mart("orders_90d", _CUSTOMER, _CUSTOMER),
    "churn_snapshot": Mart("churn_90d", _CUSTOMER, _CUSTOMER + _TIME),
    "daily_revenue": Mart("gmv", ("d",), _TIME),
    "clv_proxy": Mart("clv_90d", _CUSTOMER_DAY, _CUSTOMER + _TIME, is_sorted=True),
    "bi_orders_daily": Mart("orders", ("d",), _TIME),
    "seller_pareto": Mart("gmv"),
    "geo_state": Mart("cust_share", ("state",)),
    "law3_scores": Mart("n"),
}


@dataclass(frozen=True)
class OrderProfile:
    """The latest purchase day and counts of rows with a null customer, timestamp or either."""

    latest_day: date | None
    null_cust_uid: int
    null_order_ts: int
    null_either: int

    @classmethod
    def of(cls, orders: DataFrame, weight: str | None = None) -> "OrderProfile":
        """Profile order rows. For aggregated input, ``weight`` names the row count column."""
        customer_is_null = F.isnull("cust_uid")
        timestamp_is_null = F.isnull("order_ts")
        null_counts = (
            total(F.when(condition, F.col(weight) if weight else 1), "bigint")
            for condition in (
                customer_is_null,
                timestamp_is_null,
                customer_is_null | timestamp_is_null,
            )
        )
        return cls(*orders.agg(F.max(purchase_day()), *null_counts).first())

    def report(self, warehouse: Warehouse, name: str) -> None:
        """Report how many order rows a mart excluded, with null counts per required column."""
        null_counts = {
            f"null_{column}": getattr(self, f"null_{column}")
            for column in MARTS[name].needs
        }
        if null_counts:
            excluded_count = (
                self.null_either if len(null_counts) > 1 else sum(null_counts.values())
            )
            warehouse.report(
                name, {"order_rows_left_out": excluded_count, **null_counts}
            )


def _publish_sorted(
    table: Table, df: DataFrame, key_cols: tuple[str, ...], note: dict | None
) -> DataFrame:
    """Write rows sorted by key, checking for null and duplicate keys during the write."""
    error_message = f"the mart {table.sql_name} has null or repeated keys"
    key_window = Window.partitionBy(key_cols[0]).orderBy(*key_cols[1:])
    is_duplicate = (
        F.lag(F.struct(*key_cols)).over(key_window).eqNullSafe(F.struct(*key_cols))
    )
    is_invalid = reduce(or_, map(F.isnull, key_cols), is_duplicate)
    validated_df = df.withColumn("_broken", is_invalid).filter(
        F.assert_true(~F.col("_broken"), error_message).isNull()
    )
    try:
        return table.replace(
            validated_df.drop("_broken").sortWithinPartitions(*key_cols), note
        )
    except PySparkException as error:
        if error_message not in str(error):
            raise
        raise BadDataError(error_message) from error


def publish_mart(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    profile: OrderProfile | None = None,
    note: dict | None = None,
) -> DataFrame:
    """Overwrite a mart and return its rows. A key violation leaves the existing data unchanged.

    If an order ``profile`` is given, also report how many order rows the mart excluded.
    """
    mart, table = MARTS[name], warehouse.mart(name)

    def audit(written_df: DataFrame) -> None:
        if mart.key:
            validate_primary_key(written_df, mart.key, f"the mart {name}")

    if mart.is_sorted:
        published_df = _publish_sorted(table, df, mart.key, note)
    else:
        published_df = table.replace(df, note, audit)
    if profile:
        profile.report(warehouse, name)
    return published_df


def publish_from_totals(
    warehouse: Warehouse,
    name: str,
    totals: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish a mart and report its excluded row counts from a single scan of the orders.

    ``totals`` counts ``orders`` per day ``d``, and per ``cust_uid`` if required, including null
    keys. ``transform`` builds the mart from the rows with non-null keys. An ``Observation`` could
    count the excluded rows, but in Spark 4.1 it breaks MLlib classifier scoring for the session.
    """
    key_cols = [key for key in ("cust_uid", "d") if key in totals.columns]
    customer_col = F.col("cust_uid") if "cust_uid" in key_cols else F.lit("everyone")
    with cached(totals):
        weighted_orders = totals.withColumns(
            {"cust_uid": customer_col, "order_ts": F.col("d")}
        )
        profile = OrderProfile.of(weighted_orders, weight="orders")
        return publish_mart(
            warehouse, name, transform(totals.dropna(subset=key_cols)), profile
        )
