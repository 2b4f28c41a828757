"""Column expressions for staged order and item rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import zero_if_null
from holdfast.schemas import AMOUNT

# A customer counts as churned after this many days without a purchase.
CHURN_DAYS = 90
# Trailing window lengths, in days, for order counts.
TRAILING_DAYS = (30, 60, 90)
SECONDS_PER_DAY = 86_400
UNKNOWN_STATE = "UNK"


def purchase_day() -> Column:
    """Return the purchase date, without time zone conversion."""
    return F.col("order_ts").cast("date")


def purchase_month() -> Column:
    """Return the first day of the purchase month."""
    return F.trunc(purchase_day(), "month")


def month_index(date: Column | str) -> Column:
    """Return a calendar month index. Subtracting two indexes gives the months between them."""
    return F.year(date) * 12 + F.month(date)


def is_customer_purchase() -> Column:
    """Check whether the row has both a customer id and an order timestamp."""
    return F.col("cust_uid").isNotNull() & F.col("order_ts").isNotNull()


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two NTZ timestamps, unaffected by session time zone DST."""
    return (end - start).cast(AMOUNT)


def delivery_seconds() -> Column:
    """Return seconds from purchase to delivery (may be negative), or null if either is missing."""
    return seconds_between(F.col("order_ts"), F.col("delivered_ts"))


def state_or_unknown(state: Column | str = "cust_state") -> Column:
    """Return the state code, or ``UNKNOWN_STATE`` if it is null."""
    return F.coalesce(state, F.lit(UNKNOWN_STATE))


def rounded_review_score(score: Column | str) -> Column:
    """Round the score half away from zero. Return 0 if there is no review."""
    return zero_if_null(F.round(score).cast("int"))


def item_revenue() -> Column:
    """Return the seller's revenue for a staged item: price plus freight."""
    return F.col("item_price") + F.col("item_freight")
