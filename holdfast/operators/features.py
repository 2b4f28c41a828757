"""Compute the 17 churn features, as current values or as labelled point-in-time snapshots.

Each order row is first converted to additive metrics. A single aggregation then produces all
customer totals, and averages are derived as ratios of those totals.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.frames import stack
from holdfast.functions import millionths
from holdfast.functions.arithmetic import (
    typed_literal,
    indicator,
    zero_if_null,
    rounded_ratio_sql,
)
from holdfast.functions.orders import (
    CHURN_DAYS,
    SECONDS_PER_DAY,
    TRAILING_DAYS,
    delivery_seconds,
    purchase_day,
)
from holdfast.operators import rfm
from holdfast.operators.quantiles import exact_cut_points_by_group
from holdfast.sources.scratch import materialize

# Model input features, in table column order.
FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "r",
    "f",
    "m",
    "orders_30d",
    "orders_60d",
    "orders_90d",
    "avg_order_value",
    "avg_delivery_days",
    "avg_review_score",
    "pay_share_card",
    "pay_share_boleto",
    "pay_share_voucher",
    "heavy_bulky_share",
    "ontime_rate",
)
LABEL = "churn_90d"

# Maps each payment share feature to its payment type.
PAYMENT_SHARES = {
    "pay_share_card": "credit_card",
    "pay_share_boleto": "boleto",
    "pay_share_voucher": "voucher",
}

# Features defined as the share of a customer's order rows that match a SQL predicate.
_SHARE_CONDITIONS = {
    **{
        name: f"lower(main_payment_type) = '{method}'"
        for name, method in PAYMENT_SHARES.items()
    },
    "heavy_bulky_share": "any_heavy_bulky",
    "ontime_rate": "ontime_flag = 1",
}
# Per-row contributions to customer totals. Spend and review points are fixed-point millionths.
_ADDITIVE_METRICS = {
    "order_rows": "1",
    "spend": millionths.from_amount("coalesce(gmv, 0)"),
    "delivery_seconds": "delivery_seconds",
    "deliveries": "int(delivery_seconds IS NOT NULL)",
    "review_points": millionths.from_amount("review_score"),
    "reviews": "int(review_score IS NOT NULL)",
    **{
        f"{name}_rows": f"if({condition}, 1, 0)"
        for name, condition in _SHARE_CONDITIONS.items()
    },
}
# Features derived from a customer's aggregated metrics.
_DERIVED_FEATURES = {
    "monetary": millionths.to_amount("spend"),
    "avg_order_value": millionths.mean("spend", "order_rows"),
    "avg_delivery_days": rounded_ratio_sql(
        "delivery_seconds", f"deliveries * {SECONDS_PER_DAY}"
    ),
    "avg_review_score": millionths.mean("review_points", "reviews"),
    **{
        name: millionths.share(f"{name}_rows", "order_rows")
        for name in _SHARE_CONDITIONS
    },
}


def _compute_order_metrics(orders: DataFrame) -> DataFrame:
    """Return the additive metrics, ``day`` and ``order_id`` of each row with a customer ID."""
    return (
        orders.filter("cust_uid IS NOT NULL")
        .withColumns({"day": purchase_day(), "delivery_seconds": delivery_seconds()})
        .selectExpr(
            "cust_uid",
            "order_id",
            "day",
            *(f"{v} AS {k}" for k, v in _ADDITIVE_METRICS.items()),
        )
    )


def _aggregate_order_metrics(
    metrics: DataFrame,
    keys: Sequence[str],
    days: Sequence[int] = TRAILING_DAYS,
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate order metrics into features by ``keys``, using rows where ``counted`` is true.

    Each row must have an ``age`` in days. The other rows determine the label and ``future_gmv``.
    """
    int_aggs = {
        LABEL: "bool_and(counted)",
        "recency_days": "min(if(counted, age, NULL))",
        **{
            f"orders_{n}d": f"sum(if(counted AND age < {n:d}, order_rows, 0))"
            for n in days
        },
        **extra_aggs,
    }
    aggregates = [
        *(f"int({expr}) AS {name}" for name, expr in int_aggs.items()),
        *(
            f"sum(if(counted, {metric}, NULL)) AS {metric}"
            for metric in _ADDITIVE_METRICS
        ),
        "sum(if(counted, 0, spend)) AS later_spend",
    ]
    totals = metrics.groupBy(*keys).agg(*map(F.expr, aggregates))
    derived_exprs = _DERIVED_FEATURES | {
        "future_gmv": millionths.to_amount("later_spend")
    }
    return totals.filter("order_rows > 0").selectExpr(
        *keys, *int_aggs, *(f"{expr} AS {name}" for name, expr in derived_exprs.items())
    )


def _with_frequency(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``frequency``, the number of distinct order IDs per customer.

    A distinct count in the main aggregation would make Spark hold and shuffle every metric per
    order. The outer join lets Spark prune the count when it is unused.
    """
    frequency = F.count_distinct("order_id").cast("int").alias("frequency")
    return customers.join(orders.groupBy("cust_uid").agg(frequency), "cust_uid", "left")


def _compute_unscored_features(
    orders: DataFrame, as_of: date | None = None, days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute all features except r, f and m from all rows. Spark prunes unselected features."""
    as_of_columns = {"counted": F.lit(True), "age": F.datediff(F.lit(as_of), "day")}
    metrics = _compute_order_metrics(orders).withColumns(as_of_columns)
    return _with_frequency(
        _aggregate_order_metrics(metrics, ["cust_uid"], days), metrics
    )


def trailing_order_counts(
    orders: DataFrame,
    ref_date: date | str | None = None,
    days: Sequence[int] = TRAILING_DAYS,
) -> DataFrame:
    """Count each customer's order rows dated after ``ref_date`` minus N days as ``orders_<N>d``."""
    customers = _compute_unscored_features(
        orders, rfm.resolve_reference_date(orders, ref_date), days
    )
    return customers.select("cust_uid", *(f"orders_{n}d" for n in days))


def avg_order_value(orders: DataFrame) -> DataFrame:
    """Return each customer's mean order value, treating null values as 0."""
    return _compute_unscored_features(orders).select("cust_uid", "avg_order_value")


def avg_delivery_days(orders: DataFrame) -> DataFrame:
    """Return each customer's mean delivery time in fractional days, or null with no deliveries."""
    return _compute_unscored_features(orders).select("cust_uid", "avg_delivery_days")


def avg_review_score(orders: DataFrame) -> DataFrame:
    """Return each customer's mean review score, or null if they have no reviews."""
    return _compute_unscored_features(orders).select("cust_uid", "avg_review_score")


def payment_mix(orders: DataFrame) -> DataFrame:
    """Return the shares of each customer's total orders paid by card, boleto and voucher."""
    return _compute_unscored_features(orders).select("cust_uid", *PAYMENT_SHARES)


def heavy_bulky_share(orders: DataFrame) -> DataFrame:
    """Return the share of each customer's orders flagged as containing a heavy or bulky item."""
    return _compute_unscored_features(orders).select("cust_uid", "heavy_bulky_share")


def ontime_rate(orders: DataFrame) -> DataFrame:
    """Return the share of each customer's orders delivered on time."""
    return _compute_unscored_features(orders).select("cust_uid", "ontime_rate")


def churn_features(
    orders: DataFrame,
    ref_date: date | str | None = None,
    scorer: rfm.Scorer = rfm.rfm_score,
) -> DataFrame:
    """Compute the 17 features for each customer from their full order history.

    ``ref_date`` only sets the reference date for recency and the trailing counts. For
    point-in-time features, use ``churn_snapshot``.
    """
    unscored = _compute_unscored_features(
        orders, rfm.resolve_reference_date(orders, ref_date)
    )
    return scorer(materialize(unscored.drop(LABEL, "future_gmv"))).select(
        "cust_uid", *FEATURES
    )


def churn_features_from_scores(
    rfm_scores: DataFrame, orders: DataFrame, ref_date: date | str | None = None
) -> DataFrame:
    """Compute features for the customers in ``rfm_scores``, reusing its six RFM columns.

    This avoids repeating the distinct order count and customer ranking. Customers with no
    remaining orders get 0 for payment and heavy item shares, and null for other non-RFM features.
    """
    missing_features = [name for name in FEATURES if name not in rfm_scores.columns]
    unscored = _compute_unscored_features(
        orders, rfm.resolve_reference_date(orders, ref_date)
    )
    joined = rfm_scores.join(
        unscored.select("cust_uid", *missing_features), "cust_uid", "left"
    )
    shares = {
        name: zero_if_null(name) for name in (*PAYMENT_SHARES, "heavy_bulky_share")
    }
    return joined.withColumns(shares).select("cust_uid", *FEATURES)


def days_before(day: date | None, days: int) -> date | None:
    """Subtract ``days`` from a date, propagating None (e.g. when no order has a timestamp)."""
    return day and day - timedelta(days)


def latest_snapshot_date(
    orders: DataFrame, horizon_days: int = CHURN_DAYS
) -> date | None:
    """Return the latest date followed by a full ``horizon_days`` of order data."""
    return days_before(rfm.resolve_reference_date(orders), horizon_days)


def snapshot_split(orders: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Return timestamped orders with ``snapshot_date`` and ``period`` ('history' or 'outcome')."""
    snapshot_date = F.lit(latest_snapshot_date(orders, horizon_days)).cast("date")
    period = F.when(purchase_day() <= snapshot_date, "history").otherwise("outcome")
    dated_orders = orders.filter("order_ts IS NOT NULL")
    return dated_orders.withColumns({"snapshot_date": snapshot_date, "period": period})


def forward_churn_label(orders: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Label customers with history: ``churn_90d`` is 1 if they have no outcome-period purchase."""
    return (
        snapshot_split(orders, horizon_days)
        .filter("cust_uid IS NOT NULL")
        .groupBy("cust_uid")
        .agg(
            F.bool_or(F.col("period") == "history").alias("known"),
            indicator(F.bool_and(F.col("period") == "history")).alias(LABEL),
        )
        .filter("known")
        .select("cust_uid", LABEL)
    )


def build_unscored_snapshots(
    orders: DataFrame, dates: Sequence[date | None], horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Build snapshots as in ``build_snapshots``, without the r, f and m scores.

    For a single date the result is lazy, so unused features are never computed. For multiple
    dates, the customer state history is materialized once and scanned in separate tasks for each
    date, so the data held per task is not multiplied by the number of dates.
    """
    metrics = _compute_order_metrics(orders).filter("day IS NOT NULL")

    def align_to_snapshot(df: DataFrame, day: date | None) -> DataFrame:
        return (
            df.withColumn("snapshot_date", F.lit(day).cast("date"))
            .selectExpr(
                "*", "datediff(snapshot_date, day) AS age", "age >= 0 AS counted"
            )
            .filter(F.col("age") >= -horizon_days)
        )

    if len(dates) <= 1:
        snapshot_metrics = align_to_snapshot(metrics, dates[0] if dates else None)
        totals = _aggregate_order_metrics(
            snapshot_metrics, ["cust_uid", "snapshot_date"]
        )
        return _with_frequency(totals, snapshot_metrics.filter("counted"))
    valid_dates = list(filter(None, dates))
    states = materialize(
        _build_customer_states(
            _roll_up_to_periods(metrics, valid_dates, horizon_days), valid_dates
        )
    )
    return _get_states_at_snapshot(
        stack(align_to_snapshot(states, day) for day in dates), horizon_days
    )


def _roll_up_to_periods(
    metrics: DataFrame, dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate each customer's metrics into periods delimited by the snapshot window boundaries.

    This bounds the number of rows per customer, so they can safely be collected in one partition.
    Each order ID is counted only in the period where it first appears, which makes the distinct
    count additive too.
    """
    offsets = (0, -horizon_days, *TRAILING_DAYS)
    end_dates = sorted({day - timedelta(offset) for day in dates for offset in offsets})
    period = F.expr(
        " + ".join(["0", *(f"int(day > DATE'{end}')" for end in end_dates)])
    ).alias("period")
    first_seen = (
        metrics.filter("order_id IS NOT NULL")
        .groupBy("cust_uid", "order_id")
        .agg(F.min("day").alias("day"), F.lit(1).alias("first_seen_orders"))
    )
    sums = (
        F.sum(metric).alias(metric)
        for metric in (*_ADDITIVE_METRICS, "first_seen_orders")
    )
    return (
        metrics.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("cust_uid", period)
        .agg(F.max("day").alias("day"), *sums)
    )


def _build_customer_states(periods: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build each customer's cumulative features per period, valid over ``[day, next_day)``.

    ``day`` is the period's last purchase date. Only states valid on one of ``dates`` are kept.
    Each includes all of the customer's ``periods``, for computing time-dependent features.
    """
    window = Window.partitionBy("cust_uid").orderBy("day")
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = periods.select(
        "cust_uid",
        "day",
        F.lead("day").over(window).alias("next_day"),
        F.collect_list(F.struct("day", "order_rows", "spend"))
        .over(unbounded)
        .alias("periods"),
        *(
            F.sum(metric).over(cumulative).alias(metric)
            for metric in (*_ADDITIVE_METRICS, "first_seen_orders")
        ),
    )
    valid_from = F.col("day")
    valid_to = F.col("next_day")
    covers_snapshot = F.exists(
        typed_literal(dates, "array<date>"),
        lambda as_of: (valid_from <= as_of) & (valid_to.isNull() | (as_of < valid_to)),
    )
    return totals.filter(covers_snapshot).selectExpr(
        "cust_uid",
        "day",
        "next_day",
        "periods",
        "int(coalesce(first_seen_orders, 0)) AS frequency",
        *(f"{expr} AS {name}" for name, expr in _DERIVED_FEATURES.items()),
    )


def _get_states_at_snapshot(states: DataFrame, horizon_days: int) -> DataFrame:
    """Select the states valid on ``snapshot_date`` and add time-dependent features and outcomes."""

    def build_sum_sql(metric: str, min_age: int, max_age_exclusive: int) -> str:
        in_window = f"datediff(snapshot_date, p.day) BETWEEN {min_age:d} AND {max_age_exclusive - 1:d}"
        return f"aggregate(periods, 0L, (total, p) -> total + if({in_window}, p.{metric}, 0))"

    return states.filter(
        "counted AND (next_day IS NULL OR snapshot_date < next_day)"
    ).selectExpr(
        "cust_uid",
        "snapshot_date",
        f"if(datediff(next_day, snapshot_date) <= {horizon_days:d}, 0, 1) AS {LABEL}",
        "age AS recency_days",
        *(
            f"int({build_sum_sql('order_rows', 0, n)}) AS orders_{n}d"
            for n in TRAILING_DAYS
        ),
        "frequency",
        *_DERIVED_FEATURES,
        f"{millionths.to_amount(build_sum_sql('spend', -horizon_days, 0))} AS future_gmv",
    )


def _mask_amounts_after(orders: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Set amounts and review scores after ``cutoff_date`` to null so they cannot overflow a sum."""
    is_historical = purchase_day() <= F.lit(cutoff_date).cast("date")
    return orders.withColumns(
        {name: F.when(is_historical, F.col(name)) for name in ("gmv", "review_score")}
    )


def build_snapshots(
    orders: DataFrame,
    dates: Sequence[date | None],
    horizon_days: int = CHURN_DAYS,
    with_future_gmv: bool = False,
) -> DataFrame:
    """Build point-in-time snapshots: one row per date and customer with a purchase by that date.

    Features use only orders placed on or before the date. ``churn_90d`` and the optional
    ``future_gmv`` cover the following ``horizon_days``. r and m rank customers within each date,
    and f uses the fixed frequency rule. All dates share the same passes over the data.
    """
    dates = list(dict.fromkeys(dates))
    excluded = [] if with_future_gmv else ["future_gmv"]
    if excluded:
        orders = _mask_amounts_after(orders, max(filter(None, dates), default=None))
    unscored = build_unscored_snapshots(orders, dates, horizon_days).drop(*excluded)
    if len(dates) == 1:
        unscored = materialize(unscored)
    sort_keys = {
        name: sort_key for name, sort_key in rfm.rfm_sort_keys().items() if name != "f"
    }
    date_index = (
        F.array_position(typed_literal(dates, "array<date>"), F.col("snapshot_date"))
        - 1
    )
    cut_points = exact_cut_points_by_group(
        unscored, sort_keys, rfm.SCORE_LEVELS, date_index, len(dates)
    )

    scores = {"f": rfm.frequency_rule_score(F.col("frequency"))}
    for name, sort_key in sort_keys.items():
        scores_by_date = (
            F.when(
                F.col("snapshot_date") == day,
                F.expr(rfm.quintile_score(sort_key, thresholds)),
            )
            for day, thresholds in zip(dates, cut_points[name], strict=True)
        )
        scores[name] = F.coalesce(*scores_by_date)
    columns = ["cust_uid", "snapshot_date", LABEL, *FEATURES, "future_gmv"]
    return unscored.withColumns(scores).select(
        [name for name in columns if name not in excluded]
    )


def churn_snapshot(
    orders: DataFrame, horizon_days: int = CHURN_DAYS, snapshot_date: date | None = None
) -> DataFrame:
    """Build the training snapshot for one date, by default the latest with a full label window."""
    snapshot_date = snapshot_date or latest_snapshot_date(orders, horizon_days)
    return build_snapshots(orders, [snapshot_date], horizon_days)
