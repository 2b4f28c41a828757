"""Customer recency, frequency and monetary value (RFM) metrics and scoring.

Scores depend on a customer's global rank. To avoid a global sort, each scorer computes the cut
points between scores and compares every row against them. Scorers scan their input more than
once, so pass them a materialized table.
"""

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import indicator, total
from holdfast.functions.orders import purchase_day
from holdfast.operators.quantiles import exact_cut_points
from holdfast.operators.ranking import ntile_boundaries, with_row_number
from holdfast.schemas import AMOUNT

Scorer = Callable[[DataFrame], DataFrame]

SCORE_LEVELS = 5
# Exceeds any possible date difference, so customers without a purchase timestamp rank last.
_NULL_RECENCY_DAYS = 2**31 - 1


def parse_date(value: date | str | None) -> date | None:
    """Parse a date parameter given as a date or YYYY-MM-DD string. Blank strings return None."""
    if isinstance(value, str):
        return date.fromisoformat(value.strip()) if value.strip() else None
    return value


def resolve_reference_date(
    orders: DataFrame, ref_date: date | str | None = None
) -> date | None:
    """Return the reference date for recency: ``ref_date`` if set, else the latest purchase day."""
    return parse_date(ref_date) or orders.agg(F.max(purchase_day())).first()[0]


def purchase_totals(orders: DataFrame) -> DataFrame:
    """Compute ``last_purchase_day``, ``frequency`` and ``monetary`` per ``cust_uid``, even if null.

    The distinct count distributes a customer's rows by order ID before the final aggregation, so
    a heavily skewed customer does not overload a single task.
    """
    return orders.groupBy("cust_uid").agg(
        F.max(purchase_day()).alias("last_purchase_day"),
        F.count_distinct("order_id").cast("int").alias("frequency"),
        total("gmv", AMOUNT).alias("monetary"),
    )


def rfm_from_totals(totals: DataFrame, as_of: date | None) -> DataFrame:
    """Derive RFM metrics from ``purchase_totals`` output, with recency relative to ``as_of``."""
    recency = F.datediff(F.lit(as_of), "last_purchase_day").alias("recency_days")
    return totals.filter("cust_uid IS NOT NULL").select(
        "cust_uid", recency, "frequency", "monetary"
    )


def rfm(orders: DataFrame, ref_date: date | str | None = None) -> DataFrame:
    """Compute days since the last purchase, distinct order count and total spend per customer.

    An explicit ``ref_date`` does not filter orders, so later purchases give a negative recency.
    """
    return rfm_from_totals(
        purchase_totals(orders), resolve_reference_date(orders, ref_date)
    )


def rfm_sort_keys(prefix: str = "") -> dict[str, str]:
    """Return the SQL sort keys for r, f and m, where smaller values are better."""
    return {
        "r": f"coalesce({prefix}recency_days, {_NULL_RECENCY_DAYS})",
        "f": f"-{prefix}frequency",
        "m": f"-{prefix}monetary",
    }


def quintile_score(
    sort_key: str, cut_points: Sequence[Decimal | str], lowest: int = 1
) -> str:
    """Build SQL for a score of 5 minus the number of cut points reached, floored at ``lowest``."""
    indicators = (
        f"int({sort_key} >= {cut})" for cut in cut_points[: SCORE_LEVELS - lowest]
    )
    return f"({' - '.join([str(SCORE_LEVELS), *indicators])})"


def _with_scores(customers: DataFrame, scores: dict[str, Column]) -> DataFrame:
    return customers.withColumns(scores).withColumn("rfm_sum", F.expr("r + f + m"))


def _score_by_quintile(customers: DataFrame, lowest: int) -> DataFrame:
    keys = rfm_sort_keys()
    cut_points = exact_cut_points(customers, keys, SCORE_LEVELS)
    scores = {
        name: F.expr(quintile_score(keys[name], cut_points[name], lowest))
        for name in keys
    }
    return _with_scores(customers, scores)


def rfm_score(customers: DataFrame) -> DataFrame:
    """Add r, f and m scores from 5 (best) to 1, and their sum. This is the default scorer.

    Tied values all receive the score of the last position in their tie group.
    """
    return _score_by_quintile(customers, lowest=1)


def rfm_score_unclamped(customers: DataFrame) -> DataFrame:
    """Like ``rfm_score``, except that the worst tie group of each metric scores 0."""
    return _score_by_quintile(customers, lowest=0)


def rfm_score_equal_groups(customers: DataFrame) -> DataFrame:
    """Add r, f and m as five equal-sized ntile buckets (1 is best); ``cust_uid`` breaks ties."""
    sort_keys = {
        name: F.struct(F.expr(key_sql).cast(AMOUNT).alias("standing"), "cust_uid")
        for name, key_sql in rfm_sort_keys().items()
    }
    boundary_keys = _find_ntile_boundary_keys(customers, list(sort_keys.values()))
    scores = {
        name: sum((indicator(sort_key > bound) for bound in upper_bounds), F.lit(1))
        for (name, sort_key), upper_bounds in zip(
            sort_keys.items(), boundary_keys, strict=True
        )
    }
    return _with_scores(customers, scores)


def _find_ntile_boundary_keys(
    customers: DataFrame, keys: Sequence[Column]
) -> list[list[Column]]:
    """For each sort key, return the sort value and ID of the last customer in each quintile."""
    stacked = customers.select(F.posexplode(F.array(*keys)).alias("ordering", "place"))
    stacked = stacked.select("ordering", "place.*")
    numbered, row_count = with_row_number(stacked, stacked.columns, "position")
    n = row_count // len(keys)
    positions = [
        i * n + end
        for i in range(len(keys))
        for end in ntile_boundaries(n, SCORE_LEVELS)
    ]
    boundaries = [[] for _ in keys]
    for row in numbered.filter(F.col("position").isin(positions)).collect():
        sort_value = F.lit(row.standing).cast(AMOUNT).alias("standing")
        boundaries[row.ordering].append(
            F.struct(sort_value, F.lit(row.cust_uid).alias("cust_uid"))
        )
    return boundaries


def approx_rfm_score(customers: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate ``rfm_score`` with one-pass sketches; rank error is at most ``n / accuracy``."""
    keys = {name: f"double({sort_key})" for name, sort_key in rfm_sort_keys().items()}
    probabilities = [k / SCORE_LEVELS for k in range(1, SCORE_LEVELS)]
    quantiles = (
        F.percentile_approx(F.expr(key), probabilities, accuracy)
        for key in keys.values()
    )
    scores = {
        name: F.expr(
            quintile_score(sort_key, [f"{cut!r}D" for cut in cut_points or []])
        )
        for (name, sort_key), cut_points in zip(
            keys.items(), customers.agg(*quantiles).first()
        )
    }
    return _with_scores(customers, scores)


def frequency_rule_score(frequency: Column) -> Column:
    """Score frequency by fixed thresholds, for when most customers buy once and quintiles tie."""
    return (
        F.when(frequency.isNull() | (frequency == 1), 1)
        .when(frequency == 2, 3)
        .when(frequency.isin(3, 4), 4)
        .otherwise(5)
    )


SCORERS: dict[str, Scorer] = {
    "ties_together": rfm_score,
    "unclamped": rfm_score_unclamped,
    "equal_groups": rfm_score_equal_groups,
}
DEFAULT_SCORING = "ties_together"


def get_scorer(scoring: str) -> Scorer:
    """Return the scorer named by a job's ``scoring`` parameter."""
    if scoring not in SCORERS:
        raise ValueError(
            f"scoring must be one of {', '.join(SCORERS)}, not {scoring!r}"
        )
    return SCORERS[scoring]
