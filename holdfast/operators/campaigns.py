"""Discount campaign targeting and expected profit estimation for likely churners.

A customer's baseline return probability is ``p0 = 1 - churn_prob``. A discount ``d`` wins back a
fraction ``response * d`` of would-be churners, raising the probability to ``p1``, but reduces the
margin on their average order value ``aov`` from ``margin`` to ``margin - d``. A policy combines a
discount with the fraction of the audience to target, in descending order of churn probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.frames import require_columns
from holdfast.functions.arithmetic import typed_literal, zero_if_null
from holdfast.operators.ranking import with_bucket, with_row_number, with_running_totals
from holdfast.schemas import SCORES

DEFAULT_FRACTIONS = (0.1, 0.2, 0.25, 0.3)
DEFAULT_DISCOUNTS = (0.05, 0.07, 0.10)
# Average order value used when no customer in a segment has one.
FALLBACK_AOV = 100.0
# Baseline return probabilities are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-6
# Z-score for a two-sided 95% interval of a normal distribution.
Z_95 = 1.959964

POLICY_COLUMNS = ("target_pct", "discount", "n_target")


@dataclass(frozen=True)
class Campaign:
    """A grid of candidate policies and the economic assumptions used to evaluate them."""

    fractions: Sequence[float] = DEFAULT_FRACTIONS
    discounts: Sequence[float] = DEFAULT_DISCOUNTS
    margin: float = 0.25
    response: float = 0.5

    def __post_init__(self) -> None:
        for name, values in (
            ("fractions", self.fractions),
            ("discounts", self.discounts),
        ):
            if not values or len(set(values)) < len(values):
                raise ValueError(
                    f"{name} must be one or more different numbers: {values}"
                )
        if not all(0 < fraction <= 1 for fraction in self.fractions):
            raise ValueError(
                f"fractions must be above 0 and at most 1: {self.fractions}"
            )
        if not all(0 <= rate <= 1 for rate in (*self.discounts, self.margin)):
            raise ValueError("discounts and margin must lie between 0 and 1")
        if not 0 <= self.response < math.inf:
            raise ValueError(
                f"response must be finite and not negative: {self.response}"
            )

    def won_over(self, discount: Column) -> Column:
        """Return the win-back rate: the fraction of would-be churners the discount retains."""
        return F.least(discount * self.response, F.lit(1.0))


DEFAULT_CAMPAIGN = Campaign()
FINE_GRID = Campaign(
    fractions=tuple(percent / 100 for percent in range(1, 101)),
    discounts=tuple(percent / 100 for percent in range(1, 21)),
)


def dedupe_predictions(predictions: DataFrame) -> DataFrame:
    """Return each customer's highest ``churn_prob``, or null if all values are null or NaN."""
    require_columns(predictions.columns, SCORES.names, "the table of churn scores")
    max_prob = F.max(F.nanvl("churn_prob", F.lit(None).cast("double"))).alias(
        "churn_prob"
    )
    return predictions.filter("cust_uid IS NOT NULL").groupBy("cust_uid").agg(max_prob)


def build_campaign_audience(
    predictions: DataFrame, snapshot: DataFrame | None = None
) -> DataFrame:
    """Return scored customers with ``p0`` and ``aov`` (from the snapshot, defaulting to 0)."""
    audience = dedupe_predictions(predictions)
    order_value = F.lit(0.0)
    if snapshot is not None:
        require_columns(
            snapshot.columns, ["cust_uid", "avg_order_value"], "the snapshot"
        )
        audience = audience.join(
            snapshot.select("cust_uid", "avg_order_value"), "cust_uid", "left"
        )
        order_value = zero_if_null(
            F.nanvl(F.col("avg_order_value").cast("double"), F.lit(0.0))
        )
    return_prob = F.greatest(1 - F.col("churn_prob"), F.lit(MIN_PROBABILITY))
    p0 = F.when(
        F.isnotnull("churn_prob"), F.least(return_prob, F.lit(1 - MIN_PROBABILITY))
    )
    return audience.select(
        "cust_uid", "churn_prob", p0.alias("p0"), order_value.alias("aov")
    )


def targeting_order() -> list[Column]:
    """Return the sort keys for targeting: churn probability descending, then customer ID."""
    return [F.desc_nulls_last("churn_prob"), F.asc("cust_uid")]


def _build_segments(campaign: Campaign, audience_size: int) -> list[dict]:
    return [
        {"target_pct": float(fraction), "n_target": math.ceil(fraction * audience_size)}
        for fraction in sorted(campaign.fractions)
    ]


def _explode_segments(df: DataFrame, segments: list[dict]) -> DataFrame:
    """Explode each row into one row per segment where ``priority <= n_target``."""
    grid = typed_literal(segments, "array<struct<target_pct:double,n_target:bigint>>")
    return df.select("*", F.inline(grid)).filter("priority <= n_target")


def target_top_fraction(
    audience: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the top ``ceil(fraction * n)`` customers by churn risk for each target fraction."""
    ranked, audience_size = with_row_number(audience, targeting_order(), "priority")
    targeted = _explode_segments(ranked, _build_segments(campaign, audience_size))
    return targeted.select(
        "target_pct", "cust_uid", "priority", "churn_prob", "p0", "aov"
    )


def fill_segment_aov(targeted: DataFrame, fallback: float = FALLBACK_AOV) -> DataFrame:
    """Replace ``aov`` with the fallback value in segments where it is 0 for every customer."""
    # One row per fraction, so the broadcast does not grow with the audience.
    segments = targeted.groupBy("target_pct").agg(
        F.bool_and(F.col("aov") == 0).alias("valueless")
    )
    return (
        targeted.join(F.broadcast(segments), "target_pct")
        .withColumn("aov", F.when(F.col("valueless"), fallback).otherwise(F.col("aov")))
        .drop("valueless")
    )


# All policy metrics are derived from these sums over a segment's customers.
_SEGMENT_SUMS = {
    "order_value": "{aov}",
    "returners": "p0",
    "churners": "1 - p0",
    "returning_value": "{aov} * p0",
    "churning_value": "{aov} * (1 - p0)",
    "value_variance": "pow({aov}, 2) * p0 * (1 - p0)",
    "churning_squares": "pow({aov} * (1 - p0), 2)",
}


def _aggregate_segments(audience: DataFrame, campaign: Campaign) -> DataFrame:
    """Compute ``_SEGMENT_SUMS`` per segment, using ``FALLBACK_AOV`` if every ``aov`` in it is 0.

    Segments are nested, so customers are pre-aggregated into disjoint bands between segment
    boundaries, and only the bands are exploded into the segments that contain them.
    """
    ranked, audience_size = with_row_number(audience, targeting_order(), "priority")
    segments = _build_segments(campaign, audience_size)
    cutoffs = sorted({segment["n_target"] for segment in segments})
    banded = with_bucket(ranked, "priority", [cutoff + 1 for cutoff in cutoffs], "band")

    band_aggs = ["bool_and(p0 IS NOT NULL) AS scored", "bool_and(aov = 0) AS valueless"]
    segment_aggs = []
    for name, template in _SEGMENT_SUMS.items():
        band_aggs.append(f"sum({template.format(aov='aov')}) AS {name}")
        band_aggs.append(
            f"sum({template.format(aov=f'{FALLBACK_AOV}D')}) AS fallback_{name}"
        )
        sum_expr = f"if(bool_and(valueless), sum(fallback_{name}), sum({name}))"
        is_defined = "bool_and(scored)" if "p0" in template else "true"
        segment_aggs.append(f"if({is_defined}, {sum_expr}, NULL) AS {name}")
    bands = (
        banded.filter(F.col("priority") <= cutoffs[-1])
        .groupBy("band")
        .agg(F.max("priority").alias("priority"), *map(F.expr, band_aggs))
    )
    segment_bands = _explode_segments(bands, segments)
    return segment_bands.groupBy("target_pct", "n_target").agg(
        *map(F.expr, segment_aggs)
    )


def evaluate_policies(
    audience: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each policy's expected lift, incremental profit with a 95% interval, and ROI.

    ROI is relative to discount cost. The interval is a normal approximation using the exact
    variance of independent purchases. A null probability in a segment propagates to every metric
    that depends on it. The audience is ranked and aggregated once for any number of policies.
    """
    discounts = typed_literal(
        [float(discount) for discount in campaign.discounts], "array<double>"
    )
    assumptions = {
        "won": campaign.won_over(F.col("discount")),
        "margin": F.lit(campaign.margin),
    }
    profit_variance = (
        "pow(margin - discount, 2) * treated_variance + pow(margin, 2) * value_variance"
    )
    return (
        _aggregate_segments(audience, campaign)
        .withColumn("discount", F.explode(discounts))
        .withColumns(assumptions)
        .selectExpr(
            "*",
            # Reduced margin on win-backs, minus discounts to customers who would return anyway.
            "won * churning_value * (margin - discount) - returning_value * discount AS gain",
            "(returning_value + won * churning_value) * discount AS cost",
            "(1 - won) * (value_variance + won * churning_squares) AS treated_variance",
        )
        .withColumn("spread", F.sqrt(F.expr(profit_variance)))
        .selectExpr(
            *POLICY_COLUMNS,
            "order_value / n_target AS avg_aov",
            "returners / n_target AS avg_p0",
            "(returners + won * churners) / n_target AS avg_p1",
            "won * churners / n_target AS lift_abs",
            "gain AS delta_profit_expectation",
            "spread AS delta_profit_sd",
            f"gain - {Z_95} * spread AS delta_profit_ci_lo",
            f"gain + {Z_95} * spread AS delta_profit_ci_hi",
            "if(cost > 0, gain / cost, NULL) AS treat_roi",
        )
    )


def select_policy_value(policies: DataFrame) -> DataFrame:
    """Select the point estimates from the output of ``evaluate_policies``."""
    return policies.drop("delta_profit_sd", "delta_profit_ci_lo", "delta_profit_ci_hi")


def select_policy_interval(policies: DataFrame) -> DataFrame:
    """Select incremental profit, its standard deviation and interval from ``evaluate_policies``."""
    return policies.select(*POLICY_COLUMNS, policies.colRegex("`delta_profit_.*`"))


def rank_policies(policies: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` policies by expected incremental profit, with their ``rank``.

    Profit is compared to six decimal places. Ties go to the smaller fraction, then lower discount.
    """
    negated_profit = -F.round("delta_profit_expectation", 6)
    sort_key = F.struct(
        negated_profit, "target_pct", "discount", F.struct("*").alias("policy")
    )
    return (
        policies.filter("delta_profit_expectation IS NOT NULL")
        .select(sort_key.alias("standing"))
        .orderBy("standing")
        .limit(top_n)
        .agg(F.sort_array(F.collect_list("standing")).alias("best"))
        .select(F.posexplode("best"))
        .selectExpr("pos + 1 AS rank", "col.policy.*")
    )


def select_best_offers(
    audience: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Select each customer's best discount, if any is profitable, prioritised by churn risk.

    Filter on ``cumulative_cost`` to limit the offers to a budget.
    """
    p0, aov = F.col("p0"), F.col("aov")

    def evaluate_offer(discount: Column) -> Column:
        p1 = p0 + campaign.won_over(discount) * (1 - p0)
        gain = p1 * aov * (campaign.margin - discount) - p0 * aov * campaign.margin
        return F.struct(
            (-gain).alias("loss"),
            discount.alias("discount"),
            (p1 * aov * discount).alias("cost"),
        )

    best = F.array_min(
        F.array(*(evaluate_offer(F.lit(float(d))) for d in campaign.discounts))
    )
    offers = (
        audience.filter("churn_prob IS NOT NULL AND aov > 0")
        .select(
            "cust_uid", "churn_prob", F.lit(1).alias("offers"), F.inline(F.array(best))
        )
        .filter("loss < 0")
    )
    return with_running_totals(
        offers, targeting_order(), ["offers", "cost"]
    ).selectExpr(
        "cust_uid",
        "offers_through AS priority",
        "churn_prob",
        "discount",
        "-loss AS expected_gain",
        "cost AS expected_cost",
        "cost_through AS cumulative_cost",
    )
