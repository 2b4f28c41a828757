"""Tests for exact rounding, using Python's fractions module as the reference."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from holdfast.frames import create_small_dataframe
from holdfast.functions import millionths
from holdfast.functions.arithmetic import rounded_ratio, rounded_ratio_sql


def divide_to_six_places(numerator: Decimal, denominator: int) -> Decimal | None:
    if denominator == 0:
        return None
    scaled_ratio = Fraction(numerator) / denominator * 10**6
    magnitude = int(abs(scaled_ratio) + Fraction(1, 2))
    return Decimal(magnitude if scaled_ratio >= 0 else -magnitude).scaleb(-6)


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-(10**13), 10**13)).scaleb(-6), rng.randint(1, 999))
        for _ in range(500)
    ]
    cases += [
        (Decimal("0.01"), 20_001),
        (Decimal(41), 640),
        (Decimal(-41), 640),
        (Decimal(1), 0),
    ]
    cases += [
        (Decimal("-0.000001"), 2),
        (Decimal("999999999999.999999"), 1),
        (Decimal(0), 5),
    ]
    results = create_small_dataframe(spark, cases, "a decimal(18,6), b bigint").select(
        "a",
        "b",
        rounded_ratio("a", "b"),
        F.expr(rounded_ratio_sql("a", "b")),
        F.expr(millionths.mean(millionths.from_amount("a"), "b")),
    )
    for a, b, *quotients in results.collect():
        assert quotients == [divide_to_six_places(a, b)] * 3, (a, b)


def test_shares_of_counts_are_rounded_half_up(spark):
    cases = [
        (41, 640),
        (1, 3),
        (2, 3),
        (1, 2_000_000),
        (1, 2_000_001),
        (0, 7),
        (7, 7),
        (0, 0),
    ]
    counts = create_small_dataframe(spark, cases, "a bigint, b bigint")
    for a, b, share in counts.selectExpr(
        "a", "b", millionths.share("a", "b")
    ).collect():
        assert share == divide_to_six_places(Decimal(a), b), (a, b)
