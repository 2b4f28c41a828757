"""Test date, tie and null edge cases on ten synthetic orders against hand-calculated results.

The latest purchase date is 2018-10-17, so the snapshot date is 2018-07-19.
"""

from datetime import date
from decimal import Decimal

import pytest
from holdfast.operators import features, revenue, rfm, sellers, value
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import item, order

ORDERS = """
o01 A SP 04-20T10:00 04-25T10:00 04-30T00:00 100 5   credit_card no
o02 A SP 07-18T09:00 07-28T21:00 07-28T00:00 80  2.5 BOLETO      yes
o03 A RJ 07-19T23:59 -           08-01T00:00 10  -   voucher     -
o04 A SP 10-17T08:00 10-20T08:00 10-20T08:00 60  4   credit_card no
o05 B RJ 07-19T00:00 07-21T00:00 07-25T00:00 200 5   debit_card  yes
o06 C MG 06-19T12:00 06-29T12:00 -           -   1   -           no
o07 C MG 07-20T00:00 07-22T00:00 07-30T00:00 200 4   boleto      no
o08 D SP 09-17T12:00 09-20T12:00 09-25T00:00 50  5   credit_card no
o09 E BA 01-05T06:00 01-25T06:00 01-20T00:00 30  1   boleto      yes
o10 E BA 01-05T18:00 01-10T18:00 01-20T00:00 20  3   voucher     no
"""
ITEMS = [
    item("o01", "s1", 90, 10),
    item("o02", "s2", 70, 10),
    item("o03", "s2", 10),
    item("o04", "s1", 55, 5),
    item("o05", "s3", 180, 20),
    item("o07", "s4", 190, 10),
    item("o08", "s1", 45, 5),
    item("o09", "s1", 25, 5),
    item("o10", "s1", None, 20),
]


def table(text: str) -> list[list]:
    """Parse a text table into rows of decimals, dates and strings, treating "-" as null."""

    def parse_cell(token: str):
        if token.startswith("2018-"):
            return date.fromisoformat(token)
        if token.lstrip("-").replace(".", "").isdigit():
            return Decimal(token)
        return None if token == "-" else token

    return [
        [parse_cell(token) for token in line.split()]
        for line in text.strip().replace(";", "\n").splitlines()
    ]


@pytest.fixture(scope="module")
def orders(spark):
    rows = []
    for order_id, customer, state, *timestamps, gmv, score, payment, heavy in table(
        ORDERS
    ):
        purchased_at, delivered_at, due_at = (ts and f"2018-{ts}" for ts in timestamps)
        details = {
            "cust_state": state,
            "review_score": score,
            "main_payment_type": payment,
        }
        details["any_heavy_bulky"] = heavy and heavy == "yes"
        rows.append(
            order(
                order_id, customer, purchased_at, gmv, delivered_at, due_at, **details
            )
        )
    return samples.orders(spark, rows)


@pytest.mark.parametrize(
    ("scoring", "expected"),
    [
        ("equal_groups", "A 1 1 1; B 4 4 2; C 3 2 3; D 2 5 4; E 5 3 5"),
        ("unclamped", "A 4 4 4; B 1 0 2; C 2 2 2; D 3 0 0; E 0 2 0"),
        ("ties_together", "A 4 4 4; B 1 1 2; C 2 2 2; D 3 1 1; E 1 2 1"),
    ],
)
def test_rfm_scoring_methods(orders, scoring, expected):
    scorer = rfm.get_scorer(scoring)
    for scored_df in (
        scorer(rfm.rfm(orders)),
        features.churn_features(orders, scorer=scorer),
    ):
        assert_rows_equal(scored_df.select("cust_uid", "r", "f", "m"), table(expected))


def test_unknown_scoring_method_raises():
    with pytest.raises(ValueError, match="scoring must be one of"):
        rfm.get_scorer("best")


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (features.trailing_order_counts, "A 1 1 1; B 0 0 0; C 0 0 1; D 0 1 1; E 0 0 0"),
        (features.avg_order_value, "A 62.5; B 200; C 100; D 50; E 25"),
        (features.avg_delivery_days, "A 6.166667; B 2; C 6; D 3; E 12.5"),
        (features.avg_review_score, "A 3.833333; B 5; C 2.5; D 5; E 2"),
        (
            features.payment_mix,
            "A 0.5 0.25 0.25; B 0 0 0; C 0 0.5 0; D 1 0 0; E 0 0.5 0.5",
        ),
        (features.heavy_bulky_share, "A 0.25; B 1; C 0; D 0; E 0.5"),
        (features.ontime_rate, "A 0.5; B 1; C 0.5; D 1; E 0.5"),
        (features.forward_churn_label, "A 0; B 1; C 0; E 1"),
    ],
)
def test_individual_features(orders, operator, expected):
    assert_rows_equal(operator(orders), table(expected))


def test_explicit_reference_date_does_not_filter_orders(orders):
    features_df = features.churn_features(orders, "2018-07-19").filter("cust_uid = 'A'")
    assert_rows_equal(
        features_df.select("recency_days", "orders_30d", "monetary"), [(-90, 3, 250)]
    )


def test_empty_reference_date_defaults_to_latest_purchase_date(orders):
    assert rfm.resolve_reference_date(orders, "") == date(2018, 10, 17)


def test_churn_snapshot(orders):
    expected = """
        A 2018-07-19 0 0   3 190 3 4 3 2 2 2 63.333333 7.75 3.75 0.333333 0.333333 0.333333 0.333333
        B 2018-07-19 1 0   1 200 3 1 4 1 1 1 200       2    5    0        0        0        1
        C 2018-07-19 0 30  1 0   2 1 1 0 1 1 0         10   1    0        0        0        0
        E 2018-07-19 1 195 2 50  1 3 2 0 0 0 25        12.5 2    0        0.5      0.5      0.5"""
    assert_rows_equal(
        features.churn_snapshot(orders).drop("heavy_bulky_share"), table(expected)
    )


def test_outcome_period_starts_after_snapshot_date(orders):
    outcome_df = features.snapshot_split(orders).filter("period = 'outcome'")
    assert_rows_equal(outcome_df.select("order_id"), table("o04; o07; o08"))


def test_clv_proxy_window_excludes_purchase_exactly_90_days_old(orders):
    expected = """
        A 2018-04-20 1.111111; A 2018-07-18 2; A 2018-07-19 1; A 2018-10-17 0.666667
        B 2018-07-19 2.222222; C 2018-06-19 0; C 2018-07-20 2.222222
        D 2018-09-17 0.555556; E 2018-01-05 0.555556"""
    assert_rows_equal(value.clv_proxy(orders), table(expected))


def test_daily_kpis(orders):
    expected = """
        2018-01-05 2 50  0.5 0.5 2   0.5
        2018-04-20 1 100 1   0   5   0
        2018-06-19 1 0   0   1   1   0
        2018-07-18 1 80  0   1   2.5 1
        2018-07-19 2 210 0.5 0.5 5   0.5
        2018-07-20 1 200 1   0   4   0
        2018-09-17 1 50  1   0   5   0
        2018-10-17 1 60  1   0   4   0"""
    assert_rows_equal(revenue.daily_kpis(orders), table(expected))


def test_review_distribution(orders):
    expected = "0 0 1 0.1; 0 1 2 0.2; 0 3 1 0.1; 1 3 1 0.1; 1 4 2 0.2; 1 5 3 0.3"
    assert_rows_equal(revenue.review_distribution(orders), table(expected))


def test_seller_pareto_and_geo_state(spark, orders):
    pareto_df = sellers.seller_pareto(samples.items(spark, ITEMS), orders)
    assert_rows_equal(
        pareto_df,
        table("s1 SP 260 1 0.346667; s2 RJ 90 4 1; s3 RJ 200 2 0.88; s4 MG 200 2 0.88"),
    )
    expected = """
        BA 0.166667 0    0.066667 0.166667
        MG 0.166667 0.25 0.266667 -0.083333
        RJ 0.333333 0.5  0.28     -0.166667
        SP 0.333333 0.25 0.386667 0.083333"""
    assert_rows_equal(sellers.geo_state(orders, pareto_df), table(expected))


def test_rfm_customers_does_not_require_predictions(orders):
    customers = value.rfm_customers(
        rfm.rfm_score(rfm.rfm(orders)), features.churn_snapshot(orders)
    )
    expected = "A 63.333333 -; B 200 -; C 0 -; D - -; E 25 -"
    assert_rows_equal(
        customers.select("cust_uid", "aov", "churn_prob"), table(expected)
    )
