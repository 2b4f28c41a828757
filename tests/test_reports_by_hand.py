"""Tests for reports on small boundary-case datasets, with hand-computed expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from holdfast.plans import campaigns, customers, evaluation, modelling, quality, sales
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import item, order

JANUARY, APRIL, JUNE = (date(2018, month, 1) for month in (1, 4, 6))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write orders and churn scores for five customers.

    April 1 is 90 days after January 1 and 90 days before the latest order date.
    A repurchases after exactly 90 days and B after 91. C and D never repurchase, and E first
    orders on the latest date. Of the customers known on April 1, only B orders again.
    """
    on_time = {"delivered": "2018-01-05", "promised": "2018-01-05"}
    scores = [
        ("A", 0.9),
        ("A", 0.1),
        ("B", 0.5),
        ("C", 0.5),
        ("D", 0.2),
        ("D", math.nan),
        (None, 1.0),
    ]
    return samples.write_source(
        tmp_path_factory.mktemp("shop"),
        features_orders=[
            order("a1", "A", "2018-01-01", 10, **on_time, cust_state="RJ"),
            order("a2", "A", "2018-04-01", 30, cust_state="SP"),
            order("b1", "B", "2018-01-01", 20, **on_time),
            order("b2", "B", "2018-04-02", 50, cust_state="SP"),
            order("c1", "C", "2018-01-01", None, **on_time),
            order("d1", "D", "2018-04-01", 8, cust_state="SP"),
            order("e1", "E", "2018-06-30", 100, cust_state="SP"),
        ],
        campaign_scores=[
            {"cust_uid": cust_uid, "churn_prob": score} for cust_uid, score in scores
        ],
    )


def test_score_at_threshold_predicts_churn(spark, shop):
    assert_rows_equal(
        evaluation.confusion_matrix(spark, shop),
        [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    )


def test_classification_report(spark, shop):
    metrics = [
        ("0", 0.0, 1),
        ("1", 2 / 3, 3),
        ("macro avg", 1 / 3, 4),
        ("weighted avg", 0.5, 4),
        ("accuracy", 0.5, 4),
    ]
    expected = [
        (label, value, value, value, support) for label, value, support in metrics
    ]
    assert_rows_equal(evaluation.classification_report(spark, shop), expected)


def test_tied_scores_share_one_threshold(spark, shop):
    expected = [
        (0.9, 1, 0, 1.0, 1 / 3, 0.0),
        (0.5, 2, 1, 2 / 3, 2 / 3, 1.0),
        (0.2, 3, 1, 0.75, 1.0, 1.0),
    ]
    assert_rows_equal(evaluation.score_threshold_curve(spark, shop), expected)


def test_deciles_break_ties_by_customer_id(spark, shop):
    expected = [
        (1, 1, 1, 0.9, 1.0, 4 / 3, 1 / 3),
        (2, 1, 0, 0.5, 0.0, 0.0, 1 / 3),
        (3, 1, 1, 0.5, 1.0, 4 / 3, 2 / 3),
        (4, 1, 1, 0.2, 1.0, 4 / 3, 1.0),
    ]
    assert_rows_equal(evaluation.score_decile_lift(spark, shop), expected)


def test_feature_drift_computes_psi_over_baseline_bins(spark, shop):
    drift = modelling.feature_drift(spark, shop).filter(
        "feature IN ('frequency', 'pay_share_card')"
    )
    expected_psi = (0.6 - 0.75) * math.log(0.6 / 0.75) + (0.4 - 0.25) * math.log(
        0.4 / 0.25
    )
    assert_rows_equal(
        drift,
        [("frequency", 1.25, 1.4, expected_psi), ("pay_share_card", 0.0, 0.0, 0.0)],
    )


def test_cohort_retention(spark, shop):
    expected = [
        (JANUARY, 0, 3, 3, 1.0, 30, 10.0),
        (JANUARY, 3, 3, 2, 2 / 3, 80, 110 / 3),
        (APRIL, 0, 1, 1, 1.0, 8, 8.0),
        (JUNE, 0, 1, 1, 1.0, 100, 100.0),
    ]
    assert_rows_equal(customers.cohort_retention(spark, shop), expected)


def test_90_day_gap_is_retention_and_91_day_gap_is_win_back(spark, shop):
    expected = [(JANUARY, 3, 0, 0, 0), (APRIL, 1, 1, 1, 2), (JUNE, 1, 0, 0, 2)]
    assert_rows_equal(customers.customer_lifecycle_monthly(spark, shop), expected)


def test_repurchase_survival_curve(spark, shop):
    expected = [
        (1, 90, 3, 1, 0, 2 / 3),
        (1, 91, 2, 1, 0, 1 / 3),
        (1, 180, 1, 0, 1, 1 / 3),
        (0, 0, 2, 0, 1, 1.0),
        (0, 90, 1, 0, 1, 1.0),
    ]
    assert_rows_equal(customers.repurchase_survival_curve(spark, shop), expected)


def test_customer_leaves_n_day_active_window_after_n_days(spark, shop):
    counts_by_day = {
        str(row.d): row[1:]
        for row in customers.active_customers_daily(spark, shop).collect()
    }
    assert len(counts_by_day) == 181
    assert (counts_by_day["2018-01-30"], counts_by_day["2018-01-31"]) == (
        (3, 3, 3, 3, 0),
        (0, 3, 3, 3, 0),
    )
    assert (counts_by_day["2018-03-31"], counts_by_day["2018-04-01"]) == (
        (0, 0, 3, 3, 0),
        (2, 2, 2, 4, 2),
    )
    assert counts_by_day["2018-06-30"] == (1, 1, 2, 5, 3)


def test_rfm_migration_ranks_each_date_independently(spark, shop):
    expected = [
        (3 + 4 + 4, 1 + 3 + 2, 1, 1.0, 0),
        (1 + 1 + 3, 3 + 3 + 3, 1, 1.0, 50),
        (1 + 1 + 1, 1 + 1 + 1, 1, 1.0, 0),
        (3 + 1 + 2, 1 + 1 + 1, 1, 1.0, 0),
        (None, 4 + 1 + 4, 1, 1.0, 100),
    ]
    assert_rows_equal(customers.rfm_migration(spark, shop), expected)


def test_revenue_at_risk_is_attributed_to_latest_customer_state(spark, shop):
    assert_rows_equal(
        customers.revenue_at_risk(spark, shop),
        [("SP", 4, 3, 150, 25.0), ("UNK", 1, 1, 0, 0.0)],
    )


def test_best_offers_include_only_profitable_offers(spark, shop):
    # For A, p0 is 0.1 and the order value is 20, so the expected gain from a 5% discount
    # is 0.1225 * 20 * 0.2 - 0.5 = -0.01.
    assert campaigns.campaign_best_offers(spark, shop).isEmpty()
    high_margin_campaign = campaigns.Campaign(margin=0.5)
    expected = [("A", 1, 0.9, 0.1, 0.145 * 20 * 0.4 - 1, 0.29, 0.29)]
    assert_rows_equal(
        campaigns.campaign_best_offers(spark, shop, campaign=high_margin_campaign),
        expected,
    )


def test_cube_distinguishes_subtotals_from_null_dimensions(spark, shop):
    cube = sales.revenue_by_all_dimensions(spark, shop).drop("month", "payment_type")
    state_rows = [(5, "SP", 4, 4, 188), (5, "RJ", 1, 1, 10), (5, None, 2, 2, 20)]
    assert_rows_equal(
        cube.filter("level >= 5"),
        [*state_rows, (6, None, 7, 5, 218), (7, None, 7, 5, 218)],
    )


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Write a duplicated order whose totals differ from its line items by one cent or just over."""
    totals = {
        "merchandise_total": "9.01",
        "freight_total": "1.010001",
        "review_score": "4.5",
    }
    payments = [
        ("o1", "Boleto", 4, 2),
        ("o1", "boleto", 7, None),
        ("O1", "BOLETO", None, 1),
    ]
    return samples.write_source(
        tmp_path_factory.mktemp("ledger"),
        features_orders=[
            *[order("o1", "A", "2018-01-09", **totals)] * 2,
            order(None, "B", None),
            order("", "B", None),
        ],
        order_items_clean=[
            item("o1", "s2", 4, None, "p1"),
            item("o1", "s1", 3, 1, "p1"),
            item("o1", "s3", 2, 0, "p9"),
            item("o1", "s4", 0, 0),
            item("o7", "s1", 10, None, "p1"),
        ],
        products_clean=[
            {"product_id": "p1", "product_category_name": name}
            for name in ("toys", "Toys", None)
        ],
        order_reviews_dedup=[
            {"order_id": "o1", "review_score": score} for score in (4, 5)
        ],
        payments_order_agg=[
            dict(
                zip(
                    ("order_id", "main_payment_type", "pay_total", "n_payment_methods"),
                    row,
                )
            )
            for row in payments
        ],
    )


def test_reports_null_and_duplicate_keys(spark, ledger):
    expected = [
        ("features_orders", "o1", 2, 1),
        ("features_orders", None, 1, 1),
        ("products_clean", "p1", 3, 3),
        ("order_reviews_dedup", "o1", 2, 2),
        ("payments_order_agg", "o1", 2, 2),
    ]
    assert_rows_equal(quality.key_violations(spark, ledger), expected)


def test_reports_orphan_references(spark, ledger):
    expected = [
        ("item_without_order", "o7", 1),
        ("item_without_product", "p9", 1),
        ("payment_without_order", "O1", 1),
        ("order_without_item", "", 1),
        ("order_without_payment", "", 1),
    ]
    assert_rows_equal(quality.orphan_references(spark, ledger), expected)


def test_reconciliation_tolerates_one_cent_difference(spark, ledger):
    expected = [
        ("o1", "freight_total", Decimal("1.010001"), 1, Decimal("0.010001")),
        ("o1", "pay_total", None, 11, None),
    ]
    assert_rows_equal(quality.order_reconciliation(spark, ledger), expected)


def test_category_performance(spark, ledger):
    expected = [("Toys", 3, 2, 2, 18, 0.9, 4.5), (None, 2, 1, 2, 2, 0.1, 4.5)]
    assert_rows_equal(sales.category_performance(spark, ledger), expected)


def test_seller_concentration_80_percent_threshold_is_inclusive(spark, ledger):
    assert_rows_equal(
        sales.state_seller_concentration(spark, ledger),
        [(JANUARY, "UNK", 3, 20, "s1", 2, 0.36)],
    )


def test_payment_installment_profile(spark, ledger):
    assert_rows_equal(
        sales.payment_installment_profile(spark, ledger),
        [("boleto", None, 3, 11, 5.5, 1 / 3)],
    )
