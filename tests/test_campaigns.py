"""Tests for campaign targeting and valuation on small synthetic audiences."""

import math

import pytest

from holdfast.errors import MissingInputError
from holdfast.frames import create_small_dataframe
from holdfast.operators import campaigns
from holdfast.operators.campaigns import Campaign
from holdfast.plans.campaigns import POLICIES_EXPORT, value_campaigns_from_csv
from tests.compare import assert_rows_equal, to_local_path


def build_audience(spark, rows):
    df = create_small_dataframe(
        spark, rows, "cust_uid string, churn_prob double, avg_order_value double"
    )
    return campaigns.build_campaign_audience(df, df)


def test_computes_policy_metrics(spark):
    customers = build_audience(
        spark, [("A", 0.9, 100), ("B", 0.8, 200), ("C", 0.5, None), ("E", 0.2, 50)]
    )
    policies = campaigns.evaluate_policies(customers, Campaign((0.5, 0.6), (0, 0.1)))
    metrics = sorted(
        policies.drop("delta_profit_ci_lo", "delta_profit_ci_hi").collect()
    )
    expected = [
        (0.5, 0.0, 2, 150, 0.15, 0.15, 0, 0, 30.207615, None),
        (0.5, 0.1, 2, 150, 0.15, 0.1925, 0.0425, -3.125, 25.461822, -0.5),
        (0.6, 0.0, 3, 100, 0.266667, 0.266667, 0, 0, 30.207615, None),
        (0.6, 0.1, 3, 100, 0.266667, 0.303333, 0.036667, -3.125, 25.461822, -0.5),
    ]
    assert list(map(tuple, metrics)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_probability_is_capped_at_one_for_strong_response(spark):
    campaign = Campaign((1,), (0.5,), response=10)
    policy = campaigns.evaluate_policies(
        build_audience(spark, [("A", 0.75, 100)]), campaign
    ).first()
    assert (policy.avg_p1, policy.delta_profit_expectation) == pytest.approx(
        (1, -25 - 6.25)
    )


def test_fallback_aov_applies_only_to_segments_without_order_values(spark):
    customers = build_audience(
        spark, [("A", 1.0, None), ("B", 0.5, 40), ("C", math.nan, 5)]
    )
    campaign = Campaign((0.3, 0.6, 1), (0.1,))
    segments = campaigns.fill_segment_aov(
        campaigns.target_top_fraction(customers, campaign)
    )
    assert_rows_equal(
        segments.filter("cust_uid != 'B'").select(
            "target_pct", "cust_uid", "p0", "aov"
        ),
        [
            (0.3, "A", 1e-6, 100.0),
            (0.6, "A", 1e-6, 0.0),
            (1.0, "A", 1e-6, 0.0),
            (1.0, "C", None, 5.0),
        ],
    )
    policies = campaigns.evaluate_policies(customers, campaign)
    assert_rows_equal(
        policies.selectExpr("n_target", "avg_aov", "isnull(delta_profit_expectation)"),
        [(1, 100.0, False), (2, 20.0, False), (3, 15.0, True)],
    )


def test_segment_sizes_are_computed_in_floating_point(spark):
    customers = build_audience(spark, [(f"{n:03d}", 0.5, 1) for n in range(100)])
    targeted = campaigns.target_top_fraction(customers, Campaign(fractions=(0.07,)))
    assert_rows_equal(targeted.select("cust_uid"), [(f"{n:03d}",) for n in range(8)])


@pytest.mark.parametrize(
    "settings",
    [
        {"fractions": (0,)},
        {"fractions": (1.01,)},
        {"fractions": ()},
        {"fractions": (0.1, 0.1)},
        {"discounts": (math.nan,)},
        {"margin": -0.1},
        {"response": math.inf},
    ],
    ids=str,
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Campaign(**settings)


def test_rejects_scores_missing_a_required_column(spark):
    with pytest.raises(MissingInputError, match="churn_prob"):
        campaigns.build_campaign_audience(
            create_small_dataframe(spark, [], "cust_uid string")
        )


def test_policies_from_csv_are_exported_by_descending_profit(
    spark, tmp_path, warehouse
):
    (tmp_path / "scores.csv").write_text(
        "churn_prob,cust_uid\n0.99,007\n0.2,007\nNaN,7\n0.1,7\n"
    )
    (tmp_path / "snapshot.csv").write_text("cust_uid,r,avg_order_value\n007,5,80\n")
    policies = value_campaigns_from_csv(
        spark,
        str(tmp_path / "scores.csv"),
        snapshot_path=str(tmp_path / "snapshot.csv"),
        warehouse=warehouse.root,
    )
    assert_rows_equal(policies.groupBy("n_target", "avg_aov").count(), [(1, 80.0, 12)])
    [part_file] = to_local_path(warehouse.output_path(POLICIES_EXPORT)).glob("part-*")
    header, *rows = (line.split(",") for line in part_file.read_text().splitlines())
    profits = [float(row[header.index("delta_profit_expectation")]) for row in rows]
    assert profits == sorted(profits, reverse=True)
    best_policies = warehouse.latest_report("best_policies")["policies"]
    assert [policy["delta_profit_expectation"] for policy in best_policies] == profits[
        :5
    ]
