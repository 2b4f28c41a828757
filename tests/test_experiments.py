"""Tests for campaign experiment design and measurement, using hand-computed examples."""

import math
from decimal import Decimal

import pytest

from holdfast.errors import BadDataError
from holdfast.frames import create_small_dataframe
from holdfast.operators import experiments
from holdfast.plans import campaigns, campaigns_sql
from tests import samples
from tests.compare import assert_rows_equal, connect
from tests.samples import contact, order

SENT = "2019-01-01 12:00"
LAST_MOMENT = "2019-04-01 12:00"
TOO_LATE = "2019-04-01 12:00:00.000001"


def test_assign_arms_splits_each_matched_pair_across_arms(spark):
    scores = create_small_dataframe(
        spark,
        [(f"c{n}", n / 10) for n in range(9)],
        "cust_uid string, churn_prob double",
    )
    arms = experiments.assign_arms(scores, 0.5).orderBy("priority").collect()
    assert [row.cust_uid for row in arms] == ["c8", "c7", "c6", "c5", "c4"]
    assert (
        {arms[0].arm, arms[1].arm}
        == {arms[2].arm, arms[3].arm}
        == {"treated", "control"}
    )


def test_readout_uses_first_contact_and_90_day_conversion_window(spark, tmp_path):
    source = samples.write_source(
        tmp_path,
        campaign_contacts=[
            *[contact(1, "A", SENT, "0.1")] * 2,
            contact(2, "A", SENT, 0),
            contact(3, "B", SENT, "0.1"),
            contact(4, "B", "2019-02-01", "0.1"),
            contact(5, "C", SENT, 0),
            contact(6, "D", None, 0),
            contact(7, "A", SENT, "0.5", "no controls"),
        ],
        campaign_orders=[
            order("o1", "A", LAST_MOMENT, 10),
            order("o2", "B", TOO_LATE, 20),
            order("o3", "C", SENT, 30),
        ],
    )
    margin = 1.959964 * math.sqrt(0.25 / 2)
    assert_rows_equal(
        campaigns.campaign_experiment_readout(spark, source),
        [
            (
                "spring",
                "treated",
                Decimal("0.1"),
                2,
                1,
                0.5,
                5.0,
                0.5,
                0.5 - margin,
                0.5 + margin,
            ),
            ("spring", "control", 0, 1, 0, 0.0, 0.0, None, None, None),
            (
                "no controls",
                "treated",
                Decimal("0.5"),
                1,
                1,
                1.0,
                10.0,
                None,
                None,
                None,
            ),
        ],
    )


def test_attributes_order_to_latest_strictly_earlier_offer(spark, tmp_path):
    source = samples.write_source(
        tmp_path,
        campaign_contacts=[
            contact(9, "A", "2019-01-01", "0.1"),
            contact(1, "A", SENT, "0.1"),
            *[contact(2, "A", SENT, "0.05")] * 2,
            contact(3, "A", "2019-02-01", 0),
        ],
        campaign_orders=[
            order("same moment", "A", SENT),
            *[order("last moment", "A", LAST_MOMENT, "-0.00001")] * 2,
            order("too late", "A", TOO_LATE, 1),
            order("nobody", None, LAST_MOMENT, 1),
        ],
    )
    assert_rows_equal(
        campaigns.campaign_order_attribution(spark, source).select(
            "order_id", "contact_id", "days_since_offer", "discount_cost"
        ),
        [
            ("same moment", 9, 0.5, 0),
            *[("last moment", 2, 90.0, Decimal("-0.000001"))] * 2,
            ("too late", None, None, None),
            ("nobody", None, None, None),
        ],
    )


def test_uplift_model_ranks_held_out_controls(spark, medium_source, warehouse):
    predictions = campaigns.campaign_uplift_model(
        spark, medium_source, warehouse=warehouse.root
    ).toPandas()
    assert predictions[["p0", "p1"]].stack().between(0, 1).all()
    assert (predictions.groupby("cust_uid").p0.agg(["size", "nunique"]) == [3, 1]).all(
        axis=None
    )
    with connect(medium_source) as conn:
        members = conn.sql(campaigns_sql.EXPERIMENT_MEMBERS).df()
    controls = members.query("experiment == 'midyear_winback' and arm == 'control'")
    scored = controls.merge(predictions.query("discount == 0.1"), on="cust_uid")
    neg_scores, pos_scores = (
        group.to_numpy() for _, group in scored.groupby("came_back").p0
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.78
    low_discount, _, high_discount = warehouse.latest_report("campaign_uplift")["lifts"]
    assert 0 < low_discount["predicted_lift"] < high_discount["predicted_lift"]
    assert high_discount["predicted_lift"] == pytest.approx(
        high_discount["measured_lift"], abs=0.05
    )


def test_uplift_model_requires_both_arms(spark, tmp_path):
    source = samples.write_source(
        tmp_path,
        features_orders=[order("o1", "A", "2018-01-01")],
        campaign_contacts=[
            contact(1, "A", SENT, "0.1"),
            contact(2, "A", SENT, 0, "midyear_winback"),
        ],
    )
    with pytest.raises(BadDataError, match="treated and control"):
        campaigns.campaign_uplift_model(spark, source)
