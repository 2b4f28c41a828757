"""Tests for the staging projections, both as functions and as published views."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from holdfast.errors import MissingInputError
from holdfast.frames import create_small_dataframe
from holdfast.operators import staging
from holdfast.plans import staging as jobs
from tests import samples
from tests.compare import assert_rows_equal, collect_rows


def make_string_table(spark, view, rows):
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in view.inputs.names)
    )


def test_empty_or_null_string_amounts_default_to_zero(spark):
    raw_df = make_string_table(
        spark,
        staging.ORDER_ITEMS,
        [("o", "", "s", "", "1.5"), ("o", "p", "s", "2", None)],
    )
    expected = [("o", "", "s", 0, Decimal("1.5")), ("o", "p", "s", 2, 0)]
    assert_rows_equal(staging.stage_order_items(raw_df), expected)


def test_string_scores_are_not_double_rounded(spark):
    raw_df = make_string_table(
        spark, staging.REVIEWS, [("a", "4.125"), ("b", "4.1249996"), ("c", "")]
    )
    expected = [("a", Decimal("4.13")), ("b", Decimal("4.12")), ("c", None)]
    assert_rows_equal(staging.stage_reviews(raw_df), expected)


def test_review_score_overflow_raises(spark):
    raw_df = samples.raw(spark, "order_reviews_dedup", [{"review_score": 10**9}])
    with pytest.raises(PySparkException):
        staging.stage_reviews(raw_df).collect()


def test_flags_heavy_bulky_products_by_weight_or_volume(spark):
    cases = {
        ("5000", "", "", ""): 1,
        ("", "50", "30", "30"): 1,
        ("4999", "50", "30", ""): 0,
        ("1", "45000", "1.000001", "0.999999"): 0,
        ("1", "999999999999", "999999999999", "999999999999"): 1,
    }
    rows = [(str(flag), None, *measurements) for measurements, flag in cases.items()]
    flagged_df = staging.flag_heavy_bulky(
        make_string_table(spark, staging.measured_products_view(), rows)
    )
    assert [row.heavy_bulky_flag for row in flagged_df.collect()] == list(
        cases.values()
    )


@pytest.mark.parametrize("view", staging.VIEWS, ids=lambda view: view.name)
def test_missing_column_error_names_the_column(spark, view):
    missing_column = view.inputs.names[-1]
    with pytest.raises(MissingInputError, match=missing_column):
        view.apply(samples.raw(spark, view.source, []).drop(missing_column))


def test_missing_extract_error_names_the_extract(spark, tmp_path):
    with pytest.raises(MissingInputError, match="features_orders"):
        jobs.stage_orders(spark, str(tmp_path))


def test_publishing_replaces_existing_view(spark, odd_source):
    for job in (jobs.stage_products, jobs.flag_heavy_bulky):
        staged_df = job(spark, odd_source)
        assert spark.table("staging.products").dtypes == staged_df.dtypes
        assert_rows_equal(spark.table("staging.products"), collect_rows(staged_df))
