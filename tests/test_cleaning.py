"""Tests for extract cleaning. All dirty rows are synthetic."""

from collections import Counter

import pytest

from holdfast.operators import cleaning
from holdfast.plans import quality
from holdfast.schemas import RAW_TABLES
from tests import samples
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import item, order

DAY = "2018-01-10"


def test_orders_are_normalised_repaired_and_deduplicated_by_id(spark):
    rows = [
        order(
            " O1",
            "Ab ",
            DAY,
            5,
            delivered="2018-01-09",
            cust_state=" sp",
            review_score=10,
        ),
        order("o2", "c", DAY, 7),
        order("O2", "c", DAY, 7),
        order("o2", "c", DAY),
        order("o3", " ", DAY, 1),
        order("o4", "c", None, 1),
        order("o5", "c", DAY, -1),
        order(None, None, None),
    ]
    clean, rejected = cleaning.clean_extract(
        samples.raw(spark, "features_orders", rows), cleaning.ORDER_RULES
    )
    expected = [order("o1", "ab", DAY, 5, cust_state="SP"), order("o2", "c", DAY, 7)]
    assert_rows_equal(
        clean, collect_rows(samples.raw(spark, "features_orders", expected))
    )
    assert_rows_equal(
        rejected.select("order_id", "reason", "copies"),
        [
            ("o2", "repeated_row", 1),
            ("o2", "conflicting_version", 1),
            ("o3", "missing_customer", 1),
            ("o4", "missing_purchase_time", 1),
            ("o5", "negative_amount", 1),
            (None, "missing_order_id", 1),
        ],
    )


def test_keeps_identical_items_and_rejects_orphans(spark):
    parent = samples.raw(spark, "features_orders", [order("o1", "a", DAY)])
    rows = [item("O1", "s", 5, product_id="p")] * 2 + [
        item("o2", "s", 5, product_id="p")
    ]
    raw = samples.raw(spark, "order_items_clean", rows)
    clean, rejected = cleaning.clean_extract(raw, cleaning.ITEM_RULES, parent)
    assert_rows_equal(clean, [("o1", "p", "s", 5, 0)] * 2)
    assert_rows_equal(rejected.select("order_id", "reason"), [("o2", "unknown_order")])


def test_normalises_categories_and_derives_volume_from_dimensions(spark):
    dimensions = {"product_length_cm": 2, "product_height_cm": 3, "product_width_cm": 4}
    rows = [
        {
            "product_id": "a",
            "product_category_name": "Cafe\u0301 ",
            "product_volume_cm3": 1,
            **dimensions,
        },
        {"product_id": "b", "product_category_name": "café", "product_weight_g": 0},
    ]
    clean, _ = cleaning.clean_extract(
        samples.raw(spark, "products_clean", rows), cleaning.PRODUCT_RULES
    )
    actual = clean.select(
        "product_category_name", "product_weight_g", "product_volume_cm3"
    )
    assert_rows_equal(actual, [("café", None, 24), ("café", None, None)])


@pytest.mark.parametrize("source", ["odd_source", "empty_source"])
def test_row_counts_reconcile_and_clean_tables_satisfy_rules(
    spark, request, source, warehouse
):
    source = request.getfixturevalue(source)
    row_counts = Counter()
    outcomes = quality.clean_and_normalize_extracts(
        spark, source, warehouse=warehouse.root
    )
    for table, _, rows in outcomes.collect():
        row_counts[table] += rows
    clean_tables = {name: warehouse.table("clean", name).read() for name in RAW_TABLES}
    for rules in cleaning.RULES:
        rows = clean_tables[rules.table]
        assert (
            row_counts[rules.table]
            == spark.read.parquet(f"{source}/{rules.table}.parquet").count()
        )
        assert rows.filter(" OR ".join(rules.faults.values())).isEmpty()
        if rules.key:
            assert rows.select(rules.key).distinct().count() == rows.count()
        if rules.parent:
            assert rows.join(
                clean_tables[rules.parent], "order_id", "left_anti"
            ).isEmpty()


def test_failing_orders_are_quarantined_with_violations_and_only_log_a_warning(
    spark, tmp_path, warehouse, caplog
):
    rows = [
        order("o1", "a", DAY, 1, cust_state="SP"),
        order("o2", None, DAY, -1, cust_state=""),
    ]
    source = samples.write_source(tmp_path / "source", features_orders=rows)
    quality.order_quality_checks(spark, source, warehouse=warehouse.root)
    quarantined = warehouse.table("quarantine", "failing_orders").read()
    assert_rows_equal(
        quarantined.select("order_id", "broken_rules"),
        [("o2", ["null_cust_uid", "negative_gmv"])],
    )
    assert "1 of 2 order rows break a rule" in caplog.text
