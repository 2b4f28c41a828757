"""Tests for multi-stage jobs: restarts, reruns and the resulting warehouse state."""

import math
from datetime import date

import pytest

from holdfast.errors import BadDataError, MissingInputError
from holdfast.operators import sellers
from holdfast.plans import (
    analysis,
    campaigns,
    end_to_end,
    exports,
    incremental,
    ingestion,
    marts,
    marts_sql,
    modelling,
    refresh_sql,
    staging,
)
from holdfast.plans.publishing import MARTS, publish_mart
from holdfast.plans.refresh import refresh_all_marts, start_refresh
from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import change, order


def test_failed_refresh_keeps_previous_data_and_resumes(
    spark, odd_source, warehouse, monkeypatch
):
    refresh_all_marts(spark, odd_source, warehouse=warehouse.root)

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sellers, "geo_state", raise_connection_error)
        refresh_all_marts(spark, odd_source, warehouse=warehouse.root)
    assert_matches_sql(spark.table("mart.geo_state"), marts_sql.GEO_STATE, odd_source)

    resumed_refresh = start_refresh(warehouse, odd_source)
    assert resumed_refresh.build() == ["geo_state"]
    assert_matches_sql(resumed_refresh.finish(), refresh_sql.MART_SUMMARY, odd_source)
    assert_matches_sql(
        spark.table("mart.churn_features"), marts_sql.CHURN_FEATURES, odd_source
    )
    assert {warehouse.mart(name).version_number() for name in MARTS} == {2}
    assert (
        len(spark.sql("SHOW VIEWS IN staging").filter("NOT isTemporary").collect()) == 5
    )


def test_changed_input_or_settings_trigger_rebuild(warehouse, tmp_path):
    source = samples.write_source(
        tmp_path / "source", features_orders=[order("o1", "A", "2018-01-01", 5)]
    )

    def build_rfm(**settings):
        return start_refresh(
            warehouse, source, extracts=["features_orders"], **settings
        ).build(["rfm"])

    assert (build_rfm(), build_rfm()) == (["rfm"], [])
    samples.write_source(
        tmp_path / "source", features_orders=[order("o1", "A", "2018-01-01", 6)]
    )
    assert build_rfm() == ["rfm"]
    assert build_rfm(ref_date="2018-01-31") == ["rfm"]
    assert_rows_equal(warehouse.mart("rfm").read(), [("A", 30, 1, 6)])


def test_refresh_registers_views_for_tables_from_earlier_session(
    spark, odd_source, warehouse
):
    items = samples.raw(spark, "order_items_clean", [samples.item("o1", "s1", 5)])
    warehouse.raw("order_items_clean").replace(items)
    spark.sql("DROP VIEW raw.order_items_clean")
    start_refresh(warehouse, odd_source, extracts=["features_orders"])
    assert_rows_equal(spark.table("staging.order_items").select("seller_id"), [("s1",)])


def test_reports_excluded_row_counts(spark, warehouse, tmp_path):
    rows = [
        order("o", cust_uid, order_ts)
        for cust_uid in ("A", None)
        for order_ts in ("2018-01-01", None, None)
    ]
    source = samples.write_source(tmp_path / "source", features_orders=rows)
    marts.clv_proxy(spark, source, warehouse=warehouse.root)
    expected = {"order_rows_left_out": 5, "null_cust_uid": 3, "null_order_ts": 4}
    assert warehouse.latest_report("clv_proxy") == expected


def test_backfill_builds_only_missing_dates(spark, odd_source, warehouse):
    def backfill(**settings):
        return marts.churn_snapshot_backfill(
            spark, odd_source, warehouse=warehouse.root, **settings
        )

    initial_files = set(backfill(count=2).inputFiles())
    full_history = backfill()
    assert initial_files < set(full_history.inputFiles())
    backfill(count=1, rebuild=True)
    rebuilt_history = spark.table("mart.churn_snapshot_history")
    assert (
        set()
        < set(full_history.inputFiles()) - set(rebuilt_history.inputFiles())
        < initial_files
    )
    assert_matches_sql(rebuilt_history, marts_sql.SNAPSHOT_HISTORY, odd_source)


def test_exports_raise_on_missing_mart_or_column(spark, warehouse):
    with pytest.raises(MissingInputError, match="has not been built"):
        exports.export_model_marts(warehouse)
    with pytest.raises(MissingInputError, match="clv_90d"):
        exports.CLV_PROXY.write(
            warehouse, spark.sql("SELECT 'A' cust_uid, current_date as_of_date")
        )


def test_retention_run_values_campaigns_from_exported_predictions(
    spark, odd_source, warehouse
):
    policies = end_to_end.retention_full_run(
        spark, odd_source, warehouse=warehouse.root
    ).collect()
    holdout_count = math.ceil(0.3 * warehouse.mart("churn_snapshot").read().count())
    assert len(policies) == 12
    assert all(
        policy.n_target == math.ceil(policy.target_pct * holdout_count)
        for policy in policies
    )
    policies_from_csv = campaigns.value_campaigns_from_csv(
        spark,
        warehouse.output_path("churn_predictions_snapshot.csv"),
        snapshot_path=warehouse.output_path(exports.CHURN_SNAPSHOT.path),
    )
    assert_rows_equal(policies_from_csv, policies)
    customers_df = spark.read.csv(
        warehouse.output_path(exports.RFM_CUSTOMERS.path),
        header=True,
        multiLine=True,
        escape='"',
    )
    assert customers_df.filter("churn_prob IS NOT NULL").count() == holdout_count
    assert_rows_equal(
        end_to_end.retention_full_run(spark, odd_source, warehouse=warehouse.root),
        policies,
    )


def test_training_on_exported_snapshot_gives_same_predictions(
    spark, odd_source, warehouse
):
    exports.CHURN_SNAPSHOT.write(warehouse, marts.churn_snapshot(spark, odd_source))
    export_path = warehouse.output_path(exports.CHURN_SNAPSHOT.path)
    predictions_from_csv = modelling.train_churn_from_csv(spark, export_path)
    predictions_from_orders = modelling.train_churn_snapshot(spark, odd_source)
    expected = dict(predictions_from_orders.select("cust_uid", "churn_prob").collect())
    assert dict(
        predictions_from_csv.select("cust_uid", "churn_prob").collect()
    ) == pytest.approx(expected)


def test_upserts_persist_across_jobs_until_explicit_reload(spark, warehouse, tmp_path):
    change_feed = [change(1, "2018-02-01", order("o2", "B", "2018-01-11", 7))]
    source, root = tmp_path / "source", warehouse.root
    samples.write_source(
        source,
        features_orders=[order("o1", "A", "2018-01-01", 5)],
        order_changes=change_feed,
    )
    incremental.orders_upsert(spark, source, warehouse=root)
    assert staging.stage_orders(spark, source, warehouse=root).count() == 2
    assert marts.daily_revenue(spark, source, warehouse=root).count() == 2
    refresh_all_marts(
        spark, source, warehouse=root, ref_date="2018-01-31", scoring="equal_groups"
    )
    versions = [warehouse.mart(name).version_number() for name in MARTS]
    export_summary = exports.export_published_marts(spark, root).filter(
        "file_name = 'rfm_scored.csv'"
    )
    assert_rows_equal(
        export_summary.select("row_count", "recency_total", "score_total"), [(2, 50, 9)]
    )
    assert [warehouse.mart(name).version_number() for name in MARTS] == versions

    samples.write_source(source, features_orders=[order("o9", "Z", "2018-03-01")])
    with pytest.raises(BadDataError, match="merged changes"):
        staging.stage_orders(spark, source, warehouse=root)
    ingestion.reload_extracts(spark, source, warehouse=root)
    assert_rows_equal(
        staging.stage_orders(spark, source, warehouse=root).select("order_id"),
        [("o9",)],
    )


def test_new_session_queries_only_tables_published_to_its_warehouse(
    spark, warehouse, tmp_path
):
    source = samples.write_source(
        tmp_path / "source", features_orders=[order("o1", "A", "2018-01-01", 5)]
    )
    staging.stage_orders(spark, source, warehouse=warehouse.root)
    marts.rfm(spark, source, warehouse=warehouse.root)
    marts.daily_revenue(spark, source)
    for name in ("staging.orders", "raw.features_orders", "mart.rfm"):
        spark.sql(f"DROP VIEW {name}")

    def run_query(sql, root=warehouse.root):
        return analysis.query_warehouse(spark.newSession(), root, sql=sql)

    assert_rows_equal(
        run_query(
            "SELECT order_id, monetary FROM staging.orders NATURAL JOIN mart.rfm"
        ),
        [("o1", 5)],
    )
    for missing_table in ("mart.daily_revenue", "mart.nothing"):
        with pytest.raises(MissingInputError, match=missing_table):
            run_query(f"SELECT * FROM {missing_table}")
    with pytest.raises(MissingInputError, match="no warehouse"):
        run_query("SELECT 1", str(tmp_path / "absent"))
    for job in (marts.churn_features_from_marts, marts.geo_state_from_marts):
        with pytest.raises(MissingInputError, match="has not been built"):
            job(spark, warehouse.root)


def test_backfill_handles_late_arriving_orders_and_single_date_rebuild(
    spark, warehouse, tmp_path
):
    initial_orders = [order("o1", "A", "2018-01-01"), order("o2", "Z", "2018-06-30")]
    late_orders = [order("o3", "A", "2018-05-01"), order("o4", "B", "2018-02-01")]

    def backfill(rows, **settings):
        source = samples.write_source(tmp_path / "source", features_orders=rows)
        history = marts.churn_snapshot_backfill(
            spark, source, warehouse=warehouse.root, **settings
        )
        return history.select("cust_uid", "churn_90d")

    assert_rows_equal(backfill(initial_orders, count=1), [("A", 1)])
    assert_rows_equal(
        backfill(initial_orders + late_orders, count=1), [("A", 0), ("B", 1)]
    )
    assert_rows_equal(
        backfill(initial_orders + late_orders, only_date="2018-01-15"), [("A", 1)]
    )
    assert warehouse.mart("churn_snapshot_history").read().count() == 3


@pytest.mark.parametrize("job", [marts.churn_snapshot, marts.churn_snapshot_backfill])
def test_snapshot_excludes_large_amounts_after_snapshot_date(spark, tmp_path, job):
    future_orders = [
        order("o2", "A", "2018-06-30", 9 * 10**11, review_score=9 * 10**11)
    ] * 12
    source = samples.write_source(
        tmp_path, features_orders=[order("o1", "A", "2018-04-01", 5), *future_orders]
    )
    assert_rows_equal(job(spark, source).select("churn_90d", "monetary"), [(0, 5)])


@pytest.mark.parametrize(
    "second", [("A", date(2018, 1, 1)), ("A", None)], ids=["repeated", "null"]
)
def test_sorted_mart_with_null_or_duplicate_key_is_not_published(
    spark, warehouse, second
):
    df = spark.createDataFrame(
        [("A", date(2018, 1, 1)), second], "cust_uid string, as_of_date date"
    )
    with pytest.raises(BadDataError, match="null or repeated keys"):
        publish_mart(warehouse, "clv_proxy", df)
    assert not warehouse.mart("clv_proxy").exists()
