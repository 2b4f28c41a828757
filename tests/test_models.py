"""Tests for model preparation, fitting and validation, using a reference solver and holdout metrics."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.errors import MissingInputError, NotConvergedError
from holdfast.ml import churn_model, diagnostics, forecasts, validation
from holdfast.ml.churn_model import ChurnModel
from holdfast.operators import features, rfm
from holdfast.operators.features import FEATURES, LABEL
from holdfast.plans import marts, modelling
from holdfast.sources.csv_output import read_export
from holdfast.sources.staged import read_staged_orders
from tests.brute_force import ReferenceLogisticRegression, auc, build_feature_matrix
from tests.compare import assert_rows_equal, collect_rows

RFM_SCHEMA = "cust_uid string, recency_days int, frequency int, monetary decimal(18,6)"


@pytest.fixture(scope="module")
def snapshot_of(spark, medium_source):
    """Return a lookup of customer snapshots by days before the latest purchase (a multiple of 90)."""
    orders = read_staged_orders(spark, medium_source)
    reference_date = rfm.resolve_reference_date(orders)
    history = features.build_snapshots(
        orders, [reference_date - timedelta(90 * i) for i in range(6)]
    )
    return lambda days_ago: history.where(
        F.col("snapshot_date") == reference_date - timedelta(days_ago)
    )


def index_by_customer(df):
    return df.toPandas().set_index("cust_uid").sort_index()


def make_labelled_customers(spark, n_retained: int, n_churned: int):
    """Create retained and churned customers with identical feature values."""
    columns = (
        "string(id) cust_uid",
        f"int(id >= {n_retained}) {LABEL}",
        "0 future_gmv",
    )
    return spark.range(n_retained + n_churned).selectExpr(
        *columns, *(f"7 {name}" for name in FEATURES)
    )


def test_missing_feature_error_names_the_feature(spark):
    with pytest.raises(MissingInputError, match="monetary"):
        churn_model.churn_predictions(
            make_labelled_customers(spark, 5, 5).drop("monetary"), LABEL
        )


def test_trains_with_two_customers_per_class(spark):
    predictions, _ = churn_model.churn_predictions(
        make_labelled_customers(spark, 2, 2), LABEL
    )
    assert_rows_equal(predictions.drop("cust_uid"), [(0.5, 1, 0), (0.5, 1, 1)])


@pytest.mark.parametrize("source", ["medium_source", "odd_source"])
def test_coefficients_minimise_objective(spark, request, source, warehouse):
    source = request.getfixturevalue(source)
    reference = ReferenceLogisticRegression(
        features.churn_snapshot(read_staged_orders(spark, source)).toPandas(), LABEL
    )
    terms = modelling.churn_model_coefficients(
        spark, source, warehouse=warehouse.root
    ).toPandas()
    terms = terms.set_index("term").loc[[*FEATURES, "intercept"]]
    loss = reference.objective(terms.coefficient.to_numpy())
    assert loss <= reference.objective(reference.solution) * 1.000001
    np.testing.assert_allclose(
        terms.feature_mean, [*reference.means, np.nan], atol=1e-9
    )
    np.testing.assert_allclose(terms.feature_scale, [*reference.scales, np.nan])
    assert warehouse.latest_report("churn_model")["converged"]


def test_fit_handles_outliers_and_collinear_or_constant_features(snapshot_of):
    outlier_factor = F.when(F.col("frequency") > 100, 10_000).otherwise(1)
    train_df = snapshot_of(90).withColumns(
        {
            name: F.col(name) * outlier_factor
            for name in ("frequency", "monetary", "orders_30d", "orders_90d")
        }
    )
    train_df = train_df.withColumns(
        {"orders_60d": F.col("orders_90d"), "ontime_rate": F.lit(0.3)}
    )
    model = churn_model.fit_churn_model(train_df, LABEL)
    reference = ReferenceLogisticRegression(train_df.toPandas(), LABEL)
    terms = np.array([*model.coefficients, model.intercept])
    assert (
        reference.objective(terms) <= reference.objective(reference.solution) * 1.000001
    )


def test_holdout_is_scored_by_model_fitted_on_training_split(
    spark, medium_source, snapshot_of, warehouse
):
    result = modelling.train_churn_snapshot(
        spark, medium_source, warehouse=warehouse.root
    )
    predictions = index_by_customer(result)
    all_customers = index_by_customer(snapshot_of(90))
    split = index_by_customer(modelling.stratified_split(spark, medium_source))
    assert list(predictions.index) == list(split.index[split.split == "test"])
    assert len(predictions) == math.ceil(0.3 * len(all_customers))

    holdout = all_customers.loc[predictions.index]
    reference = ReferenceLogisticRegression(
        all_customers.drop(predictions.index), LABEL
    )
    assert (
        np.abs(predictions.churn_prob - reference.probabilities(holdout)).mean() < 1e-4
    )
    assert (predictions.churn_true == holdout[LABEL]).all()
    assert (predictions.churn_pred_0_1 == (predictions.churn_prob >= 0.5)).all()
    report = warehouse.latest_report("churn_predictions_snapshot")
    assert report["auc"] == pytest.approx(
        auc(predictions.churn_prob, predictions.churn_true)
    )
    export_path = warehouse.output_path("churn_predictions_snapshot.csv")
    assert_rows_equal(
        read_export(spark, export_path, result.schema), collect_rows(result)
    )


def test_recency_baseline_matches_reference_on_edge_cases(spark, odd_source):
    all_customers = index_by_customer(
        features.churn_features(read_staged_orders(spark, odd_source))
    )
    all_customers["churn"] = (all_customers.recency_days >= 90).astype(int)
    predictions = index_by_customer(modelling.train_churn_recency(spark, odd_source))
    reference = ReferenceLogisticRegression(
        all_customers.drop(predictions.index), "churn"
    )
    holdout = all_customers.loc[predictions.index]
    assert (predictions.churn_true == holdout.churn).all()
    assert (
        np.abs(predictions.churn_prob - reference.probabilities(holdout)).mean() < 1e-4
    )


def test_saved_model_scores_latest_snapshot(
    spark, medium_source, snapshot_of, warehouse
):
    scores = index_by_customer(
        modelling.score_all_customers(spark, medium_source, warehouse=warehouse.root)
    )
    latest_snapshot = index_by_customer(snapshot_of(0))
    reference = ReferenceLogisticRegression(snapshot_of(90).toPandas(), LABEL)
    assert (scores.recency_days == latest_snapshot.recency_days).all()
    assert (scores.as_of_date == latest_snapshot.snapshot_date).all()
    assert (
        np.abs(scores.churn_prob - reference.probabilities(latest_snapshot)).mean()
        < 1e-4
    )
    assert (
        ChurnModel.load(warehouse.table("models", "churn")).scaling.features == FEATURES
    )


def test_churn_reasons_are_top_positive_feature_contributions(spark, odd_source):
    orders = read_staged_orders(spark, odd_source)
    reference_date = rfm.resolve_reference_date(orders)
    history = features.build_snapshots(
        orders, [reference_date - timedelta(90), reference_date]
    ).toPandas()
    (_, train_snapshot), (_, latest_snapshot) = history.groupby("snapshot_date")
    reference = ReferenceLogisticRegression(train_snapshot, LABEL)
    churners = latest_snapshot[reference.probabilities(latest_snapshot) >= 0.5]
    contribution_matrix = (
        (build_feature_matrix(churners) - reference.means)
        / reference.scales
        * reference.solution[:-1]
    )
    expected = {
        (cust_uid, rank, FEATURES[index]): contributions[index]
        for cust_uid, contributions in zip(
            churners.cust_uid, contribution_matrix, strict=True
        )
        for rank, index in enumerate(np.argsort(-contributions)[:3], start=1)
        if contributions[index] > 0
    }
    reasons = modelling.churn_reasons(spark, odd_source).collect()
    actual = {
        (reason.cust_uid, reason.rank, reason.feature): reason.log_odds
        for reason in reasons
    }
    assert expected and actual == pytest.approx(expected, abs=1e-3)


def test_backtest_matches_reference_solver(spark, medium_source, snapshot_of):
    results = sorted(
        modelling.churn_out_of_time_backtest(spark, medium_source).collect(),
        reverse=True,
    )
    for days_ago, result in zip((90, 180, 270, 360), results, strict=True):
        train = snapshot_of(days_ago + 90).toPandas()
        test = snapshot_of(days_ago).toPandas()
        assert result[:2] == (test.snapshot_date[0], train.snapshot_date[0])
        assert result[2:5] == (len(train), len(test), test[LABEL].sum())
        expected_auc = auc(
            ReferenceLogisticRegression(train, LABEL).probabilities(test), test[LABEL]
        )
        assert result.auc == pytest.approx(expected_auc, abs=1e-4)


def test_backtest_has_no_auc_without_training_data(spark, odd_source, empty_source):
    backtests = validation.run_out_of_time_backtest(
        read_staged_orders(spark, odd_source), 1, horizon_days=300
    )
    assert_rows_equal(backtests.select("train_customers", "auc"), [(0, None)])
    assert modelling.churn_out_of_time_backtest(spark, empty_source).isEmpty()


def test_challenger_is_accurate_and_deterministic(
    spark, medium_source, snapshot_of, warehouse
):
    result = modelling.churn_challenger_model(
        spark, medium_source, warehouse=warehouse.root
    )
    predictions = result.toPandas()
    report = warehouse.latest_report("churn_challenger")
    assert report["challenger_auc"] == pytest.approx(
        auc(predictions.churn_prob, predictions.churn_true)
    )
    assert min(report.values()) >= 0.82
    rerun_result = forecasts.predict_with_challenger(
        snapshot_of(180).repartition(3), snapshot_of(90)
    )
    assert_rows_equal(rerun_result, collect_rows(result))


def test_value_forecast_identifies_high_value_customers(
    spark, medium_source, warehouse
):
    forecast = modelling.future_value_model(
        spark, medium_source, warehouse=warehouse.root
    ).toPandas()
    actual = forecast.sort_values("predicted_gmv", ascending=False).actual_gmv.astype(
        float
    )
    assert actual.head(len(actual) // 5).sum() >= 0.6 * actual.sum()
    assert 0.5 <= forecast.predicted_gmv.sum() / actual.sum() <= 2
    assert set(warehouse.latest_report("future_value")) == {
        "model",
        "repeat_last_period",
    }


def test_value_forecast_is_finite_on_edge_cases_and_constant_data(spark, odd_source):
    forecast = modelling.future_value_model(spark, odd_source).toPandas().predicted_gmv
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    constant_forecast = forecasts.predict_future_value(
        make_labelled_customers(spark, 2, 2), make_labelled_customers(spark, 1, 0)
    )
    assert_rows_equal(constant_forecast, [("0", 0.0, 0)])


@pytest.mark.parametrize("customers", [0, 1, 4])
def test_correlation_is_null_for_constant_features(spark, customers):
    correlations = diagnostics.compute_feature_correlations(
        make_labelled_customers(spark, customers // 2, customers - customers // 2)
    )
    assert_rows_equal(
        correlations.groupBy("customers", "correlation").count(),
        [(customers, None, 153)],
    )


def test_forecast_can_exceed_range_of_stored_amounts(spark):
    train_df = make_labelled_customers(spark, 20, 20).withColumn(
        "monetary", F.expr("pow(1.9, int(cust_uid))")
    )
    outlier_df = make_labelled_customers(spark, 1, 0).withColumn(
        "monetary", F.lit(9e11)
    )
    forecast = forecasts.predict_future_value(
        train_df.withColumn("future_gmv", F.expr("5 * monetary")), outlier_df
    )
    assert forecast.first().predicted_gmv == pytest.approx(4.5e12, rel=0.1)


@pytest.mark.parametrize(
    ("limit", "job"),
    [
        ("fold_models.MAX_PASSES", modelling.churn_cross_validation),
        ("clusters.MAX_ITERATIONS", modelling.rfm_clusters),
        ("forecasts.MAX_ITERATIONS", modelling.future_value_model),
    ],
)
def test_fit_raises_when_not_converged(spark, odd_source, monkeypatch, limit, job):
    monkeypatch.setattr(f"holdfast.ml.{limit}", 1)
    with pytest.raises(NotConvergedError):
        job(spark, odd_source)


def test_random_forest_predicts_after_session_publishes_mart(spark, odd_source):
    marts.daily_kpis(spark, odd_source)
    df = make_labelled_customers(spark, 20, 20).withColumn("monetary", F.col(LABEL))
    assert len(forecasts.predict_with_challenger(df, df, trees=2).collect()) == 40
