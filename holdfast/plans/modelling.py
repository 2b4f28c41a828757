"""Jobs that prepare, train, validate and apply the customer models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from holdfast import schemas
from holdfast.concurrency import map_concurrently, run_concurrently
from holdfast.functions.orders import CHURN_DAYS
from holdfast.ml import (
    churn_model,
    clusters,
    diagnostics,
    forecasts,
    metrics,
    preparation,
    validation,
)
from holdfast.ml.churn_model import ChurnModel
from holdfast.ml.preparation import SEED, TEST_SHARE, Scaling
from holdfast.operators import features, rfm
from holdfast.operators.campaigns import targeting_order
from holdfast.operators.features import FEATURES, LABEL
from holdfast.sources.csv_input import open_csv, parse_records_by_name
from holdfast.sources.csv_output import export_csv
from holdfast.sources.scratch import materialize
from holdfast.sources.staged import read_staged_orders
from holdfast.sources.warehouse import Warehouse

RECENCY_PREDICTIONS = "churn_predictions"
SNAPSHOT_PREDICTIONS = "churn_predictions_snapshot"


def _build_churn_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return features.churn_snapshot(read_staged_orders(spark, source))


def _build_historical_snapshots(
    spark: SparkSession, source: str, *days_ago: int, with_future_gmv: bool = False
) -> list[DataFrame]:
    """Build snapshots ``days_ago`` days before the latest purchase, sharing scans across dates."""
    orders = read_staged_orders(spark, source)
    latest_day = rfm.resolve_reference_date(orders)
    dates = [features.days_before(latest_day, days) for days in days_ago]
    snapshots = features.build_snapshots(orders, dates, with_future_gmv=with_future_gmv)
    return [snapshots.filter(F.col("snapshot_date") == day) for day in dates]


def stratified_split(
    spark: SparkSession,
    source: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each snapshot customer to the training or the test set, keeping class proportions."""
    labels = features.forward_churn_label(read_staged_orders(spark, source))
    return preparation.stratified_split(materialize(labels), LABEL, test_share, seed)


def training_matrix(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build model input from the snapshot: standardised features and balanced class weights.

    The means and standard deviations are saved to ``models/feature_scaling`` for ``Scaling.load``.
    """
    snapshot = _build_churn_snapshot(spark, source)
    scaler = Scaling.fit(snapshot)
    scaler.save(Warehouse(spark, warehouse).table("models", "feature_scaling"))
    weighted_df = preparation.balanced_weights(scaler.apply(snapshot), LABEL)
    return weighted_df.select("cust_uid", LABEL, "weight", *FEATURES)


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure each feature's drift between the training snapshot and the current snapshot."""
    return diagnostics.compute_feature_drift(
        *_build_historical_snapshots(spark, source, CHURN_DAYS, 0)
    )


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations among the features and the label to detect redundancy or leakage."""
    return diagnostics.compute_feature_correlations(
        _build_churn_snapshot(spark, source)
    )


def train_and_export(
    warehouse: Warehouse, labelled_df: DataFrame, label_col: str, name: str
) -> DataFrame:
    """Train on 70% of customers, then evaluate, export and return the 30% holdout predictions."""
    holdout_df, model = churn_model.churn_predictions(labelled_df, label_col)
    predictions = materialize(holdout_df)
    path = warehouse.output_path(f"{name}.csv")
    eval_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: metrics.evaluate_predictions(predictions),
        lambda: export_csv(predictions, path, targeting_order()),
    )
    warehouse.report(name, model.fit_summary() | eval_metrics)
    return predictions


def train_churn_recency(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train the baseline whose label is 90 days without a purchase; return holdout predictions."""
    labelled_df = preparation.recency_churn_label(
        features.churn_features(read_staged_orders(spark, source))
    )
    return train_and_export(
        Warehouse(spark, warehouse), labelled_df, "churn", RECENCY_PREDICTIONS
    )


def train_churn_snapshot(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train the forward-looking churn model on the snapshot; return holdout predictions."""
    snapshot = _build_churn_snapshot(spark, source)
    return train_and_export(
        Warehouse(spark, warehouse), snapshot, LABEL, SNAPSHOT_PREDICTIONS
    )


def train_churn_from_csv(
    spark: SparkSession, path: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train on a CSV file of features, such as an exported mart; return holdout predictions.

    Trains the forward-looking model if the file has a ``churn_90d`` column, otherwise the baseline.
    """
    store = Warehouse(spark, warehouse)
    csv_file = open_csv(spark, path)
    schema = schemas.layout(
        cust_uid=schemas.TEXT, **dict.fromkeys(FEATURES, DoubleType())
    )
    if LABEL in csv_file.header:
        snapshot = materialize(
            parse_records_by_name(csv_file, schema.add(LABEL, IntegerType()))
        )
        return train_and_export(store, snapshot, LABEL, SNAPSHOT_PREDICTIONS)
    labelled_df = preparation.recency_churn_label(
        materialize(parse_records_by_name(csv_file, schema))
    )
    return train_and_export(store, labelled_df, "churn", RECENCY_PREDICTIONS)


def _fit_and_save(warehouse: Warehouse, snapshot: DataFrame) -> None:
    model = churn_model.fit_churn_model(snapshot, LABEL)
    model.save(warehouse.table("models", "churn"))
    warehouse.report("churn_model", model.fit_summary())


def churn_model_coefficients(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Fit on the full snapshot, save the model as ``models/churn`` and return its coefficients."""
    store = Warehouse(spark, warehouse)
    _fit_and_save(store, _build_churn_snapshot(spark, source))
    return store.table("models", "churn").read().drop("position")


def score_all_customers(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Fit and save the churn model, then rebuild ``mart.churn_scores`` for the current snapshot."""
    store = Warehouse(spark, warehouse)
    train_df, current_df = _build_historical_snapshots(spark, source, CHURN_DAYS, 0)
    _fit_and_save(store, train_df)
    scores = churn_model.score_churn(
        ChurnModel.load(store.table("models", "churn")), current_df
    )
    return store.mart("churn_scores").replace(
        scores.selectExpr(
            "cust_uid",
            "snapshot_date AS as_of_date",
            "recency_days",
            "churn_prob",
            "churn_pred_0_1",
        )
    )


def churn_reasons(spark: SparkSession, source: str, *, top: int = 3) -> DataFrame:
    """Return the top contributing features for each customer currently predicted to churn."""
    train_df, current_df = _build_historical_snapshots(spark, source, CHURN_DAYS, 0)
    return churn_model.explain_churn(
        churn_model.fit_churn_model(train_df, LABEL), current_df, top
    )


def churn_cross_validation(spark: SparkSession, source: str) -> DataFrame:
    """Tune the churn model's regularisation with five-fold cross-validation."""
    return validation.cross_validate(_build_churn_snapshot(spark, source))


def churn_out_of_time_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Fit a churn model on one quarter's snapshot and evaluate it on the next quarter's."""
    return validation.run_out_of_time_backtest(read_staged_orders(spark, source))


def churn_challenger_model(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Score the snapshot with a random forest fitted on the previous quarter's snapshot.

    Reports its ROC AUC alongside that of the logistic regression model on the same rows.
    """
    train_df, test_df = _build_historical_snapshots(
        spark, source, 2 * CHURN_DAYS, CHURN_DAYS
    )

    def predict_logistic() -> DataFrame:
        scored_df = churn_model.score_churn(
            churn_model.fit_churn_model(train_df, LABEL), test_df
        )
        return churn_model.format_predictions(scored_df, LABEL)

    def predict_random_forest() -> DataFrame:
        return materialize(forecasts.predict_with_challenger(train_df, test_df))

    def evaluate_model(
        predict_fn: Callable[[], DataFrame],
    ) -> tuple[DataFrame, float | None]:
        predictions = predict_fn()
        return predictions, metrics.roc_auc(predictions).first().auc

    results = map_concurrently(
        spark, evaluate_model, [predict_logistic, predict_random_forest]
    )
    (_, logistic_auc), (predictions, forest_auc) = results
    eval_metrics = {"challenger_auc": forest_auc, "logistic_auc": logistic_auc}
    Warehouse(spark, warehouse).report("churn_challenger", eval_metrics)
    return predictions


def future_value_model(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Forecast each snapshot customer's next 90 days of spend, training on the previous quarter.

    Reports the error alongside that of a naive baseline that repeats the last 90 days' spend,
    plus the number of forecasts, if any, that overflow a double.
    """
    train_df, test_df = _build_historical_snapshots(
        spark, source, 2 * CHURN_DAYS, CHURN_DAYS, with_future_gmv=True
    )
    forecast = forecasts.predict_future_value(train_df, test_df)
    errors = forecasts.compute_forecast_errors(forecast, train_df).collect()
    eval_metrics = {
        error.forecast: {"mae": error.mae, "rmse": error.rmse} for error in errors
    }
    if overflow_count := forecast.filter(
        F.col("predicted_gmv") == forecasts.OVERFLOW_SENTINEL
    ).count():
        eval_metrics["overflowed_forecasts"] = overflow_count
    Warehouse(spark, warehouse).report("future_value", eval_metrics)
    return forecast


def rfm_clusters(
    spark: SparkSession, source: str, *, warehouse: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment customers with k-means and report each segment's centroid and size."""
    clustered_df = clusters.rfm_clusters(
        materialize(rfm.rfm(read_staged_orders(spark, source))), segments
    )
    centroids = [
        row.asDict() for row in sorted(clusters.segment_centres(clustered_df).collect())
    ]
    Warehouse(spark, warehouse).report("rfm_clusters", {"segments": centroids})
    return clustered_df
