"""Cross-validation and out-of-time backtesting for the churn model."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.concurrency import map_concurrently
from holdfast.frames import create_small_dataframe
from holdfast.functions.arithmetic import typed_literal
from holdfast.functions.orders import CHURN_DAYS
from holdfast.ml.churn_model import ChurnModel, fit_churn_model
from holdfast.ml.fold_models import fit_fold_models
from holdfast.ml.metrics import roc_auc
from holdfast.ml.preparation import SEED, class_sizes, clean_features, stratified_folds
from holdfast.operators.features import FEATURES, LABEL, days_before, build_snapshots
from holdfast.operators.rfm import resolve_reference_date

DEFAULT_C_VALUES = (0.01, 0.1, 1.0, 10.0)
_FOLD_MODELS_SCHEMA = """array<array<struct<c: double, intercept: double,
    means: array<double>, scales: array<double>, coefficients: array<double>>>>"""
_VALIDATION_SCHEMA = (
    "c double, customers bigint, churners bigint, mean_auc double, min_auc double, "
    "max_auc double, is_best boolean"
)
_BACKTEST_SCHEMA = (
    "test_date date, train_date date, train_customers bigint, test_customers bigint, "
    "test_churners bigint, auc double"
)


def cross_validate(
    df: DataFrame,
    label_col: str = LABEL,
    c_values: Sequence[float] = DEFAULT_C_VALUES,
    num_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Run stratified k-fold cross-validation and summarise the held-out ROC AUC for each ``c``.

    All values of ``c`` use the same folds. Scaling and class weights are fitted on each fold's
    training data. Ties in mean AUC are broken in favour of the smaller ``c``.
    """
    if num_folds < 2 or not c_values or min(c_values) <= 0:
        raise ValueError(
            "there must be at least two folds, and every c must be positive"
        )
    num_retained, num_churned = class_sizes(df, label_col, at_least=num_folds)
    cleaned_df = clean_features(df).select("cust_uid", label_col, *FEATURES)
    folds_df = stratified_folds(cleaned_df, label_col, num_folds, seed)
    models = fit_fold_models(folds_df, label_col, num_folds, c_values)
    scores_df = _score_held_out(folds_df, models, c_values).withColumnRenamed(
        label_col, "churn_true"
    )
    aucs_by_c = defaultdict(list)
    for row in roc_auc(scores_df, by=["c", "fold"]).collect():
        aucs_by_c[row.c].append(row.auc)
    best_c = min(aucs_by_c, key=lambda c: (-fmean(aucs_by_c[c]), c))
    summary = [
        (
            c,
            num_retained + num_churned,
            num_churned,
            fmean(aucs),
            min(aucs),
            max(aucs),
            c == best_c,
        )
        for c, aucs in sorted(aucs_by_c.items())
    ]
    return create_small_dataframe(df.sparkSession, summary, _VALIDATION_SCHEMA)


def _score_held_out(
    folds_df: DataFrame, models: list[list[ChurnModel]], c_values: Sequence[float]
) -> DataFrame:
    """Return each row once per value of ``c``, with its out-of-fold ``churn_prob``."""
    params_by_fold = [
        [
            {"c": float(c), **asdict(model.scaling), **asdict(model)}
            for c, model in zip(c_values, fold_models, strict=True)
        ]
        for fold_models in models
    ]
    log_odds_sql = "intercept" + "".join(
        f" + ({name} - means[{index}]) / scales[{index}] * coefficients[{index}]"
        for index, name in enumerate(FEATURES)
    )
    with_params_df = folds_df.select(
        "*", F.inline(typed_literal(params_by_fold, _FOLD_MODELS_SCHEMA)[F.col("fold")])
    )
    return with_params_df.withColumn(
        "churn_prob", F.expr(f"1 / (1 + exp(-({log_odds_sql})))")
    )


def run_out_of_time_backtest(
    orders_df: DataFrame, num_periods: int = 4, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute ROC AUC for each recent period, using a model trained one horizon earlier.

    Training labels use no data after the test date, which prevents leakage. ``auc`` is null if
    either snapshot has fewer than two customers in a class.
    """
    spark = orders_df.sparkSession
    reference_date = resolve_reference_date(orders_df)
    if reference_date is None:
        return create_small_dataframe(spark, [], _BACKTEST_SCHEMA)
    snapshot_dates = [
        days_before(reference_date, horizon_days * lag)
        for lag in range(1, num_periods + 2)
    ]
    snapshots_df = build_snapshots(orders_df, snapshot_dates, horizon_days)
    class_counts = defaultdict(lambda: [0, 0])
    for snapshot_date, label, count in (
        snapshots_df.groupBy("snapshot_date", LABEL).count().collect()
    ):
        class_counts[snapshot_date][label] = count

    def evaluate_period(test_date: date) -> tuple:
        train_date = days_before(test_date, horizon_days)
        train_counts = class_counts[train_date]
        test_counts = class_counts[test_date]
        auc = None
        if min(train_counts + test_counts) >= 2:
            model = fit_churn_model(
                snapshots_df.filter(F.col("snapshot_date") == train_date), LABEL
            )
            scores_df = snapshots_df.filter(F.col("snapshot_date") == test_date).select(
                model.probability().alias("churn_prob"),
                F.col(LABEL).alias("churn_true"),
            )
            auc = roc_auc(scores_df).first().auc
        return (
            test_date,
            train_date,
            sum(train_counts),
            sum(test_counts),
            test_counts[1],
            auc,
        )

    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_period, snapshot_dates[:-1]),
        _BACKTEST_SCHEMA,
    )
