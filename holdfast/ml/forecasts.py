"""Forecasting models that are trained on one snapshot and applied to a later one."""

import sys

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import NotConvergedError
from holdfast.ml.churn_model import format_predictions, with_prediction
from holdfast.ml.preparation import (
    SEED,
    balanced_weights,
    class_sizes,
    clean_features,
    feature_vector,
    in_repeatable_order,
    linear_combination,
    signed_log,
)
from holdfast.operators.features import FEATURES, LABEL
from holdfast.sources.scratch import cached

MAX_ITERATIONS = 100
# Replaces any forecast that overflows a double.
OVERFLOW_SENTINEL = sys.float_info.max


def predict_with_challenger(
    train_df: DataFrame,
    test_df: DataFrame,
    trees: int = 50,
    max_depth: int = 7,
    seed: int = SEED,
) -> DataFrame:
    """Fit a class-balanced random forest on ``train_df`` and predict churn for ``test_df``.

    A random forest trains all its trees together in about one pass per level, whereas gradient
    boosting would need that many passes for each tree.
    """
    class_counts = class_sizes(train_df, LABEL, at_least=2)
    cleaned_df = clean_features(train_df).select("cust_uid", LABEL, *FEATURES)
    ordered_df = in_repeatable_order(cleaned_df, sum(class_counts))
    rf_model = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=10,
        seed=seed,
    ).fit(
        balanced_weights(ordered_df, LABEL, class_counts).select(
            feature_vector(), LABEL, "weight"
        )
    )
    scores_df = rf_model.transform(
        clean_features(test_df).select("cust_uid", LABEL, feature_vector())
    )
    scores_df = scores_df.withColumn("churn_prob", vector_to_array("probability")[1])
    return format_predictions(with_prediction(scores_df), LABEL)


def predict_future_value(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return ``predicted_gmv`` and ``actual_gmv`` for each customer in ``test_df``.

    Fits a Poisson regression of ``future_gmv`` on log-transformed features. Its predictions are
    non-negative, sum to the observed spend on the training set and, unlike those of tree models,
    extrapolate proportionally to customers far beyond the training range. Negative training
    targets (net refunds) are clipped to zero.
    """
    log_features = list(map(signed_log, FEATURES))
    spend = F.expr("greatest(double(future_gmv), 0D) AS spend")
    with cached(
        clean_features(train_df).select(feature_vector(log_features), spend)
    ) as assembled_df:
        min_spend, max_spend, mean_spend = assembled_df.selectExpr(
            "min(spend)", "max(spend)", "avg(spend)"
        ).first()
        forecast = F.lit(mean_spend or 0.0)
        if min_spend != max_spend:
            glm_model = GeneralizedLinearRegression(
                family="poisson", regParam=1e-3, tol=1e-4, maxIter=MAX_ITERATIONS
            ).fit(assembled_df.withColumn("label", F.col("spend") / mean_spend))
            if glm_model.summary.numIterations >= MAX_ITERATIONS:
                raise NotConvergedError(
                    f"the value model needs over {MAX_ITERATIONS} iterations"
                )
            terms = zip(
                log_features, glm_model.coefficients.toArray().tolist(), strict=True
            )
            forecast *= F.exp(F.expr(linear_combination(terms, glm_model.intercept)))
    return clean_features(test_df).select(
        "cust_uid",
        F.least(forecast, F.lit(OVERFLOW_SENTINEL)).alias("predicted_gmv"),
        F.col("future_gmv").alias("actual_gmv"),
    )


def compute_forecast_errors(
    forecasts_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Compute MAE and RMSE for the model and a naive baseline that repeats last period's spend."""
    baseline_df = previous_df.selectExpr("cust_uid", "future_gmv AS previous_gmv")
    errors_df = forecasts_df.join(baseline_df, "cust_uid", "left").selectExpr(
        "predicted_gmv - actual_gmv AS model",
        "double(coalesce(previous_gmv, 0) - actual_gmv) AS repeat_last_period",
    )
    return (
        errors_df.unpivot([], errors_df.columns, "forecast", "error")
        .groupBy("forecast")
        .agg(
            F.expr("avg(abs(error)) AS mae"), F.expr("sqrt(avg(error * error)) AS rmse")
        )
    )
