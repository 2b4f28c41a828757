"""Class-balanced logistic regression for churn prediction."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.frames import require_columns, create_small_dataframe
from holdfast.functions.arithmetic import indicator
from holdfast.ml.preparation import (
    SEED,
    TEST_SHARE,
    Scaling,
    balanced_weights,
    checked_sizes,
    feature_moments,
    feature_vector,
    label_class,
    linear_combination,
    stratified_split,
)
from holdfast.operators.features import FEATURES
from holdfast.sources.scratch import cached
from holdfast.sources.tables import Table

log = logging.getLogger(__name__)

THRESHOLD = 0.5
# Inverse L2 regularisation strength.
DEFAULT_C = 1.0
MAX_ITERATIONS = 1000
_TOLERANCE = 1e-6
# Explained variance ratios below this are indistinguishable from floating-point error.
_NOISE_FLOOR = 1e-14
_TERMS_SCHEMA = "position int, term string, feature_mean double, feature_scale double, coefficient double"


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model. Coefficients apply to scaled features, in ``scaling.features`` order."""

    scaling: Scaling
    coefficients: tuple[float, ...]
    intercept: float
    iterations: int
    converged: bool

    def probability(self) -> Column:
        """Return the churn probability as a native Spark expression over the feature columns."""
        terms = zip(self.scaling.expressions().values(), self.coefficients, strict=True)
        return F.expr(f"1 / (1 + exp(-{linear_combination(terms, self.intercept)}))")

    def fit_summary(self) -> dict:
        """Return the iteration count and convergence status for reporting."""
        return {"iterations": self.iterations, "converged": self.converged}

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters: one row per feature, then one for the intercept."""
        scaling = self.scaling
        rows = [
            *zip(
                scaling.features,
                scaling.means,
                scaling.scales,
                self.coefficients,
                strict=True,
            ),
            ("intercept", None, None, self.intercept),
        ]
        return create_small_dataframe(
            spark,
            [(position, *row) for position, row in enumerate(rows)],
            _TERMS_SCHEMA,
        )

    def save(self, table: Table) -> None:
        """Save the model as a new table version. Earlier versions remain readable."""
        table.replace(self.terms(table.spark).coalesce(1), note=self.fit_summary())

    @classmethod
    def load(cls, table: Table) -> "ChurnModel":
        """Load the most recently saved model from the table."""
        *feature_rows, intercept_row = sorted(table.read().collect())
        _, names, means, scales, coefficients = zip(*feature_rows)
        scaling = Scaling(names, means, scales)
        return cls(scaling, coefficients, intercept_row.coefficient, **table.note())


def fit_churn_model(
    train_df: DataFrame,
    label_col: str,
    c: float = DEFAULT_C,
    features: Sequence[str] = FEATURES,
    max_iterations: int = MAX_ITERATIONS,
    min_class_size: int = 2,
) -> ChurnModel:
    """Fit the model by minimising class-balanced log loss plus an L2 penalty of ``||w||^2 / (2c)``."""
    if not c > 0:
        raise ValueError(f"c must be positive, not {c}")
    class_moments = feature_moments(
        train_df, features, [label_class(train_df, label_col)]
    )
    class_counts = checked_sizes(class_moments, label_col, at_least=min_class_size)
    scaling = Scaling.pooled(
        features, sorted(class_moments, key=lambda row: row["label"])
    )
    # MLlib minimises the mean loss, so the penalty is divided by the total weight too.
    reg_param = 1 / (c * sum(class_counts))
    weighted_df = balanced_weights(scaling.apply(train_df), label_col, class_counts)
    with cached(
        weighted_df.select(feature_vector(features), label_col, "weight")
    ) as assembled_df:
        projected_df, components = _project_onto_principal_axes(
            assembled_df, max(1e-6 * reg_param, _NOISE_FLOOR)
        )
        if not components.size:
            return ChurnModel(scaling, (0.0,) * len(features), 0.0, 0, True)
        lr_model = LogisticRegression(
            featuresCol="position",
            labelCol=label_col,
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=max_iterations,
            tol=_TOLERANCE,
        ).fit(projected_df)
    iterations = lr_model.summary.totalIterations
    converged = iterations < max_iterations
    if not converged:
        log.warning("the churn model did not converge in %d iterations", max_iterations)
    coefficients = tuple((components @ lr_model.coefficients.toArray()).tolist())
    return ChurnModel(scaling, coefficients, lr_model.intercept, iterations, converged)


def _project_onto_principal_axes(
    df: DataFrame, min_variance_ratio: float
) -> tuple[DataFrame, np.ndarray]:
    """Add the PCA projection as ``position`` and return the DataFrame and retained components.

    Order counts and spend are nearly collinear, and a single outlier such as a reseller makes this
    worse, so L-BFGS needs hundreds of passes. Rotating the features changes neither the loss nor
    the penalty, but lets MLlib's internal per-feature scaling fix the ill-conditioning. Components
    that explain too little variance to affect the fit are dropped.
    """
    num_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
    pca = PCA(k=num_features, inputCol="features", outputCol="rotated").fit(df)
    num_components = int(
        np.count_nonzero(pca.explainedVariance.toArray() > min_variance_ratio)
    )
    components = pca.pc.toArray()[:, :num_components]
    if not num_components:
        return df, components
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="position", indices=list(range(num_components))
    )
    return slicer.transform(pca.transform(df)), components


def with_prediction(scores_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``churn_pred_0_1``: 1 where ``churn_prob`` is at least the threshold."""
    return scores_df.withColumn(
        "churn_pred_0_1", indicator(F.col("churn_prob") >= threshold)
    )


def score_churn(
    model: ChurnModel, features_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``churn_prob`` and ``churn_pred_0_1``. The input must contain the model's features."""
    require_columns(features_df.columns, model.scaling.features, "the feature table")
    return with_prediction(
        features_df.withColumn("churn_prob", model.probability()), threshold
    )


def explain_churn(
    model: ChurnModel, features_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the ``top_n`` features that contribute most to each predicted churner's risk.

    ``log_odds`` is the feature's contribution to the log odds of churn, relative to its training
    mean. Only positive contributions are returned.
    """
    scaled_exprs = model.scaling.expressions()
    contributions_sql = ", ".join(
        f"struct({scaled_exprs[name]} * ({coefficient!r}D) AS log_odds, '{name}' AS feature)"
        for name, coefficient in zip(scaled_exprs, model.coefficients, strict=True)
    )
    top_contributions_sql = (
        f"slice(sort_array(array({contributions_sql}), false), 1, {top_n:d})"
    )
    return (
        score_churn(model, features_df)
        .filter("churn_pred_0_1 = 1")
        .selectExpr("cust_uid", "churn_prob", f"posexplode({top_contributions_sql})")
        .selectExpr(
            "cust_uid", "churn_prob", "pos + 1 AS rank", "col.feature", "col.log_odds"
        )
        .filter("log_odds > 0")
    )


def format_predictions(scores_df: DataFrame, label_col: str) -> DataFrame:
    """Select the prediction output columns, renaming the label to ``churn_true``."""
    true_label = F.col(label_col).alias("churn_true")
    return scores_df.select("cust_uid", "churn_prob", "churn_pred_0_1", true_label)


def churn_predictions(
    df: DataFrame, label_col: str, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> tuple[DataFrame, ChurnModel]:
    """Fit on a stratified training split and return the test set predictions and the model."""
    require_columns(
        df.columns, ["cust_uid", label_col, *FEATURES], "the training table"
    )
    split_df = stratified_split(
        df.select("cust_uid", label_col, *FEATURES), label_col, test_fraction, seed
    )
    model = fit_churn_model(
        split_df.filter("split = 'train'"), label_col, min_class_size=1
    )
    return (
        format_predictions(
            score_churn(model, split_df.filter("split = 'test'")), label_col
        ),
        model,
    )
