"""Fit churn models for all cross-validation folds and regularisation strengths in shared passes.

MLlib makes about 40 passes over the data per model, or 800 for five folds and four values of ``c``.
Here a single pass aggregates the loss, gradient and Hessian for all models, and each model then
takes a Newton step. Convergence typically takes one to two dozen passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.errors import NotConvergedError
from holdfast.ml.churn_model import ChurnModel
from holdfast.ml.preparation import Scaling, clean_features, feature_moments
from holdfast.operators.features import FEATURES

MAX_PASSES = 100
# A model has converged once the next step would reduce its objective by less than this fraction.
_TOLERANCE = 1e-10


def fit_fold_models(
    folds_df: DataFrame, label_col: str, num_folds: int, c_values: Sequence[float]
) -> list[list[ChurnModel]]:
    """Fit one model per ``fold`` and ``c``, equivalent to ``fit_churn_model`` on the other folds.

    The input is scanned once per pass, so it should come from a materialised table.
    """
    moments = feature_moments(folds_df, FEATURES, by=["fold", label_col])
    scalings = []
    class_counts = np.zeros((num_folds, 2))
    for fold in range(num_folds):
        train_moments = [row for row in moments if row.fold != fold]
        scalings.append(Scaling.pooled(FEATURES, train_moments))
        for row in train_moments:
            class_counts[fold, row[label_col]] += row["count"]
    class_weights = class_counts.sum(axis=1, keepdims=True) / (2 * class_counts)

    cleaned_df = clean_features(folds_df).select("fold", label_col, *FEATURES)
    states = [_OptimiserState(fold, c) for fold in range(num_folds) for c in c_values]
    pending = states
    for _ in range(MAX_PASSES):
        sums = _sum_derivatives(cleaned_df, pending, scalings, class_weights)
        for state, model_sums in zip(pending, sums, strict=True):
            state.advance(model_sums)
        pending = [state for state in pending if not state.converged]
        if not pending:
            break
    else:
        raise NotConvergedError(
            f"{len(pending)} models are unfinished after {MAX_PASSES} passes"
        )
    return [
        [s.model(scalings[fold]) for s in states if s.fold == fold]
        for fold in range(num_folds)
    ]


class _OptimiserState:
    """Newton's method state for one model.

    ``terms`` holds the best parameters so far, with the intercept last. ``trial`` holds the
    candidate parameters to evaluate next.
    """

    def __init__(self, fold: int, c: float):
        self.fold = fold
        self.penalty = np.append(np.full(len(FEATURES), 1 / c), 0)
        self.terms = self.trial = np.zeros(len(FEATURES) + 1)
        self.objective = np.inf
        self.passes = 0
        self.converged = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from ``trial``, or halve the previous step if the objective increased.

        ``sums`` is this model's row of the ``_sum_derivatives`` result.
        """
        self.passes += 1
        num_params = len(self.terms)
        objective = sums[0] + self.penalty @ self.trial**2 / 2
        if objective > self.objective:
            self.trial = (self.terms + self.trial) / 2
            return
        gradient = sums[1 : num_params + 1] + self.penalty * self.trial
        hessian = sums[num_params + 1 :].reshape(num_params, num_params) + np.diag(
            self.penalty
        )
        step = np.linalg.solve(hessian, gradient)
        self.terms, self.objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        self.converged = bool(gradient @ step <= _TOLERANCE * objective)

    def model(self, scaling: Scaling) -> ChurnModel:
        *coefficients, intercept = self.terms.tolist()
        return ChurnModel(
            scaling, tuple(coefficients), intercept, self.passes, self.converged
        )


def _sum_derivatives(
    df: DataFrame,
    states: list[_OptimiserState],
    scalings: list[Scaling],
    class_weights: np.ndarray,
) -> np.ndarray:
    """Aggregate each trial's weighted log loss, gradient and Hessian over its training rows."""
    trial_params = np.array([state.trial for state in states])
    trial_folds = np.array([state.fold for state in states])
    means, scales = np.array([(s.means, s.scales) for s in scalings]).swapaxes(0, 1)
    shape = (len(trial_params), 1 + trial_params.shape[1] + trial_params.shape[1] ** 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            row_folds, labels, *features = (
                column.to_numpy() for column in batch.columns
            )
            features = np.column_stack(features)
            for fold in np.unique(trial_folds):
                y = labels[row_folds != fold]
                scaled = (features[row_folds != fold] - means[fold]) / scales[fold]
                x = np.column_stack([scaled, np.ones(len(y))])
                weights = class_weights[fold][y]
                for index in np.flatnonzero(trial_folds == fold):
                    log_odds = x @ trial_params[index]
                    negative_class_loss = np.logaddexp(0, log_odds)
                    p = np.exp(log_odds - negative_class_loss)
                    loss = weights @ (negative_class_loss - y * log_odds)
                    hessian = (x.T * (weights * p * (1 - p))) @ x
                    sums[index] += np.r_[loss, (weights * (p - y)) @ x, hessian.ravel()]
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    totals_df = (
        df.mapInArrow(aggregate_partition, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    return np.reshape([total for _, total in sorted(totals_df.collect())], shape)
