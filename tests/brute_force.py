"""Single-machine reference implementations for checking Spark logic that SQL cannot express."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

from holdfast.operators.features import FEATURES

_BOOLEANS = dict.fromkeys("true t yes y 1".split(), True)
_BOOLEANS |= dict.fromkeys("false f no n 0".split(), False)


def split_fields(record: str) -> list[str | None]:
    """Parse a CSV record character by character. Unquoted empty fields become None."""
    fields, in_quotes, prev_char = [None], False, ""
    for char in record:
        if char == "," and not in_quotes:
            fields.append(None)
        elif char == '"':
            is_escaped_quote = not in_quotes and prev_char == '"'
            fields[-1] = (fields[-1] or "") + ('"' if is_escaped_quote else "")
            in_quotes = not in_quotes
        else:
            fields[-1] = (fields[-1] or "") + char
        prev_char = char
    return fields


def is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r"[-+]?[0-9]+(\.[0-9]+)?([Ee][-+]?[0-9]+)?", text.strip(" "))
    )


def parse_value(text: str | None, kind: str):
    """Parse a field as the data type ``kind``, raising ValueError if it is invalid."""
    if text is None or kind == "string":
        return text
    text = text.strip(" ")
    if kind == "boolean" and text.lower() in _BOOLEANS:
        return _BOOLEANS[text.lower()]
    if kind == "bigint":
        return int(text)
    if kind == "decimal(18,6)" and is_number(text) and abs(Decimal(text)) < 10**12:
        return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    if kind == "timestamp_ntz" and re.fullmatch(
        r"....-..-..([ T]..:..:..(\..{1,6})?)?", text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(text)


def all_match_kind(texts: list[str | None], kind: str) -> bool:
    try:
        for text in texts:
            parse_value(text, kind)
    except ValueError:
        return False
    return True


def build_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].astype(float).fillna(0).to_numpy()


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularized logistic regression, fit to convergence by Newton's method."""

    def __init__(self, pdf: pd.DataFrame, label_col: str, c: float = 1.0):
        x = build_feature_matrix(pdf)
        self.y = pdf[label_col].to_numpy()
        self.means = x.mean(axis=0)
        self.scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1.0)
        self.x = self._design(pdf)
        self.weights = len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.penalty = np.append(np.full(len(FEATURES), 1 / c), 0)
        self.solution = np.zeros(len(FEATURES) + 1)
        for _ in range(100):
            p = self.probabilities(pdf)
            gradient = (
                self.x.T @ (self.weights * (p - self.y)) + self.penalty * self.solution
            )
            hessian = (self.x.T * self.weights * p * (1 - p)) @ self.x + np.diag(
                self.penalty
            )
            step = np.linalg.solve(hessian, gradient)
            while self.objective(self.solution - step) > self.objective(self.solution):
                step /= 2
            self.solution -= step
            if np.abs(step).max() < 1e-10:
                break

    def _design(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.c_[
            (build_feature_matrix(pdf) - self.means) / self.scales, np.ones(len(pdf))
        ]

    def objective(self, coefficients: np.ndarray) -> float:
        margins = self.x @ coefficients
        losses = np.logaddexp(0, margins) - self.y * margins
        return self.weights @ losses + self.penalty @ coefficients**2 / 2

    def probabilities(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._design(pdf) @ self.solution))


def auc(scores, labels) -> float:
    """Compute the area under the ROC curve by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2
