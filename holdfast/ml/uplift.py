"""Uplift modelling from experiment data: a discount's effect on each customer's return probability."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import BadDataError, NotConvergedError
from holdfast.ml.preparation import (
    clean_features,
    feature_vector,
    linear_combination,
    signed_log,
)
from holdfast.operators.experiments import CONTROL, TREATED
from holdfast.operators.features import FEATURES
from holdfast.sources.scratch import cached

MAX_ITERATIONS = 100
# L2 regularisation strength, relative to the summed log loss.
_PENALTY = 3.0
# Discounts are scaled by this unit so their coefficients are regularised like those of the features.
_DISCOUNT_UNIT = 0.1


def _model_terms_sql(discount_sql: str) -> list[str]:
    """Build SQL for the log-transformed features, the scaled discount and their interactions."""
    log_features = list(map(signed_log, FEATURES))
    return [
        *log_features,
        *(
            f"{discount_sql} / {_DISCOUNT_UNIT} * {term}"
            for term in ("1", *log_features)
        ),
    ]


@dataclass(frozen=True)
class UpliftModel:
    """A logistic regression of return probability with feature-discount interaction terms."""

    coefficients: tuple[float, ...]
    intercept: float

    def predict(self, customers_df: DataFrame, discounts: Sequence[float]) -> DataFrame:
        """Predict the ``uplift`` for each customer and discount.

        ``p0`` is the probability of returning without the discount, and ``p1`` with it.
        """
        if not discounts or not all(0 < discount < 1 for discount in discounts):
            raise ValueError(
                f"discounts must lie strictly between 0 and 1: {discounts}"
            )

        def build_probability_sql(discount_sql: str) -> str:
            terms = zip(_model_terms_sql(discount_sql), self.coefficients, strict=True)
            return f"1 / (1 + exp(-{linear_combination(terms, self.intercept)}))"

        return (
            clean_features(customers_df)
            .withColumn("p0", F.expr(build_probability_sql("0D")))
            .withColumn(
                "discount", F.explode(F.lit(sorted(set(map(float, discounts)))))
            )
            .selectExpr(
                "cust_uid",
                "discount",
                "p0",
                f"{build_probability_sql('discount')} AS p1",
            )
            .withColumn("uplift", F.col("p1") - F.col("p0"))
        )


def fit_uplift_model(experiment_df: DataFrame) -> UpliftModel:
    """Fit on experiment data containing the features, ``arm``, ``discount`` and ``returned``."""
    features_col = feature_vector(_model_terms_sql("double(discount)"))
    with cached(
        clean_features(experiment_df).select(features_col, "arm", "returned")
    ) as assembled_df:
        num_treated, num_control, num_returned = assembled_df.selectExpr(
            f"count_if(arm = '{TREATED}')",
            f"count_if(arm = '{CONTROL}')",
            "sum(returned)",
        ).first()
        if not num_treated or not num_control:
            raise BadDataError(
                f"training needs treated and control members, but has {num_treated} and {num_control}"
            )
        sample_size = num_treated + num_control
        if num_returned in (0, sample_size):
            log_odds = math.log(
                (num_returned + 0.5) / (sample_size - num_returned + 0.5)
            )
            return UpliftModel((0.0,) * len(_model_terms_sql("0")), log_odds)
        # IRLS converges in a few passes where L-BFGS needs hundreds. It normalises the loss by
        # the summed variance of the outcomes, so the penalty is divided by the same factor.
        glm_model = GeneralizedLinearRegression(
            family="binomial",
            labelCol="returned",
            regParam=_PENALTY / (num_returned * (1 - num_returned / sample_size)),
            maxIter=MAX_ITERATIONS,
        ).fit(assembled_df)
        if glm_model.summary.numIterations >= MAX_ITERATIONS:
            raise NotConvergedError(
                f"the uplift model needs over {MAX_ITERATIONS} iterations"
            )
    return UpliftModel(
        tuple(glm_model.coefficients.toArray().tolist()), glm_model.intercept
    )
