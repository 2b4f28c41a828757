"""Exact evaluation metrics for churn predictions.

Predictions have one row per customer, with ``churn_prob``, ``churn_pred_0_1`` and ``churn_true``.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.concurrency import map_concurrently
from holdfast.frames import create_small_dataframe
from holdfast.functions.arithmetic import typed_literal, fraction, zero_if_null
from holdfast.ml.churn_model import THRESHOLD, with_prediction
from holdfast.operators.campaigns import dedupe_predictions, targeting_order
from holdfast.operators.features import LABEL, forward_churn_label
from holdfast.operators.ranking import (
    ntile_from_row_number,
    with_row_number,
    with_running_totals,
)

_CLASSES = (0, 1)


def join_scores_with_outcomes(
    scores_df: DataFrame, orders_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate and threshold delivered scores, then join them to labels derived from orders.

    Customers with a null score or no observed outcome are dropped.
    """
    outcomes_df = forward_churn_label(orders_df).withColumnRenamed(LABEL, "churn_true")
    valid_scores_df = dedupe_predictions(scores_df).filter("churn_prob IS NOT NULL")
    return with_prediction(valid_scores_df, threshold).join(outcomes_df, "cust_uid")


def _ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return zero_if_null(fraction(numerator, denominator))


def _cumulative_counts_by_score(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives per score, with running totals in descending score order."""
    counts_df = predictions.groupBy(*by, "churn_prob").agg(
        F.expr("count_if(churn_true = 1) AS positives"),
        F.expr("count_if(churn_true = 0) AS negatives"),
    )
    return with_running_totals(
        counts_df, [F.desc("churn_prob")], ["positives", "negatives"], by
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs.

    Pairs are counted from running totals without binning, and ties count as half. ``auc`` is null
    if either class is empty.
    """
    pair_weight_sql = "(negatives_total - negatives_through) * 2 + negatives"
    doubled_u_statistic = F.sum(
        F.col("positives").cast("decimal(19,0)") * F.expr(pair_weight_sql)
    )
    positives = zero_if_null(F.sum("positives"))
    negatives = zero_if_null(F.sum("negatives"))
    return (
        _cumulative_counts_by_score(predictions, by)
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            fraction(doubled_u_statistic, positives * 2.0 * negatives).alias("auc"),
        )
    )


def compute_threshold_curve(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate at each distinct score threshold."""
    true_positives = F.col("positives_through")
    false_positives = F.col("negatives_through")
    return _cumulative_counts_by_score(predictions).select(
        F.col("churn_prob").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        _ratio_or_zero(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        _ratio_or_zero(true_positives, "positives_total").alias("recall"),
        _ratio_or_zero(false_positives, "negatives_total").alias("false_positive_rate"),
    )


def _confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the four confusion matrix counts as one row of ``n<true><predicted>`` columns."""
    count_template = "count_if(churn_true = {0} AND churn_pred_0_1 = {1}) AS n{0}{1}"
    return predictions.selectExpr(
        *(count_template.format(t, p) for t in _CLASSES for p in _CLASSES)
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count customers by true and predicted class. Always returns four rows."""
    stack_args = ", ".join(f"{t}, {p}, n{t}{p}" for t in _CLASSES for p in _CLASSES)
    matrix_df = _confusion_counts(predictions).selectExpr(f"stack(4, {stack_args})")
    return matrix_df.toDF("churn_true", "churn_pred_0_1", "n")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    support = [F.expr(f"n{label}0 + n{label}1") for label in _CLASSES]
    total_support = support[0] + support[1]

    def compute_class_metrics(label: int) -> list[Column]:
        num_correct = F.col(f"n{label}{label}")
        num_predicted = F.expr(f"n0{label} + n1{label}")
        f1 = _ratio_or_zero(num_correct * 2, num_predicted + support[label])
        return [
            _ratio_or_zero(num_correct, num_predicted),
            _ratio_or_zero(num_correct, support[label]),
            f1,
        ]

    retained_metrics, churned_metrics = map(compute_class_metrics, _CLASSES)
    metric_pairs = list(zip(retained_metrics, churned_metrics, strict=True))
    weighted_avgs = [
        _ratio_or_zero(a * support[0] + b * support[1], total_support)
        for a, b in metric_pairs
    ]
    report_rows = {
        "0": [*retained_metrics, support[0]],
        "1": [*churned_metrics, support[1]],
        "accuracy": [
            *[_ratio_or_zero(F.expr("n00 + n11"), total_support)] * 3,
            total_support,
        ],
        "macro avg": [*((a + b) / 2 for a, b in metric_pairs), total_support],
        "weighted avg": [*weighted_avgs, total_support],
    }
    stack_args = (
        expr
        for name, metrics in report_rows.items()
        for expr in (F.lit(name), *metrics)
    )
    report_df = _confusion_counts(predictions).select(
        F.stack(F.lit(len(report_rows)), *stack_args)
    )
    return report_df.toDF("line", "precision", "recall", "f1", "support")


def compute_decile_lift(predictions: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute calibration, lift and cumulative gain per equal-sized bucket, highest scores first."""
    scores_df = predictions.select("cust_uid", "churn_prob", "churn_true")
    ranked_df, num_customers = with_row_number(scores_df, targeting_order(), "place")
    deciles_df = ranked_df.groupBy(
        ntile_from_row_number(F.col("place"), num_customers, num_buckets).alias(
            "decile"
        )
    ).agg(
        F.count("*").alias("customers"),
        F.sum("churn_true").alias("churners"),
        F.avg("churn_prob").alias("avg_score"),
    )
    deciles = sorted(deciles_df.collect())
    running_totals = list(
        accumulate((decile.churners for decile in deciles), initial=0)
    )
    cumulative_churners = typed_literal(running_totals, "array<bigint>")[
        F.col("decile")
    ]
    total_churners = F.lit(running_totals[-1])
    churn_rate = fraction("churners", "customers")
    return create_small_dataframe(
        predictions.sparkSession, deciles, deciles_df.schema
    ).select(
        "*",
        churn_rate.alias("churn_rate"),
        fraction(churn_rate * num_customers, total_churners).alias("lift"),
        fraction(cumulative_churners, total_churners).alias("cumulative_gain"),
    )


def evaluate_predictions(predictions: DataFrame) -> dict:
    """Collect the ROC AUC, classification report and confusion matrix as plain Python values."""
    [auc_row], report, matrix = map_concurrently(
        predictions.sparkSession,
        lambda metric_fn: [row.asDict() for row in metric_fn(predictions).collect()],
        [roc_auc, classification_report, confusion_matrix],
    )
    return {
        "auc": auc_row["auc"],
        "classification_report": report,
        "confusion_matrix": matrix,
    }
