"""Jobs that evaluate the delivered churn scores against observed churn in the last 90 days."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml import metrics
from holdfast.ml.churn_model import THRESHOLD
from holdfast.sources.staged import read_delivered_scores, read_staged_orders


def _load_labelled_scores(
    spark: SparkSession, source: str, threshold: float = THRESHOLD
) -> DataFrame:
    scores = read_delivered_scores(spark, source)
    orders = read_staged_orders(spark, source)
    return metrics.join_scores_with_outcomes(scores, orders, threshold)


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact area under the ROC curve for the churn scores."""
    return metrics.roc_auc(_load_labelled_scores(spark, source))


def classification_report(
    spark: SparkSession, source: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 at the given threshold."""
    return metrics.classification_report(
        _load_labelled_scores(spark, source, threshold)
    )


def confusion_matrix(
    spark: SparkSession, source: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Count customers by actual and predicted churn at the given threshold."""
    return metrics.confusion_matrix(_load_labelled_scores(spark, source, threshold))


def score_threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision, recall and false positive rate at every possible threshold."""
    return metrics.compute_threshold_curve(_load_labelled_scores(spark, source))


def score_decile_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute calibration and lift by churn score decile."""
    return metrics.compute_decile_lift(_load_labelled_scores(spark, source))
