"""Readers for staged source extracts, which are the input to most jobs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import staging
from holdfast.sources.extracts import read_extract


def read_staged_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read orders with shortened timestamp column names and the on-time flag."""
    return staging.stage_orders(read_extract(spark, source, "features_orders"))


def read_staged_items(spark: SparkSession, source: str) -> DataFrame:
    """Read order items, filling null amounts with zero."""
    return staging.stage_order_items(read_extract(spark, source, "order_items_clean"))


def read_delivered_scores(
    spark: SparkSession, source: str, optional: bool = False
) -> DataFrame:
    """Read the churn scores that were delivered to the campaign team."""
    return read_extract(spark, source, "campaign_scores", optional)
