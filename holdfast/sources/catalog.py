"""Spark catalog namespaces and views that expose the warehouse to SQL users."""

import threading
from collections import defaultdict

from pyspark.sql import SparkSession

# Replacing a view in the catalog is not atomic, so lock per view name.
_NAME_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{escaped_location}'")


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. If a table has the same name, raise rather than drop it."""
    with _NAME_LOCKS[name]:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def list_views(spark: SparkSession, namespace: str) -> list[str]:
    """Return the names of the non-temporary views in a namespace."""
    views = spark.sql(f"SHOW VIEWS IN {namespace}").collect()
    return [view.viewName for view in views if not view.isTemporary]
