"""Ad hoc SQL queries against a warehouse built by an earlier Spark application."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInputError
from holdfast.sources import catalog
from holdfast.sources.warehouse import NAMESPACES, Warehouse


def query_warehouse(spark: SparkSession, warehouse: str, *, sql: str) -> DataFrame:
    """Run SQL against a warehouse's latest published ``raw``, ``staging`` and ``mart`` views.

    Nothing is rebuilt or written, and the views stay registered for the rest of the session.
    """
    published = Warehouse.open(spark, warehouse).register_all()
    # The catalog may still contain views from another warehouse; reject queries that use them.
    views = {
        f"{layer}.{name}"
        for layer in NAMESPACES
        for name in catalog.list_views(spark, layer)
    }
    referenced = set(re.findall(r"\b(?=(\w+\.\w+))", sql.lower().replace("`", "")))
    if stale_views := sorted(referenced & views - published):
        raise MissingInputError(
            f"the warehouse at {warehouse} has no {', '.join(stale_views)}"
        )
    try:
        return spark.sql(sql)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        name = error.getMessageParameters()["relationName"].replace("`", "")
        raise MissingInputError(
            f"the warehouse at {warehouse} has no {name}"
        ) from error
