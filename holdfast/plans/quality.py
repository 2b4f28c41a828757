"""Jobs that validate and clean the raw extracts before downstream processing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import map_concurrently
from holdfast.errors import BadDataError
from holdfast.frames import create_small_dataframe, stack
from holdfast.operators import cleaning, quality
from holdfast.schemas import RAW_TABLES
from holdfast.sources.extracts import read_extract
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Expected primary key for each raw table that has one.
RAW_KEYS = {rules.table: rules.key for rules in cleaning.RULES if rules.key}


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate keys in the raw tables, with their total and distinct row counts."""

    def check_table(name: str) -> DataFrame:
        key = RAW_KEYS[name]
        return quality.find_key_violations(
            read_extract(spark, source, name), [key]
        ).select(
            F.lit(name).alias("table_name"),
            F.col(key).alias("key_value"),
            "n",
            "versions",
        )

    return stack(map_concurrently(spark, check_table, RAW_KEYS))


def order_quality_checks(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count the order rows that violate each rule. Violations are logged but do not fail the job.

    Failing rows are written to ``quarantine/failing_orders`` with the rules they violate.
    """
    orders = read_extract(spark, source, "features_orders")
    table = Warehouse(spark, warehouse).table("quarantine", "failing_orders")
    failed_df = table.replace(quality.failing_orders(orders))
    total_count = orders.count()
    failed_count = failed_df.count()
    if failed_count:
        log.warning(
            "%d of %d order rows break a rule; see %s",
            failed_count,
            total_count,
            table.path,
        )
    return quality.summarize_rule_failures(failed_df, total_count)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find order and product IDs in the raw tables that have no match in the related table."""
    extracts = {name: read_extract(spark, source, name) for name in RAW_TABLES}
    return quality.orphan_references(
        orders=extracts["features_orders"],
        items=extracts["order_items_clean"],
        products=extracts["products_clean"],
        reviews=extracts["order_reviews_dedup"],
        payments=extracts["payments_order_agg"],
    )


def order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose totals or review score do not match their item, payment and review rows."""
    return quality.order_reconciliation(
        orders=read_extract(spark, source, "features_orders"),
        items=read_extract(spark, source, "order_items_clean"),
        payments=read_extract(spark, source, "payments_order_agg"),
        reviews=read_extract(spark, source, "order_reviews_dedup"),
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw column: null and blank counts, max length and approximate distinct count."""
    return stack(
        quality.column_profile(read_extract(spark, source, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLES
    )


def clean_and_normalize_extracts(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Normalise and deduplicate each extract into ``clean``, writing other rows to ``rejected``.

    Returns input row counts by table and ``outcome``, which is 'clean' or the rejection reason.
    """
    store = Warehouse(spark, warehouse)

    def clean_and_count(rules: cleaning.CleaningRules) -> list[tuple[str, str, int]]:
        counts = _clean_table(store, read_extract(spark, source, rules.table), rules)
        return [(rules.table, outcome, n) for outcome, n in counts.items()]

    independent = [rules for rules in cleaning.RULES if not rules.parent]
    dependent = [rules for rules in cleaning.RULES if rules.parent]
    results = map_concurrently(spark, clean_and_count, independent) + map_concurrently(
        spark, clean_and_count, dependent
    )
    outcomes = [outcome for table_outcomes in results for outcome in table_outcomes]
    return create_small_dataframe(
        spark, outcomes, "table_name string, outcome string, row_count bigint"
    )


def _clean_table(
    store: Warehouse, raw_df: DataFrame, rules: cleaning.CleaningRules
) -> dict[str, int]:
    """Clean one table and publish it if its primary key is valid and its row counts reconcile."""
    parent_df = store.table("clean", rules.parent).read() if rules.parent else None
    clean_df, rejected_df = cleaning.clean_extract(raw_df, rules, parent_df)
    rejected_df = store.table("rejected", rules.table).replace(rejected_df)
    rejected_counts = dict(rejected_df.groupBy("reason").sum("copies").collect())
    expected_count = raw_df.count() - sum(rejected_counts.values())

    def audit(written_df: DataFrame) -> None:
        if written_df.count() != expected_count:
            raise BadDataError(
                f"the clean and rejected rows of {rules.table} do not add up"
            )
        if rules.key:
            quality.validate_primary_key(
                written_df, [rules.key], f"the clean table {rules.table}"
            )

    store.table("clean", rules.table).replace(clean_df, audit=audit)
    return {"clean": expected_count, **rejected_counts}
