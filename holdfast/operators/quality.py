"""Raw data quality checks: keys, rules, referential integrity, reconciliation and profiling.

Cross-table checks union the tables and aggregate once instead of joining them pairwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import BadDataError
from holdfast.frames import join_null_safe, stack
from holdfast.functions.arithmetic import typed_literal, fraction, rounded_ratio
from holdfast.functions.sketches import hll_sketch_sql
from holdfast.operators.joins import look_up
from holdfast.schemas import TEXT, TOTAL
from holdfast.sources.scratch import materialize

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = "0.01"

# Failure conditions for raw order rows, by rule name. A comparison with null is not a failure.
ORDER_RULES = {
    "null_order_id": "order_id IS NULL",
    "null_cust_uid": "cust_uid IS NULL",
    "null_cust_state": "cust_state IS NULL",
    "null_purchase_time": "order_purchase_timestamp IS NULL",
    "repeated_order_id": "rows_with_order_id > 1",
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "negative_gmv": "gmv < 0",
    "review_out_of_range": "review_score < 1 OR review_score > 5",
}


def _find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their row count ``n``. Reads only the key columns."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return key_counts.filter(reduce(or_, map(F.isnull, keys), F.col("n") > 1))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their total (``n``) and distinct (``versions``) row counts.

    Keys are counted first so that only the violating rows are compared across all columns.
    """
    invalid_df = join_null_safe(
        df, materialize(_find_invalid_keys(df, keys)), keys, "left_semi"
    )
    return (
        invalid_df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("n"), F.count("*").alias("versions"))
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``BadDataError`` unless the key is non-null and unique."""
    example = _find_invalid_keys(df, keys).first()
    if example:
        raise BadDataError(
            f"{dataset_name} has null or repeated keys, such as {example.asDict()}"
        )


def failing_orders(raw_orders: DataFrame) -> DataFrame:
    """Return raw order rows that fail any of ``ORDER_RULES``, with their ``broken_rules``."""
    duplicate_ids = (
        raw_orders.groupBy("order_id")
        .agg(F.count("order_id").alias("rows_with_order_id"))
        .filter("rows_with_order_id > 1")
    )
    broken_rules = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), rule)
                for rule, condition in ORDER_RULES.items()
            )
        )
    )
    return (
        look_up(raw_orders, duplicate_ids, "order_id")
        .filter(" OR ".join(ORDER_RULES.values()))
        .select(*raw_orders.columns, broken_rules.alias("broken_rules"))
    )


def summarize_rule_failures(failed_df: DataFrame, checked_rows: int) -> DataFrame:
    """Return the count and share of checked rows that failed each rule, plus an 'any_rule' row."""
    failure_counts = failed_df.agg(
        *(
            F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
            for rule in ORDER_RULES
        ),
        F.count("*").alias("any_rule"),
    )
    by_rule = failure_counts.unpivot([], failure_counts.columns, "rule", "failed_rows")
    return by_rule.withColumn(
        "failed_share", fraction("failed_rows", F.lit(checked_rows))
    )


def _find_orphan_keys(
    key: str, tables: Mapping[str, DataFrame], relations: Sequence[tuple[str, str]]
) -> DataFrame:
    references = stack(
        df.select(F.col(key).alias("key_value"), F.lit(name).alias("user"))
        for name, df in tables.items()
    ).filter("key_value IS NOT NULL")
    key_counts = references.groupBy("key_value").agg(
        *(F.count_if(F.col("user") == name).alias(name) for name in tables)
    )
    orphan_cols = (
        F.when(F.col(target) == 0, F.col(source)).alias(f"{source}_without_{target}")
        for source, target in relations
    )
    by_relation = key_counts.select("key_value", *orphan_cols).unpivot(
        "key_value", None, "relation", "n"
    )
    return by_relation.filter("n > 0").select("relation", "key_value", "n")


def orphan_references(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return IDs found in one table but missing from a related one, with their row count ``n``."""
    order_tables = {
        "order": orders,
        "item": items,
        "review": reviews,
        "payment": payments,
    }
    order_relations = [
        ("item", "order"),
        ("review", "order"),
        ("payment", "order"),
        ("order", "item"),
        ("order", "payment"),
    ]
    product_tables = {"item": items, "product": products}
    return _find_orphan_keys("order_id", order_tables, order_relations).union(
        _find_orphan_keys("product_id", product_tables, [("item", "product")])
    )


def order_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return raw order totals and scores that do not match their item, payment or review rows."""
    details = stack(
        [
            items.select("order_id", "price", "freight_value"),
            payments.select("order_id", "pay_total"),
            reviews.select("order_id", "review_score"),
        ]
    )
    measures = {
        "merchandise_total": F.sum("price"),
        "freight_total": F.sum("freight_value"),
        "pay_total": F.sum("pay_total"),
        "review_score": rounded_ratio(F.sum("review_score"), F.count("review_score")),
    }
    recomputed = details.groupBy("order_id").agg(
        *(
            value.cast(TOTAL).alias(f"recomputed_{name}")
            for name, value in measures.items()
        )
    )
    stack_args = ", ".join(f"'{name}', {name}, recomputed_{name}" for name in measures)
    mismatches = (
        look_up(orders.filter("order_id IS NOT NULL"), recomputed, "order_id")
        .selectExpr(
            "order_id",
            f"stack({len(measures)}, {stack_args}) AS (measure, stated, recomputed)",
        )
        .filter(
            f"abs(stated - recomputed) > {TOLERANCE} OR isnull(stated) != isnull(recomputed)"
        )
    )
    difference = (F.col("stated") - F.col("recomputed")).cast(TOTAL)
    # Materialize first: Spark won't split a skewed join if an aggregation reuses its partitioning.
    return materialize(mismatches).distinct().withColumn("difference", difference)


def column_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan: nulls, blanks, max length and approximate distinct count."""

    def build_profile_sql(name: str) -> str:
        quoted_name = f"`{name}`"
        is_text = df.schema[name].dataType == TEXT
        blank_count = f"count_if(trim({quoted_name}) = '')" if is_text else "NULL"
        max_length = f"max(length({quoted_name}))" if is_text else "NULL"
        return f"""struct(
            count(*) AS row_count,
            count(*) - count({quoted_name}) AS null_count,
            bigint({blank_count}) AS blank_count,
            int({max_length}) AS max_length,
            hll_sketch_estimate({hll_sketch_sql(quoted_name)}) AS distinct_values)"""

    profiles = df.selectExpr(
        f"array({', '.join(map(build_profile_sql, df.columns))}) AS profiles"
    )
    column_name = typed_literal(df.columns, "array<string>")[F.col("pos")].alias(
        "column_name"
    )
    return profiles.select(F.posexplode("profiles")).select(column_name, "col.*")
