"""Clean the five raw extracts to their intended grain, recording a reason for each rejected row.

Rows are normalised, validated against their table's rules, and then deduplicated by key. Every
input row is accounted for in either the clean or the rejected output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.frames import require_columns
from holdfast.functions.arithmetic import indicator
from holdfast.operators.joins import look_up
from holdfast.schemas import RAW_TABLES
from holdfast.sources.scratch import materialize


@dataclass(frozen=True)
class CleaningRules:
    """Normalisation, validation and deduplication rules for one extract.

    ``lower_case`` and ``upper_case`` columns are trimmed and case-converted; blanks become null.
    ``composed`` columns are also normalised to Unicode NFC. ``repairs`` maps columns to replacement
    SQL expressions. ``faults`` maps rejection reasons to SQL predicates; the first match is
    reported. ``parent`` is the table whose clean rows ``order_id`` must reference. Deduplication
    keeps the row with the fewest nulls for each ``key``.
    """

    table: str
    key: str | None
    lower_case: Sequence[str]
    faults: Mapping[str, str]
    upper_case: Sequence[str] = ()
    composed: Sequence[str] = ()
    repairs: Mapping[str, str] = field(default_factory=dict)
    parent: str | None = None


_PRODUCT_DIMENSION_COLUMNS = (
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDER_RULES = CleaningRules(
    "features_orders",
    key="order_id",
    lower_case=("order_id", "cust_uid", "customer_id", "main_payment_type"),
    upper_case=("cust_state",),
    # Set invalid delivery times and scores to null; the order itself is still valid.
    repairs={
        "order_delivered_customer_date": (
            "if(order_delivered_customer_date < order_purchase_timestamp, NULL, "
            "order_delivered_customer_date)"
        ),
        "review_score": "if(review_score BETWEEN 1 AND 5, review_score, NULL)",
    },
    faults={
        "missing_order_id": "order_id IS NULL",
        "missing_customer": "cust_uid IS NULL",
        "missing_purchase_time": "order_purchase_timestamp IS NULL",
        "negative_amount": "least(gmv, merchandise_total, freight_total, pay_total) < 0",
    },
)
PRODUCT_RULES = CleaningRules(
    "products_clean",
    key="product_id",
    lower_case=("product_id", "product_category_name"),
    composed=("product_category_name",),
    repairs={
        **{
            name: f"if({name} > 0, {name}, NULL)"
            for name in ("product_weight_g", *_PRODUCT_DIMENSION_COLUMNS)
        },
        "product_volume_cm3": (
            f"CASE WHEN {' AND '.join(f'{dim} > 0' for dim in _PRODUCT_DIMENSION_COLUMNS)} "
            f"THEN try_cast(try_multiply({_PRODUCT_DIMENSION_COLUMNS[0]} * {_PRODUCT_DIMENSION_COLUMNS[1]}, {_PRODUCT_DIMENSION_COLUMNS[2]}) AS decimal(18,6)) "
            "WHEN product_volume_cm3 > 0 THEN product_volume_cm3 END"
        ),
    },
    faults={"missing_product_id": "product_id IS NULL"},
)
# Items are not deduplicated: identical rows represent multiple units of the same product.
ITEM_RULES = CleaningRules(
    "order_items_clean",
    key=None,
    lower_case=("order_id", "product_id", "seller_id"),
    repairs={"freight_value": "coalesce(freight_value, 0)"},
    faults={
        "missing_order_id": "order_id IS NULL",
        "missing_product_id": "product_id IS NULL",
        "missing_seller": "seller_id IS NULL",
        "missing_amount": "price IS NULL",
        "negative_amount": "least(price, freight_value) < 0",
    },
    parent=ORDER_RULES.table,
)
REVIEW_RULES = CleaningRules(
    "order_reviews_dedup",
    key="order_id",
    lower_case=("order_id",),
    repairs={"review_comment": "nullif(trim(review_comment), '')"},
    faults={
        "missing_order_id": "order_id IS NULL",
        "missing_score": "review_score IS NULL",
        "score_out_of_range": "review_score NOT BETWEEN 1 AND 5",
    },
    parent=ORDER_RULES.table,
)
PAYMENT_RULES = CleaningRules(
    "payments_order_agg",
    key="order_id",
    lower_case=("order_id", "main_payment_type"),
    repairs={"installments_max": "if(installments_max < 1, 1, installments_max)"},
    faults={
        "missing_order_id": "order_id IS NULL",
        "missing_amount": "pay_total IS NULL",
        "negative_amount": "pay_total < 0",
    },
    parent=ORDER_RULES.table,
)
RULES = (ORDER_RULES, ITEM_RULES, PRODUCT_RULES, REVIEW_RULES, PAYMENT_RULES)


def _normalise_unicode(text: Column) -> Column:
    """Normalise text to Unicode NFC with a pandas UDF, as Spark has no built-in equivalent."""

    @F.pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return to_nfc(text)


def normalize(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Normalise text columns and repair invalid values without dropping any rows."""

    def trim_to_null(name: str) -> Column:
        return F.nullif(F.trim(name), F.lit(""))

    text_columns = {name: F.lower(trim_to_null(name)) for name in rules.lower_case}
    text_columns |= {name: F.upper(trim_to_null(name)) for name in rules.upper_case}
    text_columns |= {
        name: _normalise_unicode(text_columns[name]) for name in rules.composed
    }
    repairs = {name: F.expr(expr) for name, expr in rules.repairs.items()}
    return df.withColumns(text_columns).withColumns(repairs)


def clean_extract(
    raw: DataFrame, rules: CleaningRules, parent: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split an extract into clean rows and rejected rows with a ``reason`` and ``copies`` count.

    ``parent`` holds the clean rows of ``rules.parent``, for the referential integrity check.
    Rejected rows contain the normalised values that were validated.
    """
    columns = RAW_TABLES[rules.table].names
    require_columns(raw.columns, columns, rules.table)
    df = normalize(raw.select(*columns), rules)
    checks = dict(rules.faults)
    if parent is not None:
        df = df.join(
            parent.select("order_id", F.lit(True).alias("known")), "order_id", "left"
        )
        checks["unknown_order"] = "known IS NULL"
    reason = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in checks.items())
    )
    checked = materialize(df.select(*columns, reason.alias("reason")))
    valid = checked.where("reason IS NULL").drop("reason")
    invalid = checked.where("reason IS NOT NULL").withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    if rules.key is None:
        return valid, invalid
    deduplicated, duplicates = _deduplicate_by_key(valid, rules.key)
    return deduplicated, invalid.unionByName(duplicates)


def _deduplicate_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the most complete row for each key, and the rejected duplicates.

    Only rows with duplicate keys are grouped by all columns.
    """
    columns = df.columns
    duplicate_keys = df.groupBy(key).count().where("count > 1")
    flagged = look_up(df, duplicate_keys, key)
    versions = materialize(
        flagged.where("count > 1").groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    row = F.struct(*columns)
    sort_key = F.struct(
        sum(indicator(F.isnotnull(name)) for name in columns),
        "copies",
        row.alias("row"),
    )
    candidates = look_up(
        versions, versions.groupBy(key).agg(F.max(sort_key).row.alias("best")), key
    )
    is_best = row == F.col("best")
    unique_rows = flagged.where("count IS NULL").select(*columns)
    deduplicated = unique_rows.union(candidates.where(is_best).select(*columns))
    duplicates = candidates.select(
        *columns,
        F.when(is_best, "repeated_row")
        .otherwise("conflicting_version")
        .alias("reason"),
        (F.col("copies") - indicator(is_best)).alias("copies"),
    )
    return deduplicated, duplicates.where("copies > 0")
