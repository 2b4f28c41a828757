"""Builders for small test extracts. All IDs, amounts and texts are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.operators.staging import stage_order_items, stage_orders
from holdfast.schemas import AMOUNT, EXTRACTS, TIME


def order(
    order_id,
    cust_uid,
    purchased_at,
    gmv=None,
    delivered=None,
    promised=None,
    **extra_columns,
) -> dict:
    """Build a raw order row. Unspecified columns default to null."""
    return {
        "order_id": order_id,
        "cust_uid": cust_uid,
        "order_purchase_timestamp": purchased_at,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": promised,
        "gmv": gmv,
        **extra_columns,
    }


def item(order_id, seller_id, price, freight=None, product_id=None) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "seller_id": seller_id,
        "price": price,
        "freight_value": freight,
    }


def change(change_id, changed_at, row: dict, deleted=False) -> dict:
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_deleted": deleted,
        **row,
    }


def contact(contact_id, cust_uid, sent_at, discount, experiment="spring") -> dict:
    arm = "treated" if discount else "control"
    values = contact_id, cust_uid, experiment, arm, discount, sent_at
    return dict(zip(EXTRACTS["campaign_contacts"].names, values, strict=True))


def to_arrow_table(extract_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the extract's schema, casting ISO timestamps and numeric amounts."""
    schema = EXTRACTS[extract_name]

    def cast_value(column: str, value):
        if value is not None and schema[column].dataType == AMOUNT:
            return Decimal(str(value))
        if isinstance(value, str) and schema[column].dataType == TIME:
            return datetime.fromisoformat(value)
        return value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def raw(spark: SparkSession, extract_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(extract_name, rows), EXTRACTS[extract_name]
    )


def orders(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_orders(raw(spark, "features_orders", rows))


def items(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_order_items(raw(spark, "order_items_clean", rows))


def write_source(source_dir: Path, **extracts: list[dict]) -> str:
    """Write each extract to the source directory as Parquet. Unspecified extracts are empty."""
    source_dir.mkdir(exist_ok=True)
    for name in EXTRACTS:
        pq.write_table(
            to_arrow_table(name, extracts.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def make_edge_case_extracts(seed: int = 7) -> dict[str, list[dict]]:
    """Generate extracts with nulls, duplicates, ties, edge-case text, boundary dates and key skew."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def skewed_choice(hot_key: str, other_keys: list[str]):
        return hot_key if rng.random() < 0.3 else choice_or_null(*other_keys)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    edge_case_strings = [
        "",
        " ",
        "a ",
        "A",
        "NA",
        "007",
        'say "hi", ok',
        "two\nlines",
        "\\",
        "é",
        "～",
        "😀",
    ]
    customers = edge_case_strings + [f"c{n}" for n in range(110)]
    order_ids = edge_case_strings + [f"o{n}" for n in range(300)]
    sellers = edge_case_strings[:4] + [f"s{n}" for n in range(25)]
    products = [f"p{n}" for n in range(20)]
    amounts = (
        0,
        "0.01",
        "-12.5",
        10,
        10,
        20,
        "19.99",
        "33.333333",
        "0.000001",
        250,
        "1999.9",
    )
    scores = (1, 2, "2.5", 3, "4.125", 5, 5, 0, 10, "-0.5")
    payment_types = (
        "credit_card",
        "CREDIT_CARD",
        "boleto",
        "Boleto",
        " voucher",
        "voucher",
        "",
    )

    def generate_order() -> dict:
        days_ago = 30 * rng.randrange(17) + rng.choice((0, 0, 1, 29, rng.randrange(30)))
        day = datetime(2018, 11, 4) - timedelta(days_ago)
        purchased_at = day + timedelta(
            seconds=rng.choice((0, 1800, 1800.000001, 1830, 86_399.5))
        )
        promised = day + timedelta(10)
        return order(
            (
                skewed_choice("o0", order_ids)
                if rng.random() < 0.8
                else choice_or_null(*order_ids)
            ),
            skewed_choice("reseller", customers),
            choice_or_null(purchased_at),
            gmv=choice_or_null(*amounts),
            delivered=choice_or_null(
                promised,
                promised + timedelta(hours=12),
                purchased_at - timedelta(1.3),
                purchased_at + timedelta(3),
            ),
            promised=choice_or_null(promised),
            customer_id=choice_or_null(f"k{rng.randrange(1500)}"),
            cust_state=skewed_choice("SP", ["RJ", "MG", "UNK", "sp", "SP ", ""]),
            merchandise_total=choice_or_null(*amounts),
            freight_total=choice_or_null(*amounts),
            pay_total=choice_or_null(*amounts),
            review_score=choice_or_null(*scores),
            main_payment_type=choice_or_null(*payment_types),
            any_heavy_bulky=choice_or_null(True, False),
        )

    def generate_item() -> dict:
        return item(
            skewed_choice("o0", [*order_ids, "unknown"]),
            skewed_choice("megastore", sellers),
            choice_or_null(*amounts),
            choice_or_null(0, 5, "0.01"),
            skewed_choice("p0", [*products, "unknown"]),
        )

    def generate_product() -> dict:
        return {
            "product_id": choice_or_null(*products),
            "product_category_name": choice_or_null(
                "toys", "Toys", "toys ", "", "café", "cafe\u0301"
            ),
            "product_weight_g": choice_or_null(0, 300, "4999.999999", 5000),
            "product_length_cm": choice_or_null(10, 50),
            "product_height_cm": choice_or_null(30, "29.999999"),
            "product_width_cm": choice_or_null(30, 2),
            "product_volume_cm3": choice_or_null(1, 90_000),
            "is_heavy_bulky": choice_or_null(True, False),
        }

    def generate_review() -> dict:
        values = (
            choice_or_null(*order_ids, "unknown"),
            choice_or_null(*scores),
            choice_or_null(*edge_case_strings),
        )
        return dict(zip(EXTRACTS["order_reviews_dedup"].names, values, strict=True))

    def generate_payment() -> dict:
        values = (
            choice_or_null(*order_ids, "unknown"),
            choice_or_null(*payment_types),
            choice_or_null(*amounts),
        )
        values += choice_or_null(0, 1, 3), choice_or_null(1, 2)
        return dict(zip(EXTRACTS["payments_order_agg"].names, values, strict=True))

    def generate_score() -> dict:
        probability = choice_or_null(
            0.0, 0.5, 0.9, 1.0, float("nan"), rng.random(), rng.random()
        )
        return {
            "cust_uid": choice_or_null(*customers, "stranger"),
            "churn_prob": probability,
        }

    def generate_change(change_id: int) -> dict:
        order_id = rng.choice([*order_ids[:40], "new"])
        deleted = rng.random() < 0.25
        row = (
            {"order_id": order_id}
            if deleted
            else generate_order() | {"order_id": order_id}
        )
        return change(change_id, datetime(2018, 11, rng.randrange(5, 8)), row, deleted)

    def generate_contact(contact_id: int) -> dict:
        discount = rng.choice((0, "0.05", "0.1"))
        return contact(
            contact_id,
            skewed_choice("reseller", customers),
            generate_order()["order_purchase_timestamp"],
            discount,
            rng.choice(["spring", "autumn", "Spring" if discount else "spring"]),
        )

    return {
        "features_orders": add_duplicates([generate_order() for _ in range(450)]),
        "order_items_clean": add_duplicates([generate_item() for _ in range(400)]),
        "products_clean": add_duplicates([generate_product() for _ in range(30)]),
        "order_reviews_dedup": add_duplicates([generate_review() for _ in range(200)]),
        "payments_order_agg": add_duplicates([generate_payment() for _ in range(250)]),
        "campaign_scores": add_duplicates([generate_score() for _ in range(160)]),
        "order_changes": add_duplicates(
            [generate_change(n) for n in rng.sample(range(80), 80)]
        ),
        "campaign_contacts": add_duplicates(
            [generate_contact(n) for n in rng.sample(range(250), 250)]
        ),
        "campaign_orders": add_duplicates([generate_order() for _ in range(300)]),
    }
