"""Tests for ingesting drop folders and the landing zone. The malformed files are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from holdfast import schemas
from holdfast.errors import MissingInputError
from holdfast.frames import create_small_dataframe
from holdfast.plans import end_to_end, ingestion, marts_sql
from holdfast.sources.inference import TYPES_BY_NAME, profile_files
from holdfast.sources.ingest import ingest_directory
from tests import brute_force, samples
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

ORDER_TYPES = [column.dataType.simpleString() for column in schemas.ORDERS]


@pytest.fixture
def drop_folder(tmp_path):
    def write(contents: dict[str, str]) -> str:
        (tmp_path / "drop").mkdir(exist_ok=True)
        for name, text in contents.items():
            (tmp_path / "drop" / name).write_text(text)
        return str(tmp_path / "drop")

    return write


@pytest.fixture(scope="module")
def landed(medium_source):
    """Map each landing zone CSV file name to its column names and its fields by record ID."""
    headers = pq.read_table(f"{medium_source}/landing_files.parquet").to_pylist()
    files = {
        file["file_name"]: (file["header_line"].split(","), {}) for file in headers
    }
    for record in pq.read_table(f"{medium_source}/landing_records.parquet").to_pylist():
        _, records = files[record["file_name"]]
        records[record["record_id"]] = brute_force.split_fields(record["record_text"])
    return {
        name: content
        for name, content in files.items()
        if name.lower().endswith(".csv")
    }


def get_statuses_by_file(outcomes):
    return {
        outcome.file_name: (outcome.status, outcome.row_count) for outcome in outcomes
    }


def test_type_inference_rules(spark):
    cases = [
        ("is_heavy_bulky", ["", ""], "string"),
        (" Order_ID ", ["1", "2"], "string"),
        ("n_items", ["1", "2"], "decimal(18,6)"),
        ("late_flag", ["0", ""], "boolean"),
        ("a", ["Y", " n", "TRUE", ""], "boolean"),
        ("a", ["1", "1"], "boolean"),
        ("a", ["1", "2", "9" * 30], "bigint"),
        ("a", ["1.0", "2"], "decimal(18,6)"),
        ("a", ["1e3", "2"], "decimal(18,6)"),
        ("a", ["1", ""], "decimal(18,6)"),
        ("a", ["1", '""'], "string"),
        ("a", ["5", "six,and more fields"], "bigint"),
        ("a", ["2018-01-05 06:00:00", "2018-01-06", ""], "timestamp_ntz"),
        ("a", ["2018-01-05", "2018-13-01"], "string"),
    ]
    headers = {str(n): [name, "end"] for n, (name, _, _) in enumerate(cases)}
    records = [
        (str(n), f"{value},x")
        for n, (_, values, _) in enumerate(cases)
        for value in values
    ]
    df = create_small_dataframe(spark, records, "file_name string, record_text string")
    inferred = [
        profile.columns[0].type_name()
        for profile in profile_files(headers, df).values()
    ]
    assert inferred == [expected_type for _, _, expected_type in cases]


def test_profile_detects_numeric_overflow(spark):
    cases = {
        "999999999999": ("bigint", True),
        "9223372036854775807": ("bigint", True),
        "9223372036854775808": ("bigint", False),
        "999999999999.9999994": ("decimal(18,6)", True),
        "999999999999.9999995": ("decimal(18,6)", False),
        "1e12": ("decimal(18,6)", False),
    }
    df = create_small_dataframe(
        spark, [("f", ",".join(cases))], "file_name string, record_text string"
    )
    columns = profile_files({"f": list(cases)}, df)["f"].columns
    assert {c.header: (c.type_name(), c.fits(c.type_name())) for c in columns} == cases


def test_each_file_loads_atomically(spark, warehouse, drop_folder):
    folder = drop_folder(
        {
            "Features_Orders.CSV": (
                'order_id,Pay Total (R$),note\n007,1.5,"a\nb"\n007,1.5,"a\nb"\n8,,""\n'
            ),
            "products_clean.csv": "product_id,is_heavy_bulky\np1,yes\np2,perhaps\n",
            "order_items_clean.csv": "order_id,price\no1,5\no2\n",
            "order_reviews_dedup.csv": "order_id,review_score\n",
            "sellers.csv": "seller_id\ns1\n",
            "readme.txt": "hello",
        }
    )
    assert get_statuses_by_file(ingest_directory(warehouse, folder)) == {
        "Features_Orders.CSV": ("loaded", 3),
        "products_clean.csv": ("failed", None),
        "order_items_clean.csv": ("failed", None),
        "order_reviews_dedup.csv": ("loaded", 0),
        "payments_order_agg.csv": ("missing", None),
        "sellers.csv": ("ignored", None),
    }
    loaded_df = spark.table("raw.features_orders")
    assert loaded_df.columns == ["order_id", "pay_total__r__", "note"]
    assert_rows_equal(
        loaded_df, [("007", 1.5, "a\nb"), ("007", 1.5, "a\nb"), ("8", None, "")]
    )
    assert not warehouse.raw("products_clean").exists()


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, warehouse, drop_folder
):
    ingest_directory(warehouse, drop_folder({"features_orders.csv": "order_id\no1\n"}))
    items = warehouse.raw("order_items_clean")
    schema = "order_id string, price decimal(18,6)"
    items.replace(create_small_dataframe(spark, [], schema))
    items.write_unpublished(create_small_dataframe(spark, [("o1", None)], schema))
    folder = drop_folder(
        {
            "features_orders.csv": "other\n1\n2\n",
            "order_items_clean.csv": "order_id,price\no1,5\no1,5\n",
        }
    )
    for status in ("loaded", "skipped"):
        outcomes = get_statuses_by_file(ingest_directory(warehouse, folder))
        assert outcomes["features_orders.csv"] == ("skipped", 1)
        assert outcomes["order_items_clean.csv"] == (status, 2)
    assert items.read().dtypes == [("order_id", "string"), ("price", "decimal(18,6)")]


def test_raises_when_folder_is_missing_or_has_no_expected_files(
    warehouse, drop_folder, tmp_path
):
    with pytest.raises(MissingInputError, match="no drop folder"):
        ingest_directory(warehouse, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError, match="holds none of"):
        ingest_directory(warehouse, drop_folder({"sellers.csv": "seller_id\n"}))


def test_dashboards_require_order_items(spark, drop_folder):
    with pytest.raises(MissingInputError, match="order_items_clean.csv is missing"):
        end_to_end.drop_folder_to_dashboards(
            spark, drop_folder({"features_orders.csv": "a\n1\n"})
        )


def test_landing_files_load_unless_field_counts_mismatch(spark, medium_source, landed):
    expected = {
        f"{table}.csv": (f"{table}.csv", table, "missing", None)
        for table in schemas.RAW_TABLES
    }
    for name, (header, records) in landed.items():
        field_counts_match = all(
            len(fields) == len(header) for fields in records.values()
        )
        outcome = ("loaded", len(records)) if field_counts_match else ("failed", None)
        if name.lower() in expected:
            expected[name.lower()] = (name, name.lower()[:-4], *outcome)
        else:
            expected[name.lower()] = (name, None, "ignored", None)
    assert_rows_equal(
        ingestion.ingest_csv_folder(spark, medium_source), expected.values()
    )


def test_infers_landing_file_column_types(spark, medium_source, landed):
    def infer_type(name, raw_values):
        values = [value for value in raw_values if value is not None]
        if not values:
            return "string"
        all_numeric = all(map(brute_force.is_number, values))
        rules = [
            (
                name.strip().lower() in TYPES_BY_NAME,
                TYPES_BY_NAME.get(name.strip().lower()),
            ),
            (all_numeric and None in raw_values, "decimal(18,6)"),
            (brute_force.all_match_kind(values, "boolean"), "boolean"),
            (
                all_numeric,
                (
                    "bigint"
                    if brute_force.all_match_kind(values, "bigint")
                    else "decimal(18,6)"
                ),
            ),
            (brute_force.all_match_kind(values, "timestamp_ntz"), "timestamp_ntz"),
        ]
        return next((type_name for matches, type_name in rules if matches), "string")

    expected = []
    for file_name, (header, records) in landed.items():
        valid_rows = [
            fields for fields in records.values() if len(fields) == len(header)
        ]
        for index, name in enumerate(header):
            safe_name = re.sub(r"\W", "_", name, flags=re.ASCII).lower()
            expected.append(
                (
                    file_name,
                    index + 1,
                    safe_name,
                    infer_type(name, [row[index] for row in valid_rows]),
                )
            )
    assert_rows_equal(ingestion.infer_column_types(spark, medium_source), expected)


def test_reads_landing_orders_with_schema(spark, medium_source, landed):
    _, records = landed["features_orders.csv"]
    expected = [
        map(brute_force.parse_value, fields, ORDER_TYPES) for fields in records.values()
    ]
    assert_rows_equal(ingestion.read_csv_typed(spark, medium_source), expected)


def test_quarantines_malformed_records_with_raw_text(
    spark, medium_source, landed, warehouse
):
    header, records = landed["orders_unchecked.csv"]

    def validate_record(fields):
        invalid_columns = (
            n
            for n, f, t in zip(header, fields, ORDER_TYPES)
            if not brute_force.all_match_kind([f], t)
        )
        reason = (
            "field_count" if len(fields) != len(header) else next(invalid_columns, None)
        )
        if reason:
            return False, reason, None, None
        return (
            True,
            None,
            fields[0],
            brute_force.parse_value(fields[7], "decimal(18,6)"),
        )

    expected = [
        (record_id, *validate_record(fields)) for record_id, fields in records.items()
    ]
    result = ingestion.quarantine_bad_csv_records(
        spark, medium_source, warehouse=warehouse.root
    )
    assert_rows_equal(result, expected)
    rejected = warehouse.table("quarantine", "orders_unchecked").read().collect()
    assert rejected
    assert all(
        brute_force.split_fields(r.record_text) == records[r.record_id]
        for r in rejected
    )


def test_csv_folder_to_dashboards_is_idempotent(
    spark, medium_source, landed, warehouse, tmp_path
):
    extracts = {}
    for file_name, (_, records) in landed.items():
        if (name := file_name.lower()[:-4]) in ("features_orders", "order_items_clean"):
            extracts[name] = [
                {
                    column.name: brute_force.parse_value(
                        field, column.dataType.simpleString()
                    )
                    for column, field in zip(schemas.RAW_TABLES[name], fields)
                }
                for fields in records.values()
            ]
    first_run = end_to_end.csv_folder_to_dashboards(
        spark, medium_source, warehouse=warehouse.root
    )
    assert_matches_sql(
        first_run,
        marts_sql.GEO_STATE,
        samples.write_source(tmp_path / "parsed", **extracts),
    )
    expected = collect_rows(first_run)
    assert_rows_equal(
        end_to_end.csv_folder_to_dashboards(
            spark, medium_source, warehouse=warehouse.root
        ),
        expected,
    )
    assert "loaded" not in {
        file["status"] for file in warehouse.latest_report("ingest").values()
    }
