"""Tests for atomic table writes and scratch storage in the shared folder."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.errors import BadDataError, MissingInputError
from holdfast.frames import create_small_dataframe
from holdfast.plans import housekeeping, marts, staging
from holdfast.plans.publishing import publish_mart
from holdfast.sources import tables
from holdfast.sources.csv_output import export_csv
from holdfast.sources.scratch import SHARED_FOLDER_SETTING, materialize
from holdfast.sources.warehouse import Warehouse
from tests import samples
from tests.compare import assert_rows_equal, to_local_path
from tests.samples import order


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "cust_uid string, n int")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingInputError, match="has not been built"):
        warehouse.mart("pairs").read()


def test_failed_write_preserves_previous_version(spark, warehouse, pairs):
    table = warehouse.mart("pairs")
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(9).selectExpr("string(id) cust_uid", "int(1 / (id - 8)) n")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(spark.table("mart.pairs"), [("a", 1)])


@pytest.mark.parametrize("key", ["a", None], ids=["repeated", "null"])
def test_publish_mart_rejects_duplicate_or_null_keys(warehouse, pairs, key):
    publish_mart(warehouse, "rfm", pairs(("a", 1)))
    with pytest.raises(BadDataError, match="null or repeated keys"):
        publish_mart(warehouse, "rfm", pairs(("a", 2), (key, 3)))
    assert_rows_equal(warehouse.mart("rfm").read(), [("a", 1)])


def test_replace_does_not_affect_existing_readers(warehouse, pairs):
    table = warehouse.mart("pairs")
    previous_df = table.replace(pairs(("a", 1)))
    table.replace(pairs(("b", 2)))
    assert_rows_equal(previous_df, [("a", 1)])
    assert_rows_equal(table.read(), [("b", 2)])


def test_upserts_insert_update_and_delete_across_compaction(
    spark, warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    table = warehouse.mart("pairs")
    table.replace(pairs(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    steps = [
        ([("a", 3), ("c", 1)], [("a", 3), ("b", 1), ("c", 1), (None, 1)]),
        ([("c", 0), (None, 2)], [("a", 3), ("b", 1), (None, 2)]),
        ([("c", 4), ("b", 0), ("z", 0)], [("a", 3), ("c", 4), (None, 2)]),
    ]
    for patch, expected in steps:
        table.upsert(pairs(*patch), ["cust_uid"], delete_if=F.col("n") == 0)
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(spark.table("mart.pairs"), expected)


def test_replace_partitions_overwrites_only_target_partitions(warehouse, pairs):
    table = warehouse.mart("pairs")
    table.replace_partitions(pairs(("a", 1), ("b", 1), ("c", 2)), "n")
    table.replace_partitions(pairs(("d", 1), ("e", 3)), "n")
    assert_rows_equal(table.read(), [("d", 1), ("c", 2), ("e", 3)])
    table.replace_partitions(pairs(), "n", values=[2])
    assert_rows_equal(table.read(), [("d", 1), ("e", 3)])


def test_unrelated_file_in_versions_folder_is_ignored(warehouse, pairs):
    table = warehouse.mart("pairs")
    table.replace(pairs(("a", 1)))
    (to_local_path(table.path) / "_versions" / "notes.txt").touch()
    table.append(pairs(("b", 2)))
    assert table.version_number() == 2
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_base_data(
    spark, warehouse, pairs, monkeypatch, change
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    table = warehouse.mart("pairs")
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS cust_uid", "0 AS n")
    )
    base_path = table.location()
    for n in range(1, 10):
        df = pairs(("always", n), (f"c{n}", n))
        table.append(df) if change == "append" else table.upsert(df, ["cust_uid"])
        assert len(table.folders_in_use()) <= 4 and base_path in table.folders_in_use()
    repeated_key_values = range(1, 10) if change == "append" else [9]
    expected = [("always", n) for n in repeated_key_values] + [
        (f"c{n}", n) for n in range(1, 10)
    ]
    assert_rows_equal(spark.table("mart.pairs").filter("n > 0"), expected)


def test_warehouse_path_supports_spaces_and_special_characters(spark, tmp_path, pairs):
    table = Warehouse(spark, str(tmp_path / "it's [a] shop")).mart("pairs")
    table.replace(pairs(("a", 1)))
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(spark.table("mart.pairs"), [("a", 1)])
    table.append(pairs(("b", 2)))
    assert_rows_equal(spark.table("mart.pairs"), [("a", 1), ("b", 2)])


def test_stored_tables_can_be_read_by_downstream_jobs(spark, warehouse):
    raw_table = warehouse.raw("features_orders")
    raw_table.replace(
        samples.raw(spark, "features_orders", [order("o1", "A", "2018-01-01", 5)])
    )
    corrected_df = samples.raw(
        spark, "features_orders", [order("o1", "B", "2018-01-01", 7)]
    )
    raw_table.upsert(corrected_df, ["order_id"])
    source = warehouse.path("raw")
    assert_rows_equal(marts.rfm(spark, source), [("B", 0, 1, 7)])
    for target in (warehouse.root, None):
        staging.stage_orders(spark, source, warehouse=target)
        assert_rows_equal(spark.table("staging.orders").select("cust_uid"), [("B",)])
    assert raw_table.version_number() == 2


def test_superseded_data_lists_only_unreferenced_paths(spark, warehouse, pairs):
    table, folders = warehouse.mart("pairs"), []
    for n in range(4):
        table.replace(pairs(("a", n)))
        folders.append(table.location())
        export_csv(table.read(), warehouse.output_path("bi_exports", "pairs.csv"))
        if n == 0:
            warehouse.raw("pairs").attach_table(table)
    warehouse.mart("by_n").replace_partitions(pairs(("a", 1)), "n")
    orphaned_path = table.write_unpublished(pairs(("a", 9)))
    expected = [
        folders[1],
        orphaned_path,
        warehouse.output_path("bi_exports", "_superseded"),
    ]
    superseded_df = housekeeping.superseded_data(spark, warehouse.root)
    assert_rows_equal(superseded_df.select("path"), [(path,) for path in expected])


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_materialize_leaves_checkpoint_dir_unset(spark):
    materialize(spark.range(1))
    assert (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or not spark.sparkContext.getCheckpointDir()
    )
