"""Warehouse maintenance jobs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from holdfast.frames import create_small_dataframe
from holdfast.sources import files
from holdfast.sources.csv_output import LEFTOVER_FOLDERS
from holdfast.sources.warehouse import Warehouse


def superseded_data(
    spark: SparkSession, warehouse: str, *, keep_versions: int = 2
) -> DataFrame:
    """List a warehouse's stale folders and their sizes.

    These are replaced exports and table data not referenced by the latest ``keep_versions``
    versions of any table. Nothing is deleted. Run this only when no other job is writing to the
    warehouse, because data that is about to be published would also be listed.
    """
    if keep_versions < 1:
        raise ValueError(f"keep_versions must be at least 1, not {keep_versions}")
    store = Warehouse(spark, warehouse)
    tables = store.tables()
    referenced_paths = {
        folder for table in tables for folder in table.folders_in_use(keep_versions)
    }
    # The parent folder of a referenced partition is also in use.
    referenced_paths |= {folder.rsplit("/", 1)[0] for folder in referenced_paths}
    stale_paths = [
        path
        for table in tables
        for path in table.folders_written()
        if path not in referenced_paths
    ]
    stale_paths += _find_stale_export_folders(spark, store.output_path())
    path_sizes = [(path, files.size_in_bytes(spark, path)) for path in stale_paths]
    return create_small_dataframe(
        spark, path_sizes, "path string, bytes bigint"
    ).filter("bytes > 0")


def _find_stale_export_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    for name in (
        files.list_names(spark, folder) if files.is_folder(spark, folder) else []
    ):
        if name in LEFTOVER_FOLDERS:
            yield f"{folder}/{name}"
        elif not name.endswith(".csv"):
            yield from _find_stale_export_folders(spark, f"{folder}/{name}")
