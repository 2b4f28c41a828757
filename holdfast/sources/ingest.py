"""Ingest CSV files from a drop folder into typed raw tables."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.concurrency import map_concurrently
from holdfast.errors import BadDataError, MissingInputError
from holdfast.schemas import RAW_TABLES
from holdfast.sources import files
from holdfast.sources.csv_input import CsvFile, open_csv, parse_records
from holdfast.sources.inference import FileProfile, is_csv, profile_files, table_name
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class FileIngestResult(NamedTuple):
    """Ingestion result for one file: 'loaded', 'skipped', 'failed', 'missing' or 'ignored'."""

    file_name: str
    table_name: str | None
    status: str
    row_count: int | None = None
    problem: str | None = None

    @property
    def is_available(self) -> bool:
        return self.status in ("loaded", "skipped")


def ingest_directory(
    warehouse: Warehouse,
    folder: str,
    allowed_tables: Collection[str] = tuple(RAW_TABLES),
) -> list[FileIngestResult]:
    """Load ``<table>.csv`` (case-insensitive) for each allowed table that has no rows yet.

    Each file loads atomically, and a failed file does not block the others. Pending work is
    determined only from the stored tables, so an interrupted load can safely be rerun.
    """
    spark = warehouse.spark
    if not files.exists(spark, folder):
        raise MissingInputError(f"there is no drop folder {folder}")
    expected_names = {f"{table}.csv".lower() for table in allowed_tables}
    csv_files = [name for name in files.list_names(spark, folder) if is_csv(name)]
    matched_files = [name for name in csv_files if name.lower() in expected_names]
    if not matched_files:
        raise MissingInputError(
            f"{folder} holds none of {', '.join(sorted(expected_names))}"
        )
    found_names = {name.lower() for name in matched_files}
    if len(found_names) < len(matched_files):
        raise BadDataError(
            f"{folder} holds files whose names differ only in case: {matched_files}"
        )

    results = map_concurrently(
        spark, lambda name: _load_file(warehouse, folder, name), matched_files
    )
    for name in sorted(expected_names - found_names):
        results.append(
            FileIngestResult(
                name, table_name(name), "missing", None, f"{name} is missing"
            )
        )
    results += [
        FileIngestResult(name, None, "ignored")
        for name in csv_files
        if name not in matched_files
    ]
    for result in results:
        if result.problem:
            log.warning("%s was not loaded: %s", result.table_name, result.problem)
    warehouse.report(
        "ingest", {result.file_name: result._asdict() for result in results}
    )
    return results


def _load_file(warehouse: Warehouse, folder: str, file_name: str) -> FileIngestResult:
    name = table_name(file_name)
    table = warehouse.raw(name)
    if table.has_rows():
        table.register()
        return FileIngestResult(file_name, name, "skipped", table.read().count())
    try:
        csv_file = open_csv(warehouse.spark, f"{folder}/{file_name}")
        schema = resolve_schema(
            csv_file, table.read().schema if table.exists() else None
        )
    except BadDataError as error:
        return FileIngestResult(file_name, name, "failed", problem=str(error))
    return FileIngestResult(
        file_name,
        name,
        "loaded",
        table.replace(parse_records(csv_file, schema)).count(),
    )


def _profile(csv_file: CsvFile) -> FileProfile:
    return profile_files(
        {"": csv_file.header}, csv_file.records.withColumn("file_name", F.lit(""))
    )[""]


def resolve_schema(
    csv_file: CsvFile, declared_schema: StructType | None = None
) -> StructType:
    """Return the declared schema, or infer one, after validating every record against it."""
    profile = _profile(csv_file)
    schema = declared_schema or profile.schema()
    if len(schema) != len(profile.columns) or not profile.is_even:
        raise BadDataError(
            f"{csv_file.name} has records without exactly {len(schema)} fields"
        )
    if "" in schema.names or len(set(schema.names)) < len(schema):
        raise BadDataError(
            f"{csv_file.name} has empty or repeated column names: {schema.names}"
        )
    for field, column in zip(schema, profile.columns, strict=True):
        type_name = field.dataType.simpleString()
        if not column.fits(type_name):
            raise BadDataError(
                f"{csv_file.name} has values in {field.name} that are no {type_name}"
            )
    return schema
