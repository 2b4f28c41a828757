"""Readers for the input extracts in a source directory.

An extract is either ``<name>.parquet`` (a Parquet file or directory) or a warehouse table named
``<name>``. A warehouse's ``raw`` and ``clean`` directories are therefore valid sources, so every
job can run on ingested CSV data or on cleaned data.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInputError
from holdfast.frames import create_small_dataframe
from holdfast.schemas import EXTRACTS
from holdfast.sources import files
from holdfast.sources.tables import Table


def get_extract_path(source: str, name: str) -> str:
    """Return the path of an extract stored as plain Parquet."""
    return f"{str(source).rstrip('/')}/{name}.parquet"


def get_extract_table(spark: SparkSession, source: str, name: str) -> Table:
    """Return the ``Table`` for an extract stored as a warehouse table."""
    return Table(spark, files.qualify_path(spark, f"{source}/{name}"))


def read_extract(
    spark: SparkSession, source: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an extract. If it is missing, raise, or return an empty DataFrame when optional."""
    path = get_extract_path(source, name)
    if files.exists(spark, path):
        return spark.read.parquet(files.escape_glob(path))
    table = get_extract_table(spark, source, name)
    if table.exists():
        return table.read()
    if optional:
        return create_small_dataframe(spark, [], EXTRACTS[name])
    raise MissingInputError(f"the extract {name} is not at {path}")


def get_extract_version(spark: SparkSession, source: str, name: str) -> str:
    """Return a metadata-only fingerprint of the extract that changes on overwrite or append."""
    path = get_extract_path(source, name)
    if not files.exists(spark, path):
        table = get_extract_table(spark, source, name)
        return f"{table.path}, version {table.version_number()}"
    df = spark.read.schema(EXTRACTS[name]).parquet(files.escape_glob(path))
    size = files.size_in_bytes(spark, path)
    modified_at = files.modified_at(spark, path)
    return hashlib.sha256(
        repr([size, modified_at, sorted(df.inputFiles())]).encode()
    ).hexdigest()
