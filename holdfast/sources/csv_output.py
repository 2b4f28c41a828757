"""Sorted CSV exports, written as directories of part files that preserve row order by file name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import files

# Sibling directories of an export that hold its incomplete and superseded versions.
LEFTOVER_FOLDERS = _DRAFTS, _SUPERSEDED = "_drafts", "_superseded"

# Standard quoting, with whitespace preserved. Nulls are empty fields and empty strings are quoted.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    one_piece: bool = False,
) -> None:
    """Write a DataFrame as CSV sorted by ``order_by``, replacing any existing export at ``path``.

    The new export is written to a temporary directory and then swapped in, so a failed write
    leaves the old one intact. The replaced export is kept in the sibling directory ``_superseded``.
    ``one_piece`` writes a single part file from one task, so use it only for small tables.
    """
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    parent, name = path.rsplit("/", 1)
    run_name = files.unique_name(name)
    temp_path = f"{parent}/{_DRAFTS}/{run_name}"
    if one_piece:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by) if one_piece else df.orderBy(*order_by)
    df.write.options(**_CSV_OPTIONS).csv(temp_path)
    if files.exists(spark, path):
        files.move(spark, path, f"{parent}/{_SUPERSEDED}/{run_name}")
    files.move(spark, temp_path, path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back losslessly, failing if its header or values do not match the schema."""
    # Use a null sentinel that no value can equal, so Spark does not read empty strings as null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": files.unique_name("null"),
    }
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **strict_options, multiLine=True
    )
    return reader.csv(files.escape_glob(path))
