"""Jobs that ingest CSV files from the landing zone into the raw layer."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schemas
from holdfast.errors import BadDataError
from holdfast.frames import require_columns, create_small_dataframe, stack
from holdfast.sources import csv_input, inference
from holdfast.sources.ingest import ingest_directory
from holdfast.sources.landing import LandingZone
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

_FILES_PER_PASS = 1000
_COLUMN_TYPES_SCHEMA = (
    "file_name string, position int, column_name string, column_type string"
)


def ingest_csv_folder(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Restore the landing zone's files as a drop folder, and run ``ingest_drop_folder`` on it."""
    return ingest_drop_folder(
        spark, LandingZone(spark, source).restore(), warehouse=warehouse
    )


def ingest_drop_folder(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load a folder's allowed CSV files into typed raw tables and return each file's status."""
    results = ingest_directory(Warehouse(spark, warehouse), folder)
    return create_small_dataframe(
        spark,
        [(r.file_name, r.table_name, r.status, r.row_count) for r in results],
        "file_name string, table_name string, status string, row_count bigint",
    )


def reload_extracts(spark: SparkSession, source: str, *, warehouse: str) -> DataFrame:
    """Make the source's five extracts the raw tables again, discarding any merged changes."""
    store = Warehouse(spark, warehouse)
    for name in schemas.RAW_TABLES:
        store.attach_extract(source, name, reload=True)
    row_counts = [(name, store.raw(name).read().count()) for name in schemas.RAW_TABLES]
    return create_small_dataframe(
        spark, row_counts, "table_name string, row_count bigint"
    )


def read_csv_typed(spark: SparkSession, source: str) -> DataFrame:
    """Read the orders CSV from the landing zone, strictly enforcing the orders schema."""
    landing = LandingZone(spark, source)
    file_name = landing.find("features_orders.csv").file_name
    path = f"{landing.restore([file_name])}/{file_name}"
    return csv_input.read_csv_typed(spark, path, schemas.ORDERS)


def infer_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column names and types that each landing zone CSV would be loaded with."""
    landing = LandingZone(spark, source)
    csv_files = (
        file
        for file in landing.listing.toLocalIterator()
        if inference.is_csv(file.file_name)
    )
    batch_dfs = [create_small_dataframe(spark, [], _COLUMN_TYPES_SCHEMA)]
    for batch in batched(csv_files, _FILES_PER_PASS):
        headers = {name: csv_input.parse_header(line) for name, line in batch}
        profiles = inference.profile_files(headers, landing.records_of(headers))
        columns = [
            (file_name, position, column.name, column.type_name())
            for file_name, profile in profiles.items()
            for position, column in enumerate(profile.columns, start=1)
        ]
        batch_dfs.append(
            materialize(
                create_small_dataframe(spark, columns, _COLUMN_TYPES_SCHEMA).coalesce(1)
            )
        )
    return stack(batch_dfs)


def quarantine_bad_csv_records(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    file_name: str = "orders_unchecked.csv",
) -> DataFrame:
    """Load an orders file permissively and return the validation result for each record.

    Valid records are cast and written to the raw table named after the file. Invalid records go
    to a ``quarantine`` table of the same name, with their original text and rejection reason.
    """
    landing = LandingZone(spark, source)
    source_file_name, header_line = landing.find(file_name)
    header = csv_input.parse_header(header_line)
    require_columns(header, schemas.ORDERS.names, file_name)
    records = landing.records_of([source_file_name]).drop("file_name")
    positions = [header.index(name) for name in schemas.ORDERS.names]
    validated_df = csv_input.validate_records(
        records, len(header), schemas.ORDERS, positions
    )
    text_if_rejected = F.when(F.isnotnull("reason"), F.col("record_text"))
    results_df = materialize(validated_df.withColumn("record_text", text_if_rejected))

    store = Warehouse(spark, warehouse)
    name = inference.table_name(file_name)
    rejected_df = store.table("quarantine", name).replace(
        results_df.filter("reason IS NOT NULL").select(
            "record_id", "record_text", "reason"
        )
    )

    def reconcile_row_counts(accepted_df: DataFrame) -> None:
        stored_count = accepted_df.count() + rejected_df.count()
        source_count = records.count()
        if stored_count != source_count:
            raise BadDataError(
                f"{file_name} has {source_count} records, but {stored_count} were stored"
            )

    accepted_df = store.raw(name).replace(
        results_df.filter("reason IS NULL").select("record_id", "values.*"),
        audit=reconcile_row_counts,
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "record_id", F.isnull("reason").alias("accepted"), "reason", "order_id", "gmv"
    )
