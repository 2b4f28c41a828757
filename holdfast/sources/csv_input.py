"""Strict, parallel CSV reader with support for quoted line breaks.

Spark's ``multiLine`` option reads each file in a single task. This module reads plain text lines,
which can be split across tasks, and treats a line as a continuation of the previous record if an
odd number of quotes precede it. A path may also be a directory of part files, each with the header.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from holdfast.errors import BadDataError, MissingInputError
from holdfast.frames import require_columns, create_small_dataframe
from holdfast.functions.arithmetic import typed_literal, indicator, zero_if_null
from holdfast.functions.csv_values import (
    has_unclosed_quote,
    parse,
    has_valid_quoting,
    split_record,
    unquote,
)
from holdfast.schemas import TEXT
from holdfast.sources import files
from holdfast.sources.scratch import materialize

WRONG_FIELD_COUNT = "field_count"
# A record must fit in one task's memory. Files with a record over this limit are rejected.
MAX_RECORD_BYTES = 64 * 2**20


@dataclass(frozen=True)
class CsvFile:
    """A CSV file's column names and its unparsed records in a single ``record_text`` column."""

    name: str
    header: list[str]
    records: DataFrame


def parse_header(header_line: str) -> list[str]:
    """Parse a header line into column names."""
    return next(csv.reader([header_line.removesuffix("\r")]), None) or [""]


def open_csv(spark: SparkSession, path: str) -> CsvFile:
    """Read the header and unparsed records of a UTF-8 CSV file with LF or CRLF line endings."""
    if not files.exists(spark, path):
        raise MissingInputError(f"there is no file {path}")
    lines_df = spark.read.text(files.escape_glob(path), lineSep="\n").selectExpr(
        "value AS line",
        "xxhash64(_metadata.file_path) AS piece",
        "_metadata.file_block_start AS block",
    )
    header_row = lines_df.filter("block = 0").first()
    if header_row is None:
        raise BadDataError(f"{path} has no header line")
    is_header = F.col("line") == header_row.line
    has_odd_quotes = has_unclosed_quote(F.col("line"))
    file_stats_df = lines_df.groupBy("piece").agg(
        F.count_if(is_header).alias("headers"),
        F.count_if(has_odd_quotes).alias("open_lines"),
    )
    is_malformed, is_one_record_per_line = file_stats_df.selectExpr(
        "bool_or(headers = 0 OR open_lines % 2 = 1)",
        "bool_and(headers = 1 AND open_lines = 0)",
    ).first()
    if is_malformed:
        raise BadDataError(
            f"{path} has a quote that is never closed, or pieces with other headers"
        )
    records_df = (
        lines_df.filter(~is_header)
        if is_one_record_per_line
        else _merge_multiline_records(lines_df, path)
    )
    record_text = F.expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record_text"
    )
    return CsvFile(path, parse_header(header_row.line), records_df.select(record_text))


def _merge_multiline_records(lines_df: DataFrame, path: str) -> DataFrame:
    """Merge records split by quoted line breaks, returning one ``line`` per data record.

    A line with an odd number of quotes opens or closes a multiline record. These toggles are
    counted with a running sum per file block, offset by the total from the preceding blocks.
    """
    block_keys = ["piece", "block"]
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    toggle_counts_df = materialize(
        lines_df.withColumn("arrival", F.monotonically_increasing_id())
        .withColumn("toggle", indicator(has_unclosed_quote(F.col("line"))))
        .select(
            *block_keys,
            "line",
            "toggle",
            F.row_number().over(running_window).alias("place"),
            F.sum("toggle").over(running_window).alias("toggles"),
        )
    )
    prior_blocks_window = (
        Window.partitionBy("piece")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = toggle_counts_df.groupBy(*block_keys).agg(
        F.sum(F.sum("toggle")).over(prior_blocks_window).alias("earlier")
    )
    data_lines_df = (
        toggle_counts_df.filter("block > 0 OR place > 1")
        .join(materialize(offsets_df), block_keys)
        .withColumn("toggles", F.col("toggles") + zero_if_null("earlier"))
    )
    is_complete_record = F.expr("toggle = 0 AND toggles % 2 = 0")
    lines_by_record = data_lines_df.filter(~is_complete_record).groupBy(
        "piece", F.expr("(toggles + 1) div 2")
    )
    _validate_multiline_records(lines_by_record, path)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line"))).line
    merged_df = lines_by_record.agg(F.array_join(sorted_lines, "\n").alias("line"))
    return (
        data_lines_df.filter(is_complete_record)
        .select("line")
        .union(merged_df.select("line"))
    )


def _validate_multiline_records(lines_by_record: GroupedData, path: str) -> None:
    """Reject oversized records and stray quotes (``a 5" nail``) that would merge unrelated lines."""
    requoted_line = F.expr("""if((toggles - toggle) % 2 = 1, '"' || line, line)""")
    malformed_line = F.min(
        F.when(~has_valid_quoting(requoted_line), F.substring("line", 1, 200))
    )
    record_stats_df = lines_by_record.agg(
        malformed_line.alias("stray"), F.sum(F.octet_length("line") + 1).alias("size")
    )
    malformed_sample, largest_record_bytes = record_stats_df.agg(
        F.min("stray"), zero_if_null(F.max("size"))
    ).first()
    if malformed_sample is not None:
        raise BadDataError(f"{path} has a stray quote in the line {malformed_sample!r}")
    if largest_record_bytes > MAX_RECORD_BYTES:
        raise BadDataError(
            f"{path} has a quote that stays open for {largest_record_bytes} bytes"
        )


def _with_column_no_pushdown(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column through a generator so an expensive expression is evaluated once per row.

    With a plain ``withColumn``, predicate pushdown would duplicate the expression wherever a
    downstream filter references the column.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array column by splitting ``record_text``."""
    return _with_column_no_pushdown(
        records_df, "fields", split_record(F.col("record_text"))
    )


def validate_records(
    records_df: DataFrame,
    field_count: int,
    schema: StructType,
    positions: list[int] | None = None,
) -> DataFrame:
    """Add a typed ``values`` struct and a failure ``reason``, which is null for valid records.

    The reason is 'field_count' or the name of the leftmost column with an invalid value. Records
    must have ``field_count`` fields. Schema columns map to the leading fields unless ``positions``
    is given.
    """
    field_exprs = {
        name: f"get(fields, {position})"
        for name, position in zip(
            schema.names, positions or range(len(schema)), strict=True
        )
    }
    parsed_struct, value_exprs = _parse_by_type(schema, field_exprs)
    values_sql = ", ".join(f"{value_exprs[name]} AS `{name}`" for name in schema.names)
    error_clauses = [f"WHEN NOT array_size(fields) <=> {field_count} THEN 0"] + [
        f"WHEN {field_exprs[name]} != '' AND {value_exprs[name]} IS NULL THEN {reason_index}"
        for reason_index, name in enumerate(schema.names, start=1)
        if schema[name].dataType != TEXT
    ]
    reasons = typed_literal([WRONG_FIELD_COUNT, *schema.names], "array<string>")
    return _with_column_no_pushdown(
        with_fields(records_df), "parsed", parsed_struct
    ).select(
        *records_df.columns,
        F.expr(f"struct({values_sql}) AS values"),
        reasons[F.expr(f"CASE {' '.join(error_clauses)} END")].alias("reason"),
    )


def _parse_by_type(
    schema: StructType, field_exprs: dict[str, str]
) -> tuple[Column, dict[str, str]]:
    """Return the ``parsed`` struct (one array per data type) and a SQL expression for each column.

    Columns are parsed in one loop per type. Parsing a wide file's columns individually generates
    more code than the JVM will compile, and takes twice as long.
    """
    parsed_arrays, value_exprs = [], {}
    for type_index, data_type in enumerate(
        dict.fromkeys(column.dataType for column in schema)
    ):
        column_names = [
            column.name for column in schema if column.dataType == data_type
        ]
        fields = F.expr(
            f"array({', '.join(field_exprs[name] for name in column_names)})"
        )
        parsed_arrays.append(_parse_fields(fields, data_type).alias(f"of_{type_index}"))
        value_exprs |= {
            name: f"parsed.of_{type_index}[{index}]"
            for index, name in enumerate(column_names)
        }
    return F.struct(*parsed_arrays), value_exprs


def _parse_fields(fields: Column, data_type: DataType) -> Column:
    return F.transform(
        F.transform(fields, unquote), lambda text: parse(text, data_type)
    )


def parse_records(
    csv_file: CsvFile, schema: StructType, positions: list[int] | None = None
) -> DataFrame:
    """Parse the file's records into typed rows. An invalid record fails any job that reads it."""
    if len(csv_file.header) < len(schema):
        missing_columns = ", ".join(schema.names[len(csv_file.header) :])
        raise MissingInputError(f"{csv_file.name} lacks the columns {missing_columns}")
    error_message = F.format_string(
        "invalid record in %s (%s): %s", F.lit(csv_file.name), "reason", "record_text"
    )
    validated_df = validate_records(
        csv_file.records, len(csv_file.header), schema, positions
    )
    return validated_df.filter(
        F.assert_true(F.isnull("reason"), error_message).isNull()
    ).select("values.*")


def parse_records_by_name(csv_file: CsvFile, schema: StructType) -> DataFrame:
    """Parse records like ``parse_records``, matching columns by name instead of position."""
    require_columns(csv_file.header, schema.names, csv_file.name)
    return parse_records(
        csv_file, schema, [csv_file.header.index(name) for name in schema.names]
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, applying the schema to its leading columns by position."""
    return parse_records(open_csv(spark, path), schema)


def read_csv_columns(
    spark: SparkSession, path: str, schema: StructType, optional: bool = False
) -> DataFrame:
    """Read the schema's columns by name. Return an empty DataFrame for a missing optional file."""
    if optional and not files.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return parse_records_by_name(open_csv(spark, path), schema)
