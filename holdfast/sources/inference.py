"""CSV schema inference based on a full scan of the records.

A single pass collects the kinds of value in each column. These determine both the column's type
and whether the whole file can be loaded.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from holdfast.functions.arithmetic import typed_literal
from holdfast.functions.csv_values import (
    NUMBER_PATTERN,
    has_exponent,
    is_boolean,
    parse,
    to_decimal,
    unquote,
)
from holdfast.schemas import AMOUNT, TEXT, TIME
from holdfast.sources.csv_input import with_fields

COLUMN_TYPES = {
    t.simpleString(): t for t in (TEXT, BooleanType(), LongType(), AMOUNT, TIME)
}

# Type overrides by column name. These take precedence over the inferred types.
TYPES_BY_NAME = {
    **dict.fromkeys(
        (
            "delivered_late",
            "late_flag",
            "ontime_flag",
            "is_delivered",
            "is_heavy_bulky",
        ),
        "boolean",
    ),
    **dict.fromkeys(
        (
            "order_id",
            "customer_id",
            "customer_unique_id",
            "cust_uid",
            "seller_id",
            "product_id",
            "product_category_name",
            "payment_type",
            "customer_state",
            "seller_state",
        ),
        "string",
    ),
    "n_items": "decimal(18,6)",
}


class FieldKind(IntEnum):
    """Classification of a single CSV field value."""

    NULL = auto()
    TEXT = auto()
    TIME = auto()
    BOOLEAN_WORD = auto()
    ZERO_OR_ONE = auto()
    WHOLE = auto()
    WHOLE_BEYOND_DECIMAL = auto()
    WHOLE_BEYOND_BIGINT = auto()
    FRACTIONAL = auto()
    FRACTIONAL_BEYOND_DECIMAL = auto()


# The non-null field kinds that are compatible with each column type.
_COMPATIBLE_KINDS = {
    "boolean": {FieldKind.BOOLEAN_WORD, FieldKind.ZERO_OR_ONE},
    "bigint": {FieldKind.ZERO_OR_ONE, FieldKind.WHOLE, FieldKind.WHOLE_BEYOND_DECIMAL},
    "decimal(18,6)": {FieldKind.ZERO_OR_ONE, FieldKind.WHOLE, FieldKind.FRACTIONAL},
    "timestamp_ntz": {FieldKind.TIME},
}
_INTEGER_KINDS = _COMPATIBLE_KINDS["bigint"] | {FieldKind.WHOLE_BEYOND_BIGINT}
_NUMBERS = _INTEGER_KINDS | {FieldKind.FRACTIONAL, FieldKind.FRACTIONAL_BEYOND_DECIMAL}


@dataclass(frozen=True)
class ColumnProfile:
    """A column's raw header name and the field kinds observed in it."""

    header: str
    kinds: frozenset[FieldKind]

    @property
    def name(self) -> str:
        return safe_name(self.header)

    def type_name(self, type_overrides: Mapping[str, str] = TYPES_BY_NAME) -> str:
        """Infer the column's type, returned as a key of ``COLUMN_TYPES``."""
        non_null_kinds = self.kinds - {FieldKind.NULL}
        if not non_null_kinds:
            return "string"
        if override := type_overrides.get(self.header.strip().lower()):
            return override
        if non_null_kinds <= _NUMBERS and FieldKind.NULL in self.kinds:
            return "decimal(18,6)"
        if self.fits("boolean"):
            return "boolean"
        if non_null_kinds <= _NUMBERS:
            return "bigint" if non_null_kinds <= _INTEGER_KINDS else "decimal(18,6)"
        return "timestamp_ntz" if self.fits("timestamp_ntz") else "string"

    def fits(self, type_name: str) -> bool:
        """Return False if the column is known to contain a value incompatible with the type."""
        return self.kinds - {FieldKind.NULL} <= _COMPATIBLE_KINDS.get(
            type_name, set(FieldKind)
        )


@dataclass(frozen=True)
class FileProfile:
    """A file's column profiles, and whether every record's field count matches the header."""

    columns: list[ColumnProfile]
    is_even: bool

    def schema(self, type_overrides: Mapping[str, str] = TYPES_BY_NAME) -> StructType:
        """Return the file's inferred schema."""
        return StructType(
            [
                StructField(c.name, COLUMN_TYPES[c.type_name(type_overrides)])
                for c in self.columns
            ]
        )


def is_csv(file_name: str) -> bool:
    """Return whether the name ends in .csv (case-insensitive)."""
    return file_name.lower().endswith(".csv")


def safe_name(name: str) -> str:
    """Lowercase the name, replacing anything but ASCII letters and digits with underscores."""
    return re.sub("[^A-Za-z0-9]", "_", name).lower()


def table_name(file_name: str) -> str:
    """Return the target table name for a CSV file."""
    return safe_name(file_name[: -len(".csv")])


def profile_files(
    headers: Mapping[str, Sequence[str]], records: DataFrame
) -> dict[str, FileProfile]:
    """Profile every file in ``headers`` in a single pass over ``records``.

    ``headers`` maps file names to column names. Each record has a ``file_name`` and a
    ``record_text``. Records whose field count differs from the header are excluded from inference.
    """
    field_counts = typed_literal(
        {name: len(header) for name, header in headers.items()}, "map<string,int>"
    )
    valid_fields = F.when(
        F.array_size("fields") == field_counts[F.col("file_name")], F.col("fields")
    )
    distinct_kinds = (
        with_fields(records)
        .select("file_name", F.posexplode_outer(valid_fields).alias("index", "field"))
        .withColumn("text", F.trim(unquote(F.col("field"))))
        .select("file_name", "index", _infer_kind(F.col("text")))
        .distinct()
    )
    kinds = defaultdict(frozenset)
    for file_name, index, kind in distinct_kinds.collect():
        kinds[file_name, index] |= {FieldKind(kind)}
    return {
        file_name: FileProfile(
            [
                ColumnProfile(name, kinds[file_name, index])
                for index, name in enumerate(header)
            ],
            is_even=not kinds[file_name, None],
        )
        for file_name, header in headers.items()
    }


def _infer_kind(text: Column) -> Column:
    """Infer the ``FieldKind`` of a trimmed field. Numbers are cast only if they might overflow."""
    is_short = (
        F.octet_length(text) <= AMOUNT.precision - AMOUNT.scale
    ) & ~has_exponent(text)
    fits_decimal = is_short | to_decimal(text, AMOUNT).isNotNull()
    is_fractional = text.contains(".") | has_exponent(text)
    numeric_kind = _first_matching_case(
        [
            (
                fits_decimal,
                _first_matching_case(
                    [(is_fractional, FieldKind.FRACTIONAL)], FieldKind.WHOLE
                ),
            ),
            (is_fractional, FieldKind.FRACTIONAL_BEYOND_DECIMAL),
            (text.try_cast("bigint").isNotNull(), FieldKind.WHOLE_BEYOND_DECIMAL),
        ],
        FieldKind.WHOLE_BEYOND_BIGINT,
    )
    return _first_matching_case(
        [
            (text.isNull(), FieldKind.NULL),
            (text.isin("0", "1"), FieldKind.ZERO_OR_ONE),
            (text.rlike(NUMBER_PATTERN), numeric_kind),
            (is_boolean(text), FieldKind.BOOLEAN_WORD),
            (text.contains("-") & parse(text, TIME).isNotNull(), FieldKind.TIME),
        ],
        FieldKind.TEXT,
    )


def _first_matching_case(
    cases: Sequence[tuple[Column, Column | FieldKind]], default: FieldKind
) -> Column:
    return F.coalesce(
        *(F.when(condition, kind) for condition, kind in cases), F.lit(default)
    )
