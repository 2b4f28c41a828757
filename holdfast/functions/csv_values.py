"""CSV field splitting and strict parsing of numbers, timestamps and booleans.

Spark's built-in CSV reader and casts are too permissive for a strict load: they read a quoted empty
field as null, a bare year as a timestamp and a decimal comma as a thousands separator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Accepted boolean literals (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
TIME = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"

# Matches one field and its trailing comma. Commas inside quotes are not delimiters.
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
# An unclosed field has no closing quote yet; a complete field is fully quoted or has no quotes.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",]*+)'


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if a quote is unclosed."""
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        ~has_unclosed_quote(record),
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)),
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def has_valid_quoting(text: Column) -> Column:
    """Check whether every quote in a record prefix opens or closes a field, or is escaped."""
    return text.rlike(
        rf"\A(?:{_COMPLETE_FIELD_PATTERN},)*+(?:{_COMPLETE_FIELD_PATTERN}\r?|{_UNCLOSED_FIELD_PATTERN})\z"
    )


def unquote(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    # Adjacent quoted segments within a field encode an escaped quote, so join them with one quote.
    unquoted = F.regexp_replace(field, r'"([^"]*+)"(?=("?))', "$1$2")
    return F.when(field.contains('"'), unquoted).when(field != "", field)


def is_boolean(text: Column) -> Column:
    """Check whether already trimmed text is an accepted boolean literal."""
    return (F.octet_length(text) <= len("false")) & F.lower(text).isin(
        *TRUE_VALUES, *FALSE_VALUES
    )


def has_exponent(number: Column) -> Column:
    """Check whether text matching ``NUMBER_PATTERN`` is in scientific notation."""
    return number.contains("e") | number.contains("E")


def to_decimal(number: Column, data_type: DecimalType) -> Column:
    """Cast ``NUMBER_PATTERN`` text to decimal, rounding half away from zero; null on overflow."""
    # Casting a number such as 1e-999999999 directly would first expand all of its digits.
    underflows = has_exponent(number) & (F.abs(number.try_cast("double")) < 1e-40)
    return F.when(underflows, "0").otherwise(number).try_cast(data_type)


def parse(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return text
    text = F.trim(text)
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(NUMBER_PATTERN), to_decimal(text, data_type))
    value = text.try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(is_boolean(text), value)
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(TIME), value)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), value)
    return value
