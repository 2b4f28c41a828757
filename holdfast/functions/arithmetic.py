"""Sums, ratios and literals with the null handling and rounding rules shared by all reports."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from holdfast.schemas import AMOUNT, TOTAL

_MAX_PRECISION_DECIMAL = DecimalType(38, 6)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str, data_type: DataType | str = TOTAL) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(data_type)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, data_type: DataType = AMOUNT
) -> Column:
    """Divide and round once, half away from zero, to six decimal places; null for x / 0.

    ``avg`` and lower-precision divisions first round to ten or more places, and double rounding can
    change the sixth digit. Dividing two ``decimal(38,6)`` values gives a scale of six directly.
    """
    quotient = F.try_divide(
        _column(numerator).cast(_MAX_PRECISION_DECIMAL),
        _column(denominator).cast(_MAX_PRECISION_DECIMAL),
    )
    return quotient.cast(data_type)


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return the SQL equivalent of ``rounded_ratio`` for two SQL expressions."""
    operands = (
        f"CAST({value} AS {_MAX_PRECISION_DECIMAL.simpleString()})"
        for value in (numerator, denominator)
    )
    return f"CAST(try_divide({', '.join(operands)}) AS {AMOUNT.simpleString()})"


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null on division by zero."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def mean(value: Column | str) -> Column:
    """Aggregate function: return the mean of non-null values as a double, using their exact sum."""
    return fraction(F.sum(value), F.count(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where doubles would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single typed literal from nested lists and dicts of any size."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
