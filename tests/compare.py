"""Helpers for comparing Spark results against DuckDB or explicit expected rows."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as SessionDataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``source``."""
    conn = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        pattern = f"{path}/*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with floats last, so that floating-point error cannot reorder rows."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [round(value, 9) for value in row if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that column names, types and rows match ``sql`` run in DuckDB on the extracts."""
    with connect(source) as conn:
        expected = conn.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert columns == list(
            zip(expected.columns, map(str, expected.types))
        ), expected.types
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_physical_plan(rows)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)"
    )
    assert not re.search(unpartitioned_window, plan), plan


@contextmanager
def watching_plans(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``watch`` on each DataFrame before it is written or collected, in any thread."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            watch(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "csv", "text"),
        SessionDataFrame: ("collect", "toArrow"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield


def to_local_path(path: str) -> Path:
    """Convert a warehouse path to a local filesystem path."""
    return Path(path.removeprefix("file:"))
