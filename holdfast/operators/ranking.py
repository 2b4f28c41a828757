"""Exact row numbers and running totals without moving a table or large group to one partition.

Rows are range-partitioned into partitions of similar size. Each is processed independently, and
one subtotal per partition is enough to convert its local results into global ones.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from holdfast.frames import join_null_safe
from holdfast.functions.arithmetic import typed_literal, indicator, zero_if_null
from holdfast.sources.scratch import materialize

Ordering = Sequence[Column | str]


def _partition_by_range(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and add a ``_range`` ID. Bounds are sampled, so callers must materialize."""
    return df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())


def _lookup_by_range(values: dict[int, object], data_type: DataType) -> Column:
    """Look up ``_range`` in ``values``, which has at most one entry per shuffle partition."""
    dense_values = [values.get(index) for index in range(max(values, default=0) + 1)]
    return typed_literal(dense_values, ArrayType(data_type))[F.col("_range")]


def with_row_number(
    df: DataFrame, order_by: Ordering, output_col: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers and also return the row count. The ordering must have no ties."""
    partitioned_df = materialize(
        _partition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    range_stats = (
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets, row_count = {}, 0
    for range_id, first_id, size in sorted(range_stats):
        offsets[range_id] = row_count + 1 - first_id
        row_count += size
    row_number = F.col(output_col) + _lookup_by_range(offsets, LongType())
    return partitioned_df.withColumn(output_col, row_number).drop("_range"), row_count


def with_running_totals(
    df: DataFrame,
    order_by: Ordering,
    amount_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<amount>_through`` and ``<amount>_total`` per amount column, grouped by ``within``.

    These are the inclusive running total and the group total. Tied rows share a partition, so
    aggregate ties into one row first or end ``order_by`` with a unique tiebreaker.
    Amounts must not be null.
    """
    partitioned_df = materialize(_partition_by_range(df, [*within, *order_by]))
    range_count = max(1, len(partitioned_df.inputFiles()))
    subtotals = partitioned_df.groupBy(*within, "_range").agg(
        *(F.sum(c).alias(c) for c in amount_cols)
    )
    if within:
        # Materialize so Spark knows how small the offsets table is before planning the join.
        offsets = materialize(_compute_group_offsets(subtotals, amount_cols, within))
        partitioned_df = join_null_safe(partitioned_df, offsets, [*within, "_range"])
    else:
        partitioned_df = partitioned_df.withColumns(
            _compute_global_offsets(subtotals, amount_cols)
        )
    range_window = Window.partitionBy(*within, "_range").orderBy(*order_by)
    running_totals = {
        f"{c}_through": F.col(f"{c}_through") + F.sum(c).over(range_window)
        for c in amount_cols
    }
    # The window's default hash partitioning would put several ranges in one task, idling others.
    return (
        partitioned_df.repartitionById(range_count, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def _compute_global_offsets(
    subtotals: DataFrame, amount_cols: Sequence[str]
) -> dict[str, Column]:
    subtotal_rows = sorted(subtotals.collect())
    columns = {}
    for amount_col in amount_cols:
        data_type = subtotals.schema[amount_col].dataType
        *prefix_sums, grand_total = accumulate(
            (row[amount_col] for row in subtotal_rows), initial=0
        )
        offsets = dict(
            zip((row["_range"] for row in subtotal_rows), prefix_sums, strict=True)
        )
        columns[f"{amount_col}_through"] = _lookup_by_range(offsets, data_type)
        columns[f"{amount_col}_total"] = F.lit(grand_total).cast(data_type)
    return columns


def _compute_group_offsets(
    subtotals: DataFrame, amount_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*within)
    prior_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        *within,
        "_range",
        *(
            zero_if_null(F.sum(c).over(prior_window)).alias(f"{c}_through")
            for c in amount_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in amount_cols),
    )


def with_grand_totals(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Add each amount column's grand total as ``<amount>_total``, evaluating the input once."""
    materialized_df = materialize(df)
    totals = materialized_df.agg(
        F.struct(*(F.sum(c).alias(f"{c}_total") for c in amount_cols))
    ).scalar()
    return materialized_df.withColumn("_totals", totals).select(
        *df.columns, "_totals.*"
    )


def with_bucket(
    df: DataFrame, input_col: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index by binary search: the number of ascending ``boundaries`` <= the value."""
    if not boundaries:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=input_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def ntile_boundaries(row_count: int, num_tiles: int) -> list[int]:
    """Return the last row number of each equal-sized tile; the first tiles take the remainder."""
    size, remainder = divmod(row_count, num_tiles)
    return [tile * size + min(tile, remainder) for tile in range(1, num_tiles + 1)]


def ntile_from_row_number(row_number: Column, row_count: int, num_tiles: int) -> Column:
    """Compute the equivalent of ``ntile(num_tiles)`` from a row number."""
    return sum(
        (
            indicator(row_number > boundary)
            for boundary in ntile_boundaries(row_count, num_tiles)[:-1]
        ),
        F.lit(1),
    )
