"""Exact quantile cut points at any scale, without sorting or shuffling the input rows.

The first pass builds a histogram and selects the bin containing each target rank. Later passes
subdivide only those bins until each holds one distinct value. Counts are aggregated before the
shuffle, so duplicates add no cost, and only one row per cut point is collected in each pass. Two
passes are typical, and five are enough for any ``decimal(18,6)`` values.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import typed_literal

# Bounds are unknown on the first pass, so it uses log-scale bins (at most about 58,000).
_BINS_PER_LOG_UNIT = 1024
_BINS_PER_SPLIT = 65_536
_SEARCHES_SCHEMA = (
    "array<array<struct<cut:int,position:bigint,low:decimal(18,6),high:decimal(18,6)>>>"
)

CutPoints = list[Decimal]


def exact_cut_points(
    df: DataFrame, measures: Mapping[str, str], num_quantiles: int
) -> dict[str, CutPoints]:
    """Return each measure's values at ranks ``ceil(k * n / num_quantiles)``, k = 1..num_quantiles.

    Measures are SQL expressions, ranked ascending. Nulls are ignored, and a measure with no values
    has no cut points. The input is scanned once per pass, so it should be materialized.
    """
    cut_points = exact_cut_points_by_group(
        df, measures, num_quantiles, group=F.lit(0), groups=1
    )
    return {name: by_group[0] for name, by_group in cut_points.items()}


def exact_cut_points_by_group(
    df: DataFrame,
    measures: Mapping[str, str],
    num_quantiles: int,
    group: Column,
    groups: int,
) -> dict[str, list[CutPoints]]:
    """Compute ``exact_cut_points`` for a few groups at once, indexed from 0 by ``group``."""
    measures_sql = ", ".join(
        f"CAST({measure} AS decimal(18,6))" for measure in measures.values()
    )
    values = (
        df.withColumn("_group", group.cast("int"))
        .selectExpr("_group", f"posexplode(array({measures_sql})) AS (measure, value)")
        .filter("value IS NOT NULL")
        .selectExpr(f"measure * {groups} + _group AS series", "value")
    )
    series_count = len(measures) * groups
    cut_points: list[CutPoints] = [[] for _ in range(series_count)]
    searches = _find_initial_bins(values, num_quantiles)
    while searches:
        for search in searches:
            if search.low == search.high:
                cut_points[search.series].append(search.low)
        unresolved = [search for search in searches if search.low != search.high]
        searches = _refine_bins(values, unresolved, series_count) if unresolved else []
    return {
        name: [
            sorted(cuts) for cuts in cut_points[index * groups : (index + 1) * groups]
        ]
        for index, name in enumerate(measures)
    }


def _find_initial_bins(values: DataFrame, num_quantiles: int) -> list[Row]:
    log_bin = f"floor(signum(value) * log1p(abs(double(value))) * {_BINS_PER_LOG_UNIT})"
    bins = _build_histogram(values, ["series"], log_bin).selectExpr(
        "*", "sum(size) OVER (PARTITION BY series) AS n"
    )
    cuts = bins.selectExpr("*", f"explode(sequence(1, {num_quantiles})) AS cut")
    position = f"(cut * n + {num_quantiles - 1}) div {num_quantiles} AS position"
    return _collect_quantile_bins(cuts.selectExpr("*", position))


def _refine_bins(
    values: DataFrame, searches: list[Row], series_count: int
) -> list[Row]:
    by_series = [[] for _ in range(series_count)]
    for search in searches:
        by_series[search.series].append(search.asDict())
    candidates = values.select(
        "*", F.inline(typed_literal(by_series, _SEARCHES_SCHEMA)[F.col("series")])
    )
    candidates = candidates.filter("value >= low AND value <= high")
    linear_bin = f"floor(double(value - low) / double(high - low) * {_BINS_PER_SPLIT})"
    return _collect_quantile_bins(
        _build_histogram(candidates, ["series", "cut", "position"], linear_bin)
    )


def _build_histogram(values: DataFrame, keys: list[str], bin_expr: str) -> DataFrame:
    """Return the size, bounds and cumulative count (``through``) of each non-empty bin."""
    aggregations = ("count(*) AS size", "min(value) AS low", "max(value) AS high")
    cumulative_count = (
        f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY bin) AS through"
    )
    bins = values.groupBy(*keys, F.expr(f"{bin_expr} AS bin")).agg(
        *map(F.expr, aggregations)
    )
    return bins.selectExpr("*", cumulative_count)


def _collect_quantile_bins(bins: DataFrame) -> list[Row]:
    """Collect one row per series and cut, with its bin bounds and its rank within that bin."""
    return (
        bins.filter("through - size < position AND position <= through")
        .selectExpr(
            "series", "cut", "position - (through - size) AS position", "low", "high"
        )
        .collect()
    )
