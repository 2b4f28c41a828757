"""Feature diagnostics: distribution drift and pairwise correlation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.frames import create_small_dataframe, stack
from holdfast.functions.arithmetic import typed_literal, indicator, fraction
from holdfast.ml.preparation import Scaling, feature_vector
from holdfast.operators.features import FEATURES, LABEL
from holdfast.operators.quantiles import exact_cut_points

# Lower bound on a bin's share of rows, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def compute_feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] = FEATURES,
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's baseline mean, current mean and population stability index (PSI).

    Bin edges are the baseline's quantiles. Nulls are treated as 0, and equal values always fall in
    the same bin. Returns no rows if the baseline is empty.
    """
    feature_exprs = {name: f"coalesce({name}, 0)" for name in features}
    bin_edges = [
        list(map(float, edges))
        for edges in exact_cut_points(baseline_df, feature_exprs, num_bins).values()
    ]

    datasets = {"baseline": baseline_df, "current": current_df}
    values_sql = ", ".join(f"double({expr})" for expr in feature_exprs.values())
    observations_df = stack(
        df.selectExpr(f"true AS {dataset}", *features)
        for dataset, df in datasets.items()
    ).selectExpr(*datasets, f"posexplode(array({values_sql})) AS (index, value)")

    feature_edges = typed_literal(bin_edges, "array<array<double>>")[F.col("index")]
    bin_number = sum(
        indicator(F.get(feature_edges, k) < F.col("value")) for k in range(num_bins - 1)
    )
    bin_stats_df = observations_df.groupBy("index", bin_number).agg(
        *(F.count_if(dataset).alias(dataset) for dataset in datasets),
        *(
            F.expr(f"sum(if({dataset}, value, 0)) AS {dataset}_sum")
            for dataset in datasets
        ),
    )

    def compute_bin_share(dataset: str) -> Column:
        total_count = F.sum(dataset).over(Window.partitionBy("index"))
        return F.greatest(fraction(dataset, total_count), F.lit(MIN_BIN_SHARE))

    feature = typed_literal(list(features), "array<string>")[F.col("index")].alias(
        "feature"
    )
    return (
        bin_stats_df.withColumns(
            {"was": compute_bin_share("baseline"), "now": compute_bin_share("current")}
        )
        .groupBy(feature)
        .agg(
            *(
                fraction(F.sum(f"{dataset}_sum"), F.sum(dataset)).alias(
                    f"{dataset}_mean"
                )
                for dataset in datasets
            ),
            F.expr("sum((now - was) * ln(now / was)) AS stability_index"),
        )
        .filter("baseline_mean IS NOT NULL")
    )


def compute_feature_correlations(
    df: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant."""
    names = sorted(columns)
    num_customers = df.count()
    corr_matrix = None
    if num_customers >= 2:
        # Scale first, because MLlib treats a very small variance as zero.
        assembled_df = Scaling.fit(df, names).apply(df).select(feature_vector(names))
        corr_matrix = Correlation.corr(assembled_df, "features").first()[0]
    pairs = [
        (
            names[i],
            names[j],
            num_customers,
            None if corr_matrix is None else float(corr_matrix[i, j]),
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    schema = (
        "variable_a string, variable_b string, customers bigint, correlation double"
    )
    return create_small_dataframe(df.sparkSession, pairs, schema).replace(
        float("nan"), None, "correlation"
    )
