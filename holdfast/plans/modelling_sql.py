"""DuckDB reference queries for the modelling jobs that do not fit a model."""

from holdfast.operators.features import FEATURES
from holdfast.plans.marts_sql import CHURN_SNAPSHOT, snapshots_sql


def _standardise_sql(feature: str) -> str:
    value = f"ifnull({feature}, 0)::DOUBLE"
    z_score = f"({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER ()"
    return f"if(min({value}) OVER () = max({value}) OVER (), 0, {z_score}) AS {feature}"


def _unpivot_sql(snapshot_query: str, columns: tuple[str, ...]) -> str:
    values = ", ".join(f"ifnull({name}, 0)::DECIMAL(18, 6)" for name in columns)
    return f"""(SELECT cust_uid, unnest({list(columns)}) AS feature, unnest([{values}]) AS value
                FROM ({snapshot_query}))"""


TRAINING_MATRIX = f"""
SELECT cust_uid, churn_90d,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY churn_90d)) AS weight,
       {", ".join(map(_standardise_sql, FEATURES))}
FROM ({CHURN_SNAPSHOT})"""

FEATURE_DRIFT = f"""
WITH baseline AS {_unpivot_sql(CHURN_SNAPSHOT, FEATURES)},
sorted AS (SELECT feature, list(value ORDER BY value) AS v FROM baseline GROUP BY feature),
cuts AS (
    SELECT feature, list_distinct([v[(k * len(v) + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM sorted),
binned AS (
    SELECT feature, value, is_baseline, len([point FOR point IN points IF point < value]) AS bin
    FROM (SELECT *, true AS is_baseline FROM baseline
          UNION ALL SELECT *, false FROM {_unpivot_sql(snapshots_sql([0]), FEATURES)})
    JOIN cuts USING (feature)),
counts AS (
    SELECT feature, count(*) FILTER (is_baseline) AS nb, count(*) FILTER (NOT is_baseline) AS nc
    FROM binned GROUP BY feature, bin),
shares AS (
    SELECT feature, greatest(nb / sum(nb) OVER (PARTITION BY feature), 0.0001) AS b,
           greatest(nc / sum(nc) OVER (PARTITION BY feature), 0.0001) AS c
    FROM counts)
SELECT feature, avg(value) FILTER (is_baseline) AS baseline_mean,
       avg(value) FILTER (NOT is_baseline) AS current_mean,
       (SELECT sum((c - b) * ln(c / b)) FROM shares WHERE shares.feature = binned.feature)
           AS stability_index
FROM binned GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
WITH measured AS {_unpivot_sql(CHURN_SNAPSHOT, (*FEATURES, "churn_90d"))}
SELECT a.feature AS variable_a, b.feature AS variable_b, count(*) AS customers,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation
FROM measured a JOIN measured b ON a.cust_uid = b.cust_uid AND a.feature < b.feature
GROUP BY a.feature, b.feature"""
