"""DuckDB SQL equivalents of the evaluation metrics for the delivered churn scores."""

from holdfast.plans.campaigns_sql import MAX_CHURN_SCORES
from holdfast.plans.customers_sql import FORWARD_CHURN_LABEL

_LABELLED_SCORES = f"""(
SELECT cust_uid, churn_prob, churn_90d AS label, (churn_prob >= 0.5)::INT AS guess
FROM {MAX_CHURN_SCORES} JOIN ({FORWARD_CHURN_LABEL}) USING (cust_uid) WHERE churn_prob IS NOT NULL)"""

# Compute AUC from the Mann-Whitney U statistic, using average ranks for ties.
ROC_AUC = f"""
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(label * mean_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT label, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
      FROM {_LABELLED_SCORES} WINDOW rising AS (ORDER BY churn_prob))"""

CONFUSION_MATRIX = f"""
SELECT label AS churn_true, guess AS churn_pred_0_1, count(cust_uid) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (label, guess)
LEFT JOIN {_LABELLED_SCORES} USING (label, guess) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH judged AS {_LABELLED_SCORES},
classes AS (
    SELECT class::VARCHAR AS line,
           (SELECT ifnull(avg((label = class)::INT), 0) FROM judged WHERE guess = class) AS p,
           (SELECT ifnull(avg((guess = class)::INT), 0) FROM judged WHERE label = class) AS r,
           (SELECT count(*) FROM judged WHERE label = class) AS n
    FROM (VALUES (0), (1)) both_classes (class)),
lines AS (SELECT *, ifnull(2 * p * r / nullif(p + r, 0), 0) AS f FROM classes),
accuracy AS (SELECT ifnull(avg((label = guess)::INT), 0) AS a, count(*) AS n FROM judged)
SELECT line, p AS "precision", r AS recall, f AS f1, n AS support FROM lines
UNION ALL SELECT 'accuracy', a, a, a, n FROM accuracy
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM lines
UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
                 sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM lines"""

THRESHOLD_CURVE = f"""
SELECT DISTINCT churn_prob AS threshold,
       (sum(label) OVER flagged)::BIGINT AS true_positives,
       (sum(1 - label) OVER flagged)::BIGINT AS false_positives,
       true_positives / count(*) OVER flagged AS "precision",
       true_positives / greatest(sum(label) OVER (), 1) AS recall,
       false_positives / greatest(sum(1 - label) OVER (), 1) AS false_positive_rate
FROM {_LABELLED_SCORES} WINDOW flagged AS (ORDER BY churn_prob DESC)"""

DECILE_LIFT = f"""
WITH deciles AS (
    SELECT decile, count(*) AS customers, sum(label)::BIGINT AS churners,
           avg(churn_prob) AS avg_score, avg(label) AS churn_rate
    FROM (SELECT *, (ntile(10) OVER (ORDER BY churn_prob DESC, cust_uid))::INT AS decile
          FROM {_LABELLED_SCORES})
    GROUP BY decile)
SELECT *, churn_rate / nullif(sum(churners) OVER () / sum(customers) OVER (), 0) AS lift,
       sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS cumulative_gain
FROM deciles"""
