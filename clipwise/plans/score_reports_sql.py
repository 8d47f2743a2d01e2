"""DuckDB queries for the exact reports on historical scores."""

EVALUABLE_SCORES = "SELECT * FROM past_scores WHERE label IN (0, 1) AND isfinite(score)"


def grouped_auc_sql(source_query: str, group_by: str) -> str:
    """Build a query for per-group AUC from the rank sum of the positives, averaging tied ranks."""
    return f"""
    SELECT {group_by}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
           (sum(label * mean_rank) - positives * (positives + 1) / 2)
             / nullif(positives * negatives, 0) AS auc
    FROM (
      SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
      FROM ({source_query})
    ) GROUP BY {group_by}"""


ROC_CURVE = f"""
SELECT DISTINCT model_name, score + 0 AS threshold,
       (sum(label) OVER at_or_above)::BIGINT AS true_positives,
       (sum(1 - label) OVER at_or_above)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER whole, 0) AS tpr,
       false_positives / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM ({EVALUABLE_SCORES})
WINDOW whole AS (PARTITION BY model_name),
       at_or_above AS (PARTITION BY model_name ORDER BY score DESC)"""

ROC_AUC = grouped_auc_sql(EVALUABLE_SCORES, "model_name")

MERCHANT_AUC = grouped_auc_sql(EVALUABLE_SCORES, "model_name, merchant_id")

COUPON_AUC = grouped_auc_sql(
    f"{EVALUABLE_SCORES} AND coupon_id IS NOT NULL", "model_name, coupon_id"
)

MEAN_GROUPED_AUC = f"""
SELECT model_name, grouped_by, count(*) AS n_groups, count(auc) AS scored_groups,
       avg(auc) AS mean_auc
FROM (
  SELECT model_name, 'merchant_id' AS grouped_by, auc FROM ({MERCHANT_AUC})
  UNION ALL SELECT model_name, 'coupon_id', auc FROM ({COUPON_AUC})
) GROUP BY ALL
UNION ALL
SELECT model_name, 'coupon_id', 0, 0, NULL FROM ({EVALUABLE_SCORES})
GROUP BY model_name HAVING count(coupon_id) = 0"""

THRESHOLD_ACCURACY = f"""
SELECT model_name,
       count(*) FILTER (score > 0.5 AND label = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND label = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND label = 0) AS true_negatives,
       count(*) FILTER (score <= 0.5 AND label = 1) AS false_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM ({EVALUABLE_SCORES}) GROUP BY model_name"""

SCALED_SCORES = """
SELECT *, coalesce((score - min(score) OVER model)
                   / nullif(max(score) OVER model - min(score) OVER model, 0), 0) AS scaled_score,
       (scaled_score > 0.5)::INT AS predicted
FROM past_scores WHERE isfinite(score) WINDOW model AS (PARTITION BY model_name)"""

TOP_USERS_PER_COUPON = """
SELECT model_name, coupon_id,
       (row_number() OVER (PARTITION BY model_name, coupon_id
                           ORDER BY max(score) DESC, user_id))::INT AS place,
       user_id, max(score) AS best_score
FROM past_scores WHERE coupon_id IS NOT NULL AND isfinite(score)
GROUP BY model_name, coupon_id, user_id QUALIFY place <= 10"""
