"""DuckDB reference queries for the streaming aggregates that have no batch equivalent."""

from clipwise.plans.feature_tables_sql import USER_FEATURES, counts
from clipwise.plans.score_reports_sql import EVALUABLE_SCORES

LIFETIME_USER_PROFILES = f"""
SELECT user_id, {USER_FEATURES}
FROM ({counts("FROM coupon_log", "user_id")}) AS c(user_id, u1, u2, u6, u4)"""

DAILY_ACCURACY = f"""
SELECT model_name, scored_on, count(*) AS n_rows, sum(label)::BIGINT AS positives,
       avg(score) AS mean_score, avg(((score > 0.5) = (label = 1))::INT) AS accuracy
FROM ({EVALUABLE_SCORES}) GROUP BY model_name, scored_on"""
