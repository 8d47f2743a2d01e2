"""DuckDB reference queries for the exact feature reports."""

from clipwise.plans.feature_files_sql import ALL_FEATURE_TABLES
from clipwise.plans.feature_tables_sql import VALIDATION_TABLE
from clipwise.plans.score_reports_sql import grouped_auc_sql
from clipwise.schemas import FEATURES

_FEATURE_NAMES = f"unnest({list(FEATURES)}) AS feature"
_FEATURE_VALUES = f"unnest([{', '.join(FEATURES)}]::DOUBLE[]) AS score"

SINGLE_FEATURE_AUC = f"""
WITH melted AS MATERIALIZED (
  SELECT merchant_id, label, {_FEATURE_NAMES}, {_FEATURE_VALUES} FROM ({VALIDATION_TABLE})
)
SELECT feature, any_value(overall.auc) AS auc, avg(by_merchant.auc) AS mean_merchant_auc
FROM (SELECT {_FEATURE_NAMES})
LEFT JOIN ({grouped_auc_sql("FROM melted", "feature")}) overall USING (feature)
LEFT JOIN ({grouped_auc_sql("FROM melted", "feature, merchant_id")}) by_merchant USING (feature)
GROUP BY feature"""

FEATURE_SUMMARY_BY_TABLE = f"""
SELECT table_name, feature, count(score) AS n_rows, count(*) FILTER (score = 0) AS zero_rows,
       min(score) AS min_value, median(score) AS median_value, avg(score) AS mean_value,
       max(score) AS max_value
FROM (
  SELECT table_name, {_FEATURE_NAMES}
  FROM (VALUES ('training'), ('validation'), ('scoring')) AS names(table_name)
)
LEFT JOIN (SELECT table_name, {_FEATURE_NAMES}, {_FEATURE_VALUES} FROM ({ALL_FEATURE_TABLES}))
  USING (table_name, feature)
GROUP BY table_name, feature"""
