"""DuckDB reference queries for the exported feature tables."""

from clipwise.plans.feature_tables_sql import (
    SCORING_TABLE,
    TRAINING_TABLE,
    VALIDATION_TABLE,
    shifted_validation_sql,
)

ALL_FEATURE_TABLES = f"""
SELECT 'training' AS table_name, * FROM ({TRAINING_TABLE})
UNION ALL BY NAME SELECT 'validation' AS table_name, * FROM ({VALIDATION_TABLE})
UNION ALL BY NAME SELECT 'scoring' AS table_name, * FROM ({SCORING_TABLE})"""

FEATURE_FILES = f"""
SELECT * REPLACE (nullif(discount_rate, 'null') AS discount_rate) FROM ({ALL_FEATURE_TABLES})"""

SLIDING_WINDOW_TABLES = " UNION ALL ".join(
    f"SELECT {days} AS shift_days, * FROM ({shifted_validation_sql(days)})"
    for days in (-28, -14, 0, 14)
)
