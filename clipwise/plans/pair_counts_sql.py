"""DuckDB query for the pair counts after all deliveries are merged."""

from clipwise.plans.feature_tables_sql import counts
from clipwise.plans.ingestion_sql import LOADED_LOG_LINES

MERGED_PAIR_COUNTS = counts(
    f"SELECT * FROM coupon_log UNION ALL BY NAME ({LOADED_LOG_LINES})",
    "user_id, merchant_id",
)
