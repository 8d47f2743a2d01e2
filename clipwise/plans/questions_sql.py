"""DuckDB equivalents of the predefined analytical queries."""

from clipwise.plans.feature_tables_sql import TRAINING_TABLE, counts

MERCHANT_OUTLOOK = f"""
SELECT merchant_id, count(*) AS new_coupons,
       coalesce(any_value(past.received), 0) AS issued,
       coalesce(any_value(past.redeemed), 0) AS redeemed,
       coalesce(count(*) * any_value(past.redeemed) / nullif(issued, 0), 0) AS expected_redemptions
FROM candidates
LEFT JOIN ({counts("FROM coupon_log", "merchant_id", "DATE '2016-06-15'")}) past USING (merchant_id)
GROUP BY merchant_id"""

PURCHASES_BY_LOYALTY = f"""
SELECT CASE WHEN f2 + f6 = 0 THEN 'new' WHEN f2 + f6 = 1 THEN 'once' ELSE 'repeat' END AS customer,
       f9 AS distance_band, count(*) AS n_rows, avg(label) AS purchase_rate
FROM ({TRAINING_TABLE}) GROUP BY ALL"""
