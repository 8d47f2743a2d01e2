"""DuckDB queries for the coupon log extracts and exact reports."""

from clipwise.plans.feature_tables_sql import DISCOUNTS

REDEEMED_COUPONS = (
    "SELECT * FROM coupon_log WHERE coupon_id IS NOT NULL AND date_used IS NOT NULL"
)

UNREDEEMED_COUPONS = (
    "SELECT * FROM coupon_log WHERE coupon_id IS NOT NULL AND date_used IS NULL"
)

PLAIN_PURCHASES = (
    "SELECT * FROM coupon_log WHERE coupon_id IS NULL AND date_used IS NOT NULL"
)

FAST_REDEMPTIONS = f"{REDEEMED_COUPONS} AND date_used - date_received <= 15"

HISTORY_AS_OF = """
SELECT * FROM coupon_log
WHERE date_used <= DATE '2016-04-01'
   OR (coupon_id IS NOT NULL AND date_received <= DATE '2016-04-01')"""

HISTORY_OF_CANDIDATES = (
    "SELECT * FROM coupon_log SEMI JOIN candidates USING (user_id, merchant_id)"
)

HISTORY_OUTSIDE_CANDIDATES = """
SELECT * FROM coupon_log ANTI JOIN candidates USING (user_id, merchant_id)"""

DISTINCT_LOG_ROWS = "SELECT *, count(*) AS copies FROM coupon_log GROUP BY ALL"

LOG_VIOLATIONS = f"""
UNPIVOT (
  SELECT count(*) FILTER (coupon_id IS NULL AND date_used IS NULL) AS no_class,
    count(*) FILTER (coupon_id IS NOT NULL AND date_received IS NULL) AS coupon_without_receipt,
    count(*) FILTER (coupon_id IS NULL AND date_received IS NOT NULL) AS receipt_without_coupon,
    count(*) FILTER (coupon_id IS NOT NULL AND date_used < date_received) AS used_before_received,
    count(*) FILTER (coupon_id IS NOT NULL AND discount_rate IS NULL) AS coupon_without_discount,
    count(*) FILTER (kind = 'unreadable') AS unreadable_discount,
    count(*) FILTER (merchants > 1) AS coupon_of_several_merchants,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_log)) AS surplus_copy
  FROM coupon_log
  LEFT JOIN ({DISCOUNTS}) USING (discount_rate)
  LEFT JOIN (
    SELECT coupon_id, count(DISTINCT merchant_id) AS merchants FROM coupon_log GROUP BY coupon_id
  ) USING (coupon_id)
) ON COLUMNS(*) INTO NAME fault VALUE n_rows"""

MISSING_DISTANCE_PREVIEW = """
SELECT *, count(*) OVER () AS missing_rows FROM coupon_log WHERE distance IS NULL
ORDER BY ALL NULLS FIRST LIMIT 5"""

PRICE_MULTIPLIERS = f"""
SELECT discount_rate, kind, coalesce(stated, 0.91::DOUBLE) AS multiplier, count(*) AS n_rows
FROM (SELECT discount_rate FROM coupon_log UNION ALL SELECT discount_rate FROM candidates)
JOIN ({DISCOUNTS}) USING (discount_rate) GROUP BY ALL"""

FILL_VALUE_PROFILE = f"""
WITH measured AS (
  SELECT 'distance' AS measure, distance::DOUBLE AS amount, merchant_id FROM coupon_log
  UNION ALL
  SELECT 'price_multiplier', stated, merchant_id
  FROM coupon_log LEFT JOIN ({DISCOUNTS}) USING (discount_rate)
)
SELECT measure, count(amount) AS n_values, count(merchant_id) - count(amount) AS n_missing,
       median(amount) AS median_value, avg(amount) AS mean_value, max(amount) AS max_value,
       first(merchant_id ORDER BY amount DESC, merchant_id DESC) FILTER (amount IS NOT NULL)
         AS max_merchant_id
FROM (VALUES ('distance'), ('price_multiplier')) AS measures(measure)
LEFT JOIN measured USING (measure) GROUP BY measure"""

REDEMPTION_LAG_DISTRIBUTION = """
SELECT DISTINCT lag_days, count(*) OVER (PARTITION BY lag_days) AS redemptions,
       cume_dist() OVER (ORDER BY lag_days) AS cumulative_share
FROM (SELECT (date_used - date_received)::INT AS lag_days FROM coupon_log WHERE coupon_id NOT NULL)
WHERE lag_days IS NOT NULL"""

REDEMPTION_BY_OFFER_AND_DISTANCE = f"""
SELECT coalesce(stated, 0.91::DOUBLE) AS multiplier, coalesce(distance, 5) AS distance_band,
       count(*) AS coupons, count(date_used) AS redeemed,
       count(*) FILTER (date_used - date_received <= 15) AS fast_redeemed,
       count(date_used) / count(*) AS redemption_rate
FROM coupon_log LEFT JOIN ({DISCOUNTS}) USING (discount_rate)
WHERE coupon_id IS NOT NULL GROUP BY ALL"""
