"""Coupon-redemption analytics on Spark: features, models, evaluation and scoring."""
