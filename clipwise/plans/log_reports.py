"""Extracts and summary reports for the coupon log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipwise.functions.events import (
    has_coupon,
    has_purchase,
    is_fast_redemption,
    redemption_lag,
)
from clipwise.functions.offers import (
    discount_kind,
    impute_distance,
    price_multiplier,
    parse_price_multiplier,
)
from clipwise.operators import candidates, events
from clipwise.operators.audit import count_violations
from clipwise.operators.ordering import so_far
from clipwise.operators.sketches import approx_frequent_keys, approx_reach
from clipwise.operators.summaries import describe_values
from clipwise.operators.tables import (
    deduplicate_with_counts,
    preview_rows,
    split_on_missing,
)
from clipwise.schemas import MERCHANT_KEYS, TEXT, layout
from clipwise.session import create_local_dataframe
from clipwise.sources.scratch import materialize
from clipwise.sources.tables import read_candidate_table, read_log_table
from clipwise.splits import TRAINING

# Midpoint between the key frequency that must be reported (0.2%) and the exclusion bound (0.1%).
_HOT_KEY_FRACTION = 0.0015


def redeemed_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows for redeemed coupons."""
    return events.filter_redeemed_coupons(read_log_table(spark, data_dir))


def unredeemed_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows for unredeemed coupons."""
    return events.filter_unredeemed_coupons(read_log_table(spark, data_dir))


def plain_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made without a coupon."""
    return events.filter_plain_purchases(read_log_table(spark, data_dir))


def fast_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupons redeemed within 15 days of receipt."""
    return events.filter_fast_redemptions(read_log_table(spark, data_dir))


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows with a coupon receipt or purchase on or before the training cutoff."""
    return events.filter_history_as_of(read_log_table(spark, data_dir), TRAINING.cutoff)


def history_of_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows for the user-merchant pairs to be scored."""
    log = read_log_table(spark, data_dir)
    candidates_df = read_candidate_table(spark, data_dir)
    return candidates.filter_candidate_history(log, candidates_df)


def history_outside_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows for user-merchant pairs with no newly issued coupon."""
    log = read_log_table(spark, data_dir)
    candidates_df = read_candidate_table(spark, data_dir)
    return candidates.exclude_candidate_history(log, candidates_df)


def distinct_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and count the occurrences of each row."""
    return deduplicate_with_counts(read_log_table(spark, data_dir))


def audit_coupon_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows for each of eight data quality issues that would silently distort features."""
    return count_violations(read_log_table(spark, data_dir))


def preview_missing_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five log rows with a missing distance and the total count of such rows."""
    _, missing = split_on_missing(read_log_table(spark, data_dir), "distance")
    return preview_rows(missing).withColumn(
        "missing_rows", missing.agg(F.count("*")).scalar()
    )


def price_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct discount string with its kind, price multiplier and row count."""
    discount = F.col("discount_rate")
    log = read_log_table(spark, data_dir)
    candidates_df = read_candidate_table(spark, data_dir)
    return (
        log.select(discount)
        .unionByName(candidates_df.select(discount))
        .filter(discount.isNotNull())
        .groupBy(discount)
        .agg(
            discount_kind(discount).alias("kind"),
            price_multiplier(discount).alias("multiplier"),
            F.count("*").alias("n_rows"),
        )
    )


def fill_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and maximum of distance and price multiplier to guide imputation."""
    measures = {
        "distance": F.col("distance").cast("double"),
        "price_multiplier": parse_price_multiplier(F.col("discount_rate")),
    }
    counts = materialize(
        read_log_table(spark, data_dir)
        .groupBy("distance", "discount_rate")
        .agg(F.count("*").alias("n"), F.max("merchant_id").alias("merchant_id"))
        .withColumns(measures)
        .unpivot(["n", "merchant_id"], list(measures), "measure", "value")
    )
    non_null_counts, _ = split_on_missing(counts, "value")
    is_missing = F.col("value").isNull()
    max_record = F.max(F.when(~is_missing, F.struct("value", "merchant_id")))
    extra_stats = counts.groupBy("measure").agg(
        F.sum(F.when(is_missing, F.col("n"))).alias("n_missing"),
        max_record["merchant_id"].alias("max_merchant_id"),
    )
    return (
        create_local_dataframe(spark, zip(measures), layout(measure=TEXT))
        .join(describe_values(non_null_counts, ["measure"]), "measure", "left")
        .join(extra_stats, "measure", "left")
        .fillna(0, ["n_values", "n_missing"])
        .select(
            "measure",
            "n_values",
            "n_missing",
            "median_value",
            "mean_value",
            "max_value",
            "max_merchant_id",
        )
    )


def redemption_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redemptions by days since receipt and compute their cumulative share.

    The unpartitioned windows process one row per lag, so their input is bounded by the date
    range regardless of the log's size.
    """
    running_total = F.sum("redemptions").over(so_far([], "lag_days"))
    return (
        events.filter_redeemed_coupons(
            events.filter_issued_coupons(read_log_table(spark, data_dir))
        )
        .groupBy(redemption_lag().alias("lag_days"))
        .agg(F.count("*").alias("redemptions"))
        .withColumn(
            "cumulative_share",
            running_total / F.sum("redemptions").over(Window.partitionBy()),
        )
    )


def redemption_by_offer_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute redemption rates by price multiplier and distance.

    Rows are pre-aggregated before the discount strings are parsed.
    """
    aggregations = {
        "coupons": F.count("*"),
        "redeemed": F.count_if(has_purchase()),
        "fast_redeemed": F.count_if(is_fast_redemption()),
    }
    return (
        read_log_table(spark, data_dir)
        .filter(has_coupon())
        .groupBy(
            "discount_rate", impute_distance(F.col("distance")).alias("distance_band")
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy(
            price_multiplier(F.col("discount_rate")).alias("multiplier"),
            "distance_band",
        )
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn("redemption_rate", F.col("redeemed") / F.col("coupons"))
    )


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coupon recipients and buyers per merchant."""
    return approx_reach(read_log_table(spark, data_dir), MERCHANT_KEYS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants, users and coupons in at least 0.2% of log rows, excluding any below 0.1%."""
    keys = ("merchant_id", "user_id", "coupon_id")
    return approx_frequent_keys(
        read_log_table(spark, data_dir), keys, _HOT_KEY_FRACTION
    )
