"""Data quality checks for log records that would silently distort features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.functions.events import has_coupon, is_event, redemption_lag
from clipwise.functions.offers import discount_kind
from clipwise.operators.tables import deduplicate_with_counts
from clipwise.schemas import LOG


def count_violations(log_df: DataFrame) -> DataFrame:
    """Count the failing rows (``n_rows``) per check (``fault``). A row can fail several checks."""
    occurrences = F.col("copies")
    has_receipt = F.col("date_received").isNotNull()
    row_checks = {
        "no_class": ~is_event(),
        "coupon_without_receipt": has_coupon() & ~has_receipt,
        "receipt_without_coupon": ~has_coupon() & has_receipt,
        "used_before_received": has_coupon() & (redemption_lag() < 0),
        "coupon_without_discount": has_coupon() & F.col("discount_rate").isNull(),
        "unreadable_discount": discount_kind(F.col("discount_rate")) == "unreadable",
    }
    row_violations_df = deduplicate_with_counts(log_df.select(*LOG.names)).agg(
        *(
            F.sum(F.when(condition, occurrences)).alias(name)
            for name, condition in row_checks.items()
        ),
        F.sum(occurrences - 1).alias("surplus_copy"),
    )
    coupon_violations_df = (
        log_df.filter(has_coupon())
        .groupBy("coupon_id")
        .agg(
            F.when(F.min("merchant_id") < F.max("merchant_id"), F.count("*")).alias(
                "shared"
            )
        )
        .agg(F.sum("shared").alias("coupon_of_several_merchants"))
    )
    return _unpivot_violations(row_violations_df).unionByName(
        _unpivot_violations(coupon_violations_df)
    )


def _unpivot_violations(totals_df: DataFrame) -> DataFrame:
    return totals_df.fillna(0).unpivot([], totals_df.columns, "fault", "n_rows")
