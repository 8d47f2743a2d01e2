"""Reports on the distribution, drift and univariate AUC of the 22 features."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.operators.metrics import (
    sum_label_counts,
    compute_ranking_metrics,
    to_label_counts,
)
from clipwise.operators.sketches import approx_percentiles
from clipwise.operators.summaries import describe_values
from clipwise.operators.tables import melt, union_tables
from clipwise.plans.feature_tables import (
    scoring_table,
    training_table,
    validation_table,
)
from clipwise.schemas import FEATURES, TEXT, layout
from clipwise.session import create_local_dataframe
from clipwise.sources.scratch import materialize

PERCENTILES = (1, 25, 50, 75, 99)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate validation AUC, overall and averaged across merchants."""
    values_df = melt(
        validation_table(spark, data_dir), ["merchant_id", "label"], FEATURES
    )
    scores_df = to_label_counts(values_df.withColumnRenamed("value", "score"))
    label_counts_df = materialize(
        sum_label_counts(scores_df, ["feature", "merchant_id", "score"])
    )
    return (
        create_local_dataframe(spark, zip(FEATURES), layout(feature=TEXT))
        .join(
            compute_ranking_metrics(label_counts_df, "merchant_id", ["feature"]),
            "feature",
            "left",
        )
        .select("feature", "auc", F.col("mean_auc").alias("mean_merchant_auc"))
    )


def feature_summary_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's zero count, range, median and mean per table to detect drift."""
    tables = {
        "training": training_table(spark, data_dir),
        "validation": validation_table(spark, data_dir),
        "scoring": scoring_table(spark, data_dir),
    }
    keys = ["table_name", "feature"]
    values_df = melt(union_tables(tables, "table_name"), ["table_name"], FEATURES)
    counts_df = materialize(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    )
    return (
        create_local_dataframe(
            spark, product(tables, FEATURES), layout(table_name=TEXT, feature=TEXT)
        )
        .join(describe_values(counts_df, keys), keys, "left")
        .withColumnRenamed("n_values", "n_rows")
        .fillna(0, ["n_rows", "zero_rows"])
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and the 1st and 99th percentiles of each training feature."""
    return approx_percentiles(training_table(spark, data_dir), FEATURES, PERCENTILES)
