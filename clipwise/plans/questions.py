"""Ad hoc and predefined analytical SQL queries over named tables."""

import re
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from clipwise.plans import feature_tables
from clipwise.sources.tables import read_candidate_table, read_log_table
from clipwise.splits import SCORING

NAMED_TABLES = {
    "coupon_log": read_log_table,
    "candidates": read_candidate_table,
    "training_table": feature_tables.training_table,
    "validation_table": feature_tables.validation_table,
    "scoring_table": feature_tables.scoring_table,
    "pair_profiles": feature_tables.pair_profiles,
    "user_profiles": feature_tables.user_profiles,
    "merchant_profiles": feature_tables.merchant_profiles,
}

MERCHANT_OUTLOOK = """
WITH upcoming AS (
  SELECT merchant_id, count(*) AS new_coupons FROM candidates GROUP BY merchant_id
), so_far AS (
  SELECT merchant_id,
         count_if(date_received <= :cutoff) AS issued,
         count_if(date_used <= :cutoff) AS redeemed
  FROM coupon_log
  WHERE coupon_id IS NOT NULL
  GROUP BY merchant_id
)
SELECT merchant_id,
       new_coupons,
       coalesce(issued, 0) AS issued,
       coalesce(redeemed, 0) AS redeemed,
       coalesce(try_divide(double(new_coupons) * redeemed, issued), 0) AS expected_redemptions
FROM upcoming LEFT JOIN so_far USING (merchant_id)
"""

PURCHASES_BY_LOYALTY = """
SELECT CASE f7 + f8 WHEN 0 THEN 'new' WHEN 1 THEN 'once' ELSE 'repeat' END AS customer,
       f9 AS distance_band,
       count(*) AS n_rows,
       avg(label) AS purchase_rate
FROM training_table
GROUP BY ALL
"""


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: dict[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query with ``:name`` parameters, exposing ``tables`` as temporary views.

    The views are dropped afterwards, and any temporary views they replaced are restored.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                stack.callback(spark.table(name).createOrReplaceTempView, name)
            df.createOrReplaceTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(query, parameters)


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = PURCHASES_BY_LOYALTY
) -> DataFrame:
    """Run an ad hoc SQL query over the log, candidates, feature tables and profiles.

    Only tables whose names appear in the query are built.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = {
        name: build(spark, data_dir)
        for name, build in NAMED_TABLES.items()
        if name in tokens
    }
    return run_sql(spark, query, tables)


def sql_merchant_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast redemptions of each merchant's new coupons from its historical redemption rate."""
    tables = {
        name: NAMED_TABLES[name](spark, data_dir)
        for name in ("coupon_log", "candidates")
    }
    return run_sql(spark, MERCHANT_OUTLOOK, tables, {"cutoff": SCORING.cutoff})
