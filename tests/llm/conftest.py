import pytest
from pyspark.sql import functions as F

from clipwise.sources.scratch import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, conflicting columns."""
    df = table(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    metadata_cols = {
        "lang": F.when(F.col("doc_id") > 4, "xx"),
        "source": F.lit(None).cast("string"),
    }
    conflicting_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return materialize(df.withColumns(metadata_cols).select("*", *conflicting_cols))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, []).withColumn("lang", F.lit("xx"))
