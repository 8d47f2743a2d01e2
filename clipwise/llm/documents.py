"""Build document keys and filter documents by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwise.operators.tables import column, columns_except

KEY = "key"
KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column, cast from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a composite key of the document id and a hash of its text.

    The hash distinguishes texts with a null or reused id. Keys sort by id, nulls last. Rows with
    equal keys are considered *duplicate rows*.
    """
    fields = F.col("doc_id").isNull(), doc_id(), F.xxhash64(text_or_empty())
    return F.struct(*fields).cast(KEY_TYPE).alias(KEY)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and ``text`` for every row."""
    return docs.select(document_key(), text_or_empty())


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_keys``, preserving all columns.

    If ``once`` is set, also deduplicate by key, keeping the first row ordered by its other columns.
    """
    max_name_length = max(map(len, docs.columns))
    key_col = KEY + "_" * max_name_length
    row_number_col = "place" + "_" * max_name_length
    keyed_docs = docs.withColumn(key_col, document_key())
    if once:
        tiebreaker = F.to_json(F.struct(*map(column, columns_except(docs, ["text"]))))
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker)
        )
        keyed_docs = keyed_docs.withColumn(row_number_col, row_number).filter(
            F.col(row_number_col) == 1
        )
    return keyed_docs.join(
        excluded_keys.select(F.col(KEY).alias(key_col)), key_col, "left_anti"
    ).drop(key_col, row_number_col)
