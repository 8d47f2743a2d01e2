"""Operations on whole tables that know nothing about coupons."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.functions.numbers import finite_or_zero

_DUPLICATES_PER_CHUNK = 10_000


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return F.col(quoted(name))


def columns_except(rows: DataFrame, excluded: Collection[str]) -> list[str]:
    """The names of all columns but the excluded ones, in table order."""
    return [name for name in rows.columns if name not in excluded]


def fill_non_finite_with_zero(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values of numeric columns with 0."""
    return rows.withColumns({name: finite_or_zero(column(name)) for name in columns})


def split_on_missing(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows that have a value in a column, and those that don't."""
    return rows.filter(column(name).isNotNull()), rows.filter(column(name).isNull())


def union_tables(tables: Mapping[str | int, DataFrame], origin: str) -> DataFrame:
    """All rows of all tables, led by the column ``origin`` with their table's key.

    Repeats stay, and a column that a table lacks is null in its rows.
    """
    tagged = (
        rows.select(F.lit(key).alias(origin), "*") for key, rows in tables.items()
    )
    return reduce(
        lambda above, below: above.unionByName(below, allowMissingColumns=True), tagged
    )


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each combination of the key columns once."""
    return rows.select(*keys).distinct()


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its ``copies``."""
    return rows.groupBy(*map(column, rows.columns)).agg(F.count("*").alias("copies"))


def chunk_duplicate_indices(
    counted: DataFrame, copies: str, name: str, run_length: int = _DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Replace each row's count of ``copies`` by arrays ``name`` of their numbers from 0.

    A large group takes several rows in different tasks, so exploding the arrays overloads none.
    """
    last, first = column(copies) - 1, F.col("_first")
    short = counted.filter(last < run_length).withColumn("_first", F.lit(0))
    long = (
        counted.filter(last >= run_length)
        .withColumn("_first", F.explode(F.sequence(F.lit(0), last, F.lit(run_length))))
        .withColumn("_run", F.xxhash64("*"))
        .repartition(counted.sparkSession.sparkContext.defaultParallelism, "_run")
        .drop("_run")
    )
    numbers = F.sequence(first, F.least(first + run_length - 1, last))
    return short.unionByName(long).withColumn(name, numbers).drop(copies, "_first")


def number_copies(
    rows: DataFrame, name: str, run_length: int = _DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add the column ``name``, which counts identical rows from 0, making every row unique.

    Copies are counted and written out again. Large groups are cut into runs that different tasks
    write out, where a window would put the whole group into one.
    """
    counted = deduplicate_with_counts(rows).toDF(*rows.columns, "_copies")
    runs = chunk_duplicate_indices(counted, "_copies", name, run_length)
    return runs.withColumn(name, F.explode(column(name)))


def has_more_rows(rows: DataFrame, count: int) -> bool:
    """Whether there are more than ``count`` rows, which is known without reading them all."""
    return bool(rows.select().offset(count).take(1))


def preview_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of all columns, so a preview is the same on every run."""
    return rows.orderBy(*map(column, rows.columns)).limit(n)


def melt(rows: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per input row and feature: the ``keep`` columns, ``feature`` and ``value``."""
    values = F.array(*(column(name).cast("double") for name in features))
    melted = rows.select(*keep, F.posexplode(values).alias("feature", "value"))
    return melted.withColumn("feature", F.lit(list(features))[F.col("feature")])
