"""Small building blocks for DataFrame plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or results whose exact size is known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def with_evaluated(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter and lambda that uses it, but it cannot inline
    the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, ranked by `order`.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only `count` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= count).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the `count` rows per key with the greatest `order` values. Nulls rank lowest."""
    return first_per_key(df, keys, [F.desc(column) for column in order], count)


def deduplicate(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Keep one row per combination of `keys`, for data with few duplicates. List the highest-cardinality key last.

    `dropDuplicates` would sort and aggregate every column on both sides of the shuffle, for almost no benefit.
    """
    repartitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return first_per_key(repartitioned, keys[::-1], keys[-1:])


def ranked_top(
    df: DataFrame, order: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the global top `count` rows, numbered from 1 in `rank_col`. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(count)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )
