"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    apply_bloom_filter,
)
from stallwatch.session import get_shuffle_partitions
from stallwatch.workspace import materialize

_BLOCKS_PER_TASK = 4


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Null-safe join `df` to `lookup_df`, which has one row per key. `df` may use any column names.

    `keys` maps each join key of `lookup_df` to an expression over `df`. The other lookup columns are added, replacing
    any of the same name; a semi or anti join adds none.
    """
    prefix = "fact_"
    while any(prefix in column.lower() for column in df.columns):
        prefix += "_"
    keyed_df = df.withColumns({prefix + name: value for name, value in keys.items()})
    prefixed_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    joined_df = lookup_join(
        keyed_df, prefixed_df, [prefix + name for name in keys], how
    )
    added_columns = [
        name
        for name in lookup_df.columns
        if name not in keys and prefix + name in joined_df.columns
    ]
    return joined_df.withColumns(
        {name: F.col(prefix + name) for name in added_columns}
    ).drop(*prefixed_df.columns)


def filter_by_lookup(
    df: DataFrame, lookup_df: DataFrame, how: str, **keys: Column
) -> DataFrame:
    """Semi or anti join like `join_lookup`, optimized for rows with long texts. The last key must be a 64-bit hash.

    A small lookup table is broadcast. For a larger one, a Bloom filter of bounded size is broadcast instead, and only
    the rows that may match are shuffled; an anti join then scans `df` twice.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return join_lookup(df, F.broadcast(lookup_df), how, **keys)
    *_, hash_key = keys
    packed_df = df.select(
        *(value.alias(name) for name, value in keys.items()), F.struct("*").alias("row")
    )
    joined_df = lookup_join(
        apply_bloom_filter(packed_df, lookup_df, hash_key), lookup_df, list(keys), how
    )
    return (
        joined_df.union(apply_bloom_filter(packed_df, lookup_df, hash_key, how))
        if how == "anti"
        else joined_df
    ).select("row.*")


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, order: Sequence[str], weight: Column | str, name: str
) -> DataFrame:
    """Add column `name` with the sum of `weight` over the preceding rows of the same key. Scans `df` twice.

    The first column of `order` must be a 64-bit hash, so its leading bits split even a skewed key into equal blocks.
    Each block is summed independently, and only one total per block is shuffled to the key's task.
    """
    block_bits = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    blocks_df = df.withColumn("_block", F.shiftright(order[0], 64 - block_bits))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        blocks_df.groupBy(key, "_block")
        .agg(F.sum(weight).alias("_start"))
        .withColumn(
            "_start",
            F.sum("_start").over(preceding_rows.partitionBy(key).orderBy("_block")),
        )
    )
    local_sums_df = blocks_df.withColumn(
        name,
        F.sum(weight).over(preceding_rows.partitionBy(key, "_block").orderBy(*order)),
    )
    return (
        lookup_join(local_sums_df, offsets_df, [key, "_block"])
        .withColumn(name, F.zeroifnull(name) + F.zeroifnull("_start"))
        .drop("_block", "_start")
    )
