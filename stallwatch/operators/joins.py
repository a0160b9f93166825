"""Joins that survive a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
_SIEVE_CELLS = 1 << 21


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, in which one key may dominate, to a `table` with few rows per key. Null keys match.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle and nothing
    relies on the join's partitioning, which rules out joins next to an aggregation on the same key. Joining on
    the keys' hash gives the join shuffles of its own, so that it can always be split, and one number to sort by.
    """
    for key in keys:
        own_type, their_type = (
            side.schema[key].dataType.simpleString() for side in (rows, table)
        )
        if own_type != their_type:
            raise TypeError(
                f"{key} is {own_type} on one side and {their_type} on the other, which hash differently"
            )
    theirs = [f"_their_{key}" for key in keys]
    # Written with AND, these would become join keys too.
    equal = ", ".join(f"{key} <=> {their}" for key, their in zip(keys, theirs))
    condition = F.expr(
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(theirs)}) AND least({equal}, true)"
    )
    return rows.join(
        table.withColumnsRenamed(dict(zip(keys, theirs))), condition, how
    ).drop(*theirs)


def filter_by_keys(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The part of a large stored `table` whose keys occur in `rows`, which are read twice.

    Files outside the range of the keys are skipped, and if the rows are few enough to broadcast their keys, the
    rest of the table is filtered as it is scanned.
    """
    ranges = (F.expr(f"array(string(min({key})), string(max({key})))") for key in keys)
    count, *ranges = rows.agg(F.count("*"), *ranges).first()
    for key, ends in zip(keys, ranges):
        lowest, highest = (F.lit(end).cast(rows.schema[key].dataType) for end in ends)
        table = table.filter(F.col(key).between(lowest, highest) | F.col(key).isNull())
    wanted = rows.select(*keys)
    return lookup_join(
        table,
        F.broadcast(wanted) if count <= MAX_BROADCAST_ROWS else wanted.distinct(),
        keys,
        "semi",
    )


def apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """The `rows` whose `key`, a 64-bit hash, is among those `wanted`, and a few others. They aren't shuffled.

    The wanted keys are broadcast as a Bloom filter, which has a bounded number of cells however many keys there are.
    With `how` "anti", the result is all the other rows, none of which is wanted.
    """
    cell = F.col(key).bitwiseAND(_SIEVE_CELLS - 1)
    marks = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (32, 38, 44)
        )
    )
    sieve = F.broadcast(
        wanted.groupBy(cell.alias("_cell")).agg(F.bit_or(marks).alias("_marks"))
    )
    return rows.join(
        sieve,
        (cell == F.col("_cell")) & (F.col("_marks").bitwiseAND(marks) == marks),
        how,
    )


def materialize_for_join(table: DataFrame) -> DataFrame | None:
    """Compute a narrow table and count it: None if it is empty, marked for broadcast only if it is small."""
    table = materialize(table)
    size = table.count()
    if size == 0:
        return None
    return F.broadcast(table) if size <= MAX_BROADCAST_ROWS else table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """`sized`, for callers to whom an empty table is nothing special."""
    counted = materialize_for_join(table)
    return table.limit(0) if counted is None else counted
